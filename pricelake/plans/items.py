"""Prices of single items of all feeds: against their own history, and over the life of a league."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.common import newest_first, recent, round_half_away, since, utc_date, zero_if_null
from pricelake.plans.histories import HISTORIES
from pricelake.plans.opportunity_history import with_earlier_prices
from pricelake.sources.tables import LINE_KEY, distinct_lines, read_table

#: What tells items apart within all leagues. Fields that a feed lacks are NULL, and NULL equals NULL.
ITEM = ["feed", "item_name", "item_variant", "item_type", "links"]
ITEM_OF_LEAGUE = ["league", *ITEM]
ITEM_LINE_KEY = ["feed", *LINE_KEY]


def item_quotes(lines: DataFrame, feed: str) -> DataFrame:
    """The priced lines of a feed in the columns that all feeds share; copies are kept.

    Lines without a name or without a finite price above 0 are left out. ``listing_count`` of a currency adds up
    both sides.
    """
    currency = feed == "currency"
    name, price = ("currency_type_name", "chaos_equivalent") if currency else ("name", "chaos_value")
    nothing = F.lit(None)
    listings = (zero_if_null("pay.listing_count").cast("bigint") + zero_if_null("receive.listing_count") if currency
                else F.col("listing_count").cast("bigint"))
    return lines.filter(F.col(name).isNotNull() & (F.col(price) > 0) & (F.col(price) < F.lit(float("inf")))).select(
        F.lit(feed).alias("feed"), *LINE_KEY, "league", "polled_at", F.col(name).alias("item_name"),
        (F.col("variant") if feed in ("gem", "unique") else nothing).cast("string").alias("item_variant"),
        (F.col("item_type") if feed == "unique" else nothing).cast("string").alias("item_type"),
        (F.col("links") if feed == "unique" else nothing).cast("int").alias("links"),
        F.col(price).alias("price"), listings.alias("listing_count"))


def all_item_quotes(spark: SparkSession, data_dir: str, feeds: tuple[str, ...] = tuple(HISTORIES)) -> DataFrame:
    """``item_quotes`` of several landed tables in one frame."""
    out = item_quotes(read_table(spark, data_dir, HISTORIES[feeds[0]]), feeds[0])
    for feed in feeds[1:]:
        out = out.unionByName(item_quotes(read_table(spark, data_dir, HISTORIES[feed]), feed))
    return out


def undervalued_items_run(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF,
                          n: int = config.OPPORTUNITIES_PER_POLL) -> DataFrame:
    """Per league and item class, the recent currencies, cards and uniques furthest below what they cost before."""
    quotes = all_item_quotes(spark, data_dir, ("currency", "card", "unique"))
    fresh = distinct_lines(recent(quotes, as_of, config.TRANSFORM_LOOKBACK), ITEM_LINE_KEY)
    known = with_earlier_prices(fresh.withColumnRenamed("polled_at", "created_at"), quotes.drop("listing_count"),
                                since(as_of, config.TRANSFORM_LOOKBACK), ITEM_OF_LEAGUE, ITEM_LINE_KEY)
    before = F.col("historical_avg_chaos_value")
    gains = known.filter(F.col("price") < before).withColumn(
        "profit_percentage", round_half_away((before - F.col("price")) / F.col("price") * 100, 4))
    order = Window.partitionBy("league", "feed").orderBy(F.col("profit_percentage").desc(), *newest_first())
    ranked = gains.filter("profit_percentage > 0").withColumnRenamed("created_at", "polled_at").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    full = float(config.OPPORTUNITY_FULL_CONFIDENCE_LISTINGS)
    return ranked.select(
        "league", F.col("feed").alias("opportunity_type"), "rank", *LINE_KEY, "item_name", "item_variant",
        F.col("price").alias("current_chaos_value"), "historical_avg_chaos_value", "profit_percentage", "listing_count",
        F.when(F.col("listing_count").isNotNull(), F.least(F.col("listing_count") / full, F.lit(1.0))).alias("confidence_score"))


def league_age_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every item costs on each day of a league's life, over all leagues with a known start.

    Lines are averaged per league and day first, so that a league polled more often does not weigh more. What is left
    to rank for the median is one price per league.
    """
    quotes = distinct_lines(all_item_quotes(spark, data_dir).drop("listing_count"), ITEM_LINE_KEY)
    days = quotes.groupBy(*ITEM_OF_LEAGUE, utc_date("polled_at").alias("day")).agg(F.avg("price").alias("price"))
    starts = read_table(spark, data_dir, "leagues").filter(F.col("start_date").isNotNull()).select(
        F.col("league_name").alias("league"), "start_date")
    aged = days.join(starts, "league").withColumn("league_day", F.date_diff("day", "start_date")).filter("league_day >= 0")
    return aged.groupBy(*ITEM, "league_day").agg(
        F.count(F.lit(1)).alias("leagues"), F.median("price").alias("median_price"),
        F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"))

"""Currency quote queries: normalisation, derived prices, analytics rows, rollups and views.

Each query reads the landed ``currency_lines`` (and, where names are looked
up, ``currency_detail_lines``), keeps one row per (payload_id, line_pos) and
adds the derived columns with narrow projections. Time windows filter the
scan before deduplication so that Parquet statistics prune row groups.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import config
from pricelake.functions.common import (
    newest_first, newest_key, recent, round_half_away, since, ts_lit, utc_date,
)
from pricelake.functions.labels import (
    confidence_level, currency_tier, gap_grade, price_category,
)
from pricelake.functions.pricing import (
    parse_sample_time, sample_time_text, total_listing_count, with_analytics_metrics,
    with_chaos_prices, with_market_metrics, with_side_fields, with_side_metrics,
    with_sparkline_metrics,
)
from pricelake.operators.latest import latest_per_key
from pricelake.operators.ranking import page, top_k, with_global_position
from pricelake.operators.resolve import enrich_by_name, resolve_currency
from pricelake.sources.sinks import place_of
from pricelake.sources.tables import LINE_KEY, currency_lines, detail_lines, distinct_lines


# ---------------------------------------------------------------- line figures

def chaos_prices(lines: DataFrame) -> DataFrame:
    return with_chaos_prices(lines).select(
        "payload_id", "line_pos", "buy_price", "sell_price", "chaos_buy_price",
        "chaos_sell_price", "price_gap_absolute", "price_gap_percentage")


def currency_chaos_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and chaos-denominated buy and sell prices and the price gap of every line."""
    return distinct_lines(chaos_prices(currency_lines(spark, data_dir)))


def quote_side_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both quote sides merged into line-level counts, flags, sample time and liquidity."""
    return distinct_lines(with_side_metrics(currency_lines(spark, data_dir)).select(
        "payload_id", "line_pos", "data_point_count", "includes_secondary",
        "total_listing_count", "sample_time_utc", "league_id", "liquidity_score"))


def sparkline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility and total change of each line's sparklines."""
    return distinct_lines(with_sparkline_metrics(currency_lines(spark, data_dir)).select(
        "payload_id", "line_pos", "pay_volatility", "receive_volatility", "total_change_pay",
        "total_change_receive", "total_change_low_confidence_pay",
        "total_change_low_confidence_receive", "average_price_change"))


# ---------------------------------------------------------------- trade_info

def pack_trade_info(lines: DataFrame) -> DataFrame:
    """Nest both sides (all fields, NULL sides as NULL) with the derived figures in
    one ``trade_info`` struct, and its JSON text in ``trade_info_json``.

    The JSON keeps NULL fields so that a reader sees every key.
    """
    derived = with_side_metrics(with_sparkline_metrics(with_chaos_prices(lines)))
    info = F.struct(
        F.col("pay").alias("pay"),
        F.col("receive").alias("receive"),
        "buy_price", "sell_price", "chaos_buy_price", "chaos_sell_price",
        "price_gap_absolute", "price_gap_percentage", "data_point_count",
        "includes_secondary", "total_listing_count", "sample_time_utc", "league_id",
        "liquidity_score", "pay_volatility", "receive_volatility", "total_change_pay",
        "total_change_receive", "total_change_low_confidence_pay",
        "total_change_low_confidence_receive", "average_price_change",
    )
    packed = derived.withColumn("trade_info", info)
    return packed.withColumn(
        "trade_info_json", F.to_json("trade_info", {"ignoreNullFields": "false"}))


def lift_trade_info(packed: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse ``trade_info_json`` with the packing schema and lift the flat analytics fields."""
    parsed = packed.withColumn("_ti", F.from_json("trade_info_json", schema))
    return parsed.select(
        "payload_id", "line_pos",
        F.col("_ti.pay.value").alias("pay_value"),
        F.col("_ti.receive.value").alias("receive_value"),
        F.col("_ti.pay.listing_count").alias("pay_listing_count"),
        F.col("_ti.receive.listing_count").alias("receive_listing_count"),
        F.col("_ti.pay.pay_currency_id").alias("pay_currency_id"),
        F.col("_ti.receive.get_currency_id").alias("receive_currency_id"),
        parse_sample_time(F.col("_ti.sample_time_utc")).alias("sample_time_utc"),
    )


def trade_info_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each line's sides and figures into trade_info JSON and lift fields back out."""
    packed = pack_trade_info(distinct_lines(currency_lines(spark, data_dir)))
    schema = packed.schema["trade_info"].dataType
    return lift_trade_info(packed, schema)


# ---------------------------------------------------------------- detail lookups

def currency_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Icon, trade id and currency id of each line from its own poll's detail rows, by name."""
    lines = distinct_lines(currency_lines(spark, data_dir)).select(
        "payload_id", "line_pos", "currency_type_name")
    enriched = enrich_by_name(lines, detail_lines(spark, data_dir))
    return enriched.select("payload_id", "line_pos",
                           F.col("currency_type_name").alias("currency_name"),
                           "currency_id", "icon_url", "trade_id")


def currency_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line resolved to a currency of its own poll by name, id or slug."""
    lines = distinct_lines(currency_lines(spark, data_dir)).select(
        "payload_id", "line_pos", "currency_type_name", "get_currency_id", "details_id")
    resolved = resolve_currency(lines, detail_lines(spark, data_dir))
    return resolved.select("payload_id", "line_pos", "rule",
                           F.col("resolved_name").alias("currency_name"),
                           F.col("resolved_currency_id").alias("currency_id"))


# ---------------------------------------------------------------- snapshot history

def build_currency_snapshot(lines: DataFrame, details: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Normalised currency quote rows (the stored history layout) from landed lines.

    Keeps every landed field plus the looked-up details, chaos prices, gap,
    side metrics, sparkline metrics, nested ``trade_info`` and the partition
    columns ``snapshot_date``. ``extracted_at`` is the poll time. ``within`` names
    columns in which a poll's lines and details agree.
    """
    enriched = enrich_by_name(distinct_lines(lines, [*within, *LINE_KEY]), details, within)
    packed = pack_trade_info(enriched)
    return (packed
            .withColumn("currency_name", F.col("currency_type_name"))
            .withColumn("extracted_at", F.col("polled_at"))
            .withColumn("snapshot_date", utc_date("polled_at")))


def snapshot_by_place(new: DataFrame, lines: DataFrame, details: DataFrame) -> DataFrame:
    """Quote rows of the ``new`` ones of the landed ``lines``, dealt by the partition they are stored in.

    Copies of a line go by that partition too, and details by that of their poll. So the wide lines are moved once, as
    they landed, and find their copies, their details and their file in the same task. Both need ``snapshot_date``.
    """
    dealt = new.withColumn("_place", place_of()).repartition("_place")
    polls = lines.select("payload_id", place_of().alias("_place")).distinct()
    return build_currency_snapshot(dealt, details.join(polls, "payload_id"), ("_place",)).drop("_place")


SNAPSHOT_COLUMNS = [
    "payload_id", "line_pos", "league", "extracted_at", "currency_name", "icon_url", "trade_id",
    "chaos_buy_price", "chaos_sell_price", "price_gap_percentage", "total_listing_count",
]


def currency_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed currency lines normalised into the currency quote history."""
    snap = build_currency_snapshot(currency_lines(spark, data_dir), detail_lines(spark, data_dir))
    return snap.select(*SNAPSHOT_COLUMNS)


def comprehensive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = distinct_lines(currency_lines(spark, data_dir))
    enriched = enrich_by_name(lines, detail_lines(spark, data_dir))
    derived = with_side_metrics(with_sparkline_metrics(with_chaos_prices(enriched)))
    return derived.select(
        "payload_id", "line_pos", "league", F.col("polled_at").alias("extracted_at"),
        F.col("currency_type_name").alias("currency_name"), "chaos_equivalent", "trade_id",
        "chaos_buy_price", "chaos_sell_price", "price_gap_percentage", "data_point_count",
        "total_listing_count", "pay_volatility", "receive_volatility", "average_price_change")


def comprehensive_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every currency quote with its full derived columns, numbered newest first."""
    rows = comprehensive_rows(spark, data_dir)
    order = [F.col("extracted_at").desc(), F.col("chaos_equivalent").desc_nulls_first(),
             F.col("payload_id").desc(), F.col("line_pos").desc()]
    numbered = with_global_position(rows, order, "position")
    return numbered.select("position", *[c for c in rows.columns])


def latest_comprehensive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest full derived quote per currency name, all leagues together.

    The newest line per name is chosen first (a partial aggregate, which copies of
    a line cannot change), and the derived figures are then computed for those
    lines only.
    """
    lines = currency_lines(spark, data_dir).filter(F.col("currency_type_name").isNotNull())
    latest = latest_per_key(lines, ["currency_type_name"], newest_key(), lines.columns)
    derived = with_sparkline_metrics(with_chaos_prices(latest))
    return derived.select(
        F.col("currency_type_name").alias("currency_name"), "payload_id", "line_pos", "league",
        F.col("polled_at").alias("extracted_at"), "chaos_equivalent", "chaos_buy_price",
        "chaos_sell_price", "price_gap_percentage",
        total_listing_count().alias("total_listing_count"), "pay_volatility", "receive_volatility")


def arbitrage_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap grade of each currency's latest quote by gap size and listings."""
    latest = latest_comprehensive_prices(spark, data_dir)
    return (latest.filter(F.col("price_gap_percentage") > 0)
            .select("currency_name", "league", "price_gap_percentage",
                    F.col("total_listing_count").alias("listings"))
            .withColumn("grade", gap_grade(F.col("price_gap_percentage"), F.col("listings")))
            .orderBy(F.col("price_gap_percentage").desc(), F.col("currency_name").asc()))


def latest_currency_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest quote per currency name across all leagues."""
    lines = currency_lines(spark, data_dir).filter(F.col("currency_type_name").isNotNull())
    return latest_currency_prices_of(lines)


def latest_currency_prices_of(lines: DataFrame) -> DataFrame:
    """Newest quote per exact currency name; copies of a line cannot change the pick."""
    prepared = lines.select(
        "currency_type_name", "league", "polled_at", "payload_id", "line_pos",
        F.col("chaos_equivalent").alias("chaos_value"), "count",
        total_listing_count().alias("total_listing_count"))
    latest = latest_per_key(prepared, ["currency_type_name"], newest_key(),
                            ["league", "chaos_value", "count", "total_listing_count", "polled_at"])
    return latest.select(F.col("currency_type_name").alias("currency_name"), "league",
                         "chaos_value", "count", "total_listing_count",
                         F.col("polled_at").alias("extracted_at"))


# ---------------------------------------------------------------- market metrics

def market_metrics(lines: DataFrame) -> DataFrame:
    """Priced quotes with value, listings, market cap, liquidity and keyword tier."""
    return with_market_metrics(lines).withColumn("tier", currency_tier(F.col("currency_type_name")))


def currency_market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market cap, summary liquidity and keyword tier of every priced currency quote."""
    return distinct_lines(market_metrics(currency_lines(spark, data_dir)).select(
        "payload_id", "line_pos", F.col("currency_type_name").alias("currency_name"),
        "value", "listings", "market_cap", "liquidity_score", "tier"))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced currency quotes per keyword tier, with each tier's share of all of them."""
    rows = distinct_lines(market_metrics(currency_lines(spark, data_dir)).select("payload_id", "line_pos", "tier"))
    counts = rows.groupBy("tier").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.select("tier", "n", (F.col("n") / total * F.lit(100.0)).alias("share"))


def currency_market_analysis(spark: SparkSession, data_dir: str,
                             as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Last-week quotes labelled with volume, confidence level and price category."""
    lines = distinct_lines(recent(currency_lines(spark, data_dir), as_of, config.WEEK_LOOKBACK))
    priced = with_chaos_prices(lines)
    data_points = F.greatest(F.col("pay.data_point_count"), F.col("receive.data_point_count"))
    return priced.select(
        "payload_id", "line_pos", "league", F.col("currency_type_name").alias("currency_name"),
        F.col("polled_at").alias("extracted_at"), "chaos_buy_price",
        (F.col("pay.count").cast("bigint") + F.col("receive.count").cast("bigint")).alias("total_volume"),
        (F.col("pay.listing_count").cast("bigint")
         + F.col("receive.listing_count").cast("bigint")).alias("total_listings"),
        confidence_level(F.col("low_confidence"), data_points).alias("confidence_level"),
        price_category(F.col("chaos_buy_price")).alias("price_category"))


# ---------------------------------------------------------------- analytics rows

ANALYTICS_COLUMNS = [
    "payload_id", "line_pos", "league", "currency_name", "extracted_at", "sample_time_utc",
    "buy_price", "sell_price", "chaos_buy_price", "chaos_sell_price", "price_gap_percentage",
    "total_listing_count", "market_depth_score", "liquidity_score", "volatility_index",
]


def analytics_rows(lines: DataFrame) -> DataFrame:
    """Flat analytics rows (prices, gap, depth, liquidity, volatility) of snapshot lines."""
    derived = with_analytics_metrics(with_chaos_prices(lines))
    return derived.withColumn("currency_name", F.col("currency_type_name")) \
                  .withColumn("extracted_at", F.col("polled_at"))


def currency_analytics_refresh(spark: SparkSession, data_dir: str,
                               as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Analytics rows for the last two hours' lines (against an empty analytics table)."""
    lines = recent(currency_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK)
    return distinct_lines(analytics_rows(lines).select(*ANALYTICS_COLUMNS))


def unprocessed_lines(lines: DataFrame, analytics: DataFrame, as_of: datetime,
                      lookback: str = config.TRANSFORM_LOOKBACK) -> DataFrame:
    """Recent lines with at least one side and no analytics row yet (a left anti-join).

    Both sides carry the same time predicate, so each scan is pruned to the
    lookback before the join shuffles.
    """
    window_start = since(as_of, lookback)
    candidates = distinct_lines(
        lines.filter((F.col("polled_at") >= window_start)
                     & (F.col("pay").isNotNull() | F.col("receive").isNotNull())))
    done = analytics.filter(F.col("extracted_at") >= window_start).select("payload_id", "line_pos")
    return candidates.join(done, ["payload_id", "line_pos"], "left_anti")


def unprocessed_quotes(spark: SparkSession, data_dir: str,
                       as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Recent lines that an analytics run one hour earlier had not processed.

    The earlier run's table holds the lines polled in the three hours before
    ``as_of`` that had landed by ``as_of - 1 h``.
    """
    lines = currency_lines(spark, data_dir)
    earlier = ts_lit(as_of) - F.expr("INTERVAL 1 hour")
    previous_run = distinct_lines(
        lines.filter((F.col("polled_at") >= since(as_of, "3 hours"))
                     & (F.col("landed_at") <= earlier))
    ).select("payload_id", "line_pos", F.col("polled_at").alias("extracted_at"))
    out = unprocessed_lines(lines, previous_run, as_of)
    return out.select("payload_id", "line_pos", "league",
                      F.col("polled_at").alias("extracted_at"), "landed_at")


def hourly_rollup(analytics: DataFrame) -> DataFrame:
    """Per currency name, league and UTC hour: means, volume, sample deviations, count, first and last time."""
    hourly = analytics.withColumn("hour", F.date_trunc("hour", F.col("extracted_at")))
    return hourly.groupBy("currency_name", "league", "hour").agg(
        F.avg("buy_price").alias("avg_buy_price"),
        F.avg("sell_price").alias("avg_sell_price"),
        F.avg("chaos_buy_price").alias("avg_chaos_buy_price"),
        F.avg("chaos_sell_price").alias("avg_chaos_sell_price"),
        F.avg("price_gap_percentage").alias("avg_gap_percentage"),
        F.avg("liquidity_score").alias("avg_liquidity"),
        F.sum("total_listing_count").cast("bigint").alias("total_volume"),
        F.stddev_samp("buy_price").alias("stddev_buy_price"),
        F.stddev_samp("chaos_buy_price").alias("stddev_chaos_buy_price"),
        F.count(F.lit(1)).alias("data_points"),
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
    )


def hourly_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup of the analytics figures over the whole history."""
    lines = with_side_fields(currency_lines(spark, data_dir), "value", "get_currency_id", "pay_currency_id",
                             "listing_count", "count", "sample_time_utc")
    return hourly_rollup(distinct_lines(analytics_rows(lines).select(
        "payload_id", "line_pos", "currency_name", "league", "extracted_at", "buy_price", "sell_price", "chaos_buy_price",
        "chaos_sell_price", "price_gap_percentage", "liquidity_score", "total_listing_count")))


# ---------------------------------------------------------------- rate currency

def divine_rates(lines: DataFrame, as_of: datetime,
                 rate_name: str = config.RATE_CURRENCY_NAME) -> DataFrame:
    """Per league, the chaos price of the newest rate-currency line of the last week.

    One row per league (bounded by the number of leagues); a NULL chosen value
    stays NULL here and is read as 1 by the caller.
    """
    rate_lines = recent(lines, as_of, config.WEEK_LOOKBACK).filter(
        F.col("currency_type_name") == F.lit(rate_name))
    return rate_lines.groupBy("league").agg(
        F.max_by(F.col("chaos_equivalent"), newest_key()).alias("_rate"))


def with_divine_value(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate`` (1 when missing or NULL) and ``divine_value`` rounded to 2 places."""
    joined = rows.join(rates, "league", "left").withColumn("rate", F.coalesce(F.col("_rate"), F.lit(1.0)))
    value = F.col("chaos_equivalent")
    return joined.withColumn(
        "divine_value",
        F.when(value.isNull() | (F.col("rate") <= 0), F.lit(0.0))
        .otherwise(round_half_away(value / F.col("rate"), 2))).drop("_rate")


def divine_values(spark: SparkSession, data_dir: str,
                  as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Last-week currency values in units of the league's current rate currency."""
    lines = currency_lines(spark, data_dir)
    week = distinct_lines(recent(lines, as_of, config.WEEK_LOOKBACK)
                          .select("payload_id", "line_pos", "league", "currency_type_name", "chaos_equivalent"))
    out = with_divine_value(week, divine_rates(lines, as_of))
    return out.select("payload_id", "line_pos", "league",
                      F.col("currency_type_name").alias("currency_name"),
                      "chaos_equivalent", "rate", "divine_value")


def divine_rate_history(spark: SparkSession, data_dir: str,
                        as_of: datetime = config.REPORT_AS_OF,
                        rate_name: str = config.RATE_CURRENCY_NAME) -> DataFrame:
    """Last week's rate-currency prices per league, numbered newest first.

    The window is partitioned by league, but only rate-currency lines of one
    week reach it: at most one per poll, so a partition is bounded by the poll
    rate, not by the history.
    """
    rate_lines = distinct_lines(recent(currency_lines(spark, data_dir), as_of, config.WEEK_LOOKBACK)
                                .filter(F.col("currency_type_name") == F.lit(rate_name)))
    w = Window.partitionBy("league").orderBy(*newest_first())
    return rate_lines.select(
        "league", F.row_number().over(w).alias("rn"), "payload_id", "line_pos",
        F.col("chaos_equivalent").alias("chaos_value"), F.col("polled_at").alias("extracted_at"))


# ---------------------------------------------------------------- dashboard lists

def currency_chart(spark: SparkSession, data_dir: str, league: str = config.DEFAULT_LEAGUE,
                   as_of: datetime = config.REPORT_AS_OF, n: int = config.CHART_SIZE) -> DataFrame:
    """The most valuable positive quotes of a league in the last day."""
    lines = recent(currency_lines(spark, data_dir), as_of, config.DAY_LOOKBACK, league=league)
    rows = distinct_lines(lines.filter(F.col("chaos_equivalent") > 0))
    best = top_k(rows, [F.col("chaos_equivalent").desc()] + newest_first(), n)
    return best.select(F.col("rank").cast("int"), "payload_id", "line_pos",
                       F.col("currency_type_name").alias("currency_name"),
                       F.col("chaos_equivalent").alias("chaos_value"))


def currency_page(spark: SparkSession, data_dir: str, league: str = config.DEFAULT_LEAGUE,
                  as_of: datetime = config.REPORT_AS_OF, page_no: int = 2,
                  per_page: int = config.PAGE_SIZE) -> DataFrame:
    """One page of a league's last-week quotes by value, with rate-currency values and paging figures."""
    lines = currency_lines(spark, data_dir)
    week = distinct_lines(recent(lines, as_of, config.WEEK_LOOKBACK, league=league))
    order = [F.col("chaos_equivalent").desc_nulls_first()] + newest_first()
    rows = page(week, order, page_no, per_page)
    rows = with_divine_value(rows, divine_rates(lines.filter(F.col("league") == league), as_of))
    total = week.select(F.count(F.lit(1))).scalar()
    pages = F.ceil(total / F.lit(float(per_page))).cast("bigint")
    return rows.select(
        "position", "payload_id", "line_pos", F.col("currency_type_name").alias("currency_name"),
        F.col("chaos_equivalent").alias("chaos_value"), "divine_value",
        F.col("polled_at").alias("extracted_at"), total.cast("bigint").alias("total_rows"),
        pages.alias("total_pages"), F.lit(page_no > 1).alias("has_previous"),
        (F.lit(page_no) < pages).alias("has_next"))

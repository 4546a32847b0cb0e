"""Divination-card queries: the card board, search and summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.common import newest_first, newest_key, recent
from pricelake.operators.ranking import top_k
from pricelake.sources.tables import card_lines, distinct_lines


def card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history card market: quotes, high-value quotes, most expensive and most liquid card."""
    cards = distinct_lines(card_lines(spark, data_dir))
    value, listings = F.col("chaos_value"), F.col("listing_count")
    return cards.agg(
        F.count(F.lit(1)).alias("total_cards"),
        F.count_if(value > config.HIGH_VALUE_CARD).alias("high_value_count"),
        F.max_by("name", F.when(value.isNotNull(), F.struct(value, newest_key()))).alias("most_expensive"),
        F.max_by("name", F.when(listings.isNotNull(), F.struct(listings, newest_key()))).alias("most_liquid"))


def board_order():
    return [F.col("chaos_value").desc_nulls_first()] + newest_first()


def card_search(spark: SparkSession, data_dir: str, text: str = "the",
                league: str = config.DEFAULT_LEAGUE, as_of: datetime = config.REPORT_AS_OF,
                n: int = config.BOARD_SIZE) -> DataFrame:
    """Last-week cards of a league whose name contains ``text`` (case-insensitive), most valuable first.

    '%' and '_' in the text act as LIKE wildcards.
    """
    week = recent(card_lines(spark, data_dir), as_of, config.WEEK_LOOKBACK, league=league)
    pattern = F.concat(F.lit("%"), F.lower(F.lit(text)), F.lit("%"))
    hits = distinct_lines(week.filter(F.like(F.lower(F.col("name")), pattern)))
    best = top_k(hits, board_order(), n)
    return best.select(F.col("rank").cast("int"), "payload_id", "line_pos",
                       F.col("name").alias("card_name"), "chaos_value", "stack_size",
                       "listing_count", F.col("polled_at").alias("extracted_at"))


def top_cards(spark: SparkSession, data_dir: str, league: str = config.DEFAULT_LEAGUE,
              as_of: datetime = config.REPORT_AS_OF, n: int = config.BOARD_SIZE,
              panel: int = 10) -> DataFrame:
    """A league's most valuable last-week cards, with a panel flag for the first priced ones."""
    week = distinct_lines(recent(card_lines(spark, data_dir), as_of, config.WEEK_LOOKBACK, league=league))
    board = top_k(week, board_order(), n)
    priced = F.col("chaos_value").isNotNull() & (F.col("chaos_value") > 0)
    running = F.sum(F.when(priced, 1).otherwise(0)).over(
        Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    return board.select(
        F.col("rank").cast("int"), "payload_id", "line_pos", F.col("name").alias("card_name"),
        "chaos_value", "stack_size", "listing_count", "low_confidence",
        (priced & (running <= panel)).alias("in_panel"))


def card_page_stats(spark: SparkSession, data_dir: str, league: str = config.DEFAULT_LEAGUE,
                    as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Headline figures of the card board."""
    board = top_cards(spark, data_dir, league=league, as_of=as_of)
    value = F.col("chaos_value")
    return board.agg(
        F.count(F.lit(1)).alias("cards"),
        F.min_by("card_name", "rank").alias("top_card"),
        F.avg(F.when(value != 0, value)).alias("avg_value"),
        F.count_if(F.col("low_confidence") == F.lit(True)).alias("low_confidence_count"))

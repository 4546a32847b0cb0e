"""Arbitrage queries: scores, boards, charts, statistics and the per-poll arbitrage job.

A quote is an arbitrage candidate when buying a currency for chaos (pay side)
and selling it back (receive side) leaves a positive spread. The arbitrage
job scores a poll's resolved lines and stores them per league and day; the
day-state query gives the table that replaying every poll in time order leaves
behind, which is simply the batch of the last poll of each league and day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.arbitrage import ARBITRAGE_COLUMNS, score_arbitrage
from pricelake.functions.common import newest_first, recent, utc_date
from pricelake.functions.pricing import with_side_fields
from pricelake.operators.ranking import top_k
from pricelake.operators.resolve import resolve_currency
from pricelake.sources.tables import currency_lines, detail_lines, distinct_lines


#: What the reports on scored lines take from the landed line itself.
SCORED_LINE_COLUMNS = ("payload_id", "line_pos", "league", "polled_at", "landed_at")


def scored_lines(lines: DataFrame) -> DataFrame:
    """Scores of distinct lines, named by the line's own currency name."""
    scored = score_arbitrage(with_side_fields(lines, "value", "listing_count")).withColumn("currency_name", F.col("currency_type_name"))
    return distinct_lines(scored.drop(*(c for c in lines.columns if c not in SCORED_LINE_COLUMNS)))


def arbitrage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two-sided currency quote scored for arbitrage."""
    return scored_lines(currency_lines(spark, data_dir)).select(*ARBITRAGE_COLUMNS)


def arbitrage_board(spark: SparkSession, data_dir: str, league: str = config.DEFAULT_LEAGUE,
                    as_of: datetime = config.REPORT_AS_OF, n: int = config.BOARD_SIZE) -> DataFrame:
    """The widest day-long spreads of a league, flagged or not."""
    rows = scored_lines(recent(currency_lines(spark, data_dir), as_of, config.DAY_LOOKBACK, league=league))
    order = [F.col("spread_percentage").desc(), F.col("confidence_score").desc()] + newest_first()
    best = top_k(rows, order, n)
    return best.select(F.col("rank").cast("int"), "payload_id", "line_pos", "currency_name",
                       "buy_price_chaos", "sell_price_chaos", "spread_percentage",
                       "confidence_score", "arbitrage_opportunity")


def arbitrage_chart(spark: SparkSession, data_dir: str, league: str = config.DEFAULT_LEAGUE,
                    as_of: datetime = config.REPORT_AS_OF, n: int = config.CHART_SIZE) -> DataFrame:
    """The widest flagged spreads of a league in the last day."""
    rows = scored_lines(recent(currency_lines(spark, data_dir), as_of, config.DAY_LOOKBACK, league=league))
    rows = rows.filter(F.col("arbitrage_opportunity"))
    best = top_k(rows, [F.col("spread_percentage").desc()] + newest_first(), n)
    return best.select(F.col("rank").cast("int"), "payload_id", "line_pos", "currency_name",
                       "spread_percentage", "confidence_score")


def arbitrage_stats_24h(spark: SparkSession, data_dir: str,
                        as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Per league: scored and flagged rows, mean and max spread, mean confidence over a day."""
    rows = scored_lines(recent(currency_lines(spark, data_dir), as_of, config.DAY_LOOKBACK))
    return rows.groupBy("league").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("arbitrage_opportunity")).alias("opportunities"),
        F.avg("spread_percentage").alias("avg_spread_percentage"),
        F.max("spread_percentage").alias("max_spread_percentage"),
        F.avg("confidence_score").alias("avg_confidence"))


# ---------------------------------------------------------------- the arbitrage job

def arbitrage_batch(lines: DataFrame, details: DataFrame) -> DataFrame:
    """Score the resolved lines of the given polls.

    Lines are resolved to a currency of their own poll; unresolved lines and
    lines without two positive side values are dropped. The currency name and
    id are the resolved detail's.
    """
    resolved = resolve_currency(distinct_lines(lines), details)
    return (score_arbitrage(resolved)
            .withColumn("currency_name", F.col("resolved_name"))
            .withColumn("currency_id", F.col("resolved_currency_id")))


def poll_index(lines: DataFrame, details: DataFrame) -> DataFrame:
    """One row per currency poll: payload_id, league, polled_at (from lines or details).

    A plain three-column distinct: it aggregates by hash with an empty buffer,
    and each side is reduced map-side before the union's rows are shuffled.
    """
    return (lines.select("payload_id", "league", "polled_at").distinct()
            .unionByName(details.select("payload_id", "league", "polled_at").distinct())
            .distinct())


def newest_polls(polls: DataFrame, group: list[str]) -> DataFrame:
    """Per group, the payload_id of the poll with the greatest polled_at, then payload_id."""
    return polls.groupBy(*group).agg(
        F.max_by(F.col("payload_id"), F.struct("polled_at", "payload_id")).alias("payload_id"))


RUN_COLUMNS = [
    "league", "rank", "payload_id", "line_pos", "currency_name", "currency_id", "buy_price_chaos",
    "sell_price_chaos", "spread_chaos", "spread_percentage", "listing_count_difference",
    "confidence_score", "is_low_confidence", "arbitrage_opportunity",
]


def rank_batch(batch: DataFrame) -> DataFrame:
    """Rank a league's batch by rounded spread descending, then line position (one poll per league)."""
    w = Window.partitionBy("league").orderBy(F.col("spread_percentage").desc(), F.col("line_pos").asc())
    return batch.withColumn("rank", F.row_number().over(w))


def arbitrage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, the scored lines of the newest currency poll, ranked by spread; none if that poll has no lines."""
    lines = currency_lines(spark, data_dir)
    details = detail_lines(spark, data_dir)
    chosen = newest_polls(poll_index(lines, details), ["league"]).select("payload_id")
    batch = arbitrage_batch(lines.join(chosen, "payload_id", "left_semi"),
                            details.join(chosen, "payload_id", "left_semi"))
    return rank_batch(batch).select(*RUN_COLUMNS)


def arbitrage_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency poll: quotes analysed for arbitrage and quotes flagged."""
    batch = arbitrage_batch(currency_lines(spark, data_dir), detail_lines(spark, data_dir))
    return batch.groupBy("payload_id", "league", "polled_at").agg(
        F.count(F.lit(1)).alias("analysed"),
        F.count_if(F.col("arbitrage_opportunity")).alias("flagged"))


def arbitrage_day_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored arbitrage table after every poll replaced its league's day in time order.

    The last poll of each (league, UTC date) wins the day, with its whole batch
    or with nothing when its batch is empty; that is computed directly instead
    of replaying the polls one by one.
    """
    lines = currency_lines(spark, data_dir)
    details = detail_lines(spark, data_dir)
    polls = poll_index(lines, details).withColumn("snapshot_date", utc_date("polled_at"))
    last = newest_polls(polls, ["league", "snapshot_date"])
    winners = last.select("payload_id", "snapshot_date")
    batch = arbitrage_batch(lines.join(winners.select("payload_id"), "payload_id", "left_semi"),
                            details.join(winners.select("payload_id"), "payload_id", "left_semi"))
    return batch.join(winners, "payload_id").select(
        "league", "snapshot_date", "payload_id", "line_pos", "currency_name", "currency_id",
        "spread_percentage", "confidence_score", "is_low_confidence", "arbitrage_opportunity")

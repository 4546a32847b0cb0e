"""Profit opportunities over time: set against earlier prices, and as a schedule of runs leaves them stored."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.common import recent, since, ts_lit
from pricelake.plans.gems import best_of_group, gem_opportunities
from pricelake.plans.steps import checked
from pricelake.session import run_folder
from pricelake.sources.sinks import RUN_LOG_SCHEMA, append_partitioned, latest_version, table_exists, write_version
from pricelake.sources.tables import LINE_KEY, distinct_lines, gem_lines

ITEM = ["league", "item_name", "item_variant"]


def same_values(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality on all ``columns``, with NULL equal to NULL."""
    out = F.lit(True)
    for c in columns:
        out = out & left[c].eqNullSafe(right[c])
    return out


def with_earlier_prices(opportunities: DataFrame, quotes: DataFrame, start: Column, item: list[str] = ITEM,
                        key: list[str] = LINE_KEY) -> DataFrame:
    """Opportunities with the number and mean of their item's quotes (``price``) before ``created_at``.

    ``item`` names the columns that tell items apart, ``key`` those that tell lines apart.

    All opportunities are created at ``start`` or later, so older quotes count for each of them and are summed up
    once per item. Later ones are summed per item and poll, and a running sum over the polls gives what came before
    each. However popular an item is, only these sums are ordered.
    """
    asked = opportunities.select(*item).distinct()
    known = quotes.join(asked, same_values(quotes, asked, item), "left_semi")
    sums = [F.count(F.lit(1)).alias("n"), F.sum("price").alias("total")]
    old = distinct_lines(known.filter(F.col("polled_at") < start), key).groupBy(*item).agg(*sums)
    polls = distinct_lines(known.filter(F.col("polled_at") >= start), key).groupBy(*item, "polled_at").agg(*sums)
    before = Window.partitionBy(*item).orderBy("polled_at").rowsBetween(Window.unboundedPreceding, -1)
    polls = polls.select(*item, F.col("polled_at").alias("created_at"), F.sum("n").over(before).alias("n_day"),
                         F.sum("total").over(before).alias("total_day"))
    own = opportunities.join(polls, same_values(opportunities, polls, [*item, "created_at"]), "left").select(
        *(opportunities[c] for c in opportunities.columns), "n_day", "total_day")
    found = own.join(old, same_values(own, old, item), "left").select(*(own[c] for c in own.columns), "n", "total")
    count = F.coalesce("n", F.lit(0)) + F.coalesce("n_day", F.lit(0))
    total = F.coalesce("total", F.lit(0.0)) + F.coalesce("total_day", F.lit(0.0))
    return found.select(*opportunities.columns, count.cast("bigint").alias("historical_quotes"),
                        F.when(count > 0, total / count).alias("historical_avg_chaos_value"))


def opportunity_historical_value(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Every profit opportunity of the last day beside what its gem cost before."""
    gems = gem_lines(spark, data_dir)
    quotes = gems.filter(F.col("chaos_value") > 0).select(
        *LINE_KEY, "league", "polled_at", F.col("name").alias("item_name"), F.col("variant").alias("item_variant"),
        F.col("chaos_value").alias("price"))
    opportunities = gem_opportunities(gems, as_of, config.DAY_LOOKBACK).select(
        *LINE_KEY, *ITEM, "created_at", "current_chaos_value")
    return with_earlier_prices(opportunities, quotes, since(as_of, config.DAY_LOOKBACK))


# ---------------------------------------------------------------- scheduled runs

FIRST_RUN = datetime(2026, 3, 2, tzinfo=timezone.utc)
RUN_INTERVAL = timedelta(hours=6)
_SECOND = 1_000_000


def opportunities_of_runs(gems: DataFrame, first: datetime, last: datetime, interval: timedelta = RUN_INTERVAL) -> DataFrame:
    """What the gem opportunity job finds in every run from ``first`` to ``last``, with the run's time as ``created_at``.

    A line counts in the runs at most two hours after its poll, if it had landed by then. These are worked out from the
    line's own times, so all runs are one pass over the lines.
    """
    step = int(interval.total_seconds()) * _SECOND
    start = F.lit(int(first.timestamp()) * _SECOND)
    lookback = 2 * 3600 * _SECOND
    lines = recent(gems, first, config.TRANSFORM_LOOKBACK).filter(F.col("polled_at") <= ts_lit(last))
    known = F.greatest(F.unix_micros("polled_at"), F.unix_micros("landed_at")) - start
    lines = (distinct_lines(lines).withColumn("_from", F.greatest(F.ceil(known / F.lit(step)), F.lit(0)))
             .withColumn("_to", F.least(F.floor((F.unix_micros("polled_at") + F.lit(lookback) - start) / F.lit(step)),
                                        F.lit((last - first) // interval))))
    runs = lines.filter("_from <= _to").withColumn("_run", F.explode(F.sequence("_from", "_to")))
    timed = runs.withColumn("created_at", F.timestamp_micros(start + F.col("_run") * F.lit(step)))
    return best_of_group(timed, ["created_at", "league"])


def run_opportunity_schedule(spark: SparkSession, data_dir: str, store: str, last: datetime, first: datetime = FIRST_RUN,
                             interval: timedelta = RUN_INTERVAL) -> int:
    """Make up for every scheduled run since the last logged one; returns how many there were.

    A run deletes what was stored more than a day before it and adds its own opportunities. So of all missed runs only
    those of the last day leave rows, which are written as one new version of the table. The run log gets a row per run,
    also for runs that found nothing; it is written last, so runs that were stopped before are made again.
    """
    table, log = f"{store}/scheduled_opportunities", f"{store}/run_log"
    done = None
    if table_exists(spark, log):
        done = spark.read.parquet(log).filter("extraction_type = 'gem_opportunities'").agg(F.max("extracted_at")).first()[0]
    if done is not None:
        first += interval * ((done.astimezone(timezone.utc) - first) // interval + 1)
    if first > last:
        return 0
    last = first + interval * ((last - first) // interval)
    found = opportunities_of_runs(gem_lines(spark, data_dir), first, last, interval)
    live = F.col("created_at") >= since(last, config.DAY_LOOKBACK)
    rows = found.filter(live).withColumn("analysis_data", F.struct(
        "gem_level", "gem_quality", "listing_count", F.lit("gem_leveling").alias("strategy"))).drop(
        "gem_level", "gem_quality", "listing_count")
    stored = latest_version(spark, table)
    if stored is not None:
        rows = rows.unionByName(stored.filter(live & (F.col("created_at") < ts_lit(first))))
    write_version(rows, table, int(last.timestamp()) * _SECOND)

    counts = found.groupBy("created_at").agg(F.count(F.lit(1)).alias("n"))
    runs = spark.range((last - first) // interval + 1).select(
        F.timestamp_micros(F.lit(int(first.timestamp()) * _SECOND) + F.col("id") * F.lit(int(interval.total_seconds()) * _SECOND))
        .alias("created_at"))
    entries = runs.join(counts, "created_at", "left").select(
        F.unix_micros("created_at").alias("run_id"), F.lit("gem_opportunities").alias("extraction_type"),
        F.lit("success").alias("status"), F.coalesce("n", F.lit(0)).cast("bigint").alias("records_processed"),
        F.lit(None).cast("string").alias("error_message"), F.lit(None).cast("double").alias("execution_time_seconds"),
        F.col("created_at").alias("extracted_at"))
    return append_partitioned(entries.select(*RUN_LOG_SCHEMA.names).coalesce(1), log, ())


def opportunity_job_history(spark: SparkSession, data_dir: str, last: datetime = config.REPORT_AS_OF) -> DataFrame:
    """The opportunities stored after the job has run every six hours over the whole history."""
    store = run_folder(spark, "opportunities")
    run_opportunity_schedule(spark, data_dir, store, last)
    return latest_version(spark, f"{checked(spark, store)}/scheduled_opportunities").select(
        "created_at", "league", "rank", *LINE_KEY, "opportunity_type", "item_name", "item_variant", "current_chaos_value",
        "profit_percentage", "confidence_score", "analysis_data.*")

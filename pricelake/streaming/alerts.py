"""Alerts on price jumps, kept right while lines of all feeds stream in, however late they come.

Folders below the one that the caller names:

* ``quotes``: every priced line once, by UTC date of its poll;
* ``day_ends``: the newest line of each item and date, as seen by each batch; the greatest of them counts;
* ``alerts``: a log of alerts and corrections by date. The newest entry of a line counts, and one without
  ``change_pct`` withdraws the alert.

A line can only change the alerts of its own date and later ones. So a batch reads the quotes from its first date on,
and of earlier dates only the day ends.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.common import round_half_away, utc_date
from pricelake.plans.histories import HISTORIES
from pricelake.plans.items import ITEM_LINE_KEY, ITEM_OF_LEAGUE, item_quotes
from pricelake.plans.opportunity_history import same_values
from pricelake.session import run_folder
from pricelake.sources.sinks import append_new, append_partitioned, table_exists
from pricelake.sources.tables import LINE_KEY, distinct_lines
from pricelake.streaming.jobs import _trigger, latest_versions, table_stream

DAY = ("snapshot_date",)
#: Percentage from which on a rise or fall is an alert.
ALERT_CHANGE = 20.0
ALERT_COLUMNS = [*ITEM_LINE_KEY, "league", "item_name", "item_variant", "polled_at", "price", "previous_polled_at",
                 "previous_price", "change_pct"]


def _moment() -> Column:
    """A line's time, tie order and price; the greatest one is the newest."""
    return F.struct("polled_at", *LINE_KEY, "price")


def day_ends(quotes: DataFrame) -> DataFrame:
    """The newest line of each item and date."""
    return quotes.groupBy(*ITEM_OF_LEAGUE, *DAY).agg(F.max(_moment()).alias("newest"))


def with_previous(quotes: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Quotes with the line before each in ``previous``: their item's newest line of a strictly earlier poll.

    ``earlier`` holds day ends of dates before the quotes. Only the lines of one date are ordered together, and day
    ends link the dates, so an item with very many lines is spread over its dates.
    """
    same_day = Window.partitionBy(*ITEM_OF_LEAGUE, *DAY).orderBy(F.unix_micros("polled_at")).rangeBetween(
        Window.unboundedPreceding, -1)
    ends = day_ends(quotes)
    if earlier is not None:
        ends = ends.unionByName(earlier)
    before = Window.partitionBy(*ITEM_OF_LEAGUE).orderBy("snapshot_date").rangeBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("snapshot_date", F.unix_date("snapshot_date"))
    ends = ends.select(*ITEM_OF_LEAGUE, F.date_from_unix_date("snapshot_date").alias("snapshot_date"),
                       F.max("newest").over(before).alias("day_before")).distinct()
    lines = quotes.withColumn("in_day", F.max(_moment()).over(same_day))
    return lines.join(ends, same_values(lines, ends, [*ITEM_OF_LEAGUE, *DAY]), "left").select(
        *(lines[c] for c in quotes.columns), F.coalesce("in_day", "day_before").alias("previous"))


def price_alerts(quotes: DataFrame, earlier: DataFrame | None = None, change: float = ALERT_CHANGE) -> DataFrame:
    """The quotes whose price differs from the one before by at least ``change`` percent."""
    before = F.col("previous.price")
    return with_previous(quotes, earlier).select(
        "*", F.col("previous.polled_at").alias("previous_polled_at"), before.alias("previous_price"),
        round_half_away((F.col("price") - before) / before * 100, 4).alias("change_pct")).filter(
        F.abs("change_pct") >= change).select(*ALERT_COLUMNS, *DAY)


def current_alerts(spark: SparkSession, folder: str, first: date | None = None) -> DataFrame:
    """The alerts that hold now, of all dates or from ``first`` on."""
    log = spark.read.parquet(f"{folder}/alerts")
    if first is not None:
        log = log.filter(F.col("snapshot_date") >= F.lit(first))
    return latest_versions(log, ITEM_LINE_KEY).filter(F.col("change_pct").isNotNull()).select(*ALERT_COLUMNS, *DAY)


def _update(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Store a batch's lines, and log what they change about the alerts of their items."""
    spark = batch.sparkSession
    first = batch.agg(F.min("snapshot_date")).first()[0]
    if first is None:
        return
    append_new(batch, f"{folder}/quotes", tuple(ITEM_LINE_KEY), DAY)
    append_partitioned(day_ends(batch), f"{folder}/day_ends", DAY)
    items = batch.select(*ITEM_OF_LEAGUE).distinct()

    def touched(rows: DataFrame) -> DataFrame:
        return rows.join(items, same_values(rows, items, ITEM_OF_LEAGUE), "left_semi")

    quotes = touched(spark.read.parquet(f"{folder}/quotes").filter(F.col("snapshot_date") >= F.lit(first)))
    earlier = touched(spark.read.parquet(f"{folder}/day_ends").filter(F.col("snapshot_date") < F.lit(first)))
    earlier = earlier.groupBy(*ITEM_OF_LEAGUE).agg(F.max("newest").alias("newest"), F.max("snapshot_date").alias("snapshot_date"))
    now = price_alerts(quotes, earlier)
    if table_exists(spark, f"{folder}/alerts"):
        # Only lines of the quotes read can have changed; a stored alert of one that is none any more is withdrawn.
        stored = current_alerts(spark, folder, first).join(quotes.select(*ITEM_LINE_KEY), ITEM_LINE_KEY, "left_semi")
        gone = stored.join(now.select(*ITEM_LINE_KEY), ITEM_LINE_KEY, "left_anti").withColumn("change_pct", F.lit(None).cast("double"))
        same = [*ITEM_LINE_KEY, "previous_polled_at", "previous_price"]
        now = now.join(stored.select(*same), same, "left_anti").unionByName(gone)
    append_partitioned(now.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{folder}/alerts", DAY)


def start_price_alerts(feeds: dict[str, DataFrame], folder: str, available_now: bool = True) -> StreamingQuery:
    """Watch streams of landed lines, one per feed, and keep the alerts below ``folder`` current.

    A batch that is repeated after a stop finds its lines stored, works out the same alerts again and logs only those
    that are missing, so none is lost or repeated.
    """
    quotes = None
    for feed, lines in feeds.items():
        part = item_quotes(lines, feed).drop("listing_count")
        quotes = part if quotes is None else quotes.unionByName(part)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = distinct_lines(batch, ITEM_LINE_KEY).withColumn("snapshot_date", utc_date("polled_at")).persist()
        try:
            _update(batch, batch_id, folder)
        finally:
            batch.unpersist()

    writer = quotes.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{folder}/_checkpoint")
    return _trigger(writer, available_now).start()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all four feeds, and return every line whose price rose or fell by a fifth or more."""
    folder = run_folder(spark, "price_alerts")
    start_price_alerts({feed: table_stream(spark, data_dir, table) for feed, table in HISTORIES.items()}, folder).awaitTermination()
    return current_alerts(spark, folder).select(*ALERT_COLUMNS)

"""Stored quote histories that grow by what has landed since the last load, and what is derived from them.

Each of the four histories (currencies, gems, cards, uniques) is appended to, partitioned by league and
UTC date of the poll. A ledger records, per history and landing date, what was loaded. A load takes the dates
after the last recorded one, so a daily run reads one date, and a run after a pause catches up in one pass.

The ledger entry is written last. A load that was stopped before leaves rows but no entry, so the next one reads the
same dates again, finds which of their rows are stored, adds the others and records them all.

Layout under the store folder:

* ``histories/<name>``: quote rows, with ``loaded_on``, the date they landed on;
* ``ledgers/<name>``: one row per load and landing date;
* ``exports/histories/<name>/run=<run_id>``: JSON copies of the rows a load covers;
* ``hourly``, ``daily_summary``: tables of which single days are replaced.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.common import ts_lit, utc_date
from pricelake.functions.pricing import with_side_fields
from pricelake.plans.currency import ANALYTICS_COLUMNS, SNAPSHOT_COLUMNS, analytics_rows, hourly_rollup, snapshot_by_place
from pricelake.plans.ingest import ITEM_SNAPSHOT_COLUMNS, normalise_item_lines
from pricelake.plans.steps import checked, run_step
from pricelake.session import run_folder as session_folder
from pricelake.sources.sinks import (
    append_dealt, append_new, append_partitioned, current_days, export_json, in_places, new_run_id, place_of, table_exists,
    unseen_rows, write_days,
)
from pricelake.sources.tables import LINE_KEY, currency_lines, detail_lines, distinct_lines, read_partitioned, read_table

#: Each history and the landed table it is filled from.
HISTORIES = {"currency": "currency_lines", "gem": "gem_lines", "card": "card_lines", "unique": "unique_lines"}


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def newly_landed(lines: DataFrame, ledger: str, until: date | None) -> DataFrame:
    """Landed lines of the dates after the last one in ``ledger``, up to the day before ``until``."""
    spark = lines.sparkSession
    last = spark.read.parquet(ledger).agg(F.max("run_date")).first()[0] if table_exists(spark, ledger) else None
    if last is not None:
        lines = lines.filter(F.col("landed_at") >= ts_lit(_midnight(last + timedelta(days=1))))
    return lines if until is None else lines.filter(F.col("landed_at") < ts_lit(_midnight(until)))


def _history_rows(spark: SparkSession, data_dir: str, history: str, lines: DataFrame, new: DataFrame) -> DataFrame:
    """The ``new`` ones of the landed ``lines`` in the layout of their history, dealt by the partition they are stored in.

    Copies of a line go by that partition too, so lines are moved once.
    """
    if history != "currency":
        dealt = new.withColumn("_place", place_of()).repartition("_place")
        rows = normalise_item_lines(dealt, history, ("landed_at",), ("_place",)).select(*ITEM_SNAPSHOT_COLUMNS, "landed_at")
        return rows.withColumn("snapshot_date", utc_date("extracted_at"))
    # The details lie in the same polls, so only those of the lines' time are read.
    first, last = lines.agg(F.min("polled_at"), F.max("polled_at")).first()
    details = detail_lines(spark, data_dir).filter(F.col("polled_at").between(F.lit(first), F.lit(last)))
    return snapshot_by_place(new, lines, details).select(
        *SNAPSHOT_COLUMNS, "chaos_equivalent", "trade_info", "landed_at", "snapshot_date")


def load_history(spark: SparkSession, data_dir: str, store: str, history: str, run_id: int, until: date | None = None) -> int:
    """Load one history with what has landed since its last load; returns the rows added."""
    table, ledger = f"{store}/histories/{history}", f"{store}/ledgers/{history}"
    lines = newly_landed(read_table(spark, data_dir, HISTORIES[history]), ledger, until)
    received = lines.groupBy(utc_date("landed_at").alias("run_date")).agg(F.count(F.lit(1)).alias("lines_read"))
    dates = [row["run_date"] for row in received.collect()]
    if not dates:
        return 0
    lines = lines.withColumn("snapshot_date", utc_date("polled_at"))
    new = unseen_rows(lines, table, tuple(LINE_KEY))
    rows = _history_rows(spark, data_dir, history, lines, new).withColumn("loaded_on", utc_date("landed_at")).drop("landed_at")
    added = append_dealt(rows, table)

    # Counted from the stored rows, so that they are complete after a stopped load too.
    places = [row[0] for row in lines.select(place_of()).distinct().collect()]
    loaded = in_places(read_partitioned(spark, table), places).filter(F.col("loaded_on").isin(dates))
    export_json(loaded, f"{store}/exports/histories/{history}", run_id)
    counts = loaded.groupBy(F.col("loaded_on").alias("run_date")).agg(
        F.count(F.lit(1)).alias("rows_added"), F.count_if(F.col("snapshot_date") < F.col("loaded_on")).alias("late_rows"),
        F.count_distinct(place_of()).alias("partitions_touched"))
    entries = received.join(counts, "run_date", "left").select(
        "run_date", F.lit(history).alias("history"), "lines_read",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_added", "late_rows", "partitions_touched")),
        F.lit(run_id).cast("bigint").alias("run_id"))
    append_partitioned(entries.coalesce(1), ledger, ())
    return added


def load_histories(spark: SparkSession, data_dir: str, store: str, until: date | None = None, run_id: int | None = None,
                   histories: tuple[str, ...] = tuple(HISTORIES)) -> dict[str, int]:
    """Load the histories, each as a step of its own with a run-log row; returns the rows added to each.

    ``until`` leaves out what landed on that UTC date or later. A daily run passes the current date, so that it
    only takes dates on which nothing more can land.
    """
    run_id = run_id or new_run_id()
    return {name: run_step(spark, store, run_id, f"load_{name}_history",
                           lambda name=name: load_history(spark, data_dir, store, name, run_id, until),
                           read_table(spark, data_dir, HISTORIES[name])) for name in histories}


def load_ledger(spark: SparkSession, store: str) -> DataFrame:
    """What each landing date brought to each history."""
    found = [spark.read.parquet(f"{store}/ledgers/{name}") for name in HISTORIES if table_exists(spark, f"{store}/ledgers/{name}")]
    return _union(found).select("run_date", "history", "lines_read", "rows_added", "late_rows", "partitions_touched")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def loaded_store(spark: SparkSession, data_dir: str, histories: tuple[str, ...] = tuple(HISTORIES)) -> str:
    """A new store folder with the histories of everything that has landed."""
    store = session_folder(spark, "histories")
    load_histories(spark, data_dir, store, histories=histories)
    return checked(spark, store)


def incremental_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing date and history: lines read, rows added, rows polled on an earlier date, and partitions added to."""
    return load_ledger(spark, loaded_store(spark, data_dir))


# ---------------------------------------------------------------- hourly rollup

def refresh_hourly(spark: SparkSession, data_dir: str, store: str, until: date | None = None, run_id: int | None = None) -> int:
    """Add analytics rows for the currency lines landed since the last refresh, then redo the rollup of their days.

    However late a line is, the whole day it was polled on is rolled up again, from that day's stored
    analytics rows; no other day is read or written. Returns the analytics rows added.
    """
    run_id = run_id or new_run_id()
    analytics, ledger = f"{store}/hourly_analytics", f"{store}/ledgers/hourly"

    def work() -> int:
        lines = newly_landed(currency_lines(spark, data_dir), ledger, until)
        day, landed = utc_date("polled_at"), utc_date("landed_at")
        refreshed = {r["day"]: r["on"] for r in lines.groupBy(day.alias("day")).agg(F.max(landed).alias("on")).collect()}
        if not refreshed:
            return 0
        sides = with_side_fields(lines, "value", "get_currency_id", "pay_currency_id", "listing_count", "count", "sample_time_utc")
        rows = distinct_lines(analytics_rows(sides).select(*ANALYTICS_COLUMNS)).withColumn("snapshot_date", utc_date("extracted_at"))
        added = append_new(rows, analytics, tuple(LINE_KEY))
        touched = read_partitioned(spark, analytics).filter(F.col("snapshot_date").isin(list(refreshed)))
        on = F.create_map(*(F.lit(value) for pair in refreshed.items() for value in pair))
        rollup = hourly_rollup(touched).withColumn("snapshot_date", utc_date("hour"))
        write_days(rollup.withColumn("refreshed_on", on[F.col("snapshot_date")]), f"{store}/hourly", run_id, list(refreshed))
        append_partitioned(spark.createDataFrame([(max(refreshed.values()), run_id)], "run_date date, run_id bigint"), ledger, ())
        return added

    return run_step(spark, store, run_id, "refresh_hourly", work, currency_lines(spark, data_dir))


def hourly_metrics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly currency rollup, with the date that last brought lines for the row's day."""
    store = session_folder(spark, "hourly")
    refresh_hourly(spark, data_dir, store)
    return current_days(spark, f"{checked(spark, store)}/hourly").drop("snapshot_date")


# ---------------------------------------------------------------- daily summary and prices

def _feed_summary(spark: SparkSession, store: str, history: str, price: str, listings: str, name: str,
                  figures: dict[str, str], high: float | None, days: list[date] | None) -> DataFrame:
    """Figures of one history per league and day. ``figures`` names its count, mean, high-value and most-liquid columns."""
    rows = read_partitioned(spark, f"{store}/histories/{history}").filter(F.col(price) > 0)
    if days is not None:
        rows = rows.filter(F.col("snapshot_date").isin(days))
    found = {"count": F.count(F.lit(1)), "mean": F.avg(price), "high": F.count_if(F.col(price) > F.lit(high or 0.0)),
             "liquid": F.max_by(name, F.struct(F.coalesce(listings, F.lit(0)), "extracted_at", *LINE_KEY))}
    return rows.groupBy("league", F.col("snapshot_date").alias("summary_date")).agg(
        *(found[kind].alias(column) for kind, column in figures.items()))


SUMMARY_COLUMNS = [
    "league", "summary_date", "total_currencies", "total_gems", "total_cards", "total_unique_items", "avg_currency_chaos_value",
    "avg_gem_chaos_value", "avg_card_chaos_value", "avg_unique_chaos_value", "high_value_currencies", "high_value_cards",
    "most_liquid_currency", "most_liquid_gem", "most_liquid_card",
]


def summarise_days(spark: SparkSession, store: str, days: list[date] | None = None) -> DataFrame:
    """One market summary row per league and day over all four stored histories, of ``days`` or of all."""
    parts = [
        _feed_summary(spark, store, "currency", "chaos_equivalent", "total_listing_count", "currency_name",
                      {"count": "total_currencies", "mean": "avg_currency_chaos_value", "high": "high_value_currencies",
                       "liquid": "most_liquid_currency"}, config.HIGH_VALUE_CURRENCY, days),
        _feed_summary(spark, store, "gem", "chaos_value", "listing_count", "item_name",
                      {"count": "total_gems", "mean": "avg_gem_chaos_value", "liquid": "most_liquid_gem"}, None, days),
        _feed_summary(spark, store, "card", "chaos_value", "listing_count", "item_name",
                      {"count": "total_cards", "mean": "avg_card_chaos_value", "high": "high_value_cards",
                       "liquid": "most_liquid_card"}, config.HIGH_VALUE_CARD, days),
        _feed_summary(spark, store, "unique", "chaos_value", "listing_count", "item_name",
                      {"count": "total_unique_items", "mean": "avg_unique_chaos_value"}, None, days),
    ]
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.join(part, ["league", "summary_date"], "full")
    counts = [c for c in SUMMARY_COLUMNS if c.startswith(("total", "high"))]
    return joined.select(*(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c in counts else c for c in SUMMARY_COLUMNS))


def run_daily_summary(spark: SparkSession, store: str, days: list[date] | None = None, run_id: int | None = None) -> int:
    """Store the summary of these days (default: of all that the histories hold), in place of their earlier one."""
    run_id = run_id or new_run_id()
    history = read_partitioned(spark, f"{store}/histories/currency")

    def work() -> int:
        chosen = days if days is not None else sorted({row[0] for name in HISTORIES for row in read_partitioned(
            spark, f"{store}/histories/{name}").select("snapshot_date").distinct().collect()})
        return write_days(summarise_days(spark, store, days).withColumn("snapshot_date", F.col("summary_date")),
                          f"{store}/daily_summary", run_id, chosen)

    return run_step(spark, store, run_id, "daily_market_summary", work, history)


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and day: how many quotes each feed has, what they cost on average, and the most liquid items."""
    store = loaded_store(spark, data_dir)
    run_daily_summary(spark, store)
    return current_days(spark, f"{checked(spark, store)}/daily_summary").select(*SUMMARY_COLUMNS)


def daily_prices(history: DataFrame) -> DataFrame:
    """Open, high, low and close of each league's currencies per trading day, and the change from the trading day before.

    A day's figures are a partial aggregate. Only they are ordered by day, at most one row per day and currency.
    """
    priced = history.filter(F.col("currency_name").isNotNull() & (F.col("chaos_equivalent") > 0))
    moment = F.struct("extracted_at", *LINE_KEY)
    days = priced.groupBy("league", "currency_name", F.col("snapshot_date").alias("price_date")).agg(
        F.min_by("chaos_equivalent", moment).alias("open_price"), F.max("chaos_equivalent").alias("high_price"),
        F.min("chaos_equivalent").alias("low_price"), F.max_by("chaos_equivalent", moment).alias("close_price"),
        F.count(F.lit(1)).alias("quotes"))
    before = F.lag("close_price").over(Window.partitionBy("league", "currency_name").orderBy("price_date"))
    return days.withColumn("previous_close", before).withColumn(
        "change_pct", (F.col("close_price") - F.col("previous_close")) / F.col("previous_close") * 100)


def currency_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low and close price per league and currency, from the stored quote history."""
    store = loaded_store(spark, data_dir, ("currency",))
    return daily_prices(read_partitioned(spark, f"{store}/histories/currency"))

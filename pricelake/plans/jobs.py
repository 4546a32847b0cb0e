"""Scheduled batch jobs: read landed data, write the stored tables, log every step.

Each job takes the folder of landed tables (``data_dir``), a store folder
where it writes, a run id and, where results depend on time, ``as_of``. Every
step appends one row to ``<store>/run_log``. The jobs compose the same
DataFrame functions as the queries; the only additions are the writes.

Layout under the store folder:

* ``currency_quotes``, ``gem_quotes``, ``card_quotes``, ``unique_quotes``,
  ``quarantine``: appended, partitioned by league and snapshot date; a line
  (or document) already stored is not appended again, so re-runs add nothing;
* ``arbitrage``, ``profit_opportunities``, ``hourly_metrics``, ``leagues``:
  versioned tables (``version=<run_id>``), each run writes a whole new version;
* ``exports/<feed>/run=<run_id>``: JSON copies of a run's rows;
* ``reports/market/run=<run_id>``: one JSON report document per run;
* ``league_change_rejects/run=<run_id>``: requests a change batch rejected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.common import recent, since, ts_lit, utc_date
from pricelake.plans import arbitrage, currency, gems, ingest, items, leagues, reports
from pricelake.plans.steps import run_step
from pricelake.plans.ingest import ITEM_OUTPUT, currency_document_quotes, item_document_quotes
from pricelake.sources.feeds import UNIQUE_FEEDS, rejected_documents
from pricelake.sources.sinks import (
    append_new, append_partitioned, export_json, latest_version, new_run_id, run_folder,
    unseen_rows, write_report, write_version,
)
from pricelake.sources.tables import (
    currency_lines, detail_lines, distinct_lines, gem_lines, read_partitioned, read_table,
)

# Item feeds, the quote table each is appended to and its run-log step name.
ITEM_TABLES = {
    "gem": ("gem_quotes", "skill_gem_documents"),
    "card": ("card_quotes", "divination_card_documents"),
    **{feed: ("unique_quotes", "unique_item_documents") for feed in UNIQUE_FEEDS},
}


def ingest_currency_documents(spark: SparkSession, data_dir: str, store: str,
                              run_id: int | None = None) -> int:
    """Landed currency documents into the quote table, the quarantine and a JSON export."""
    run_id = run_id or new_run_id()
    docs = read_table(spark, data_dir, "feed_documents").filter(F.col("feed") == "currency")

    def work() -> int:
        append_new(rejected_documents(docs, dated=True), f"{store}/quarantine", ("doc_id",))
        quotes = currency_document_quotes(docs, dated=True).persist()
        try:
            rows = append_new(quotes, f"{store}/currency_quotes", ("doc_id", "line_pos"))
            export_json(quotes.drop("snapshot_date"), f"{store}/exports/currency", run_id)
        finally:
            quotes.unpersist()
        return rows

    return run_step(spark, store, run_id, "currency_documents", work, docs)


def ingest_item_documents(spark: SparkSession, data_dir: str, store: str,
                          run_id: int | None = None) -> dict[str, int]:
    """Landed gem, card and unique documents into their quote tables; one log row per feed.

    A feed whose step fails is logged as an error and the other feeds go on.
    """
    run_id = run_id or new_run_id()
    docs = read_table(spark, data_dir, "feed_documents")
    counts: dict[str, int] = {}
    for feed, (table, step) in ITEM_TABLES.items():
        feed_docs = docs.filter(F.col("feed") == feed)

        def work(feed_docs=feed_docs, table=table) -> int:
            append_new(rejected_documents(feed_docs, dated=True), f"{store}/quarantine", ("doc_id",))
            rows = item_document_quotes(feed_docs, dated=True).select(*ITEM_OUTPUT, "snapshot_date").persist()
            try:
                return append_new(rows, f"{store}/{table}", ("doc_id", "line_pos"))
            finally:
                rows.unpersist()

        counts[feed] = run_step(spark, store, run_id, step, work, feed_docs)
    return counts


def replace_arbitrage_days(previous: DataFrame | None, batch: DataFrame, polled: DataFrame) -> DataFrame:
    """The arbitrage table with every polled (league, day) replaced by the batch's rows.

    ``polled`` lists the (league, snapshot_date) pairs of the run's polls; a pair
    whose batch is empty is cleared as well.
    """
    if previous is None:
        return batch
    kept = previous.join(polled, ["league", "snapshot_date"], "left_anti")
    return kept.unionByName(batch)


# Largest magnitudes the stored arbitrage columns hold: decimal(15, 8) prices and
# spread, decimal(8, 4) spread percentage.
ARBITRAGE_LIMITS = {"buy_price_chaos": 1e7, "sell_price_chaos": 1e7, "spread_chaos": 1e7,
                    "spread_percentage": 1e4}


def split_overflows(rows: DataFrame, limits: dict[str, float]) -> tuple[DataFrame, DataFrame]:
    """(rows that fit the stored decimals, rejected rows with the first column that does not)."""
    reason = None
    for column, limit in limits.items():
        cond = F.abs(F.col(column)) >= F.lit(limit)
        reason = F.when(cond, F.lit(f"{column}_out_of_range")) if reason is None \
            else reason.when(cond, F.lit(f"{column}_out_of_range"))
    checked = rows.withColumn("reject_reason", reason)
    return (checked.filter(F.col("reject_reason").isNull()).drop("reject_reason"),
            checked.filter(F.col("reject_reason").isNotNull()))


def run_arbitrage(spark: SparkSession, data_dir: str, store: str, run_id: int | None = None) -> int:
    """Score each league's newest currency poll and replace that league's day of results.

    Rows whose figures do not fit the stored decimals are written to the rejects
    instead; a JSON report gives the analysed and flagged counts per league.
    """
    run_id = run_id or new_run_id()
    table = f"{store}/arbitrage"

    def work() -> int:
        polls = arbitrage.poll_index(currency_lines(spark, data_dir), detail_lines(spark, data_dir))
        # One row per league: the day its newest poll replaces, also if that poll has no lines.
        polled = polls.groupBy("league").agg(F.max("polled_at").alias("_newest")).select(
            "league", utc_date("_newest").alias("snapshot_date"))
        scored = arbitrage.arbitrage_run(spark, data_dir).join(polled, "league").persist()
        try:
            batch, rejects = split_overflows(scored, ARBITRAGE_LIMITS)
            rejects.write.mode("errorifexists").parquet(run_folder(spark, f"{store}/arbitrage_rejects", run_id))
            counts = polled.join(scored.groupBy("league").agg(
                F.count(F.lit(1)).alias("analysed"),
                F.count_if(F.col("arbitrage_opportunity")).alias("flagged")), "league", "left")
            report = counts.agg(F.sort_array(F.collect_list(F.struct(
                "league", "snapshot_date", F.coalesce("analysed", F.lit(0)).alias("analysed"),
                F.coalesce("flagged", F.lit(0)).alias("flagged")))).alias("leagues"))
            write_report(report, f"{store}/reports/arbitrage", run_id)
            return write_version(replace_arbitrage_days(latest_version(spark, table), batch, polled),
                                 table, run_id)
        finally:
            scored.unpersist()

    return run_step(spark, store, run_id, "arbitrage_analysis", work, currency_lines(spark, data_dir))


def store_opportunities(fresh: DataFrame, table: str, as_of: datetime, run_id: int) -> int:
    """Drop stored opportunities more than a day older than ``as_of``, add the fresh ones; returns the rows now stored.

    A rerun adds nothing, and a line whose stored row expired comes back.
    """
    previous = latest_version(fresh.sparkSession, table)
    kept = fresh
    if previous is not None:
        live = previous.filter(F.col("created_at") >= since(as_of, config.DAY_LOOKBACK))
        line = ["opportunity_type", "payload_id", "line_pos"]
        kept = live.unionByName(fresh.join(live.select(*line), line, "left_anti"), allowMissingColumns=True)
    return write_version(kept, table, run_id)


def run_undervalued_items(spark: SparkSession, data_dir: str, store: str, as_of: datetime, run_id: int | None = None) -> int:
    """Add the items priced below their own history to the stored profit opportunities, of which one day is kept."""
    run_id = run_id or new_run_id()

    def work() -> int:
        fresh = items.undervalued_items_run(spark, data_dir, as_of).select(
            "league", "payload_id", "line_pos", "opportunity_type", "item_name", "item_variant", "current_chaos_value",
            "profit_percentage", "confidence_score",
            F.struct(F.lit(None).cast("int").alias("gem_level"), F.lit(None).cast("int").alias("gem_quality"),
                     F.col("listing_count").cast("int").alias("listing_count"), F.lit("below_history").alias("strategy"))
            .alias("analysis_data"), ts_lit(as_of).alias("created_at"), "historical_avg_chaos_value")
        return store_opportunities(fresh, f"{store}/profit_opportunities", as_of, run_id)

    return run_step(spark, store, run_id, "undervalued_items", work, currency_lines(spark, data_dir))


def run_gem_opportunities(spark: SparkSession, data_dir: str, store: str, as_of: datetime,
                          run_id: int | None = None) -> int:
    """Store each league's best recent gem opportunities, keep one day of them, and report.

    Stored opportunities created more than a day before ``as_of`` are dropped,
    then the run's rows are added with their leveling details nested as
    ``analysis_data``. A gem summary row per league is appended and the run's
    opportunities are written as a JSON report.
    """
    run_id = run_id or new_run_id()
    table = f"{store}/profit_opportunities"

    def work() -> int:
        fresh = gems.gem_profit_run(spark, data_dir, as_of).select(
            "league", "payload_id", "line_pos", "opportunity_type", "item_name", "item_variant",
            "current_chaos_value", "profit_percentage", "confidence_score",
            F.struct("gem_level", "gem_quality", "listing_count",
                     F.lit("gem_leveling").alias("strategy")).alias("analysis_data"),
            ts_lit(as_of).alias("created_at"))
        rows = store_opportunities(fresh, table, as_of, run_id)
        summary = gems.gem_summary(spark, data_dir, as_of).withColumn("run_id", F.lit(run_id).cast("bigint"))
        append_partitioned(summary.withColumn("created_at", ts_lit(as_of)), f"{store}/gem_summary", ())
        write_report(fresh.agg(F.sort_array(F.collect_list(F.struct(
            "league", "profit_percentage", "item_name", "payload_id", "line_pos"))).alias("opportunities")),
            f"{store}/reports/gems", run_id)
        return rows

    return run_step(spark, store, run_id, "transform_gems", work, recent(gem_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK))


def load_currency_snapshots(spark: SparkSession, data_dir: str, store: str,
                            run_id: int | None = None) -> int:
    """Landed currency lines into the quote history, with both sides nested in ``trade_info``.

    A line already stored is not appended again; the run's new rows are also
    exported as JSON.
    """
    run_id = run_id or new_run_id()
    path = f"{store}/currency_snapshots"

    def work() -> int:
        snap = currency.build_currency_snapshot(currency_lines(spark, data_dir), detail_lines(spark, data_dir))
        rows = snap.select(*currency.SNAPSHOT_COLUMNS, "trade_info", "snapshot_date")
        new = unseen_rows(rows, path, ("payload_id", "line_pos")).persist()
        try:
            # Exported first: stored rows are never new again, so a run stopped in between would leave them out.
            export_json(new.drop("snapshot_date"), f"{store}/exports/currency_snapshots", run_id)
            written = append_partitioned(new, path)
        finally:
            new.unpersist()
        return written

    return run_step(spark, store, run_id, "currency", work, currency_lines(spark, data_dir))


# Item class, its history table and its run-log step name.
ITEM_SNAPSHOT_TABLES = {"gem": ("gem_snapshots", "skill_gems"),
                        "card": ("card_snapshots", "divination_cards"),
                        "unique": ("unique_snapshots", "unique_items")}


def load_item_snapshots(spark: SparkSession, data_dir: str, store: str,
                        run_id: int | None = None) -> dict[str, int]:
    """Landed gem, card and unique lines into three histories; one log row and export per class."""
    run_id = run_id or new_run_id()
    items = ingest.item_snapshot_load(spark, data_dir).withColumn("snapshot_date", utc_date("extracted_at"))
    counts: dict[str, int] = {}
    for item_class, (table, step) in ITEM_SNAPSHOT_TABLES.items():
        def work(item_class=item_class, table=table) -> int:
            rows = items.filter(F.col("item_class") == item_class)
            new = unseen_rows(rows, f"{store}/{table}", ("payload_id", "line_pos")).persist()
            try:
                export_json(new.drop("snapshot_date"), f"{store}/exports/{table}", run_id)
                written = append_partitioned(new, f"{store}/{table}")
            finally:
                new.unpersist()
            return written

        counts[item_class] = run_step(spark, store, run_id, step, work, items.filter(F.col("item_class") == item_class))
    return counts


def refresh_currency_analytics(spark: SparkSession, data_dir: str, store: str, as_of: datetime,
                               run_id: int | None = None) -> int:
    """Add analytics rows for the recent lines that have none, then refresh the hourly rollup.

    Only lines without an analytics row are appended, so a second run adds
    nothing. The rollup is then recomputed for the days it lags behind on, also
    those that an interrupted run left.
    """
    run_id = run_id or new_run_id()
    path = f"{store}/currency_analytics"

    def work() -> int:
        lines = distinct_lines(recent(currency_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK))
        rows = (currency.analytics_rows(lines).select(*currency.ANALYTICS_COLUMNS)
                .withColumn("snapshot_date", utc_date("extracted_at"))
                .withColumn("run_id", F.lit(run_id).cast("bigint")))
        written = append_new(rows, path, ("payload_id", "line_pos"))
        refresh_hourly_days(spark, store, run_id)
        return written

    return run_step(spark, store, run_id, "transform_currency_analytics", work,
                 recent(currency_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK))


def refresh_hourly_days(spark: SparkSession, store: str, run_id: int) -> int:
    """Recompute the hourly rollup for the days whose stored analytics rows it does not cover.

    The rows of every day are counted, and each refresh keeps these counts beside
    its rollup, once that is complete. Days whose counts differ are stale, whichever
    run stored their rows. Only they are written, as version ``run_id``;
    ``current_hourly_metrics`` reads the newest version of every hour. A day's
    hours lie inside that day, so recomputing whole days is exact.
    """
    analytics = read_partitioned(spark, f"{store}/currency_analytics")
    counts = analytics.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
    covered = latest_version(spark, f"{store}/hourly_metrics_days")
    stale = counts if covered is None else counts.join(covered, ["snapshot_date", "rows"], "left_anti")
    days = analytics.join(stale.select("snapshot_date"), "snapshot_date", "left_semi")
    written = write_version(currency.hourly_rollup(days), f"{store}/hourly_metrics", run_id)
    write_version(counts, f"{store}/hourly_metrics_days", run_id)
    return written


def current_hourly_metrics(spark: SparkSession, store: str) -> DataFrame:
    """The hourly rollup: for every (currency, league, hour), its row from the newest refresh."""
    versions = read_partitioned(spark, f"{store}/hourly_metrics")
    version = F.transform(F.split("version", "[.]"), lambda part: part.cast("bigint"))
    keys = ["currency_name", "league", "hour"]
    values = [c for c in versions.columns if c not in keys and c != "version"]
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), version).alias("_v"))
    return newest.select(*keys, "_v.*")


def run_currency_summary(spark: SparkSession, data_dir: str, store: str, as_of: datetime,
                         run_id: int | None = None) -> int:
    """Append the run's market summary row per league and write the summary report.

    The report holds the summaries, the tier counts of the window's priced
    quotes and each league's top ten by value and by listings. An empty window
    appends nothing and is logged as an error, without failing the run.
    """
    run_id = run_id or new_run_id()

    def work() -> int:
        summary = reports.currency_summary_run(spark, data_dir, as_of).select(
            "*", F.lit(run_id).cast("bigint").alias("run_id"), ts_lit(as_of).alias("created_at"))
        rows = append_partitioned(summary, f"{store}/market_summary", ())
        window = currency.market_metrics(distinct_lines(
            recent(currency_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK)))
        tiers = window.groupBy("tier").agg(F.count(F.lit(1)).alias("n")).agg(
            F.sort_array(F.collect_list(F.struct("tier", "n"))).alias("tiers"))
        tops = reports.top_currencies(spark, data_dir, as_of).agg(F.sort_array(F.collect_list(F.struct(
            "league", "ranking", "rank", "currency_name", "value", "listings"))).alias("top"))
        summaries = summary.agg(F.sort_array(F.collect_list(F.struct(*summary.columns))).alias("summaries"))
        report = spark.range(1).select(summaries.scalar().alias("summaries"), tiers.scalar().alias("tiers"),
                                       tops.scalar().alias("top_currencies"))
        write_report(report, f"{store}/reports/currency", run_id)
        return rows

    return run_step(spark, store, run_id, "transform_currency", work,
                 recent(currency_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK))


def run_market_report(spark: SparkSession, data_dir: str, store: str, as_of: datetime,
                      run_id: int | None = None) -> int:
    """Write the market report document: summary statistics and the best recent opportunities."""
    run_id = run_id or new_run_id()

    def work() -> int:
        write_report(reports.market_report_run(spark, data_dir, as_of), f"{store}/reports/market", run_id)
        return 1

    return run_step(spark, store, run_id, "market_summary", work, currency_lines(spark, data_dir))


def refresh_divine_rates(spark: SparkSession, data_dir: str, store: str, as_of: datetime,
                         run_id: int | None = None) -> int:
    """Recompute the rate-currency history as a new version of its derived table."""
    run_id = run_id or new_run_id()
    return run_step(spark, store, run_id, "divine_rate_history",
                 lambda: write_version(currency.divine_rate_history(spark, data_dir, as_of),
                                       f"{store}/divine_rate_history", run_id),
                 currency_lines(spark, data_dir))


def _dimension(spark: SparkSession, store: str, name: str, data_dir: str, landed: str) -> DataFrame:
    """The newest stored version of a dimension, or the landed table before the first version."""
    current = latest_version(spark, f"{store}/{name}")
    return read_table(spark, data_dir, landed) if current is None else current


def apply_league_batch(spark: SparkSession, data_dir: str, store: str, run_id: int | None = None) -> int:
    """Apply the landed league change requests to the newest league dimension; write the rejects."""
    run_id = run_id or new_run_id()

    def work() -> int:
        current = _dimension(spark, store, "leagues", data_dir, "leagues")
        merged, rejects = leagues.apply_league_changes(current, read_table(spark, data_dir, "league_changes"))
        rejects.write.mode("errorifexists").parquet(run_folder(spark, f"{store}/league_change_rejects", run_id))
        return write_version(merged, f"{store}/leagues", run_id)

    return run_step(spark, store, run_id, "league_changes", work, read_table(spark, data_dir, "league_changes"))


def seed_league_dimension(spark: SparkSession, data_dir: str, store: str, as_of: datetime,
                          run_id: int | None = None) -> int:
    """Add every league a landed poll names to the newest league dimension (a second run adds none)."""
    run_id = run_id or new_run_id()

    def work() -> int:
        current = _dimension(spark, store, "leagues", data_dir, "leagues")
        seeded = leagues.seed_leagues(current, leagues.leagues_named_by_quotes(spark, data_dir), as_of)
        return write_version(seeded, f"{store}/leagues", run_id)

    return run_step(spark, store, run_id, "league_seed", work, read_table(spark, data_dir, "leagues"))


def delete_league_batch(spark: SparkSession, data_dir: str, store: str, run_id: int | None = None) -> int:
    """Delete requested leagues that no quote names from the newest dimension; write the rejects."""
    run_id = run_id or new_run_id()

    def work() -> int:
        current = _dimension(spark, store, "leagues", data_dir, "leagues")
        remaining, rejects = leagues.delete_unused_leagues(
            current, read_table(spark, data_dir, "league_changes"), leagues.leagues_named_by_quotes(spark, data_dir))
        rejects.write.mode("errorifexists").parquet(run_folder(spark, f"{store}/league_delete_rejects", run_id))
        return write_version(remaining, f"{store}/leagues", run_id)

    return run_step(spark, store, run_id, "league_deletes", work, read_table(spark, data_dir, "league_changes"))


def upsert_currency_dimension(spark: SparkSession, data_dir: str, store: str, as_of: datetime,
                              run_id: int | None = None) -> int:
    """Upsert the landed detail rows into the newest currency dimension, written as a new version."""
    run_id = run_id or new_run_id()

    def work() -> int:
        current = _dimension(spark, store, "currency_details", data_dir, "currency_catalog")
        merged = leagues.upsert_currency_details(current, read_table(spark, data_dir, "currency_detail_lines"),
                                                 as_of)
        return write_version(merged, f"{store}/currency_details", run_id)

    return run_step(spark, store, run_id, "currency_details", work, detail_lines(spark, data_dir))


def validate_currency_lines(spark: SparkSession, data_dir: str, store: str,
                            run_id: int | None = None) -> int:
    """Write the landed currency lines that pass the stored constraints and the rejects, apart."""
    run_id = run_id or new_run_id()

    def work() -> int:
        checked = ingest.validate_quotes(currency_lines(spark, data_dir)).persist()
        try:
            checked.filter(F.col("reject_reason").isNotNull()).write.mode("errorifexists") \
                .parquet(run_folder(spark, f"{store}/validation/rejects", run_id))
            valid = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason", "occurrence")
            return write_version(valid, f"{store}/validation/valid", run_id)
        finally:
            checked.unpersist()

    return run_step(spark, store, run_id, "validation", work, currency_lines(spark, data_dir))


def run_pipeline(spark: SparkSession, data_dir: str, store: str, as_of: datetime,
                 run_id: int | None = None) -> dict[str, int]:
    """One scheduled run: loads, then analytics, arbitrage, gems and summaries, then the market report."""
    run_id = run_id or new_run_id()
    counts = {"currency": ingest_currency_documents(spark, data_dir, store, run_id)}
    counts.update(ingest_item_documents(spark, data_dir, store, run_id))
    counts["currency_snapshots"] = load_currency_snapshots(spark, data_dir, store, run_id)
    counts.update({f"{k}_snapshots": v for k, v in load_item_snapshots(spark, data_dir, store, run_id).items()})
    counts["analytics"] = refresh_currency_analytics(spark, data_dir, store, as_of, run_id)
    counts["arbitrage"] = run_arbitrage(spark, data_dir, store, run_id)
    counts["opportunities"] = run_gem_opportunities(spark, data_dir, store, as_of, run_id)
    counts["summaries"] = run_currency_summary(spark, data_dir, store, as_of, run_id)
    counts["market_report"] = run_market_report(spark, data_dir, store, as_of, run_id)
    return counts

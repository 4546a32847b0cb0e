"""Scheduled cycles: every six hours all feeds of a league are loaded, then analysed, as far as they could be read.

All cycles that wait are worked on together, as one batch. A batch writes its tables into a folder of its own and
then one ledger row per cycle. Only that row makes the cycle's rows part of the tables, all at once. So a batch that
was stopped half-way leaves nothing visible, and the next one does its cycles again. A cycle waits if it is not in the
ledger, or if documents for it have landed since.

Tasks depend on each other: an analysis whose feed failed is held back, while the other tasks and cycles go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions.pricing import with_market_metrics
from pricelake.plans.arbitrage import RUN_COLUMNS, arbitrage_batch
from pricelake.plans.currency import ANALYTICS_COLUMNS, analytics_rows
from pricelake.plans.gems import best_of_group
from pricelake.plans.reports import summary_figures
from pricelake.plans.steps import run_step
from pricelake.session import run_folder as session_folder
from pricelake.sources.feeds import UNIQUE_FEEDS, parse_currency_documents, parse_item_documents, reject_reason, with_item_defaults
from pricelake.sources.sinks import append_partitioned, new_run_id, run_folder, table_exists
from pricelake.sources.tables import read_table

CYCLE = ["league", "cycle_at"]
REPORTED_OPPORTUNITIES = 10


def newest_documents(archive: DataFrame) -> DataFrame:
    """Of each feed in each cycle, the document of the last attempt, with the ``reason`` if it can't be read."""
    fields = ["doc_id", "requested_at", "landed_at", "http_status", "body"]
    newest = archive.groupBy(*CYCLE, "feed").agg(F.max_by(F.struct(*fields), F.struct("attempt", "doc_id")).alias("d"))
    return newest.select(*CYCLE, "feed", "d.*").withColumn("reason", reject_reason(F.col("body")))


def waiting_cycles(archive: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Cycles not in the ledger with all the ``documents`` that have landed for them."""
    cycles = archive.groupBy(*CYCLE).agg(F.count(F.lit(1)).alias("documents"))
    return cycles if ledger is None else cycles.join(ledger, [*CYCLE, "documents"], "left_anti")


def _write(df: DataFrame, folder: str, name: str) -> DataFrame:
    """A table of the batch, read back, so that what follows does not parse the documents again."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def write_cycle_tables(docs: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Quotes, analytics, arbitrage, opportunities, summaries and reports of the cycles whose documents are given."""
    readable = docs.filter("reason is null")
    cycle_of = readable.select(F.col("doc_id").alias("payload_id"), "cycle_at")
    lines, details = parse_currency_documents(readable)
    currency = _write(lines.join(cycle_of, "payload_id"), folder, "currency_quotes")
    details = _write(details, folder, "currency_details")
    items = with_item_defaults(parse_item_documents(readable)).withColumnRenamed("doc_id", "payload_id").join(cycle_of, "payload_id")
    items = _write(items, folder, "item_quotes")

    analytics = analytics_rows(currency).select(*ANALYTICS_COLUMNS, "cycle_at")
    scored = arbitrage_batch(currency, details)
    rank = F.row_number().over(Window.partitionBy(*CYCLE).orderBy(F.desc("spread_percentage"), F.asc("line_pos")))
    arbitrage = scored.withColumn("rank", rank).select("cycle_at", *RUN_COLUMNS)
    gems = items.filter(F.col("feed") == "gem").withColumnsRenamed({"item_name": "name", "requested_at": "polled_at"})
    opportunities = best_of_group(gems, CYCLE)
    tables = {"currency": currency, "items": items,
              "analytics": _write(analytics, folder, "currency_analytics"), "arbitrage": _write(arbitrage, folder, "arbitrage"),
              "opportunities": _write(opportunities, folder, "profit_opportunities"),
              "summary": _write(summary_figures(with_market_metrics(currency), CYCLE), folder, "market_summary")}
    best = tables["opportunities"].filter(F.col("rank") <= REPORTED_OPPORTUNITIES).groupBy(*CYCLE).agg(
        F.array_sort(F.collect_list(F.struct("rank", "item_name", "profit_percentage"))).alias("top_opportunities"))
    report = tables["summary"].join(best, CYCLE, "full")
    report.write.option("ignoreNullFields", "false").json(f"{folder}/market_report")
    return tables


def _counts(df: DataFrame, **figures: Column) -> DataFrame:
    return df.groupBy(*CYCLE).agg(*(F.count_if(condition).alias(name) for name, condition in figures.items()))


def task_states(cycles: DataFrame, docs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The nine tasks of each cycle: ``status``, ``records_processed``, and why a task failed or was held back."""
    anything = F.lit(True)
    feeds = docs.groupBy(*CYCLE).pivot("feed", ["currency", "gem", "card"]).agg(F.first(F.struct("doc_id", "http_status", "reason")))
    joined = cycles
    for part in (feeds, _counts(tables["currency"], currency_lines=anything, priced=F.col("chaos_equivalent") > 0),
                 _counts(tables["items"], gem_lines=F.col("feed") == "gem", card_lines=F.col("feed") == "card",
                         unique_lines=F.col("feed").isin(*UNIQUE_FEEDS)),
                 _counts(tables["arbitrage"], scored=anything),
                 _counts(tables["opportunities"], best=F.col("rank") <= REPORTED_OPPORTUNITIES)):
        joined = joined.join(part, CYCLE, "left")

    def failure(feed: str) -> Column:
        """Why a feed could not be loaded, or NULL."""
        document = F.col(feed)
        return (F.when(document.isNull(), F.lit(f"{feed}: never asked"))
                .when(document["reason"].isNotNull(), F.concat(F.lit(f"{feed}: "), document["reason"], F.lit(" in document "),
                                                               document["doc_id"], F.lit(", HTTP status "), document["http_status"])))

    def task(name: str, count: str, needs: list[str], loads: str | None = None, lines: str | None = None) -> Column:
        """A task that uses ``count`` records. It fails with the feed it ``loads``, or if there are no ``lines`` of it."""
        held = F.concat_ws("; ", *map(failure, needs))
        own = failure(loads) if loads else F.lit(None).cast("string")
        empty = F.coalesce(lines, F.lit(0)) == 0 if lines else F.lit(False)
        status = (F.when(held != "", "upstream_failed").when(own.isNotNull() | empty, "error").otherwise("success"))
        error = F.when(held != "", held).when(own.isNotNull(), own).when(empty, F.lit("no rows"))
        records = F.when(status == "success", F.coalesce(count, F.lit(0))).otherwise(0).cast("bigint")
        return F.struct(F.lit(name).alias("extraction_type"), status.alias("status"), records.alias("records_processed"),
                        error.alias("error_message"))

    tasks = F.array(
        task("currency_data", "currency_lines", [], loads="currency"),
        task("skill_gems_data", "gem_lines", [], loads="gem"),
        task("divination_cards_data", "card_lines", [], loads="card"),
        task("unique_items_data", "unique_lines", []),
        task("transform_currency_analytics", "currency_lines", ["currency"]),
        task("transform_currency", "priced", ["currency"], lines="currency_lines"),
        task("arbitrage_analysis", "scored", ["currency"]),
        task("transform_gems", "gem_lines", ["gem"], lines="gem_lines"),
        task("transform_market_summary", "best", ["currency", "gem"]))
    return joined.select(*CYCLE, F.explode(tasks).alias("t")).select(*CYCLE, "t.*")


def run_cycles(spark: SparkSession, data_dir: str, store: str, run_id: int | None = None) -> int:
    """Run all waiting cycles as one batch; returns how many there were."""
    run_id = run_id or new_run_id()
    archive = read_table(spark, data_dir, "feed_archive")
    ledger = spark.read.parquet(f"{store}/cycle_ledger") if table_exists(spark, f"{store}/cycle_ledger") else None
    waiting = waiting_cycles(archive, ledger)
    if waiting.isEmpty():
        return 0
    folder = run_folder(spark, f"{store}/cycle_batches", run_id, "batch")
    cycles = _write(waiting, folder, "cycles")
    docs = _write(newest_documents(archive.join(cycles, CYCLE, "left_semi")), folder, "documents")
    tables = write_cycle_tables(docs, folder)
    _write(task_states(cycles, docs, tables), folder, "run_log")
    entries = cycles.select(*CYCLE, "documents", F.lit(folder.rsplit("=", 1)[1]).alias("batch"), F.lit(run_id).cast("bigint").alias("run_id"))
    return append_partitioned(entries.coalesce(1), f"{store}/cycle_ledger", ())


def log_cycles(spark: SparkSession, data_dir: str, store: str, run_id: int | None = None) -> int:
    """``run_cycles`` as a step of its own in the run log."""
    run_id = run_id or new_run_id()
    return run_step(spark, store, run_id, "scheduled_cycles", lambda: run_cycles(spark, data_dir, store, run_id),
                    read_table(spark, data_dir, "feed_archive"))


def cycle_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The rows of one table of all cycles, each from the last batch that completed it."""
    current = spark.read.parquet(f"{store}/cycle_ledger").groupBy(*CYCLE).agg(
        F.max_by("batch", F.struct("run_id", "documents")).alias("batch"))
    out = None
    for batch in sorted(row[0] for row in current.select("batch").distinct().collect()):
        rows = spark.read.parquet(f"{store}/cycle_batches/batch={batch}/{name}")
        rows = rows.join(current.filter(F.col("batch") == batch), CYCLE, "left_semi")
        out = rows if out is None else out.unionByName(rows)
    return out


def scheduled_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every archived cycle, and return for each of its tasks whether it succeeded, failed or was held back."""
    store = session_folder(spark, "cycles")
    run_cycles(spark, data_dir, store)
    return cycle_table(spark, store, "run_log").select(*CYCLE, "extraction_type", "status", "records_processed")

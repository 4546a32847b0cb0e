"""Structured Streaming jobs for the recurring feed.

Each job reuses the batch transformations and gives the batch answer when no
line is late:

* quote ingest   - new currency lines appended to the quote history, written
  once per line even when a poll is re-delivered (idempotent micro-batches);
* analytics      - each snapshot line transformed once, lines more than 2 h
  late (event time) ignored; exactly-once Parquet file sink;
* hourly rollup  - tumbling hourly windows with a 2 h watermark, kept current
  in update mode and stored as a changelog whose newest version per key is
  the rollup;
* latest prices  - newest price per currency name, update mode, changelog;
* document ingest - landed documents of every feed parsed into currency and
  item quotes plus a quarantine; one read per micro-batch, three sinks that
  each skip keys they already hold.

Checkpoints and sinks live in folders the caller names; the ``run_*``
functions put them in a fresh folder under the session's shared work folder.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake import config
from pricelake.functions.common import newest_key, utc_date
from pricelake.plans.currency import ANALYTICS_COLUMNS, analytics_rows, snapshot_by_place
from pricelake.plans.ingest import currency_document_quotes, item_document_quotes
from pricelake.session import run_folder
from pricelake.sources.sinks import append_dealt, append_new, unseen_rows
from pricelake.sources.feeds import rejected_documents
from pricelake.sources.tables import read_partitioned, read_table, table_path

PARTITIONS = ("league", "snapshot_date")


#: A micro-batch takes files up to about this size, so that a long backlog does not become one batch.
BATCH_BYTES = 4 << 30


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files, in file order, with the table's own schema."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if not files_per_trigger:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path + "*")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


# ---------------------------------------------------------------- quote ingest

def start_quote_ingest(lines: DataFrame, details: DataFrame | Callable[[], DataFrame], sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's new currency lines to the partitioned quote history.

    A batch is normalised with the batch code (details looked up by name in the
    same poll) and anti-joined against the history on the line key and its
    partition columns, so dynamic partition pruning limits the history scan to
    the partitions the batch touches. Its rows are dealt by these partitions, so that each gets one file. A replayed batch and a re-delivered poll
    therefore add nothing. A function for ``details`` is called in every batch, so that it
    finds the files that have landed since the stream started.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("snapshot_date", utc_date("polled_at")).persist()
        try:
            known = details() if callable(details) else details
            new = unseen_rows(batch, sink, ("payload_id", "line_pos"))
            append_dealt(snapshot_by_place(new, batch, known).drop("trade_info"), sink)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def run_quote_ingest(spark: SparkSession, data_dir: str) -> str:
    folder = run_folder(spark, "quote_ingest")
    q = start_quote_ingest(table_stream(spark, data_dir, "currency_lines"),
                           lambda: read_table(spark, data_dir, "currency_detail_lines"),
                           f"{folder}/currency_quotes", f"{folder}/_checkpoint")
    q.awaitTermination()
    return f"{folder}/currency_quotes"


def stream_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the currency lines into the quote history and return the history it holds."""
    sink = run_quote_ingest(spark, data_dir)
    return read_partitioned(spark, sink).select(
        "payload_id", "line_pos", "league", "extracted_at", "currency_name", "chaos_buy_price",
        "chaos_sell_price", "price_gap_percentage", "total_listing_count")


# ---------------------------------------------------------------- analytics

def start_analytics(lines: DataFrame, sink: str, checkpoint: str,
                    lateness: str = config.STREAM_LATENESS, available_now: bool = True) -> StreamingQuery:
    """Transform each snapshot line once; lines later than ``lateness`` in event time are ignored.

    The watermark bounds the dedupe state: a key is forgotten once the
    watermark passes its time, and any copy arriving after that is itself late.
    Rows are then dealt by league and date, so that a batch adds one file to each
    stored partition, not one from every task.
    """
    deduped = (lines.withWatermark("polled_at", lateness)
               .dropDuplicatesWithinWatermark(["payload_id", "line_pos"]))
    rows = analytics_rows(deduped).withColumn("snapshot_date", utc_date("polled_at"))
    writer = (rows.select(*ANALYTICS_COLUMNS, "snapshot_date").repartition(*PARTITIONS).writeStream.format("parquet")
              .partitionBy(*PARTITIONS).option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _trigger(writer, available_now).start()


def stream_currency_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the currency lines into analytics rows and return the rows written."""
    folder = run_folder(spark, "currency_analytics")
    q = start_analytics(table_stream(spark, data_dir, "currency_lines"),
                        f"{folder}/currency_analytics", f"{folder}/_checkpoint")
    q.awaitTermination()
    return read_partitioned(spark, f"{folder}/currency_analytics").select(
        "payload_id", "line_pos", "league", "currency_name", "chaos_buy_price", "chaos_sell_price",
        "price_gap_percentage", "market_depth_score", "liquidity_score", "volatility_index")


# ---------------------------------------------------------------- changelog sinks

def _changelog_writer(sink: str):
    """foreachBatch writer that appends a batch's updated rows tagged with the batch id.

    A replayed batch writes the same rows under the same id, so the newest
    version per key (``latest_versions``) is unchanged by replays.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(sink)
    return write_batch


def latest_versions(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of each key in a changelog sink (partial aggregate by key)."""
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    latest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, "_v.*")


# ---------------------------------------------------------------- hourly rollup

def start_hourly_metrics(lines: DataFrame, sink: str, checkpoint: str,
                         lateness: str = config.STREAM_LATENESS,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the hourly currency rollup current: dedupe within the watermark, tumbling 1 h windows."""
    deduped = (lines.withWatermark("polled_at", lateness)
               .dropDuplicatesWithinWatermark(["payload_id", "line_pos"]))
    rows = analytics_rows(deduped)
    rollup = rows.groupBy(F.window("polled_at", "1 hour"), "currency_name", "league").agg(
        F.avg("chaos_buy_price").alias("avg_chaos_buy_price"),
        F.avg("price_gap_percentage").alias("avg_gap_percentage"),
        F.sum("total_listing_count").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("data_points"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"))
    out = rollup.select("currency_name", "league", F.col("window.start").alias("hour"),
                        "avg_chaos_buy_price", "avg_gap_percentage", "total_volume", "data_points",
                        "first_seen", "last_seen")
    writer = (out.writeStream.outputMode("update").foreachBatch(_changelog_writer(sink))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the currency lines through the hourly rollup and return its current state."""
    folder = run_folder(spark, "hourly_metrics")
    q = start_hourly_metrics(table_stream(spark, data_dir, "currency_lines"),
                             f"{folder}/hourly_metrics", f"{folder}/_checkpoint")
    q.awaitTermination()
    return latest_versions(spark.read.parquet(f"{folder}/hourly_metrics"),
                           ["currency_name", "league", "hour"])


# ---------------------------------------------------------------- latest prices

def start_latest_prices(lines: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the newest price per currency name; state is one row per name, arrival order is irrelevant."""
    prepared = lines.filter(F.col("currency_type_name").isNotNull()).select(
        F.col("currency_type_name").alias("currency_name"), "league", "polled_at", "payload_id",
        "line_pos", F.col("chaos_equivalent").alias("chaos_value"), "count",
        (F.coalesce(F.col("pay.listing_count"), F.lit(0)).cast("bigint")
         + F.coalesce(F.col("receive.listing_count"), F.lit(0)).cast("bigint")).alias("total_listing_count"))
    latest = prepared.groupBy("currency_name").agg(F.max_by(
        F.struct("league", "chaos_value", "count", "total_listing_count",
                 F.col("polled_at").alias("extracted_at")), newest_key()).alias("_l"))
    out = latest.select("currency_name", "_l.*")
    writer = (out.writeStream.outputMode("update").foreachBatch(_changelog_writer(sink))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the currency lines through the latest-price state and return its current rows."""
    folder = run_folder(spark, "latest_prices")
    q = start_latest_prices(table_stream(spark, data_dir, "currency_lines"),
                            f"{folder}/latest_prices", f"{folder}/_checkpoint")
    q.awaitTermination()
    return latest_versions(spark.read.parquet(f"{folder}/latest_prices"), ["currency_name"])


# ---------------------------------------------------------------- document ingest

def start_document_ingest(docs: DataFrame, folder: str,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Parse landed documents into three partitioned sinks: currency quotes, item quotes, quarantine.

    One query reads each micro-batch once, keeps it while the three outputs are
    written, and appends to each sink only the keys it does not hold yet. A
    batch replayed after a failure therefore adds nothing it already wrote, so
    a restart on the checkpoint resumes without loss or duplicates.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        dated = batch.withColumn("snapshot_date", utc_date("requested_at"))
        try:
            append_new(currency_document_quotes(batch, dated=True), f"{folder}/currency_quotes",
                       ("doc_id", "line_pos"), PARTITIONS, dated)
            append_new(item_document_quotes(batch, dated=True), f"{folder}/item_quotes",
                       ("doc_id", "line_pos"), PARTITIONS, dated)
            append_new(rejected_documents(batch, dated=True), f"{folder}/quarantine", ("doc_id",), PARTITIONS, dated)
        finally:
            batch.unpersist()

    writer = docs.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{folder}/_checkpoint")
    return [_trigger(writer, available_now).start()]


def stop_after(query: StreamingQuery, batches: int) -> None:
    """Stop a query once it has completed so many batches, whatever it is doing then; it may also end before."""
    while query.isActive and len(query.recentProgress) < batches:
        time.sleep(0.05)
    query.stop()


def document_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The quote rows of both sinks of a document ingest, in the columns they share; the currency sink's come as 'currency'."""
    cur = read_partitioned(spark, f"{folder}/currency_quotes").select(
        "doc_id", "line_pos", F.lit("currency").alias("feed"), "league",
        F.col("currency_name").alias("name"), F.col("chaos_equivalent").alias("chaos_value"))
    items = read_partitioned(spark, f"{folder}/item_quotes").select(
        "doc_id", "line_pos", "feed", "league", F.col("item_name").alias("name"), "chaos_value")
    return cur.unionByName(items)


def stream_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed documents through the ingest and return the quote rows of both sinks."""
    folder = run_folder(spark, "document_ingest")
    for q in start_document_ingest(table_stream(spark, data_dir, "feed_documents"), folder):
        q.awaitTermination()
    return document_quotes(spark, folder)


def stream_document_ingest_restart(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Stream the archived documents in several batches, stop part-way, resume, and return all three sinks.

    The archive is dealt into files first, at least as many as there are to be batches, since a file is the least that a
    stream takes at a time. A large archive gives more files, and a batch then takes several.
    """
    folder = run_folder(spark, "document_restart")
    archive = read_table(spark, data_dir, "feed_archive")
    size = max(1, -(-archive.count() // batches))
    archive.write.option("maxRecordsPerFile", size).parquet(f"{folder}/landed")
    files = max(1, -(-len(spark.read.schema(archive.schema).parquet(f"{folder}/landed").inputFiles()) // batches))

    def start() -> StreamingQuery:
        landed = spark.readStream.schema(archive.schema).option("maxFilesPerTrigger", files).parquet(f"{folder}/landed")
        return start_document_ingest(landed, folder)[0]

    stop_after(start(), 1)
    start().awaitTermination()
    quotes = document_quotes(spark, folder).select(
        F.when(F.col("feed") == "currency", "currency").otherwise("item").alias("sink"), "*", F.lit(None).cast("string").alias("reason"))
    rejects = read_partitioned(spark, f"{folder}/quarantine").select(
        F.lit("quarantine").alias("sink"), "doc_id", F.lit(None).cast("int").alias("line_pos"), "feed", "league",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("chaos_value"), "reason")
    return quotes.unionByName(rejects)

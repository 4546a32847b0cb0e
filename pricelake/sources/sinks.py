"""Writers of the stored tables: partitioned appends, table versions, JSON exports and the run log.

Quote histories only grow, so they are appended to, partitioned by league and
UTC date. Small derived tables that a job replaces as a whole (arbitrage day
results, retained opportunities, rollups, dimensions) are written as a new
version folder ``<table>/version=<run_id>`` next to the old ones; readers take
the greatest version. Nothing is overwritten or deleted, so a failed or
retried run never damages what an earlier run left. A run that is repeated under
its own id writes next to its earlier try (``version=<run_id>.<try>``), and the
latest complete try counts.
"""

from __future__ import annotations

import time
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.session import setting
from pricelake.sources.tables import read_partitioned

PARTITIONS = ("league", "snapshot_date")

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("extraction_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("execution_time_seconds", T.DoubleType()),
    T.StructField("extracted_at", T.TimestampType()),
])


def new_run_id() -> int:
    """A run id that grows with wall-clock time (microseconds since the epoch)."""
    return time.time_ns() // 1000


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def run_folder(spark: SparkSession, path: str, run_id: int, prefix: str = "run") -> str:
    """The folder for what a run writes below ``path``: ``run=7``, or ``run=7.1`` and so on if it is tried again."""
    folder, again = f"{path}/{prefix}={run_id}", 0
    while table_exists(spark, folder):
        again += 1
        folder = f"{path}/{prefix}={run_id}.{again}"
    return folder


def append_partitioned(df: DataFrame, path: str, partitions: tuple[str, ...] = PARTITIONS) -> int:
    """Append rows to a partitioned Parquet table; returns the number of rows written.

    The count comes from an ``Observation`` of the write itself, so the rows are
    computed once.
    """
    return append_dealt(gathered(df, partitions) if partitions else df, path, partitions)


def append_dealt(df: DataFrame, path: str, partitions: tuple[str, ...] = PARTITIONS) -> int:
    """As ``append_partitioned``, for rows that are already dealt to tasks by the partition they are stored in."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").option("compression", "zstd")
    if partitions:
        writer = writer.partitionBy(*partitions)
    # Joins may then take rows where they lie, and need not deal them anew by all of their keys.
    with setting(df.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        writer.parquet(path)
    return int(obs.get["rows"])


def gathered(df: DataFrame, partitions: tuple[str, ...]) -> DataFrame:
    """Rows of a stored partition brought together, so that it gets few files; Spark splits large ones over several tasks."""
    return df.hint("rebalance", *(F.col(c) for c in partitions))


def place_of(partitions: tuple[str, ...] = PARTITIONS) -> Column:
    """The partition a row is stored in, as text. Empty texts are stored like NULL."""
    values = (F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit("\0")) for c in partitions)
    return F.concat_ws("/", *values)


def in_places(df: DataFrame, places: list[str], partitions: tuple[str, ...] = PARTITIONS) -> DataFrame:
    """The rows of a stored table in these partitions; no file of another partition is opened."""
    return df.filter(place_of(partitions).isin(places))


def unseen_rows(df: DataFrame, path: str, key: tuple[str, ...], partitions: tuple[str, ...] = PARTITIONS,
                source: DataFrame | None = None) -> DataFrame:
    """The rows of ``df`` whose key is not stored under ``path`` yet.

    Only the stored partitions that the new rows fall in are read. Their values are
    listed first, at most one per folder that the rows will be written to, and go
    into the scan as a constant filter. Keys and NULL partition values match null-safely.
    If ``df`` is costly to compute, its partitions can be taken from the ``source`` it is made of.
    """
    spark = df.sparkSession
    if not table_exists(spark, path):
        return df
    # Read with the batch's own types: partition values stay as written, and
    # a table whose earlier batches were all empty reads as empty.
    stored = spark.read.schema(df.select(*key, *partitions).schema).parquet(path)
    equal = []
    if partitions:
        listed = df if source is None else source
        places = [row[0] for row in listed.select(place_of(partitions)).distinct().collect()]
        stored = in_places(stored, places, partitions).withColumn("_place", place_of(partitions))
        df = df.withColumn("_place", place_of(partitions))
        equal = [df["_place"] == stored["_place"]]
    return df.join(stored, equal + [df[c].eqNullSafe(stored[c]) for c in key], "left_anti").drop("_place")


def append_new(df: DataFrame, path: str, key: tuple[str, ...], partitions: tuple[str, ...] = PARTITIONS,
               source: DataFrame | None = None) -> int:
    """Append only the rows whose key is not stored yet; returns the rows written.

    A re-run of the same input, or a re-delivered poll, adds nothing.
    """
    return append_partitioned(unseen_rows(df, path, key, partitions, source), path, partitions)


def write_version(df: DataFrame, table: str, run_id: int, partitions: tuple[str, ...] = ()) -> int:
    """Write ``df`` as version ``run_id`` of a versioned table; returns the rows written."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(run_folder(df.sparkSession, table, run_id, "version"))
    return int(obs.get["rows"])


def latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The greatest version of a versioned table, or None when it has none yet.

    Only the version folder names are listed (one per run), never the data.
    """
    folder = _latest_folder(spark, table, "version")
    return None if folder is None else spark.read.parquet(folder)


def write_days(df: DataFrame, table: str, run_id: int, days: list[date]) -> int:
    """Replace whole days of a table that is stored by ``snapshot_date``; returns the rows written.

    Only these days are written, next to their earlier versions. An index entry per day, added when all rows are
    stored, makes them current; a day without rows is emptied. Until then readers see the table as it was.
    """
    spark = df.sparkSession
    folder = run_folder(spark, f"{table}/rows", run_id, "version")
    obs = Observation()
    (gathered(df, ("snapshot_date",)).observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").partitionBy("snapshot_date").parquet(folder))
    version = folder.rsplit("=", 1)[1]
    entries = [(day, version, *([int(n) for n in version.split(".")] + [0])[:2]) for day in days]
    spark.createDataFrame(entries, "snapshot_date date, version string, run_id bigint, attempt int").coalesce(1) \
        .write.mode("append").parquet(f"{table}/days")
    return int(obs.get["rows"])


def current_days(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest version of every day of a table written by ``write_days``, or None before the first one.

    The index (a row per day and refresh) names the folders to read; superseded ones stay unread.
    """
    if not table_exists(spark, f"{table}/days"):
        return None
    newest = spark.read.parquet(f"{table}/days").groupBy("snapshot_date").agg(
        F.max_by("version", F.struct("run_id", "attempt")).alias("version"))
    partitions = ("version", "snapshot_date")
    places = [row[0] for row in newest.select(place_of(partitions)).collect()]
    return in_places(read_partitioned(spark, f"{table}/rows"), places, partitions).drop("version")


def export_json(df: DataFrame, path: str, run_id: int) -> None:
    """JSON export of a run's rows under ``<path>/run=<run_id>``, gzipped; NULL fields are written as null.

    Every row repeats its field names, so plain JSON takes many times the room of the table it comes from.
    """
    df.write.mode("errorifexists").options(ignoreNullFields="false", compression="gzip", **{"zlib.compress.level": "BEST_SPEED"}) \
        .json(run_folder(df.sparkSession, path, run_id))


def write_report(report: DataFrame, path: str, run_id: int) -> None:
    """One JSON report document (the single row of ``report``) stamped with the run id."""
    stamped = report.withColumn("run_id", F.lit(run_id).cast("bigint"))
    stamped.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false") \
        .json(run_folder(report.sparkSession, path, run_id))


def log_run(spark: SparkSession, log_path: str, run_id: int, step: str, rows: int | None,
            started: float, error: str | None = None) -> None:
    """Append one run-log row: step, 'success' or 'error', row count, message and duration."""
    row = (run_id, step, "error" if error else "success", None if rows is None else int(rows), error,
           round(time.perf_counter() - started, 3), datetime.now(timezone.utc))
    spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def _latest_folder(spark: SparkSession, path: str, prefix: str) -> str | None:
    if not table_exists(spark, path):
        return None
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    tries = sorted((n for n in names if n.startswith(prefix + "=")),
                   key=lambda n: [int(part) for part in n.split("=", 1)[1].split(".")], reverse=True)
    return next((f"{path}/{n}" for n in tries if table_exists(spark, f"{path}/{n}/_SUCCESS")), None)


def read_latest_export(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame | None:
    """The newest complete export under ``path`` (greatest ``run=`` folder), or None if there is none.

    A CSV export starts with its column names.
    """
    folder = _latest_folder(spark, path, "run")
    return None if folder is None else spark.read.format(fmt).options(**({"header": True} if fmt == "csv" else {})).load(folder)

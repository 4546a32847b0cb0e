"""Stored-table access.

Tables are Parquet datasets named ``<data_dir>/<name>.parquet``. Line tables
may hold re-delivered polls as identical copies of a (payload_id, line_pos)
row; ``distinct_lines`` keeps one of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_KEY = ["payload_id", "line_pos"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_lines(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per line key; copies of a key are identical rows, so any copy will do.

    Apply filters and compute the columns to return before this: filters then
    prune the scan, and only those columns are read and shuffled. The aggregation is partial (map-side), and a key holds
    at most the few copies of one re-delivered poll, so it cannot be skewed.
    """
    return df.dropDuplicates(key or LINE_KEY)


def currency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "currency_lines")


def detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "currency_detail_lines")


def gem_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gem_lines")


def card_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_lines")


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unique_lines")


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written with ``partitionBy('league', 'snapshot_date')``.

    Partition values are read back as text (a league named like a number stays
    a string) and ``snapshot_date`` is cast to a date.
    """
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = spark.read.parquet(path)
    finally:
        spark.conf.set(key, before)
    if "snapshot_date" in df.columns:
        df = df.withColumn("snapshot_date", df["snapshot_date"].cast("date"))
    return df


def evolve_schema(old: DataFrame, target: DataFrame, league_default: str = "Unknown") -> DataFrame:
    """Rows of an older table in the layout of ``target``: missing columns added, league defaulted.

    Columns ``target`` has and ``old`` lacks are NULL, except ``league``, which
    older tables predate and which takes ``league_default``. Only the schema of
    ``target`` is used.
    """
    shaped = target.limit(0).unionByName(old, allowMissingColumns=True).select(*target.columns)
    if "league" in target.columns and "league" not in old.columns:
        shaped = shaped.withColumn("league", F.lit(league_default))
    return shaped

"""Ordering operators: bounded top-k, top-k per group, pages and global positions.

Top-k uses ``orderBy(...).limit(k)``, which Spark plans as TakeOrderedAndProject:
every partition keeps its own k best rows and only those meet in one task.
Per-group top-k uses ``row_number() <= k``, which Spark turns into a
WindowGroupLimit that also trims each group before the shuffle, so a hot group
never sends more than k rows per map task. Positions over a whole table use a
range-partitioned sort, checkpointed once, plus per-partition offsets, so no
single task ever holds the full ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import work_dir


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows in ``order`` (a total order), numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The k first rows of each group, numbered 1..k within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def page(df: DataFrame, order: list[Column], page_no: int, size: int,
         position_col: str = "position") -> DataFrame:
    """Rows at positions (page_no - 1) * size + 1 .. page_no * size of ``order``.

    Each partition keeps offset + size rows, so deep pages cost more, but no
    step ever orders the whole input in one task.
    """
    start = (page_no - 1) * size
    rows = df.orderBy(*order).offset(start).limit(size) if start else df.orderBy(*order).limit(size)
    return rows.withColumn(position_col,
                           (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("bigint"))


def with_global_position(df: DataFrame, order: list[Column], position_col: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Number every row by a total ``order`` from 1, without a single-task window.

    The rows are range-partitioned on the order, sorted within partitions and
    written once with ``checkpoint()`` to the session's shared checkpoint
    folder. Both uses below then read the same fixed partitions: each row's
    index inside its partition comes from the partition-local id, and partition
    offsets from a per-partition count (one row per partition, so broadcasting
    it is bounded by the partition count). Without the checkpoint, the count
    and the rows would each sample their own range bounds; with it, a lost
    executor re-reads the checkpoint instead of re-sampling.
    """
    spark = df.sparkSession
    work_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .checkpoint(eager=True))
    tagged = (ranged.withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("bigint"), 33)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(position_col, F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_part", "_local", "_offset"))

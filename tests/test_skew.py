"""Hot keys and hot values: results stay exact and no single partition takes the hot group."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.operators.ranking import with_global_position
from pricelake.plans.ingest import number_copies


def test_copies_of_a_hot_line_are_numbered_once_each(spark):
    # One line delivered 20 000 times across 8 input partitions, plus 500 ordinary lines.
    hot = spark.range(0, 20_000, numPartitions=8).select(
        F.lit(1).cast("bigint").alias("payload_id"), F.lit(0).alias("line_pos"),
        F.lit("2026-06-01 00:00:00").cast("timestamp").alias("landed_at"))
    cold = spark.range(0, 500, numPartitions=2).select(
        F.lit(2).cast("bigint").alias("payload_id"), F.col("id").cast("int").alias("line_pos"),
        F.lit("2026-06-01 00:00:00").cast("timestamp").alias("landed_at"))
    numbered = number_copies(hot.unionByName(cold))
    got = numbered.filter(F.col("payload_id") == 1).select("occurrence").toPandas()["occurrence"]
    assert sorted(got) == list(range(1, 20_001))
    cold_got = numbered.filter(F.col("payload_id") == 2).select("occurrence").toPandas()["occurrence"]
    assert (cold_got == 1).all() and len(cold_got) == 500


def test_hot_value_is_split_over_range_partitions(spark):
    n = 40_000
    df = spark.range(0, n, numPartitions=8).withColumn(
        "v", F.when(F.col("id") % 10 < 6, F.lit(0.0)).otherwise(F.col("id").cast("double")))
    ordered = with_global_position(
        df.withColumn("_tie", F.xxhash64("id")), [F.col("v").asc(), F.col("_tie").asc()], "pos", partitions=8)
    sizes = ordered.groupBy(F.spark_partition_id().alias("p")).count().toPandas()["count"]
    assert sizes.sum() == n
    assert sizes.max() <= 0.3 * n, sizes.tolist()
    positions = ordered.select("pos").toPandas()["pos"]
    assert sorted(positions) == list(range(1, n + 1))

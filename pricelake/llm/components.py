"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``): every linked ``id`` with ``component``, the smallest id reachable from it.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones and itself, to the smallest neighbour.
    Paths so shrink to stars in about log(n) rounds. A node's smallest neighbour
    is a partial aggregate, and the join that hands it out is one whose large
    partitions Spark splits, so a node may have any number of neighbours. Each
    round is written to the shared folder; only two numbers reach the driver.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        edges = stored(small.select("col.*").filter("a <> b").distinct(), "links")

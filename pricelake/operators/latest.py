"""Latest row per key as an aggregation.

``max_by`` over a struct of the wanted columns, ordered by a struct of
(time, tie-breakers), is a partial aggregate: each map task reduces its rows to
one per key before the shuffle. A key holding a third of the table therefore
costs one row per map task, unlike a ranking window that would send the whole
key to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: Column, columns: list[str]) -> DataFrame:
    """For each key, the ``columns`` of the row with the greatest ``order``.

    NULL key parts form their own group, as in a SQL GROUP BY.
    """
    payload = F.struct(*[F.col(c) for c in columns if c not in keys])
    agg = df.groupBy(*keys).agg(F.max_by(payload, order).alias("_latest"))
    return agg.select(*keys, "_latest.*")

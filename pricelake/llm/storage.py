"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricelake.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the session's checkpoint folder, and read back.

    Later steps read the same rows however often they run, also after executors
    are lost, and read only the columns they need. Like Spark's own checkpoints,
    the files stay until the folder is cleaned.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Steps of the scheduled jobs: each is logged, and a failed one does not stop the others."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sources.sinks import log_run


def run_step(spark: SparkSession, store: str, run_id: int, name: str, work: Callable[[], int], source: DataFrame) -> int:
    """Run one step, log its outcome, and return its row count (0 when it failed).

    A step that finds nothing new in its ``source`` succeeds with 0 rows. If the
    source itself is empty, the log says so as an error, and the other steps go on.
    """
    started = time.perf_counter()
    try:
        rows = work()
        error = "no rows" if not rows and source.isEmpty() else None
    except Exception as exc:
        log_run(spark, f"{store}/run_log", run_id, name, None, started, str(exc))
        return 0
    log_run(spark, f"{store}/run_log", run_id, name, rows, started, error)
    return rows


def checked(spark: SparkSession, store: str) -> str:
    """``store``, if no step logged there has failed; else the error of the first that did is raised."""
    failed = (spark.read.parquet(f"{store}/run_log").filter((F.col("status") == "error") & (F.col("error_message") != "no rows"))
              .orderBy("extracted_at").select("extraction_type", "error_message").first())
    if failed:
        raise RuntimeError(f"{failed[0]}: {failed[1]}")
    return store

"""Physical-plan checks of every batch query.

* no Python UDF anywhere (every formula stays inside whole-stage codegen);
* no cartesian product or nested-loop join;
* a window without a partition key only over an input that is already cut to
  a bounded size (a top-k or limit below it, or one row per partition);
* time and league predicates reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from pyspark.sql import DataFrame

from pricelake.plans import arbitrage, cards, currency, gems, ingest, items, leagues, reports
from tests.conftest import data_dir

MODULES = [currency, arbitrage, gems, cards, reports, leagues, ingest, items]


def batch_queries() -> dict:
    """Every function of the plan modules taking (spark, data_dir) with defaults for the rest."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            if [p.name for p in params[:2]] != ["spark", "data_dir"] or \
                    signature.return_annotation not in ("DataFrame", DataFrame):
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


QUERIES = batch_queries()


def plan_lines(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    text = out.getvalue()
    return text.split("== Physical Plan ==", 1)[-1].strip("\n").splitlines()


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def subtree(lines: list[str], i: int) -> list[str]:
    depth = _depth(lines[i])
    below = []
    for line in lines[i + 1:]:
        if _depth(line) <= depth:
            break
        below.append(line)
    return below


def top_level_lists(text: str) -> int:
    """Number of bracketed lists at nesting depth 0 in a plan node's text."""
    count, depth = 0, 0
    for ch in text:
        if ch in "[(":
            if depth == 0 and ch == "[":
                count += 1
            depth += 1
        elif ch in "])":
            depth -= 1
    return count


BOUNDED_INPUT = ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit", "keys=[_part")


def unbounded_windows(lines: list[str]) -> list[str]:
    """Window nodes without a partition key whose input is not cut to a bounded size."""
    found = []
    for i, line in enumerate(lines):
        node = line.lstrip(" :+-")
        if node.startswith("Window [") and top_level_lists(node[len("Window "):]) < 3:
            below = "\n".join(subtree(lines, i))
            if not any(b in below for b in BOUNDED_INPUT):
                found.append(line)
    return found


def test_window_check_tells_bounded_from_unbounded(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(100).withColumn("g", F.col("id") % 3)
    whole = df.withColumn("r", F.row_number().over(Window.orderBy("id")))
    grouped = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))
    limited = df.orderBy("id").limit(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unbounded_windows(plan_lines(whole))
    assert not unbounded_windows(plan_lines(grouped))
    assert not unbounded_windows(plan_lines(limited))


def test_every_query_is_checked():
    assert len(QUERIES) >= 60


@pytest.fixture(scope="module")
def long_metadata(spark):
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, long_metadata, name):
    lines = plan_lines(QUERIES[name](spark, data_dir("sf0.001")))
    text = "\n".join(lines)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"
    assert not unbounded_windows(lines), name
    for line in lines:
        node = line.lstrip(" :+-")
        if node.startswith("FileScan parquet"):
            data_filters = node.split("DataFilters: [", 1)[1].split("], Format:", 1)[0]
            pushed = node.split("PushedFilters: [", 1)[1].split("], ReadSchema:", 1)[0]
            for column in ("polled_at", "league", "feed"):
                if f"{column}#" in data_filters:
                    assert column in pushed, f"{name}: filter on {column} not pushed: {node}"


def test_lookback_prunes_date_partitions_of_a_stored_history(spark, tmp_path):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    from pricelake.functions.common import recent
    from pricelake.sources.tables import read_partitioned
    quotes = currency.currency_snapshot_load(spark, data_dir("odd")).withColumn(
        "snapshot_date", F.to_date("extracted_at"))
    quotes.write.partitionBy("league", "snapshot_date").parquet(str(tmp_path / "q"))
    history = read_partitioned(spark, str(tmp_path / "q"))
    as_of = datetime(2026, 6, 30, tzinfo=timezone.utc)
    pruned = recent(history, as_of, "2 hours", "extracted_at")
    scan = [line for line in plan_lines(pruned) if "FileScan" in line][0]
    assert "snapshot_date" in scan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    plain = history.filter(F.col("extracted_at") >= F.lit("2026-06-29 22:00:00").cast("timestamp"))
    assert pruned.count() == plain.count() > 0

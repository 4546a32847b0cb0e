"""Stored histories: runs day by day, stopped and repeated, against one load of everything."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from pricelake.plans import histories, opportunity_history, steps
from pricelake.session import setting
from pricelake.sources import sinks
from pricelake.sources.sinks import current_days, in_places, latest_version
from pricelake.sources.tables import read_partitioned, read_table
from tests.conftest import assert_frames_match, data_dir

FOLDER = "sf0.001"


class Stopped(Exception):
    """Stands for a process that dies; made up for the tests."""


def stop_at(monkeypatch, module, name):
    def die(*args, **kwargs):
        raise Stopped(name)
    monkeypatch.setattr(module, name, die)


def ledger(spark, store):
    return histories.load_ledger(spark, store).toPandas()


def test_runs_of_some_days_each_equal_one_load(spark, tmp_path):
    folder, whole, parts = data_dir(FOLDER), str(tmp_path / "whole"), str(tmp_path / "parts")
    assert sum(histories.load_histories(spark, folder, whole).values()) > 0
    added = 0
    for until in (date(2026, 4, 20), date(2026, 6, 1), date(2026, 6, 29), None):
        added += sum(histories.load_histories(spark, folder, parts, until).values())
    assert added == sum(ledger(spark, whole).rows_added)
    assert_frames_match(ledger(spark, parts), ledger(spark, whole))
    assert set(histories.load_histories(spark, folder, parts).values()) == {0}
    assert_frames_match(ledger(spark, parts), ledger(spark, whole))
    log = spark.read.parquet(f"{parts}/run_log")
    assert log.count() == 5 * 4 and log.filter("status <> 'success'").count() == 0


@pytest.mark.parametrize("stopped_at", ["export_json", "append_partitioned"])
def test_a_stopped_load_is_completed_by_the_next(spark, tmp_path, monkeypatch, stopped_at):
    folder, whole, store = data_dir(FOLDER), str(tmp_path / "whole"), str(tmp_path / "store")
    histories.load_histories(spark, folder, whole, histories=("gem",))
    with monkeypatch.context() as stopped:
        stop_at(stopped, histories, stopped_at)
        assert histories.load_histories(spark, folder, store, histories=("gem",)) == {"gem": 0}
    with pytest.raises(RuntimeError, match=stopped_at):
        steps.checked(spark, store)
    histories.load_histories(spark, folder, store, histories=("gem",), run_id=9)
    assert_frames_match(ledger(spark, store), ledger(spark, whole))
    stored = read_partitioned(spark, f"{store}/histories/gem")
    assert stored.count() == stored.dropDuplicates(["payload_id", "line_pos"]).count() == ledger(spark, whole).rows_added.sum()
    assert spark.read.json(f"{store}/exports/histories/gem/run=9").count() == stored.count()


def test_untouched_partitions_stay_unread(spark, tmp_path):
    rows = [(1, "a", date(2026, 1, 1)), (2, "a", date(2026, 1, 2)), (3, "b", date(2026, 1, 1)), (4, None, date(2026, 1, 1)), (5, "b", date(2026, 1, 2))]
    table = str(tmp_path / "table")
    spark.createDataFrame(rows, "id int, league string, snapshot_date date").write.partitionBy("league", "snapshot_date").parquet(table)
    read = in_places(read_partitioned(spark, table), ["a/2026-01-02", "b/2026-01-01", "\0/2026-01-01"])
    assert sorted(r.id for r in read.collect()) == [2, 3, 4]
    plan = read._jdf.queryExecution().executedPlan()
    scan = next(node for node in _nodes(plan) if "FileSourceScan" in node.getClass().getSimpleName())
    assert scan.metrics().apply("numPartitions").value() == 3


def _nodes(plan):
    todo = [plan]
    while todo:
        node = todo.pop()
        yield node
        todo += [node.children().apply(i) for i in range(node.children().size())]


def test_hourly_rollup_over_many_runs(spark, tmp_path, monkeypatch):
    folder, store = data_dir(FOLDER), str(tmp_path / "store")
    expected = histories.hourly_metrics_incremental(spark, folder).toPandas()
    histories.refresh_hourly(spark, folder, store, date(2026, 6, 1))
    with monkeypatch.context() as stopped:  # after the analytics rows are stored
        stop_at(stopped, histories, "write_days")
        assert histories.refresh_hourly(spark, folder, store, date(2026, 6, 29)) == 0
    histories.refresh_hourly(spark, folder, store, date(2026, 6, 29))
    versions = spark.read.parquet(f"{store}/hourly/days").count()
    histories.refresh_hourly(spark, folder, store)
    last = spark.read.parquet(f"{store}/hourly/days").count() - versions
    days = expected.hour.dt.date.nunique()
    assert 0 < last < days  # only days with new lines are written again
    assert histories.refresh_hourly(spark, folder, store) == 0
    found = current_days(spark, f"{store}/hourly").drop("snapshot_date").toPandas()
    assert_frames_match(found[expected.columns], expected)


def test_repeating_a_summary_day_replaces_it(spark, tmp_path):
    folder, store = data_dir(FOLDER), str(tmp_path / "store")
    histories.load_histories(spark, folder, store)
    histories.run_daily_summary(spark, store, run_id=1)
    before = current_days(spark, f"{store}/daily_summary").toPandas()
    assert histories.run_daily_summary(spark, store, [date(2026, 6, 29)], run_id=2) > 0
    assert_frames_match(current_days(spark, f"{store}/daily_summary").toPandas(), before)


def test_opportunity_runs_made_up_for_later_leave_the_same_table(spark, tmp_path, monkeypatch):
    folder, store = data_dir("sf0.01"), str(tmp_path / "store")
    last = histories.config.REPORT_AS_OF
    expected = opportunity_history.opportunity_job_history(spark, folder).toPandas()
    run = lambda at: opportunity_history.run_opportunity_schedule(spark, folder, store, at)
    first = run(last - timedelta(hours=17))
    with monkeypatch.context() as stopped:  # after the table is written, before the runs are logged
        stop_at(stopped, opportunity_history, "append_partitioned")
        with pytest.raises(Stopped):
            run(last - timedelta(hours=6))
    assert first + run(last) == 481 and run(last) == 0
    table = latest_version(spark, f"{store}/scheduled_opportunities")
    assert_frames_match(table.select(*[c for c in expected.columns if c in table.columns], "analysis_data.*").toPandas()[expected.columns], expected)
    assert spark.read.parquet(f"{store}/run_log").agg(F.count_distinct("run_id")).first()[0] == 481


def test_exports_are_compressed_and_whole(spark, tmp_path):
    store = str(tmp_path / "store")
    histories.load_histories(spark, data_dir(FOLDER), store, histories=("gem",), run_id=3)
    folder = tmp_path / "store/exports/histories/gem/run=3"
    files = list(folder.glob("part-*"))
    assert files and all(f.name.endswith(".json.gz") for f in files)
    assert spark.read.json(str(folder)).count() == read_partitioned(spark, f"{store}/histories/gem").count()


def test_currency_lines_are_moved_once(spark):
    lines = read_table(spark, data_dir(FOLDER), "currency_lines").withColumn("snapshot_date", F.to_date("polled_at"))
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), \
            setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        rows = histories._history_rows(spark, data_dir(FOLDER), "currency", lines, lines)
        plan = rows._jdf.queryExecution().executedPlan()
        moved = [node for node in _nodes(plan) if "ShuffleExchange" in node.getClass().getSimpleName()
                 and "pay_spark_line" in node.output().toString()]
    assert len(moved) == 1


def test_item_lines_are_not_dealt_again_for_their_files(spark, tmp_path, monkeypatch):
    stop_at(monkeypatch, sinks, "gathered")
    store = str(tmp_path / "store")
    assert histories.load_histories(spark, data_dir(FOLDER), store, histories=("gem", "card", "unique"))["gem"] > 0
    steps.checked(spark, store)
    table = read_partitioned(spark, f"{store}/histories/gem")
    assert len(table.inputFiles()) == table.select("league", "snapshot_date").distinct().count()

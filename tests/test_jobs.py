"""Scheduled jobs writing into a fresh store folder, run twice over the same landed data."""

from __future__ import annotations

from datetime import datetime, timezone

from pricelake.plans import arbitrage, currency, ingest, jobs, reports
from pricelake.sources.sinks import latest_version
from pricelake.sources.tables import read_partitioned
from tests.conftest import assert_frames_match, data_dir

AS_OF = datetime(2026, 6, 30, tzinfo=timezone.utc)


def test_pipeline_twice_appends_quotes_and_replaces_derived_tables(spark, tmp_path):
    folder, store = data_dir("odd"), str(tmp_path / "store")
    first = jobs.run_pipeline(spark, folder, store, AS_OF, run_id=1)
    second = jobs.run_pipeline(spark, folder, store, AS_OF, run_id=2)
    expected_quotes = ingest.currency_document_ingest(spark, folder)
    assert first["currency"] == expected_quotes.count() > 0
    # The second run finds every line stored already and appends nothing.
    appended = ["currency", "gem", "card", "UniqueWeapon", "UniqueArmour", "UniqueAccessory",
                "currency_snapshots", "gem_snapshots", "card_snapshots", "unique_snapshots", "analytics"]
    assert all(second[k] == 0 for k in appended), second
    assert first["currency_snapshots"] == currency.currency_snapshot_load(spark, folder).count()
    assert first["analytics"] == currency.currency_analytics_refresh(spark, folder, AS_OF).count() > 0
    stored = read_partitioned(spark, f"{store}/currency_quotes")
    assert_frames_match(stored.select(*expected_quotes.columns).toPandas(), expected_quotes.toPandas())
    same = ["arbitrage", "opportunities", "summaries", "market_report"]
    assert {k: first[k] for k in same} == {k: second[k] for k in same}
    # Both runs replaced the same league days, so the table holds one copy of the batch.
    table = latest_version(spark, f"{store}/arbitrage")
    batch = arbitrage.arbitrage_run(spark, folder)
    assert_frames_match(table.select(*batch.columns).toPandas(), batch.toPandas())
    opps = latest_version(spark, f"{store}/profit_opportunities")
    assert opps.count() == opps.dropDuplicates(["payload_id", "line_pos"]).count() > 0
    hourly = jobs.current_hourly_metrics(spark, store)
    expected_hourly = currency.hourly_rollup(currency.currency_analytics_refresh(spark, folder, AS_OF))
    assert_frames_match(hourly.select(*expected_hourly.columns).toPandas(), expected_hourly.toPandas())
    report = spark.read.json(f"{store}/reports/market/run=2").collect()
    expected = reports.market_report_run(spark, folder, AS_OF).collect()[0]
    assert len(report) == 1 and report[0].top_items == expected.top_items
    summary = spark.read.json(f"{store}/reports/currency/run=1").collect()[0]
    assert len(summary.summaries) == reports.currency_summary_run(spark, folder, AS_OF).count()
    assert spark.read.parquet(f"{store}/market_summary").count() == 2 * len(summary.summaries)
    log = spark.read.parquet(f"{store}/run_log").toPandas()
    steps = {"currency_documents", "skill_gem_documents", "divination_card_documents",
             "unique_item_documents", "currency", "skill_gems", "divination_cards", "unique_items",
             "transform_currency_analytics", "arbitrage_analysis", "transform_gems", "transform_currency",
             "market_summary"}
    assert set(log.extraction_type) == steps
    assert (log.groupby("run_id").size() == len(steps) + 2).all()
    assert (log.status == "success").all(), log[log.status != "success"].error_message.tolist()


def test_run_stopped_before_its_rollup_is_completed_under_the_same_id(spark, tmp_path, monkeypatch):
    folder, store = data_dir("odd"), str(tmp_path / "store")
    with monkeypatch.context() as stopped:  # as if the run died after it stored the analytics rows
        stopped.setattr(jobs, "refresh_hourly_days", lambda *args: 1 / 0)
        assert jobs.refresh_currency_analytics(spark, folder, store, AS_OF, run_id=5) == 0
    for _ in range(2):
        assert jobs.refresh_currency_analytics(spark, folder, store, AS_OF, run_id=5) == 0
        hourly = jobs.current_hourly_metrics(spark, store)
        expected = currency.hourly_rollup(currency.currency_analytics_refresh(spark, folder, AS_OF))
        assert_frames_match(hourly.select(*expected.columns).toPandas(), expected.toPandas())
    log = spark.read.parquet(f"{store}/run_log").orderBy("extracted_at").collect()
    assert [r.status for r in log] == ["error", "success", "success"]


def test_empty_source_is_logged_as_an_error(spark, tmp_path):
    folder, store = str(tmp_path / "landed"), str(tmp_path / "store")
    spark.read.parquet(f"{data_dir('odd')}/feed_documents.parquet").limit(0).write.parquet(f"{folder}/feed_documents.parquet")
    assert jobs.ingest_currency_documents(spark, folder, store, run_id=1) == 0
    assert [r.error_message for r in spark.read.parquet(f"{store}/run_log").collect()] == ["no rows"]


def test_empty_batch_still_clears_its_day(spark):
    rows = [("Ember", "2026-06-29", 1), ("Ember", "2026-06-28", 2), ("Hollow", "2026-06-29", 3)]
    previous = spark.createDataFrame(rows, "league string, snapshot_date string, payload_id int") \
        .selectExpr("league", "to_date(snapshot_date) AS snapshot_date", "payload_id")
    polled = spark.createDataFrame([("Ember", "2026-06-29")], "league string, snapshot_date string") \
        .selectExpr("league", "to_date(snapshot_date) AS snapshot_date")
    empty = previous.limit(0)
    left = jobs.replace_arbitrage_days(previous, empty, polled).collect()
    assert sorted(r.payload_id for r in left) == [2, 3]


def test_league_batch_writes_version_and_rejects(spark, tmp_path):
    folder, store = data_dir("odd"), str(tmp_path / "store")
    rows = jobs.apply_league_batch(spark, folder, store, run_id=7)
    assert rows == latest_version(spark, f"{store}/leagues").count()
    rejects = spark.read.parquet(f"{store}/league_change_rejects/run=7")
    assert set(rejects.columns) == {"change_id", "league_name", "action", "reason"}


def test_latest_export_is_the_newest_complete_run(spark, tmp_path):
    from pricelake.sources.sinks import export_json, read_latest_export
    path = str(tmp_path / "exports")
    assert read_latest_export(spark, path) is None
    export_json(spark.range(3), path, 5)
    export_json(spark.range(7), path, 12)
    export_json(spark.range(2), path, 9)
    assert read_latest_export(spark, path).count() == 7


def test_old_rows_take_the_new_layout_with_a_default_league(spark):
    from pricelake.sources.tables import evolve_schema
    old = spark.createDataFrame([(1, "Orb")], "payload_id bigint, name string")
    target = spark.createDataFrame([], "payload_id bigint, league string, name string, icon string")
    rows = evolve_schema(old, target).collect()
    assert [tuple(r) for r in rows] == [(1, "Unknown", "Orb", None)]
    assert evolve_schema(old, target).columns == target.columns


def test_command_line_runs_a_job(spark, tmp_path, capsys):
    import json

    from pricelake.__main__ import main
    store = str(tmp_path / "store")
    main(["market-report", "--data", data_dir("odd"), "--store", store, "--run-id", "5",
          "--as-of", "2026-06-30T00:00:00"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"job": "market-report", "rows": 1}
    assert spark.read.json(f"{store}/reports/market/run=5").count() == 1
    log = spark.read.parquet(f"{store}/run_log").collect()
    assert [(r.extraction_type, r.status) for r in log] == [("market_summary", "success")]


def test_dimension_jobs_are_repeatable_and_write_rejects(spark, tmp_path):
    from pricelake.plans import leagues
    folder, store = data_dir("odd"), str(tmp_path / "store")
    first = jobs.seed_league_dimension(spark, folder, store, AS_OF, run_id=1)
    second = jobs.seed_league_dimension(spark, folder, store, AS_OF, run_id=2)
    assert first == second == leagues.league_seed(spark, folder, AS_OF).count()
    assert jobs.delete_league_batch(spark, folder, store, run_id=3) <= first
    rejects = spark.read.parquet(f"{store}/league_delete_rejects/run=3")
    assert set(rejects.columns) == {"change_id", "league_name", "action", "reason"}
    once = jobs.upsert_currency_dimension(spark, folder, store, AS_OF, run_id=4)
    v4 = latest_version(spark, f"{store}/currency_details").toPandas()
    twice = jobs.upsert_currency_dimension(spark, folder, store, AS_OF, run_id=5)
    v5 = latest_version(spark, f"{store}/currency_details").toPandas()
    assert once == twice
    assert_frames_match(v5, v4)


def test_validation_job_splits_valid_rows_and_rejects(spark, tmp_path):
    folder, store = data_dir("odd"), str(tmp_path / "store")
    valid = jobs.validate_currency_lines(spark, folder, store, run_id=1)
    rejects = spark.read.parquet(f"{store}/validation/rejects/run=1").count()
    total = spark.read.parquet(f"{folder}/currency_lines.parquet").count()
    assert valid + rejects == total and rejects > 0
    assert jobs.refresh_divine_rates(spark, folder, store, AS_OF, run_id=1) == \
        currency.divine_rate_history(spark, folder, AS_OF).count()


def test_figures_beyond_the_stored_decimals_are_rejected(spark):
    rows = spark.createDataFrame(
        [(1, 2.0, 3.0, 1.0, 50.0), (2, 2.0, 3.0, 1.0, 12000.0), (3, 2e7, 3.0, 1.0, 5.0)],
        "line_pos int, buy_price_chaos double, sell_price_chaos double, spread_chaos double, "
        "spread_percentage double")
    kept, rejected = jobs.split_overflows(rows, jobs.ARBITRAGE_LIMITS)
    assert [r.line_pos for r in kept.collect()] == [1]
    assert {r.line_pos: r.reject_reason for r in rejected.collect()} == {
        2: "spread_percentage_out_of_range", 3: "buy_price_chaos_out_of_range"}


def test_hourly_rollup_stays_exact_across_runs_touching_different_days(spark, tmp_path):
    folder, store = data_dir("odd"), str(tmp_path / "store")
    # Each run reaches further back: it adds lines on earlier days and on a day
    # an earlier run already rolled up, which must then be recomputed whole.
    runs = [datetime(2026, 6, 29, 12, tzinfo=timezone.utc), datetime(2026, 6, 28, 1, tzinfo=timezone.utc),
            datetime(2026, 6, 25, 0, 30, tzinfo=timezone.utc)]
    added = [jobs.refresh_currency_analytics(spark, folder, store, as_of, run_id=i + 1)
             for i, as_of in enumerate(runs)]
    assert all(n > 0 for n in added), added
    assert jobs.refresh_currency_analytics(spark, folder, store, runs[-1], run_id=4) == 0
    # The run that added nothing touched no day, so it wrote no rollup rows.
    versions = spark.read.parquet(f"{store}/hourly_metrics").select("version").distinct()
    assert sorted(r.version for r in versions.collect()) == [1, 2, 3]
    every_line = currency.currency_analytics_refresh(spark, folder, runs[-1])
    assert read_partitioned(spark, f"{store}/currency_analytics").count() == every_line.count()
    expected = currency.hourly_rollup(every_line)
    hourly = jobs.current_hourly_metrics(spark, store)
    assert_frames_match(hourly.select(*expected.columns).toPandas(), expected.toPandas())


def test_opportunities_expire_before_fresh_lines_are_added(spark, tmp_path):
    from pricelake.plans import gems
    folder, store = data_dir("odd"), str(tmp_path / "store")
    key = ["payload_id", "line_pos"]
    first, second = datetime(2026, 6, 28, 12, tzinfo=timezone.utc), datetime(2026, 6, 29, 13, tzinfo=timezone.utc)
    third = datetime(2026, 6, 29, 14, tzinfo=timezone.utc)

    def keys_at(as_of):
        return {(r.payload_id, r.line_pos) for r in gems.gem_profit_run(spark, folder, as_of).select(*key).collect()}

    def stored():
        rows = latest_version(spark, f"{store}/profit_opportunities").select(*key, "created_at").collect()
        return {(r.payload_id, r.line_pos): r.created_at for r in rows}

    jobs.run_gem_opportunities(spark, folder, store, first, run_id=1)
    assert set(stored()) == keys_at(first)
    # More than a day later every stored row has expired, so the table is exactly
    # the second run's list, including lines that were on the first list too.
    jobs.run_gem_opportunities(spark, folder, store, second, run_id=2)
    assert keys_at(first) & keys_at(second)
    after_second = stored()
    assert set(after_second) == keys_at(second)
    # An hour later the second list is still live: only lines not on it are added.
    jobs.run_gem_opportunities(spark, folder, store, third, run_id=3)
    after_third = stored()
    assert set(after_third) == keys_at(second) | keys_at(third)
    assert all(after_third[k] == after_second[k] for k in after_second)
    jobs.run_gem_opportunities(spark, folder, store, third, run_id=4)
    assert stored() == after_third


def test_rerun_after_a_partly_committed_run_stores_each_line_once(spark, tmp_path):
    from pyspark.sql import functions as F
    from pricelake.sources.sinks import append_partitioned
    from pricelake.sources.tables import currency_lines, detail_lines
    folder, store = data_dir("odd"), str(tmp_path / "store")
    rows = currency.build_currency_snapshot(currency_lines(spark, folder), detail_lines(spark, folder)).select(
        *currency.SNAPSHOT_COLUMNS, "trade_info", "snapshot_date")
    # A run that died after one league's partition folders were committed.
    league = sorted(r.league for r in rows.select("league").distinct().collect() if r.league is not None)[0]
    done = append_partitioned(rows.filter(F.col("league") == league), f"{store}/currency_snapshots")
    assert 0 < done < rows.count()
    written = jobs.load_currency_snapshots(spark, folder, store, run_id=2)
    assert done + written == rows.count()
    stored = read_partitioned(spark, f"{store}/currency_snapshots")
    assert stored.count() == stored.dropDuplicates(["payload_id", "line_pos"]).count() == rows.count()
    assert jobs.load_currency_snapshots(spark, folder, store, run_id=3) == 0


def test_rows_with_null_partition_values_or_keys_are_appended_once(spark, tmp_path):
    from pricelake.sources.sinks import append_new
    path = str(tmp_path / "quotes")
    schema = "payload_id long, line_pos int, league string, d string"

    def batch(rows):
        return spark.createDataFrame(rows, schema).selectExpr(
            "payload_id", "line_pos", "league", "to_date(d) AS snapshot_date")

    first = [(1, 0, "Ember", "2026-06-01"), (2, 0, None, "2026-06-02"), (3, None, "Hollow", "2026-06-03"),
             (4, 0, None, None)]
    assert append_new(batch(first), path, ("payload_id", "line_pos")) == 4
    assert append_new(batch(first), path, ("payload_id", "line_pos")) == 0
    more = first + [(5, 0, "Ember", "2026-06-01"), (6, 1, None, "2026-06-02")]
    assert append_new(batch(more), path, ("payload_id", "line_pos")) == 2
    assert spark.read.parquet(path).count() == 6


def test_csv_exports_keep_their_column_names(spark, tmp_path):
    from pricelake.sources.sinks import read_latest_export
    spark.range(3).withColumnRenamed("id", "listings").write.option("header", True).csv(f"{tmp_path}/run=4")
    found = read_latest_export(spark, str(tmp_path), "csv")
    assert found.columns == ["listings"] and found.count() == 3


def test_newest_poll_without_lines_clears_its_day(spark, tmp_path):
    """The last poll of every league is made to lose its lines."""
    landed, store = str(tmp_path / "landed"), str(tmp_path / "store")
    lines, details = (spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in ("currency_lines", "currency_detail_lines"))
    newest = arbitrage.newest_polls(arbitrage.poll_index(lines, details), ["league"])
    lines.write.parquet(f"{landed}/currency_lines.parquet")
    details.write.parquet(f"{landed}/currency_detail_lines.parquet")
    assert jobs.run_arbitrage(spark, landed, store, run_id=1) > 0
    lines.join(newest, "payload_id", "left_anti").write.parquet(f"{tmp_path}/later/currency_lines.parquet")
    details.write.parquet(f"{tmp_path}/later/currency_detail_lines.parquet")
    polled = newest.select("league")
    assert arbitrage.arbitrage_run(spark, f"{tmp_path}/later").join(polled, "league").count() == 0
    jobs.run_arbitrage(spark, f"{tmp_path}/later", store, run_id=2)
    assert latest_version(spark, f"{store}/arbitrage").join(polled, "league").count() == 0

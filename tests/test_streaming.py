"""Streaming jobs replayed over a table split into several landed files.

Each table is cut into consecutive chunks in stored order, written as separate
files with increasing modification times, and read one file per micro-batch.
A last file repeats an earlier chunk, as a re-delivered poll would. After the
stream has consumed everything, each sink must hold what the batch query
computes over the same rows; a restart on the same checkpoint must add
nothing.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest

from pricelake.plans import currency, ingest
from pricelake.session import setting
from pricelake.sources.feeds import rejected_documents
from pricelake.sources.tables import read_partitioned, read_table
from pricelake.streaming import jobs
from tests.conftest import assert_frames_match, data_dir

SCALES = ["sf0.01", "odd"]
CHUNKS = 4


def land_in_chunks(source: str, table: str, target: str, chunks: int = CHUNKS,
                   redeliver: int | None = 0) -> pd.DataFrame:
    """Write ``table`` of ``source`` as ``chunks`` files (plus a repeated chunk) under ``target``.

    Returns every landed row in landing order.
    """
    df = pd.read_parquet(f"{source}/{table}.parquet")
    folder = f"{target}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    bounds = [round(i * len(df) / chunks) for i in range(chunks + 1)]
    parts = [df.iloc[bounds[i]:bounds[i + 1]] for i in range(chunks)]
    if redeliver is not None:
        parts.append(parts[redeliver])
    for i, part in enumerate(parts):
        path = f"{folder}/part-{i:05d}.parquet"
        part.to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return pd.concat(parts, ignore_index=True)


def add_file(target: str, table: str, rows: pd.DataFrame, index: int) -> None:
    path = f"{target}/{table}.parquet/part-{index:05d}.parquet"
    rows.to_parquet(path, index=False)
    os.utime(path, (1_700_000_000 + index * 10, 1_700_000_000 + index * 10))


def late_keys(landed: pd.DataFrame, lateness: pd.Timedelta = pd.Timedelta(hours=2)) -> set:
    """Line keys of rows that are late: polled more than ``lateness`` before the newest earlier row."""
    newest_before = landed["polled_at"].cummax().shift(1)
    late = landed[landed["polled_at"] < newest_before - lateness]
    return set(zip(late["payload_id"], late["line_pos"]))


@pytest.mark.parametrize("scale", SCALES)
def test_quote_ingest_equals_batch_load_and_restart_adds_nothing(spark, scale, tmp_path):
    source = data_dir(scale)
    landed = land_in_chunks(source, "currency_lines", str(tmp_path))
    details = spark.read.parquet(f"{source}/currency_detail_lines.parquet")
    sink, checkpoint = f"{tmp_path}/quotes", f"{tmp_path}/_checkpoint"
    stream = jobs.table_stream(spark, str(tmp_path), "currency_lines", files_per_trigger=1)
    jobs.start_quote_ingest(stream, details, sink, checkpoint).awaitTermination()
    columns = ["payload_id", "line_pos", "league", "extracted_at", "currency_name", "chaos_buy_price",
               "chaos_sell_price", "price_gap_percentage", "total_listing_count"]
    expected = currency.currency_snapshot_load(spark, source).select(*columns).toPandas()
    first = read_partitioned(spark, sink).select(*columns).toPandas()
    assert_frames_match(first, expected)
    # Re-deliver a chunk in a new file and restart on the same checkpoint.
    add_file(str(tmp_path), "currency_lines", landed.iloc[: max(1, len(landed) // 7)], CHUNKS + 1)
    stream = jobs.table_stream(spark, str(tmp_path), "currency_lines", files_per_trigger=1)
    jobs.start_quote_ingest(stream, details, sink, checkpoint).awaitTermination()
    assert_frames_match(read_partitioned(spark, sink).select(*columns).toPandas(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_prices_stream_equals_batch(spark, scale, tmp_path):
    source = data_dir(scale)
    land_in_chunks(source, "currency_lines", str(tmp_path), redeliver=1)
    sink, checkpoint = f"{tmp_path}/latest", f"{tmp_path}/_checkpoint"
    stream = jobs.table_stream(spark, str(tmp_path), "currency_lines", files_per_trigger=1)
    jobs.start_latest_prices(stream, sink, checkpoint).awaitTermination()
    actual = jobs.latest_versions(spark.read.parquet(sink), ["currency_name"])
    expected = currency.latest_currency_prices(spark, source)
    assert_frames_match(actual.select(*expected.columns).toPandas(), expected.toPandas())


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_stream_matches_batch_rollup_except_late_lines(spark, scale, tmp_path):
    source = data_dir(scale)
    landed = land_in_chunks(source, "currency_lines", str(tmp_path))
    sink, checkpoint = f"{tmp_path}/hourly", f"{tmp_path}/_checkpoint"
    stream = jobs.table_stream(spark, str(tmp_path), "currency_lines", files_per_trigger=1)
    jobs.start_hourly_metrics(stream, sink, checkpoint).awaitTermination()
    keys = ["currency_name", "league", "hour"]
    actual = jobs.latest_versions(spark.read.parquet(sink), keys).toPandas()
    batch = currency.hourly_metrics_refresh(spark, source).select(*actual.columns).toPandas()
    late = late_keys(landed)
    lines = landed.drop_duplicates(["payload_id", "line_pos"]).copy()
    lines["hour"] = lines["polled_at"].dt.floor("h").dt.tz_localize(None)
    lines["late"] = [k in late for k in zip(lines["payload_id"], lines["line_pos"])]
    touched = lines[lines["late"]][["currency_type_name", "league", "hour"]].drop_duplicates()
    touched = set(map(tuple, touched.to_numpy()))

    def split(df: pd.DataFrame):
        mask = [tuple(k) in touched for k in df[keys].to_numpy()]
        return df[[not m for m in mask]].reset_index(drop=True), df[mask].reset_index(drop=True)

    clean_actual, late_actual = split(actual)
    clean_batch, late_batch = split(batch)
    assert_frames_match(clean_actual, clean_batch)
    # Groups with late lines: the on-time lines are all there, never more than the whole group.
    on_time = lines[~lines["late"]].groupby(["currency_type_name", "league", "hour"]).size()
    whole = late_batch.set_index(keys)["data_points"]
    for row in late_actual.itertuples():
        key = (row.currency_name, row.league, row.hour)
        assert on_time.get(key, 0) <= row.data_points <= whole[key]


@pytest.mark.parametrize("scale", SCALES)
def test_analytics_stream_writes_each_on_time_line_once(spark, scale, tmp_path):
    source = data_dir(scale)
    landed = land_in_chunks(source, "currency_lines", str(tmp_path))
    sink, checkpoint = f"{tmp_path}/analytics", f"{tmp_path}/_checkpoint"
    stream = jobs.table_stream(spark, str(tmp_path), "currency_lines", files_per_trigger=1)
    jobs.start_analytics(stream, sink, checkpoint).awaitTermination()
    stream = jobs.table_stream(spark, str(tmp_path), "currency_lines", files_per_trigger=1)
    jobs.start_analytics(stream, sink, checkpoint).awaitTermination()
    columns = ["payload_id", "line_pos", "league", "currency_name", "chaos_buy_price", "chaos_sell_price",
               "price_gap_percentage", "market_depth_score", "liquidity_score", "volatility_index"]
    actual = read_partitioned(spark, sink).select(*columns).toPandas()
    assert not actual.duplicated(["payload_id", "line_pos"]).any()
    lines = spark.read.parquet(f"{source}/currency_lines.parquet").dropDuplicates(["payload_id", "line_pos"])
    batch = currency.analytics_rows(lines).select(*columns).toPandas()
    late = late_keys(landed)
    is_late = [k in late for k in zip(batch["payload_id"], batch["line_pos"])]
    on_time = batch[[not x for x in is_late]].reset_index(drop=True)
    got_keys = set(zip(actual["payload_id"], actual["line_pos"]))
    got_on_time = actual[[k not in late for k in zip(actual["payload_id"], actual["line_pos"])]]
    assert_frames_match(got_on_time.reset_index(drop=True), on_time)
    assert got_keys <= set(zip(batch["payload_id"], batch["line_pos"]))


@pytest.mark.parametrize("scale", SCALES)
def test_document_stream_sinks_equal_batch_ingest(spark, scale, tmp_path):
    source = data_dir(scale)
    landed = land_in_chunks(source, "feed_documents", str(tmp_path), chunks=3, redeliver=None)
    folder = str(tmp_path / "out")
    docs = jobs.table_stream(spark, str(tmp_path), "feed_documents", files_per_trigger=1)
    for q in jobs.start_document_ingest(docs, folder):
        q.awaitTermination()
    # Re-deliver documents in a new file and restart on the same checkpoint.
    add_file(str(tmp_path), "feed_documents", landed.iloc[: max(1, len(landed) // 2)], 3)
    docs = jobs.table_stream(spark, str(tmp_path), "feed_documents", files_per_trigger=1)
    for q in jobs.start_document_ingest(docs, folder):
        q.awaitTermination()
    cur = read_partitioned(spark, f"{folder}/currency_quotes").drop("snapshot_date")
    items = read_partitioned(spark, f"{folder}/item_quotes").drop("snapshot_date")
    rejects = read_partitioned(spark, f"{folder}/quarantine").drop("snapshot_date")
    expected_cur = ingest.currency_document_ingest(spark, source)
    expected_items = ingest.item_document_ingest(spark, source)
    expected_rejects = ingest.feed_document_rejects(spark, source)
    assert_frames_match(cur.select(*expected_cur.columns).toPandas(), expected_cur.toPandas())
    assert_frames_match(items.select(*expected_items.columns).toPandas(), expected_items.toPandas())
    assert_frames_match(rejects.select(*expected_rejects.columns).toPandas(), expected_rejects.toPandas())


def restart_result(spark, folder):
    """What the three sinks must hold, from the batch functions."""
    docs = read_table(spark, folder, "feed_archive")
    rows = [("currency", r.doc_id, r.line_pos, "currency", r.league, r.currency_name, r.chaos_equivalent, None)
            for r in ingest.currency_document_quotes(docs).collect()]
    rows += [("item", r.doc_id, r.line_pos, r.feed, r.league, r.item_name, r.chaos_value, None) for r in ingest.item_document_quotes(docs).collect()]
    rows += [("quarantine", r.doc_id, None, r.feed, r.league, None, None, r.reason) for r in rejected_documents(docs).collect()]
    return sorted(map(str, rows))


def test_document_stream_stopped_and_resumed(spark):
    found = jobs.stream_document_ingest_restart(spark, data_dir("sf0.001"), batches=3)
    assert sorted(str(tuple(r)) for r in found.collect()) == restart_result(spark, data_dir("sf0.001"))


def test_document_stream_stopped_between_its_sinks(spark, monkeypatch):
    append, calls = jobs.append_new, []

    def dies_once(*args):
        calls.append(args)
        if len(calls) == 5:  # the second batch has written one of its three sinks
            raise RuntimeError("made up for the test")
        return append(*args)

    monkeypatch.setattr(jobs, "append_new", dies_once)
    monkeypatch.setattr(jobs, "stop_after", lambda query, batches: pytest.raises(Exception, query.awaitTermination))
    found = jobs.stream_document_ingest_restart(spark, data_dir("sf0.001"), batches=3)
    assert len(calls) > 5
    assert sorted(str(tuple(r)) for r in found.collect()) == restart_result(spark, data_dir("sf0.001"))


def files_and_places(spark, sink):
    table = read_partitioned(spark, sink)
    return len(table.inputFiles()), table.select("league", "snapshot_date").distinct().count()


def test_quote_ingest_adds_one_file_to_a_partition(spark, tmp_path):
    source = data_dir("sf0.01")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        jobs.start_quote_ingest(jobs.table_stream(spark, source, "currency_lines"), read_table(spark, source, "currency_detail_lines"),
                                f"{tmp_path}/quotes", f"{tmp_path}/_checkpoint").awaitTermination()
    files, places = files_and_places(spark, f"{tmp_path}/quotes")
    assert files == places > 0


def test_analytics_stream_adds_one_file_to_a_partition(spark, tmp_path):
    jobs.start_analytics(jobs.table_stream(spark, data_dir("sf0.01"), "currency_lines"),
                         f"{tmp_path}/analytics", f"{tmp_path}/_checkpoint").awaitTermination()
    files, places = files_and_places(spark, f"{tmp_path}/analytics")
    assert files == places > 0


def test_an_archive_of_many_files_takes_as_few_batches(spark, tmp_path, monkeypatch):
    read_table(spark, data_dir("sf0.001"), "feed_archive").repartition(12).write.parquet(f"{tmp_path}/feed_archive.parquet")
    monkeypatch.setattr(jobs, "run_folder", lambda session, name: f"{tmp_path}/{name}")
    with setting(spark, "spark.sql.files.openCostInBytes", str(128 << 20)):  # a task for each file
        found = jobs.stream_document_ingest_restart(spark, str(tmp_path), batches=3)
        assert sorted(str(tuple(r)) for r in found.collect()) == restart_result(spark, str(tmp_path))
    commits = [name for name in os.listdir(f"{tmp_path}/document_restart/_checkpoint/commits") if name.isdigit()]
    assert 1 < len(commits) <= 3

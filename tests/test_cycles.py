"""Scheduled cycles against plain Python over the archived documents, and after a stop."""

from __future__ import annotations

import json

import pytest

from pricelake.plans import cycles
from pricelake.sources.tables import read_table
from tests.conftest import data_dir

UNIQUES = ("UniqueWeapon", "UniqueArmour", "UniqueAccessory")


def lines_of(body):
    """The lines of a document, or None if it can't be read."""
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    return value["lines"] if isinstance(value, dict) and isinstance(value.get("lines"), list) else None


def plain_states(rows):
    """(league, cycle_at, task) -> (status, records), without the counts that formulas decide."""
    newest = {}
    for r in sorted(rows, key=lambda r: (r.attempt, r.doc_id)):
        newest.setdefault((r.league, r.cycle_at), {})[r.feed] = lines_of(r.body)
    out = {}
    for cycle, feeds in newest.items():
        currency, gem, card = (feeds.get(f) for f in ("currency", "gem", "card"))
        load = lambda lines: ("error", 0) if lines is None else ("success", len(lines))
        out[*cycle, "currency_data"], out[*cycle, "skill_gems_data"], out[*cycle, "divination_cards_data"] = map(load, (currency, gem, card))
        out[*cycle, "unique_items_data"] = ("success", sum(len(feeds.get(f) or []) for f in UNIQUES))
        held = ("upstream_failed", 0)
        out[*cycle, "transform_currency_analytics"] = held if currency is None else ("success", len(currency))
        out[*cycle, "transform_gems"] = held if gem is None else ("success", len(gem)) if gem else ("error", 0)
        for task, needed in (("transform_currency", [currency]), ("arbitrage_analysis", [currency]), ("transform_market_summary", [currency, gem])):
            status = "upstream_failed" if None in needed else "error" if task == "transform_currency" and not currency else "success"
            out[*cycle, task] = (status, None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_task_states(spark, scale):
    expected = plain_states(read_table(spark, data_dir(scale), "feed_archive").collect())
    found = {tuple(r)[:3]: (r.status, r.records_processed) for r in cycles.scheduled_cycle(spark, data_dir(scale)).collect()}
    assert found.keys() == expected.keys()
    differing = {k: (found[k], v) for k, v in expected.items() if found[k][0] != v[0] or v[1] not in (None, found[k][1])}
    assert not differing
    assert any(n for (_, _, task), (_, n) in found.items() if task == "arbitrage_analysis")
    assert max(n for (_, _, task), (_, n) in found.items() if task == "transform_market_summary") == 10


def test_stopped_and_repeated_batches(spark, tmp_path, monkeypatch):
    folder, store = data_dir("sf0.001"), str(tmp_path / "store")
    with monkeypatch.context() as stopped:  # as if the process died when the quotes were written
        stopped.setattr(cycles, "best_of_group", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cycles.run_cycles(spark, folder, store)
    n = cycles.run_cycles(spark, folder, store)
    states = cycles.cycle_table(spark, store, "run_log")
    assert n == states.select("league", "cycle_at").distinct().count() == states.count() / 9
    quotes = cycles.cycle_table(spark, store, "item_quotes")
    before = quotes.count()
    assert before == quotes.dropDuplicates(["payload_id", "line_pos"]).count() > 0
    assert cycles.run_cycles(spark, folder, store) == 0
    assert cycles.cycle_table(spark, store, "item_quotes").count() == before
    errors = states.filter("status <> 'success'").select("error_message").distinct().collect()
    assert all(r[0] for r in errors)


def test_documents_that_land_later_complete_their_cycle(spark, tmp_path):
    archive = read_table(spark, data_dir("sf0.001"), "feed_archive")
    newest = archive.groupBy().agg({"doc_id": "max"}).first()[0]
    landed, store = str(tmp_path / "landed"), str(tmp_path / "store")
    archive.filter(f"doc_id <> {newest}").write.parquet(f"{landed}/feed_archive.parquet")
    cycles.run_cycles(spark, landed, store)
    archive.filter(f"doc_id = {newest}").write.mode("append").parquet(f"{landed}/feed_archive.parquet")
    assert cycles.run_cycles(spark, landed, store) == 1
    found = sorted(map(str, cycles.cycle_table(spark, store, "run_log").drop("error_message").collect()))
    whole = str(tmp_path / "whole")
    cycles.run_cycles(spark, data_dir("sf0.001"), whole)
    assert found == sorted(map(str, cycles.cycle_table(spark, whole, "run_log").drop("error_message").collect()))

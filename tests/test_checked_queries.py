"""Queries without reference SQL, checked against brute-force Python or against their definitions.

* document parsing: every body decoded with ``json`` and walked in plain Python;
* quarantine reasons: on made-up documents covering every failure;
* league change batches: requests applied one by one to a dict;
* approximate quantiles and distinct counts: within their stated error of the
  exact figures;
* trade picks and the market report: rebuilt from the rows of the queries they
  screen.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.plans import currency, gems, ingest, leagues, reports
from pricelake.sources.feeds import rejected_documents
from tests.conftest import assert_frames_match, data_dir

SCALES = ["sf0.01", "odd"]


def _parquet(scale: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir(scale)}/{table}.parquet")


# ---------------------------------------------------------------- JSON oracle

def _typed(value, kind: str):
    """A JSON value as the given type, or None when absent or of another type."""
    if kind == "str":
        return value if isinstance(value, str) else None
    if kind == "bool":
        return value if isinstance(value, bool) else None
    if isinstance(value, bool):
        return None
    if kind == "int":
        return value if isinstance(value, int) else None
    if kind == "float":
        return float(value) if isinstance(value, (int, float)) else None
    raise ValueError(kind)


def _lines(body):
    """The lines array of a body, or None when the document cannot be read."""
    if body is None:
        return None, None
    try:
        doc = json.loads(body)
    except ValueError:
        return None, None
    if not isinstance(doc, dict) or not isinstance(doc.get("lines"), list):
        return None, None
    return doc, doc["lines"]


def _reason(body) -> str | None:
    if body is None:
        return "no_body"
    try:
        doc = json.loads(body)
    except ValueError:
        return "bad_json"
    if not isinstance(doc, dict):
        return "bad_json"
    if not isinstance(doc.get("lines"), list):
        return "no_lines"
    return None


def _obj(v) -> dict:
    return v if isinstance(v, dict) else {}


def expected_currency_quotes(docs: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for d in docs[docs.feed == "currency"].itertuples():
        doc, lines = _lines(d.body)
        if lines is None:
            continue
        details = doc.get("currencyDetails") if isinstance(doc.get("currencyDetails"), list) else []
        for pos, raw in enumerate(lines):
            line = _obj(raw)
            name = _typed(line.get("currencyTypeName"), "str")
            currency_id = None
            for entry in details:
                entry = _obj(entry)
                if name is not None and _typed(entry.get("name"), "str") == name:
                    currency_id = _typed(entry.get("id"), "int")
            pay, receive = _obj(line.get("pay")), _obj(line.get("receive"))
            chaos = _typed(line.get("chaosEquivalent"), "float")
            rows.append({
                "doc_id": d.doc_id, "line_pos": pos, "league": d.league, "currency_name": name,
                "currency_id": currency_id,
                "chaos_equivalent": 0.0 if chaos is None else chaos,
                "pay_value": _typed(pay.get("value"), "float") or 0.0,
                "receive_value": _typed(receive.get("value"), "float") or 0.0,
                "total_listing_count": (_typed(pay.get("listing_count"), "int") or 0)
                + (_typed(receive.get("listing_count"), "int") or 0),
            })
    return pd.DataFrame(rows, columns=["doc_id", "line_pos", "league", "currency_name", "currency_id",
                                       "chaos_equivalent", "pay_value", "receive_value",
                                       "total_listing_count"])


ITEM_FEEDS = ("gem", "card", "UniqueWeapon", "UniqueArmour", "UniqueAccessory")
ITEM_FIELDS = [("item_name", "name", "str", None), ("chaos_value", "chaosValue", "float", 0.0),
               ("divine_value", "divineValue", "float", 0.0), ("listing_count", "listingCount", "int", 0),
               ("count", "count", "int", 0), ("low_confidence", "lowConfidence", "bool", False),
               ("corrupted", "corrupted", "bool", False), ("gem_level", "gemLevel", "int", None),
               ("gem_quality", "gemQuality", "int", None), ("stack_size", "stackSize", "int", None),
               ("links", "links", "int", None), ("item_level", "levelRequired", "int", None),
               ("variant", "variant", "str", None), ("base_type", "baseType", "str", None)]


def expected_item_quotes(docs: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for d in docs[docs.feed.isin(ITEM_FEEDS)].itertuples():
        _, lines = _lines(d.body)
        if lines is None:
            continue
        for pos, raw in enumerate(lines):
            line = _obj(raw)
            row = {"doc_id": d.doc_id, "line_pos": pos, "feed": d.feed, "league": d.league}
            for out, key, kind, default in ITEM_FIELDS:
                value = _typed(line.get(key), kind)
                row[out] = default if value is None else value
            rows.append(row)
    return pd.DataFrame(rows, columns=ingest.ITEM_OUTPUT)


@pytest.mark.parametrize("scale", SCALES)
def test_currency_document_ingest_matches_json_walk(spark, scale):
    actual = ingest.currency_document_ingest(spark, data_dir(scale)).toPandas()
    expected = expected_currency_quotes(_parquet(scale, "feed_documents"))
    assert len(expected) > 0
    assert_frames_match(actual, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_item_document_ingest_matches_json_walk(spark, scale):
    actual = ingest.item_document_ingest(spark, data_dir(scale)).toPandas()
    expected = expected_item_quotes(_parquet(scale, "feed_documents"))
    assert len(expected) > 0
    assert_frames_match(actual, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_document_rejects_match_json_walk(spark, scale):
    docs = _parquet(scale, "feed_documents")
    actual = ingest.feed_document_rejects(spark, data_dir(scale)).toPandas()
    expected = pd.DataFrame(
        [{"doc_id": d.doc_id, "feed": d.feed, "league": d.league, "http_status": d.http_status,
          "reason": _reason(d.body)} for d in docs.itertuples() if _reason(d.body) is not None],
        columns=["doc_id", "feed", "league", "http_status", "reason"])
    assert_frames_match(actual, expected)


# Made-up documents for the test, one per way a body can fail or pass.
ODD_BODIES = [
    (1, None, "no_body"),
    (2, '{"lines": [{"currencyTypeName": "Orb"', "bad_json"),
    (3, "<html><body>502 Bad Gateway</body></html>", "bad_json"),
    (4, '[{"currencyTypeName": "Orb"}]', "bad_json"),
    (5, '"just text"', "bad_json"),
    (6, "", "bad_json"),
    (7, '{"currencyDetails": []}', "no_lines"),
    (8, '{"lines": null}', "no_lines"),
    (9, '{"lines": {"currencyTypeName": "Orb"}}', "no_lines"),
    (10, '{"lines": "none"}', "no_lines"),
    (11, '{"lines": []}', None),
    (12, '{"lines": [{"currencyTypeName": 7, "chaosEquivalent": "high"}]}', None),
    (13, '{"lines": [1, "x", null, {"currencyTypeName": "Orb"}]}', None),
    (14, '{"lines": "[1,2]"}', "no_lines"),
    (15, '{"lines": [{"currencyTypeName": "Orb"}]} and more', "bad_json"),
    (16, '{"lines": []}{"lines": []}', "bad_json"),
    (17, '{"lines": []}]', "bad_json"),
    (18, '{"lines": []}, null] {}', "bad_json"),
    (19, '{"lines": ["{\\"currencyTypeName\\": \\"Orb\\"}"]}', None),
    (20, '{"lines": [{"currencyTypeName": "Orb", "chaosEquivalent": "NaN", "pay": {"value": "Infinity"}}]}', None),
]


def test_rejects_and_parsing_of_made_up_documents(spark):
    at = datetime(2026, 6, 1, tzinfo=timezone.utc)
    rows = [(doc_id, "currency", "Ember", at, at, 200 if body else 502, body) for doc_id, body, _ in ODD_BODIES]
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("feed", T.StringType()),
        T.StructField("league", T.StringType()), T.StructField("requested_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType())])
    docs = spark.createDataFrame(rows, schema)
    got = {r.doc_id: r.reason for r in rejected_documents(docs).collect()}
    assert got == {doc_id: reason for doc_id, _, reason in ODD_BODIES if reason is not None}
    pdocs = pd.DataFrame(rows, columns=schema.fieldNames())
    assert_frames_match(ingest.currency_document_quotes(docs).toPandas(), expected_currency_quotes(pdocs))
    item_docs = docs.withColumn("feed", F.lit("card"))
    pitems = pdocs.assign(feed="card")
    assert_frames_match(ingest.item_document_quotes(item_docs).toPandas(), expected_item_quotes(pitems))


# ---------------------------------------------------------------- league changes

def expected_league_changes(stored: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    dim = {r["league_name"]: dict(r) for r in stored.to_dict("records")}

    def blank(v) -> bool:
        return v is None or (isinstance(v, float) and math.isnan(v)) or v == ""

    def value(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA else v

    ordered = changes.sort_values(["requested_at", "change_id"])
    for c in ordered.to_dict("records"):
        name = value(c["league_name"])
        if c["action"] == "insert":
            if blank(name) or blank(value(c["display_name"])) or name in dim:
                continue
            active = value(c["is_active"])
            dim[name] = {"league_name": name, "display_name": c["display_name"],
                         "description": value(c["description"]) or "",
                         "is_active": True if active is None else bool(active),
                         "start_date": None, "end_date": None,
                         "created_at": c["requested_at"], "updated_at": c["requested_at"]}
        elif c["action"] == "update":
            sets = {k: value(c[k]) for k in ("display_name", "description", "is_active")}
            sets = {k: v for k, v in sets.items() if v is not None}
            if name not in dim or not sets:
                continue
            dim[name].update(sets)
            dim[name]["updated_at"] = c["requested_at"]
    return pd.DataFrame(list(dim.values()), columns=leagues.LEAGUE_COLUMNS)


@pytest.mark.parametrize("scale", SCALES)
def test_league_changes_apply_matches_sequential_application(spark, scale):
    actual = leagues.league_changes_apply(spark, data_dir(scale)).toPandas()
    expected = expected_league_changes(_parquet(scale, "leagues"), _parquet(scale, "league_changes"))
    for c in ("start_date", "end_date"):
        expected[c] = pd.to_datetime(expected[c]).dt.date
        actual[c] = pd.to_datetime(actual[c]).dt.date
    assert_frames_match(actual, expected)


def test_league_change_batch_replay_keeps_accepted_updates(spark):
    folder = data_dir("odd")
    stored = spark.read.parquet(f"{folder}/leagues.parquet")
    changes = spark.read.parquet(f"{folder}/league_changes.parquet")
    once, rejects = leagues.apply_league_changes(stored, changes)
    updates = changes.filter(changes.action == "update")
    twice, _ = leagues.apply_league_changes(once, updates)
    assert_frames_match(twice.toPandas(), once.toPandas())
    reasons = {r.reason for r in rejects.collect()}
    assert reasons <= {"missing_name", "missing_display_name", "already_exists", "unknown_league",
                       "empty_update"}


# ---------------------------------------------------------------- approximations

def _distinct_currency_lines(scale: str) -> pd.DataFrame:
    return _parquet(scale, "currency_lines").drop_duplicates(["payload_id", "line_pos"])


@pytest.mark.parametrize("scale", SCALES)
def test_price_quantiles_are_within_one_percent_of_rank(spark, scale):
    lines = _distinct_currency_lines(scale).dropna(subset=["chaos_equivalent"])
    actual = reports.price_quantiles_approx(spark, data_dir(scale)).toPandas().set_index("league")
    assert set(actual.index) == set(lines.league.unique())
    for league, group in lines.groupby("league"):
        values = np.sort(group.chaos_equivalent.to_numpy())
        n = len(values)
        assert actual.at[league, "n"] == n
        for col, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            v = actual.at[league, col]
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo <= hi, f"{league} {col}={v} is not a value of the league"
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n, (league, col, v, lo, hi, target)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_names_are_within_five_percent(spark, scale):
    actual = reports.distinct_names_approx(spark, data_dir(scale)).toPandas()
    cur = _parquet(scale, "currency_lines").rename(columns={"currency_type_name": "name"})
    gem = _parquet(scale, "gem_lines")
    expected = []
    for source, df in (("currency", cur), ("gem", gem)):
        for league, group in df.groupby("league"):
            expected.append((source, league, len(group), group.name.dropna().nunique()))
    exp = pd.DataFrame(expected, columns=["source", "league", "rows", "names"]).set_index(["source", "league"])
    got = actual.set_index(["source", "league"])
    assert set(got.index) == set(exp.index)
    for key, row in exp.iterrows():
        assert got.at[key, "rows"] == row["rows"]
        assert abs(got.at[key, "approx_names"] - row["names"]) <= 0.05 * row["names"], key


# ---------------------------------------------------------------- picks and report

@pytest.mark.parametrize("scale", SCALES)
def test_trade_recommendations_pick_first_qualifying_rows(spark, scale):
    folder = data_dir(scale)
    actual = reports.trade_recommendations(spark, folder).toPandas().set_index("type")
    metrics = currency.currency_market_metrics(spark, folder).toPandas()
    lines = _distinct_currency_lines(scale)
    as_of = pd.Timestamp("2026-06-30", tz="UTC")
    recent = lines[lines.polled_at >= as_of - pd.Timedelta(hours=2)][["payload_id", "line_pos"]]
    metrics = metrics.merge(recent, on=["payload_id", "line_pos"])
    expected = {}
    if len(metrics):
        p70 = np.percentile(metrics.listings.dropna().to_numpy(), 70)
        cur = metrics[(metrics.listings > p70) & (metrics.value > 1)]
        if len(cur):
            expected["Currency Trading"] = cur.sort_values(["payload_id", "line_pos"]).iloc[0]
    gem_rows = gems.gem_profit_estimates(spark, folder).toPandas()
    gem_lines = _parquet(scale, "gem_lines")
    gem_recent = gem_lines[gem_lines.polled_at >= as_of - pd.Timedelta(hours=2)][["payload_id", "line_pos"]]
    gem_rows = gem_rows.merge(gem_recent.drop_duplicates(), on=["payload_id", "line_pos"])
    gem_ok = gem_rows[gem_rows.profit_margin > 100]
    if len(gem_ok):
        expected["Gem Leveling"] = gem_ok.sort_values(["payload_id", "line_pos"]).iloc[0]
    cards = _parquet(scale, "card_lines").drop_duplicates(["payload_id", "line_pos"])
    cards = cards[(cards.polled_at >= as_of - pd.Timedelta(hours=2)) & (cards.chaos_value > 10)
                  & (cards.listing_count > 5)]
    if len(cards):
        expected["Card Investment"] = cards.sort_values(["payload_id", "line_pos"]).iloc[0]
    assert set(actual.index) == set(expected)
    for kind, row in expected.items():
        assert (actual.at[kind, "payload_id"], actual.at[kind, "line_pos"]) == (row.payload_id, row.line_pos)
    labels = {"Currency Trading": ("Low", "Steady"), "Gem Leveling": ("Medium", "High"),
              "Card Investment": ("Medium", "Medium")}
    for kind in actual.index:
        assert (actual.at[kind, "risk"], actual.at[kind, "expected_return"]) == labels[kind]


@pytest.mark.parametrize("scale", SCALES)
def test_market_report_combines_stats_and_top_opportunities(spark, scale):
    folder = data_dir(scale)
    report = reports.market_report_run(spark, folder).collect()
    assert len(report) == 1
    stats = reports.market_stats(spark, folder).collect()[0]
    top = reports.top_recent_opportunities(spark, folder).orderBy("rank").collect()
    row = report[0]
    assert row.summaries == stats.summaries
    assert (row.avg_currency_value is None and stats.avg_currency_value is None) or \
        math.isclose(row.avg_currency_value, stats.avg_currency_value)
    assert row.top_items == [t.item_name for t in top]
    assert row.top_percentages == pytest.approx([t.profit_percentage for t in top])

"""Hand-derived edge cases and properties of the formulas, on small rows built here."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.functions.arbitrage import score_arbitrage
from pricelake.functions.common import recent
from pricelake.functions.gems import with_gem_profit
from pricelake.functions.labels import currency_tier, gap_grade, gem_category, price_category
from pricelake.functions.pricing import sparkline_volatility, with_chaos_prices
from pricelake.operators.ranking import page
from pricelake.plans.currency import with_divine_value

SIDE = ("struct<pay_currency_id: bigint, get_currency_id: bigint, value: double, "
        "listing_count: int>")
LINE_SCHEMA = f"line_pos int, chaos_equivalent double, pay {SIDE}, receive {SIDE}"


def _side(pays, gets, value, listings=None):
    return None if value is None else (pays, gets, value, listings)


def lines_df(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], LINE_SCHEMA)


# Pay side, receive side, chaos equivalent -> chaos buy, chaos sell, gap, gap %.
PRICE_CASES = [
    ((7, 22, 0.25), (22, 7, 6.0), 5.0, 4.0, 6.0, 2.0, 40.0),
    ((22, 7, 3.0), (7, 22, 0.5), 5.0, 3.0, 2.0, 1.0, 40.0),
    (None, (22, 7, 6.0), 5.0, 0.0, 6.0, 0.0, 0.0),
    ((7, 1, 0.25), (1, 7, 6.0), 5.0, 5.0, 5.0, 0.0, 0.0),
]


def test_chaos_prices_and_gap(spark):
    rows = [(_side(*p) if p else None, _side(*r), eq) for p, r, eq, *_ in PRICE_CASES]
    df = lines_df(spark, [(eq, p, r) for p, r, eq in rows])
    got = with_chaos_prices(df).orderBy("line_pos").collect()
    for row, (_, _, _, buy, sell, gap, pct) in zip(got, PRICE_CASES):
        assert (row.chaos_buy_price, row.chaos_sell_price) == pytest.approx((buy, sell))
        assert (row.price_gap_absolute, row.price_gap_percentage) == pytest.approx((gap, pct))


# Pay value, receive value, pay listings, receive listings -> spread %, score, low, flagged.
ARBITRAGE_CASES = [
    (0.25, 5, 50, 60, 25, 90, False, True),
    (0.25, 3, 20, 20, -25, 70, False, False),
    (0.25, 5, 10, 100, 25, 40, False, True),
    (0.25, 5, 10, 101, 25, 30, False, True),
    (0.25, 8, 5, 25, 100, 30, False, True),
    (0.25, 5, 5, 26, 25, 20, True, False),
    (0.25, 9, 9, 9, 125, 0, True, False),
    (0.25, 7, 4, 4, 75, 0, True, False),
    (0.25, 4, 0, 0, 0, 10, True, False),
]


def test_arbitrage_vectors(spark):
    rows = [(None, (7, 22, pv, pl), (22, 7, float(rv), rl)) for pv, rv, pl, rl, *_ in ARBITRAGE_CASES]
    # A zero, negative or absent side value drops the row.
    rows += [(None, (7, 22, 0.0, 5), (22, 7, 5.0, 5)), (None, (7, 22, -1.0, 5), (22, 7, 5.0, 5)),
             (None, None, (22, 7, 5.0, 5))]
    got = score_arbitrage(lines_df(spark, rows)).orderBy("line_pos").collect()
    assert len(got) == len(ARBITRAGE_CASES)
    for row, (_, _, _, _, pct, score, low, flagged) in zip(got, ARBITRAGE_CASES):
        assert row.spread_percentage == pytest.approx(pct)
        assert (row.confidence_score, row.is_low_confidence, row.arbitrage_opportunity) == \
            (score, low, flagged)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(
    st.floats(min_value=1e-4, max_value=1e4), st.floats(min_value=1e-4, max_value=1e4),
    st.integers(min_value=0, max_value=500), st.integers(min_value=0, max_value=500)),
    min_size=1, max_size=20))
def test_arbitrage_properties(spark, quotes):
    rows = [(None, (7, 22, pv, pl), (22, 7, rv, rl)) for pv, rv, pl, rl in quotes]
    for row in score_arbitrage(lines_df(spark, rows)).collect():
        assert 0 <= row.confidence_score <= 90
        assert not (row.arbitrage_opportunity and row.is_low_confidence)


# Quoted values: absent-like zeros or prices a market can show (no subnormal floats).
PRICES = st.one_of(st.just(0.0), st.floats(min_value=1e-6, max_value=1e4))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(
    st.sampled_from([7, 22]), PRICES, st.sampled_from([7, 22]), PRICES), min_size=1, max_size=20))
def test_gap_percentage_lies_between_0_and_200(spark, quotes):
    rows = [(1.0, (p, 29 - p, pv, None), (r, 29 - r, rv, None)) for p, pv, r, rv in quotes]
    for row in with_chaos_prices(lines_df(spark, rows)).collect():
        assert 0 <= row.price_gap_percentage <= 200 + 1e-9
        assert row.price_gap_absolute >= 0


# Value, level, corrupted -> profit, margin.
GEM_CASES = [(10.0, 15, False, 5.0, 50.0), (10.0, None, None, 19.0, 190.0), (10.0, 20, False, 0.0, 0.0),
             (10.0, 1, True, 0.0, 0.0), (None, 1, False, 0.0, 0.0)]


def test_gem_profit(spark):
    df = spark.createDataFrame(
        [(i, "Cleave", v, lv, None, c) for i, (v, lv, c, *_) in enumerate(GEM_CASES)],
        "line_pos int, name string, chaos_value double, gem_level int, gem_quality int, corrupted boolean")
    got = with_gem_profit(df).orderBy("line_pos").collect()
    for row, (*_, profit, margin) in zip(got, GEM_CASES):
        assert (row.estimated_profit, row.profit_margin) == pytest.approx((profit, margin))


def test_sparkline_volatility(spark):
    series = [[2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0], [1.0, None, 3.0], [], [5.0], None]
    df = spark.createDataFrame([(i, (s, 0.0) if s is not None else None) for i, s in enumerate(series)],
                               "i int, s struct<data: array<double>, total_change: double>")
    got = [r.v for r in df.orderBy("i").select(sparkline_volatility("s").alias("v")).collect()]
    assert got == pytest.approx([2.0, 0.0, 0.0, 0.0, 0.0])


def test_labels_and_bands(spark):
    df = spark.createDataFrame([("Divine Chaos", "Awakened Curse Support", "Marksman", "")],
                               "a string, b string, c string, d string")
    row = df.select(currency_tier(F.col("a")), gem_category(F.col("b")), gem_category(F.col("c")),
                    gem_category(F.col("d")), currency_tier(F.lit(None).cast("string")),
                    price_category(F.lit(1000.0)), gap_grade(F.lit(10.0), F.lit(51)),
                    gap_grade(F.lit(50.0), F.lit(10))).first()
    assert tuple(row) == ("Premium", "Awakened", "Curse", "Unknown", "Unknown", "Medium Value",
                          "MEDIUM", "NONE")


def test_divine_value(spark):
    rows = spark.createDataFrame([("A", 50.0), ("B", 50.0), ("C", 50.0), ("A", None)],
                                 "league string, chaos_equivalent double")
    rates = spark.createDataFrame([("A", 200.0), ("C", 0.0)], "league string, _rate double")
    got = {(r.league, r.chaos_equivalent): r.divine_value for r in with_divine_value(rows, rates).collect()}
    assert got == {("A", 50.0): 0.25, ("B", 50.0): 50.0, ("C", 50.0): 0.0, ("A", None): 0.0}


def test_cutoff_row_is_kept(spark):
    as_of = datetime(2026, 6, 30, tzinfo=timezone.utc)
    times = [as_of - timedelta(hours=2), as_of - timedelta(hours=2, microseconds=1), as_of + timedelta(hours=1)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, polled_at timestamp")
    assert sorted(r.i for r in recent(df, as_of, "2 hours").collect()) == [0, 2]


def test_pages_are_disjoint_and_complete(spark):
    df = spark.range(101).withColumn("v", (F.col("id") * 7919) % 101)
    order = [F.col("v").desc(), F.col("id").asc()]
    pages = [page(df, order, n, 50).collect() for n in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [50, 50, 1, 0]
    ids = [r.id for p in pages for r in p]
    assert sorted(ids) == list(range(101))
    positions = [r.position for p in pages for r in p]
    assert positions == list(range(1, 102))
    assert math.ceil(101 / 50) == 3

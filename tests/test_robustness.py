"""Results that must not depend on magnitude, infinite prices or the session's time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelake.functions.arbitrage import score_arbitrage
from pricelake.functions.common import round_half_away
from pricelake.plans import arbitrage, reports
from pricelake.sources.tables import currency_lines
from tests.conftest import data_dir


def test_rounding_at_any_magnitude(spark):
    values = [9.5e14, 1e15 + 0.5, 1e300, float("inf"), -2.00005, 1.005, 0.0]
    out = [r.v for r in spark.createDataFrame([(v,) for v in values], "x double").select(
        round_half_away("x", 4).alias("v")).collect()]
    assert out == pytest.approx([9.5e14, 1e15 + 0.5, 1e300, float("inf"), -2.0001, 1.005, 0.0], rel=1e-12)


def test_infinite_prices_are_no_quotes(spark):
    lines = currency_lines(spark, data_dir("sf0.001")).filter("pay.value > 0 and receive.value > 0")
    endless = lines.withColumn("pay", F.col("pay").withField("value", F.lit(float("inf"))))
    assert score_arbitrage(endless).count() == 0 < score_arbitrage(lines).count()


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("query", [arbitrage.arbitrage_day_state, reports.summary_history, reports.data_freshness])
def test_same_rows_in_any_time_zone(spark, query, zone):
    folder = data_dir("sf0.001")
    expected = sorted(map(str, query(spark, folder).drop("latest", "polled_at", "summary_time").collect()))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = sorted(map(str, query(spark, folder).drop("latest", "polled_at", "summary_time").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == expected

"""Item prices over several runs: forecasts that rest on the past alone, alerts that late lines correct, stored opportunities."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from pricelake import config
from pricelake.plans import forecasts, jobs
from pricelake.session import run_folder
from pricelake.sources.sinks import latest_version
from pricelake.streaming.alerts import current_alerts, start_price_alerts
from tests.conftest import data_dir

START = datetime(2026, 6, 1, tzinfo=timezone.utc)
CARDS = "payload_id long, line_pos int, league string, polled_at timestamp, name string, chaos_value double, listing_count int"


def test_forecasts_beat_the_last_close(spark):
    rows = forecasts.price_forecast_run(spark, data_dir("sf0.01")).toPandas()
    assert np.isfinite(rows.predicted_price).all() and (rows.predicted_price > 0).all()
    known = rows[rows.close_price.notna()]

    def error(column):
        return np.abs(np.log(known[column] / known.close_price)).mean()

    assert len(known) > 100 and error("predicted_price") < 0.95 * error("previous_close")


def test_forecasts_rest_on_earlier_dates_only(spark, tmp_path):
    source, cut = data_dir("sf0.001"), datetime(2026, 6, 20, tzinfo=timezone.utc)
    lines = spark.read.parquet(f"{source}/currency_lines.parquet")
    lines.filter(lines.polled_at < cut).write.parquet(f"{tmp_path}/currency_lines.parquet")
    key = ["league", "currency_name", "price_date"]
    both = [forecasts.price_forecast_run(spark, folder).toPandas().set_index(key).predicted_price for folder in (source, str(tmp_path))]
    both = [found[found.index.get_level_values("price_date") < cut.date()].sort_index() for found in both]
    assert len(both[0]) > 0 and list(both[0].index) == list(both[1].index)
    np.testing.assert_allclose(both[0], both[1], rtol=1e-9)


def test_late_lines_add_correct_and_withdraw_alerts(spark):
    folder = run_folder(spark, "alerts_test")

    def land(*lines):
        rows = [(n, 0, "Ember", START + timedelta(hours=hour), "The Wolf", price, None) for n, hour, price in lines]
        spark.createDataFrame(rows, CARDS).coalesce(1).write.mode("append").parquet(f"{folder}/landed")
        cards = spark.readStream.schema(CARDS).parquet(f"{folder}/landed")
        start_price_alerts({"card": cards}, folder).awaitTermination()
        return {(r.payload_id, r.previous_price, r.change_pct) for r in current_alerts(spark, folder).collect()}

    assert land((1, 0, 10.0), (2, 50, 15.0)) == {(2, 10.0, 50.0)}
    assert land((3, 100, 15.5)) == {(2, 10.0, 50.0)}
    assert land((4, 25, 12.0)) == {(4, 10.0, 20.0), (2, 12.0, 25.0)}  # late: adds one and corrects one
    assert land((5, 49, 14.0)) == {(4, 10.0, 20.0)}  # late: a step between withdraws one
    assert land((5, 49, 14.0)) == {(4, 10.0, 20.0)}  # delivered again


@pytest.mark.parametrize("first", ["gems", "others"])
def test_opportunities_of_all_kinds_are_stored_together(spark, first):
    store, data = run_folder(spark, "opportunities_test"), data_dir("sf0.001")
    steps = [jobs.run_gem_opportunities, jobs.run_undervalued_items]
    for run_id, step in enumerate(steps if first == "gems" else steps[::-1], start=1):
        step(spark, data, store, config.REPORT_AS_OF, run_id)
    kinds = {r[0] for r in latest_version(spark, f"{store}/profit_opportunities").select("opportunity_type").distinct().collect()}
    assert "gem" in kinds and len(kinds) > 1
    rows = latest_version(spark, f"{store}/profit_opportunities").count()
    assert jobs.run_undervalued_items(spark, data, store, config.REPORT_AS_OF, 3) == rows  # a repeated run adds nothing
    later = config.REPORT_AS_OF + timedelta(days=2)
    assert jobs.run_undervalued_items(spark, data, store, later, 4) == 0

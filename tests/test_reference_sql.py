"""Each query with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the sf0.01 tables and on the small copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from pricelake.plans import (
    arbitrage, cards, currency, gems, histories, ingest, items, leagues, opportunity_history, reports,
)
from pricelake.plans.oracle import reference_sql
from pricelake.streaming import alerts
from tests.conftest import assert_frames_match, data_dir, run_duckdb

MODULES = [currency, arbitrage, gems, cards, reports, leagues, ingest, histories, opportunity_history, items, alerts]


def query_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    actual = query_function(name)(spark, folder).toPandas()
    expected = run_duckdb(SQL[name], folder)
    assert_frames_match(actual, expected)

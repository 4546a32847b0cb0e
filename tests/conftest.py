"""Shared fixtures: one local Spark session, the test-data folder, and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from pricelake.session import build_session

TABLES = ["currency_lines", "currency_detail_lines", "gem_lines", "card_lines", "unique_lines",
          "feed_documents", "leagues", "league_changes", "currency_catalog", "run_log"]


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'sf0.1') or of the odd-rows copy ('odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-test-"))
    yield session
    session.stop()


def run_duckdb(sql: str, folder: str) -> pd.DataFrame:
    """Run reference SQL over the tables of ``folder``, each registered as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def _missing(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, float) and math.isnan(v)


def _plain(v):
    return v.item() if isinstance(v, np.generic) else v


def _same(a, b, rel: float) -> bool:
    a, b = _plain(a), _plain(b)
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        if not isinstance(a, (list, tuple, np.ndarray)) or not isinstance(b, (list, tuple, np.ndarray)):
            return False
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(list(a), list(b)))
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _cell(v) -> str:
    v = _plain(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    if _missing(v):
        return ""
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 1e15:
            return str(int(v))
        return f"{v:.6g}"
    return str(v)


def _sort_key(df: pd.DataFrame) -> pd.Series:
    """Row text for ordering; floats to 6 significant digits so tiny differences keep the order."""
    cells = [df[c].map(_cell) for c in df.columns]
    key = cells[0]
    for col in cells[1:]:
        key = key + "|" + col
    return key


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, same row multiset (floats compared with a relative tolerance)."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = _normalise(actual)
    e = _normalise(expected)
    if len(a) == 0:
        return
    a = a.assign(_k=_sort_key(a).values).sort_values("_k").drop(columns="_k").reset_index(drop=True)
    e = e.assign(_k=_sort_key(e).values).sort_values("_k").drop(columns="_k").reset_index(drop=True)
    for i in range(len(a)):
        for c in a.columns:
            x, y = a.at[i, c], e.at[i, c]
            assert _same(x, y, rel), f"row {i} column {c}: {x!r} != {y!r}"

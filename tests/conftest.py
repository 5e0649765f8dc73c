"""Shared fixtures: one local Spark session, the table folders and a DuckDB comparator."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from promorank.session import local_session

TABLES = ["customers", "products", "offers", "store_orders", "order_items", "impressions",
          "redemptions", "offer_scores", "drift_log", "run_log", "model_log"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    # Each test session keeps its outputs in a fresh local folder of its own.
    folder = tempfile.mkdtemp(prefix="promorank-tests-")
    session = local_session(cores=8, shuffle_partitions=8, app="promorank-tests", checkpoint_dir=folder)
    yield session


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables beside the scale folders")
    return path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).fetchdf()


def _canon(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.6e}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6,
                        abs_tol: float = 1e-6):
    """Same columns and the same multiset of rows, floats equal within a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(_canon(x) for x in r) for r in actual.itertuples(index=False, name=None)), key=_sort_key)
    e = sorted((tuple(_canon(x) for x in r) for r in expected.itertuples(index=False, name=None)), key=_sort_key)
    for x, y in zip(a, e):
        assert all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)), (x, y)


def compare(df, root: str, sql: str, **tol) -> pd.DataFrame:
    actual = df.toPandas()
    assert_frames_match(actual, run_sql(root, sql), **tol)
    return actual

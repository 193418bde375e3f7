"""Shared fixtures: one local session, the test-data folders and a reference engine."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import pytest

from hydromart.session import build_session

TABLES = ("time_zone", "ref_code", "characteristic", "organization", "monitoring_location",
          "activity", "sample_result", "result_detect_quant_limit", "result_lab_sample_prep",
          "activity_metric", "log_file", "file_listing")


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "hydromart-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return data_dir("odd")


def duck_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if v.__class__.__name__ == "Decimal":
        return round(float(v), 6)
    return v


def _sort_key(row):
    """Order rows by their exact columns first, floats last and coarsely rounded."""
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    approx = tuple(f"{v:.3g}" for v in row if isinstance(v, float))
    return exact + approx


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, root: str):
    """Compare a Spark result with reference SQL: same columns and same multiset of rows."""
    cols, expected = duck_rows(root, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, bad[:5]

"""Shared fixtures: one local session and the folder of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from tickerflow.session import build_session

TABLES = ["hourly_quotes", "price_payloads", "coin_listing", "news_sources", "web_pages",
          "scrape_ledger"]


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tickerflow-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickerflow-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")


def duck_rows(root: str, sql: str):
    """Run ``sql`` in DuckDB with each table of ``root`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _sort_key(row):
    def part(v):
        if v is None:
            return (2, 0.0, "")
        if isinstance(v, bool):
            return (0, float(v), "")
        if isinstance(v, int):
            return (0, float(v), str(v))
        if isinstance(v, float):
            return (0, float(f"{v:.6e}"), "")
        return (1, 0.0, str(v))
    return tuple(part(v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(df, expected_cols, expected_rows, rel=1e-9):
    """Spark DataFrame equals expected rows as a multiset, doubles with tolerance."""
    assert df.columns == list(expected_cols), (df.columns, expected_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(x, y, rel) for x, y in zip(g, w)), (g, w)

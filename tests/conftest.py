"""Shared fixtures: one local session, table folders and a DuckDB checker."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from keyedflow.session import build_session

TABLES = ["text_lines", "rating_events", "profile_updates", "word_lookups",
          "movie_lines", "user_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="keyedflow-test-")
    session = build_session("keyedflow-tests", master="local[8]",
                            shuffle_partitions=8, checkpoint_dir=ckpt, driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame, sorted, in a comparable form."""
    out = [tuple(_norm(x) for x in r) for r in df.collect()]
    return sorted(out, key=repr)


def sql_rows(base: str, sql: str) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in duck(base).sql(sql).fetchall()]
    return sorted(out, key=repr)


def assert_same(df, base: str, sql: str):
    got = rows_of(df)
    want = sql_rows(base, sql)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        bad = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"first differences: {bad}")

"""Shared fixtures: one Spark session, DuckDB views over the test tables, and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from shoplens.session import build_session

TABLES = ["app_log_lines", "binlog_entries", "sale_detail_daycount", "search_requests", "search_dictionary"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app_name="shoplens-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-tests-"))
    yield session


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer():
            return int(value)
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return _normal(float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _normal(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_normal(v) for v in r) for r in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_normal(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows (columns matched by name)."""
    cols, got = spark_rows(df)
    want_cols, want = sql_rows(con, sql)
    assert sorted(cols) == sorted(want_cols), (cols, want_cols)
    order = [want_cols.index(c) for c in cols]
    want = [tuple(r[i] for i in order) for r in want]
    a, b = sorted(got, key=repr), sorted(want, key=repr)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {list(sa - sb)[:5]}; only in SQL: {list(sb - sa)[:5]}"
        )

"""Shared fixtures: one local Spark session, the test table folders, and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from layerline.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, driver_memory="8g")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="layerline-test-ck-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(DATA_DIR, "sf0.001")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, bool | int | str | dt.date | dt.datetime):
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, list | tuple):
        return tuple(_norm(v) for v in value)
    return value


def normalized_rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duckdb_rows(folder: str, sql: str) -> list:
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected_rows):
    got = normalized_rows(spark_df.collect())
    want = normalized_rows(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"

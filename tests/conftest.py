"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUT_TABLES = ["portal_pages", "fallback_urls", "file_fetches", "enrollment_raw", "teacher_raw"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="sheetmart-test-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return f"{_data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = f"{_data_root()}/../odd"
    if not os.path.isdir(path):
        path = f"{_data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-row folder beside the data folders")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per input table of the folder."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        p = f"{data_dir}/{t}.parquet"
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "as_tuple") and not isinstance(v, (str, bytes)):
        return str(v)
    return v


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_as_sql(df, sql: str, data_dir: str) -> None:
    """The DataFrame holds exactly the rows (and columns) the SQL states."""
    rel = duck(data_dir).sql(sql)
    assert df.columns == rel.columns
    got = sorted_rows(df.collect())
    exp = sorted_rows(rel.fetchall())
    assert len(got) == len(exp)
    assert got == exp

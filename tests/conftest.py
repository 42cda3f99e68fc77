"""Shared fixtures: one local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

#: Python workers import the library from here, wherever the tests are started.
REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [REPO, os.environ.get("PYTHONPATH")]))

FEED_TABLES = ["parcel_deliveries", "consent_events", "delivery_json_lines", "consent_json_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the test tables", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lockerlake-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("lockerlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the feed tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None) if value.utcoffset() is None else (value - value.utcoffset()).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted tuples, timestamps as naive UTC."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Rows of a DuckDB query as sorted tuples, timestamps as naive UTC."""
    return sorted((tuple(_norm(v) for v in r) for r in duck(data_dir).execute(sql).fetchall()), key=repr)


def assert_same_rows(df, data_dir: str, sql: str, columns: list[str] | None = None):
    got = rows_of(df)
    want = sql_rows(data_dir, sql)
    if columns is not None:
        assert df.columns == columns
    assert len(got) == len(want), (len(got), len(want))
    assert got == want

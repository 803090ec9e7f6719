"""Shared fixtures: one local Spark session, data folders and a DuckDB oracle runner."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="changeflow-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("changeflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small tables with NULLs, repeated rows and repeated keys (skipped when absent)."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each Parquet table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0,)
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, float):
        return (1, float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return (1, float(f"{float(v):.9g}"))
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if isinstance(v, (dt.datetime, dt.date, int, str)):
        return (1, v)
    return (1, str(v))


def normalized(rows) -> Counter:
    """Rows as a multiset of tuples with floats rounded to 9 significant digits."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, expected_rows, columns: list[str] | None = None) -> None:
    """The Spark result and the expected rows hold the same multiset of rows."""
    got = spark_df.collect()
    if columns is not None:
        assert spark_df.columns == columns
    a, b = normalized(got), normalized(expected_rows)
    missing = b - a
    extra = a - b
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected_rows)} expected; "
        f"missing {list(missing.items())[:3]}; unexpected {list(extra.items())[:3]}")

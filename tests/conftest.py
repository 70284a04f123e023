"""Shared fixtures: a local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and odd tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-"))
    return session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def normal(value):
    """A comparable form of a result value (rows, lists, structs, decimals, floats)."""
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize())
    if hasattr(value, "asDict"):
        return normal(value.asDict())
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def rows_of(df) -> list:
    return sorted(repr(normal(tuple(r))) for r in df.collect())


def sql_rows(con, sql: str) -> list:
    return sorted(repr(normal(tuple(r))) for r in con.sql(sql).fetchall())

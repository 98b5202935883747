"""Shared fixtures: one local Spark session and DuckDB views over the test extracts.

The folder holding the scale-factor folders comes from TEST_DATA_DIR, which
must be set; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from roadstats.session import build_session
from roadstats.sources.tables import SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("roadstats-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh scratch folder per test (never cleared by the tests)."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def make(spark, table: str, rows: list[dict]):
    """A DataFrame of extract ``table`` from partial rows; missing columns are NULL."""
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)

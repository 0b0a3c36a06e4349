"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import functools
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

ENVELOPE_TABLES = ("pool_envelopes", "flow_envelopes", "subnet_envelopes", "transfer_envelopes", "yield_envelopes")
INGEST_TABLES = ("api_pages", "fetch_runs", "endpoint_registry")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="snapline-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("snapline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in ENVELOPE_TABLES + INGEST_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf):
    con = connect(sf)
    yield con
    con.close()


@pytest.fixture(scope="session")
def all_tables():
    """A connection to the landed tables of a scale, opened once."""
    return functools.cache(lambda scale: connect(data_dir(scale)))

"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from carespark.sources.export import EXPORT_TABLES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="carespark-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("carespark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ansi.enabled", "true")
        # A zone far from UTC shows that no step depends on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="carespark-run-")


def duck_over(export_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the export's tables as views."""
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{export_dir}/{t}.parquet')")
    return con


def _norm(v):
    return round(v, 9) if isinstance(v, float) else v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def as_sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)

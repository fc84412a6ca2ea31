"""Shared fixtures: one local session, the test tables folder, small tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("plaza-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture
def scratch() -> str:
    """A new folder for this test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def make_tables(spark, scratch):
    """Write small tables (name -> list of row tuples) and return their folder.

    Tables not given are written empty, so every job finds all its inputs.
    """
    from plaza.sources.schemas import TABLE_SCHEMAS

    def make(**tables) -> str:
        folder = tempfile.mkdtemp(prefix="tables-", dir=scratch)
        for name, schema in TABLE_SCHEMAS.items():
            rows = tables.get(name, [])
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return make


@pytest.fixture
def round_plans(monkeypatch) -> list[str]:
    """The plans of all tables that jobs write for their rounds, as text."""
    from plaza.session import RoundTables
    plans, keep = [], RoundTables.keep

    def noted(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(self, df)

    monkeypatch.setattr(RoundTables, "keep", noted)
    return plans

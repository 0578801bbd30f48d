"""Shared fixtures: one local Spark session and a DuckDB connection over the same exports."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from seatwise.session import build_session
from seatwise.sources.tables import LOG_NAMES, TABLE_NAMES

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="seatwise-test-")
    s = build_session(
        "local[8]", "seatwise-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="seatwise-out-")


_DUCK = {}


def duck_for(folder: str):
    """A DuckDB connection with every export of ``folder`` as a view of its name."""
    if folder not in _DUCK:
        con = duckdb.connect()
        for name in (*TABLE_NAMES, *LOG_NAMES):
            p = os.path.join(folder, f"{name}.parquet")
            if os.path.exists(p):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
        _DUCK[folder] = con
    return _DUCK[folder]

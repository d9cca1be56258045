"""Shared fixtures: one local Spark session for the whole run, the test-data folder from
``TEST_DATA_DIR`` and DuckDB views over the same source tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers started by Spark import the library from here too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="lendmart-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from lendmart.session import local_session

    session = local_session("lendmart-tests", cores="4", shuffle_partitions=4, extra={
        "spark.lendmart.warehouse.dir": f"{scratch}/warehouse",
        "spark.sql.warehouse.dir": f"{scratch}/spark-warehouse",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


def duckdb_over(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con

"""Shared fixtures: one local Spark session, the test tables and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["transactions_raw", "tx_messages", "bank_customers_raw", "churn_requests",
          "diabetes_features", "eval_predictions", "tx_fraud_labels"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vigil-tests-")
    session = (SparkSession.builder.master("local[4]").appName("vigil-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def normalise(rows, digits: int = 9):
    """Rows as sortable tuples with rounded floats, for multiset comparison."""
    import math
    from decimal import Decimal

    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, digits)
        if isinstance(v, Decimal):
            return round(float(v), 2)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, duck_rel, digits: int = 9):
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(duck_rel.fetchall(), digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want

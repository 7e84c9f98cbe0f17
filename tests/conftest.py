"""Shared fixtures: one local Spark session and the test dataset folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1
datasets; it has no default.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    builder = (SparkSession.builder.master("local[*]").appName("riskwise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck_factory():
    import duckdb

    def make(base: str):
        con = duckdb.connect()
        for t in ("fraud_txn", "ip_country", "card_txn", "score_log", "score_attribution"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
        return con
    return make


def _norm(v):
    if isinstance(v, float):
        return None if v != v else v
    return v


def rows_close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            u, v = _norm(u), _norm(v)
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False
                elif abs(u - v) > max(abs_tol, rel * max(abs(u), abs(v))):
                    return False
            elif u != v:
                return False
    return True


def sort_rows(rows):
    def key(r):
        return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in r)
    return sorted([tuple(r) for r in rows], key=key)


@pytest.fixture(scope="session")
def same_rows():
    def check(spark_rows, duck_rows):
        a, b = sort_rows(spark_rows), sort_rows(duck_rows)
        assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
        assert rows_close(a, b), f"first rows differ: {a[:2]} vs {b[:2]}"
    return check

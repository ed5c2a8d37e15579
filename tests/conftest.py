from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
FLEET_VIEWS = ("vehicles", "drivers", "routes", "shipments", "payments", "maintenance",
               "maintenance_changes", "shipment_status_log", "dispatch_requests",
               "depot_links", "facts", "business_limits")


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, sf)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("convoy-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="convoy-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def duck():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(base: str) -> duckdb.DuckDBPyConnection:
        if base not in cache:
            con = duckdb.connect()
            for name in FLEET_VIEWS:
                path = os.path.join(base, f"{name}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
            cache[base] = con
        return cache[base]

    return connect


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    got_rows = [tuple(r) for r in spark_df.collect()]
    want_rows = con.execute(sql).fetchall()
    want_cols = [d[0] for d in con.description]
    assert list(spark_df.columns) == want_cols
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got_rows] == \
               [tuple(_norm(v) for v in r) for r in want_rows]
    assert normalized_rows(got_rows) == normalized_rows(want_rows)

"""Shared fixtures: one local Spark session and a DuckDB runner for reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from matterlens.schema import TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")

# Python workers import the package from here, wherever the tests are started.
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
MEDIUM = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("matterlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matterlens-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh output folder for one test."""
    return tempfile.mkdtemp(prefix="matterlens-test-", dir="/tmp")


def plan_of(df) -> str:
    """The physical plan that Spark starts a query with."""
    return df._jdf.queryExecution().executedPlan().toString()


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB over the raw tables of a folder, registered as views."""
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_rows(df, names: list[str], expected: list[tuple], ordered: bool = False) -> None:
    """Compare a Spark DataFrame with reference rows: columns, row count and values."""
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    if not ordered:
        got = sorted(got, key=lambda r: _key(tuple(_norm(x) for x in r)))
        expected = sorted(expected, key=lambda r: _key(tuple(_norm(x) for x in r)))
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for name, a, b in zip(names, g, e):
            assert _close(a, b), f"column {name}: {a!r} != {b!r}\n got row {g}\n want row {e}"

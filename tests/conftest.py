"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB checker."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set", allow_module_level=True)
    return Path(value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return _data_dir()


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="zonalytics-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("zonalytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("zonalytics.output.dir", f"{scratch}/outputs")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_equal(actual, expected, rel=1e-9, abs_tol=1e-9) -> tuple[bool, str]:
    """Multiset equality of two row lists with a float tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""


@pytest.fixture(scope="session")
def duck():
    """DuckDB connection factory with the tables of a folder registered as views."""
    import duckdb

    def connect(root: str):
        con = duckdb.connect()
        for f in Path(root).glob("*.parquet"):
            con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
        return con

    return connect


@pytest.fixture(scope="session")
def check(spark, duck):
    """Compares a job's rows with its brute-force SQL on the same folder."""

    def run(job, sql, root, rel=1e-9, abs_tol=1e-9):
        actual = [tuple(r) for r in job(spark, root).collect()]
        expected = duck(root).execute(sql).fetchall()
        ok, why = rows_equal(actual, expected, rel, abs_tol)
        assert ok, why
        return actual

    return run

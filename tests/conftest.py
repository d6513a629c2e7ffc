"""Shared fixtures: one local Spark session, the test tables and a DuckDB helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["listings", "listing_json", "listing_documents", "unit_panel", "forecasts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("quadra-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="quadra-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def workdir() -> str:
    return tempfile.mkdtemp(prefix="quadra-test-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _blank(v) -> bool:
    if v is None:
        return True
    if isinstance(v, float) and math.isnan(v):
        return True
    return str(v) in ("NaT", "<NA>", "nan", "None")


def _key(v) -> str:
    if _blank(v):
        return ""
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float)) or hasattr(v, "dtype"):
        try:
            return f"{float(v):.6g}"
        except (TypeError, ValueError):
            pass
    if hasattr(v, "year"):
        return str(pd.Timestamp(v))
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str([_key(x) for x in v])
    return str(v)


def _same(a, b, tol: float) -> bool:
    if _blank(a) or _blank(b):
        return _blank(a) and _blank(b)
    if hasattr(a, "year") or hasattr(b, "year"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if hasattr(a, "__len__") and not isinstance(a, str):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    try:
        fa, fb = float(a), float(b)
    except (TypeError, ValueError):
        return str(a) == str(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))


def assert_frames_match(got: pd.DataFrame, exp: pd.DataFrame, tol: float = 1e-6) -> None:
    """Same columns, same multiset of rows (order ignored), doubles within ``tol``."""
    cols = list(got.columns)
    assert list(exp.columns) == cols
    assert len(got) == len(exp)

    def order(df):
        k = pd.DataFrame({c: df[c].map(_key) for c in cols})
        return df.iloc[k.sort_values(cols).index].reset_index(drop=True)

    g, e = order(got), order(exp)
    for c in cols:
        for i, (a, b) in enumerate(zip(g[c], e[c])):
            assert _same(a, b, tol), f"{c}[{i}]: {a!r} != {b!r}"

"""Shared fixtures: one local Spark session, the test-table folders and a SQL comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

TABLES = ("access_log", "airlines", "corpus_lines", "customer", "embeddings", "flights",
          "impressions", "lineitem", "messages", "movies", "nation", "neighborhoods", "orders",
          "parking", "part", "purchases", "raters", "ratings", "supplier")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    checkpoint = tempfile.mkdtemp(prefix="quarry-test-checkpoint-")
    session = (SparkSession.builder.master("local[4]").appName("quarry-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", checkpoint)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", checkpoint)
    yield session
    session.stop()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small():
    """The smallest scale of the test tables."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(df, folder: str, sql: str, digits: int = 6, ordered: bool = False):
    """The DataFrame has the same columns and the same multiset (or sequence) of rows as the
    SQL run by DuckDB over the folder's tables; floats compared to ``digits`` places."""
    names, expected = duckdb_rows(folder, sql)
    assert df.columns == names, (df.columns, names)
    got = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    want = [tuple(_norm(v, digits) for v in r) for r in expected]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)

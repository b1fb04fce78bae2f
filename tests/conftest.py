"""Shared fixtures: one local Spark session, DuckDB views over the same tables, comparison helpers."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "films", "film_links", "film_ratings", "people", "questions", "question_vectors",
    "web_pages", "chat_turns", "chat_replies", "array_pairs",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tabvec-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tabvec-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir('0.01')}/{t}.parquet')")
    return con


def _norm(v, digits=12):
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return str(v)
        return float(f"{v:.{digits}g}") if v else 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def bag(rows, digits=12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_bag(spark_df, duck_con, sql, digits=12):
    got = spark_df.collect()
    want = duck_con.execute(sql).fetchall()
    cols = spark_df.columns
    dcols = [d[0] for d in duck_con.description]
    assert cols == dcols, (cols, dcols)
    g, w = bag(got, digits), bag(want, digits)
    if g != w:
        only_g = list((g - w).items())[:5]
        only_w = list((w - g).items())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(want)}; only spark {only_g}; only duckdb {only_w}")

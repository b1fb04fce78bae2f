"""Evenly spaced series, sine, and parameterized SQL."""

from __future__ import annotations

import math

from tabvec.functions.series import linspace, sine
from tabvec.sources.sql import run_sql


def test_linspace_and_sine(spark):
    pts = linspace(spark, 0.0, 10.0, 100, num_partitions=4).select("i", "x", sine("x").alias("y")).orderBy("i").collect()
    assert len(pts) == 100 and pts[0].x == 0.0 and pts[-1].x == 10.0
    assert abs(pts[1].x - 10 / 99) < 1e-12
    assert abs(pts[-1].y - math.sin(10.0)) < 1e-12 and abs(pts[-1].y + 0.544021) < 1e-6


def test_run_sql_binds_parameters(spark):
    df = spark.createDataFrame([(25,), (32,), (18,), (47,), (29,)], "age int")
    got = run_sql(spark, "SELECT avg(age) AS m, count_if(age > :limit) AS n FROM ages", {"ages": df}, {"limit": 30}).first()
    assert got.m == 30.2 and got.n == 2

"""Sampled numeric series: evenly spaced points and functions of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def linspace(spark: SparkSession, start: float, stop: float, n: int, num_partitions: int | None = None) -> DataFrame:
    """(i bigint, x double): ``n`` evenly spaced values from ``start`` to ``stop``, both ends
    included (the last value is exactly ``stop``). Generated in parallel with ``spark.range``."""
    if n < 1:
        return spark.range(0).select(F.col("id").alias("i"), F.lit(0.0).alias("x")).limit(0)
    step = (stop - start) / (n - 1) if n > 1 else 0.0
    ids = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    x = F.when(F.col("id") == n - 1, F.lit(float(stop))).otherwise(F.lit(float(start)) + F.col("id") * F.lit(step))
    return ids.select(F.col("id").alias("i"), x.alias("x"))


def sine(c: Column | str) -> Column:
    """Sine of a column in radians."""
    return F.sin(F.col(c) if isinstance(c, str) else c)

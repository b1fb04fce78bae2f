"""Parameterized Spark SQL over DataFrames registered as temporary views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, sql: str, views: Mapping[str, DataFrame], args: Mapping[str, object] | None = None) -> DataFrame:
    """Register ``views`` under their names and run ``sql`` with named parameters (``:name``).
    Parameters are bound as literals by the parser, never spliced into the text."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))

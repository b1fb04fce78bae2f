"""Cutting lineage by writing an intermediate result to the shared folder.

Used before a result is read more than once (a count and a join, two sinks) and before any
step with side effects (model calls), so that nothing upstream is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabvec.workspace import run_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh run folder and return it read back."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

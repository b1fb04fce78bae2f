"""Jobs over ``array_pairs (pair_id, a array<bigint>, b array<double>)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.functions.arrays import array_mean, array_product, array_std_pop, array_sum, dot, same_length
from tabvec.sources.tables import read_table


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "array_pairs")


def columns_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per position of each pair of equal-length, non-empty arrays."""
    pairs = _pairs(spark, data_dir).filter(same_length("a", "b") & (F.size("a") > 0))
    zipped = pairs.select("pair_id", F.posexplode(F.arrays_zip("a", "b")).alias("pos", "ab"))
    return zipped.select(
        "pair_id", F.col("pos").cast("int").alias("pos"),
        F.col("ab.a").alias("a"), F.col("ab.b").alias("b"),
    )


def array_add(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir).select(
        "pair_id", array_sum("a", "b").alias("sum"), same_length("a", "b").alias("ok")
    )


def array_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir).select(
        "pair_id", array_product("a", "b").alias("product"), same_length("a", "b").alias("ok")
    )


def array_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    means = _pairs(spark, data_dir).select(
        "pair_id", "a", "b", array_mean("a").alias("a_mean"), array_mean("b").alias("b_mean")
    )
    return means.select(
        "pair_id",
        "a_mean", array_std_pop("a", F.col("a_mean")).alias("a_std"),
        "b_mean", array_std_pop("b", F.col("b_mean")).alias("b_std"),
    )


def dot_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir).select("pair_id", dot("a", "b").alias("dot"))


_PAIRED = "(a IS NOT NULL AND b IS NOT NULL AND len(a) = len(b))"

COLUMNS_TO_ROWS_SQL = f"""
SELECT pair_id, CAST(i - 1 AS INTEGER) AS pos, a[i] AS a, b[i] AS b
FROM (SELECT pair_id, a, b, unnest(range(1, len(a) + 1)) AS i FROM array_pairs
      WHERE {_PAIRED} AND len(a) > 0) t
"""
ARRAY_ADD_SQL = f"""
SELECT pair_id,
       CASE WHEN {_PAIRED} THEN list_transform(range(1, len(a) + 1), lambda i: CAST(a[i] AS DOUBLE) + b[i]) END AS sum,
       coalesce({_PAIRED}, false) AS ok
FROM array_pairs
"""
ARRAY_MULTIPLY_SQL = f"""
SELECT pair_id,
       CASE WHEN {_PAIRED} THEN list_transform(range(1, len(a) + 1), lambda i: CAST(a[i] AS DOUBLE) * b[i]) END AS product,
       coalesce({_PAIRED}, false) AS ok
FROM array_pairs
"""
_USABLE = "({x} IS NOT NULL AND len({x}) > 0 AND list_count({x}) = len({x}))"
ARRAY_MEAN_STD_SQL = f"""
SELECT pair_id,
  CASE WHEN {_USABLE.format(x='a')} THEN list_avg(list_transform(a, lambda x: CAST(x AS DOUBLE))) END AS a_mean,
  CASE WHEN {_USABLE.format(x='a')} THEN list_stddev_pop(list_transform(a, lambda x: CAST(x AS DOUBLE))) END AS a_std,
  CASE WHEN {_USABLE.format(x='b')} THEN list_avg(b) END AS b_mean,
  CASE WHEN {_USABLE.format(x='b')} THEN list_stddev_pop(b) END AS b_std
FROM array_pairs
"""
DOT_PRODUCT_SQL = f"""
SELECT pair_id,
  CASE WHEN {_PAIRED} AND list_count(a) = len(a) AND list_count(b) = len(b)
       THEN list_reduce(list_prepend(0.0::DOUBLE,
                list_transform(range(1, len(a) + 1), lambda i: CAST(a[i] AS DOUBLE) * b[i])), lambda x, y: x + y)
  END AS dot
FROM array_pairs
"""

"""The raw tables the jobs receive, with their declared schemas.

Reading with a declared schema (instead of inferring one) keeps types stable across files
and lets the Parquet reader prune columns and push filters from the first job stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "films": T.StructType([
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "film_links": T.StructType([
        T.StructField("movieId", T.LongType()),
        T.StructField("imdbId", T.StringType()),
        T.StructField("tmdbId", T.LongType()),
    ]),
    "film_ratings": T.StructType([
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]),
    "people": T.StructType([
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]),
    "questions": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("Score", T.LongType()),
        T.StructField("View_Count", T.LongType()),
        T.StructField("creation_date", T.TimestampType()),
    ]),
    "question_vectors": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.StringType())),
    ]),
    "web_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "chat_turns": T.StructType([
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("content", T.StringType()),
    ]),
    "chat_replies": T.StructType([
        T.StructField("reply_id", T.LongType()),
        T.StructField("conv_id", T.LongType()),
        T.StructField("response", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "array_pairs": T.StructType([
        T.StructField("pair_id", T.LongType()),
        T.StructField("a", T.ArrayType(T.LongType())),
        T.StructField("b", T.ArrayType(T.DoubleType())),
    ]),
    "search_queries": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_in_file_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with a ``_file_order`` struct (file path, row index) that sorts rows as stored."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.withColumn(
        "_file_order",
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )

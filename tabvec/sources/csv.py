"""Headed CSV readers for exported tables (double-quoted fields, quotes doubled inside).

Both readers parse multi-line quoted fields, keep blanks around values, and tell an empty
quoted field (``""``, an empty string) from an empty unquoted field (null): Spark's default
null marker is the empty string, which would turn both into null, so the null marker is set
to a control character that exported text does not contain.

Quoted fields may hold line breaks, so a file is read whole by one task (a line-based split
could cut a record); exports written as many part files are still read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NULL_MARKER = "\u0000"


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Every column a string, named by the header; values unchanged."""
    return _reader(spark).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Types inferred from the values; whole-number columns are widened to bigint so that a
    file whose ids happen to fit in 32 bits reads with the same schema as one whose ids do not.

    Inference is an extra pass over the input; ``sampling_ratio`` < 1 infers from a sample,
    which is faster on very large exports but may miss a rare value of another type."""
    df = _reader(spark).option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(path)
    return df.select(*[
        F.col(f.name).cast("bigint").alias(f.name) if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
        else F.col(f.name)
        for f in df.schema.fields
    ])

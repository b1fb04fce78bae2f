"""Exported vector records: validation, dimension checks and JSON rendering.

Records arrive as ``(id string, embedding array<string>)``, the shape of the JSON-lines export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal or scientific number ('1e-05' yes; 'nan', 'inf', '' and hex floats no).
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_ID = r"^[+-]?[0-9]+$"
# Characters of plain numbers, blanks and the ',' used to join a vector's elements. A string
# of only these characters that the float parser accepts is exactly a NUMBER with blanks
# around it: the parser's other forms ('NaN', 'Infinity', '1.5d', '0x1p3') need other letters.
NUMBER_CHARS = r"^[0-9eE+\-. ,]*$"

EXPORT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.StringType())),
])


def tag_records(records: DataFrame, dimensions: int = 768) -> DataFrame:
    """Per record: parsed ``vec_id`` (bigint), ``vector`` (array<float>) and ``reason`` — null when
    the record is usable, else the first failing check: 'id', 'null', 'dimension' or 'element'.

    Elements are checked with whole-array expressions (one character scan of the joined
    elements, an array cast, null and range checks), which stay in generated code instead of
    evaluating a lambda per element."""
    id_text = F.trim(F.col("id"))
    vec_id = F.when(id_text.rlike(INTEGER_ID), id_text.try_cast("bigint"))
    vector = F.col("embedding").try_cast(T.ArrayType(T.FloatType()))
    inf = F.lit(float("inf")).cast("float")
    parsed = F.size(F.array_compact(vector)) == F.size(vector)
    finite = (F.array_max(vector) < inf) & (F.array_min(vector) > -inf)
    plain = F.array_join("embedding", ",").rlike(NUMBER_CHARS)
    reason = (
        F.when(vec_id.isNull(), F.lit("id"))
        .when(F.col("embedding").isNull(), F.lit("null"))
        .when(F.size("embedding") != dimensions, F.lit("dimension"))
        .when(~(plain & parsed & finite), F.lit("element"))
    )
    return records.select(
        "id", "embedding", vec_id.alias("vec_id"), vector.alias("vector"), reason.alias("reason")
    )


def valid_vectors(tagged: DataFrame) -> DataFrame:
    """One row per id whose usable records all hold the same vector: (id bigint, embedding
    array<float>). Exact repeats count once; an id with two different vectors is a conflict."""
    usable = tagged.filter(F.col("reason").isNull())
    per_id = usable.groupBy("vec_id").agg(
        F.min("vector").alias("lo"), F.max("vector").alias("hi")
    )
    return per_id.filter(F.col("lo") == F.col("hi")).select(
        F.col("vec_id").alias("id"), F.col("lo").alias("embedding")
    )


def quarantine(tagged: DataFrame) -> DataFrame:
    """Records that cannot be used, with their reason; conflicting ids get reason 'conflict'."""
    usable = tagged.filter(F.col("reason").isNull())
    conflicts = (
        usable.groupBy("vec_id").agg(F.min("vector").alias("lo"), F.max("vector").alias("hi"))
        .filter(F.col("lo") != F.col("hi")).select("vec_id")
    )
    bad = tagged.filter(F.col("reason").isNotNull()).select("id", "embedding", "reason")
    clashing = usable.join(conflicts, "vec_id", "left_semi").select(
        "id", "embedding", F.lit("conflict").alias("reason")
    )
    return bad.unionByName(clashing)


def dimension_counts(records: DataFrame) -> DataFrame:
    """Rows per vector length; null vectors form their own row with dimension null."""
    dim = F.when(F.col("embedding").isNotNull(), F.size("embedding")).cast("int")
    return records.groupBy(dim.alias("dimension")).agg(F.count(F.lit(1)).alias("n_rows"))


def to_export_json(vectors: DataFrame) -> DataFrame:
    """(id, record): the export's JSON line, id and every element written as strings."""
    record = F.to_json(F.struct(
        F.col("id").cast("string").alias("id"),
        F.transform("embedding", lambda x: x.cast("string")).alias("embedding"),
    ))
    return vectors.select("id", record.alias("record"))

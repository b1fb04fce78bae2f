"""Turning raw documents into packed training windows, one stage after another.

Every stage takes the documents that its predecessor kept and returns documents with the same
columns; the last returns the packed pieces. `run` writes each stage's result to the shared
folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.llm.language import fit, identify
from tabvec.llm.near_duplicates import link_near_duplicates
from tabvec.llm.packing import pack
from tabvec.llm.repeated_bytes import remove_repeated_bytes
from tabvec.llm.source_mix import mix_sources
from tabvec.operators.materialize import materialize

SURE = 0.8  # chance of no language above which a text goes


def keep_written_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language: texts without letters, and such as the network surely takes for
    numbers, signs or tokens. Short sentences around a token are less sure than ``SURE`` and stay.

    Of rows with one id, one stays, so that later stages can tell documents by their ids.
    """
    net = fit(docs, "text", "lang", "doc_id", others=1500)
    judged = identify(docs, net)
    return judged.where((F.col("lang_pred") != "und") | F.col("lang_score").between(1e-9, SURE)).select(docs.columns).dropDuplicates(["doc_id"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = link_near_duplicates(docs).where("id <> component").select(F.col("id").alias("doc_id"))
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut text that stands earlier in the corpus; documents of which nothing is left go.

    Characters that a cut divides are dropped.
    """
    found = remove_repeated_bytes(docs).select(
        F.col("id").alias("doc_id"), F.col("spans").alias("_spans"), F.col("kept").alias("_kept"))
    whole = F.regexp_replace(F.make_valid_utf8(F.col("_kept").cast("string")), "\ufffd", "")
    text = F.when(F.size("_spans") == 0, F.col("text")).otherwise(whole)
    return docs.join(found, "doc_id").withColumn("text", text).where("length(trim(text)) > 0").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources stand in their target proportions."""
    copies = mix_sources(docs).where("copies > 0").select(F.col("id").alias("doc_id"), F.col("copies").alias("_copies"))
    return docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into windows of 1,024 tokens."""
    return pack(docs)


STAGES = [
    ("language", keep_written_language),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_text", cut_repeated_text),
    ("source_mix", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

"""Text jobs: stored web pages to documents, and question bodies to chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.operators.text import chunk_documents as chunk_rows
from tabvec.operators.text import pages_to_documents as page_documents
from tabvec.sources.tables import read_table

CHUNK_SIZE = 500


def pages_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text document per stored page (refetches included): title and visible text."""
    return page_documents(read_table(spark, data_dir, "web_pages"))


def page_chunk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and length range of the text chunks of each stored page, to audit the chunker.

    Pages without text have no chunks and no lengths."""
    pages = pages_to_documents(spark, data_dir)
    sizes = chunk_rows(pages, "text", ["page_id"], CHUNK_SIZE).groupBy("page_id").agg(
        F.count("*").cast("int").alias("n"), F.min(F.length("text")).alias("min_chars"), F.max(F.length("text")).alias("max_chars"))
    urls = read_table(spark, data_dir, "web_pages").select("page_id", "url")
    return urls.join(sizes, "page_id", "left").select(
        "page_id", "url", F.coalesce("n", F.lit(0)).alias("n_chunks"), "min_chars", "max_chars")


def chunk_question_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question body cut into chunks of at most 500 characters, overlap 0."""
    questions = read_table(spark, data_dir, "questions")
    return chunk_rows(questions, "body", ["id"], CHUNK_SIZE)

"""Embedding questions once each as question rows arrive on a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.operators.materialize import materialize
from tabvec.operators.models import HashingEmbedder
from tabvec.operators.questions import question_text
from tabvec.operators.text_vectors import embed_once
from tabvec.streaming.parts import unseen
from tabvec.streaming.sources import stream_table
from tabvec.workspace import run_dir


def arriving_texts(questions: DataFrame) -> DataFrame:
    """``id, text`` of every question row, with its place in the order of arrival: file time, file, row."""
    place = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    return questions.select("id", question_text().alias("text"), place.alias("place"))


def first_texts(arriving: DataFrame) -> DataFrame:
    """``id, text``: one row per question id, from its first arriving row."""
    return arriving.groupBy("id").agg(F.min_by("text", "place").alias("text"))


def start_embed_questions(questions: DataFrame, model: Callable, out_path: str, checkpoint: str):
    """Embed each id's first text once (batches of five, embed_texts' failure rule) into the table at ``out_path``.

    Ids stored by earlier batches are left out, and each micro-batch has a folder of its own, so a restart
    stores no id twice. Vectors are kept by text beside the table, in ``<out_path>_vectors``, before
    the batch is written: a replayed batch sends no text again that the model has answered."""

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(unseen(first_texts(batch), ["id"], out_path, batch_id), "first_texts")
        vectors = embed_once(rows, f"{out_path}_vectors", "stream", model)
        rows.join(vectors, "text", "left").select(
            "id", "embedding", F.coalesce("ok", F.lit(False)).alias("ok"), "error").write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return arriving_texts(questions).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_embed_questions(spark: SparkSession, data_dir: str, model: Callable | None = None) -> DataFrame:
    out, cp = run_dir(spark, "stream_embedded_questions"), run_dir(spark, "checkpoint")
    start_embed_questions(stream_table(spark, data_dir, "questions"), model or HashingEmbedder(), out, cp) \
        .awaitTermination()
    return spark.read.parquet(out).select("id", "embedding", "ok", "error")


STREAM_EMBED_QUESTIONS_IDS_SQL = "SELECT DISTINCT id FROM questions"

"""Texts go to the embedding model once: across tables, runs and replayed stream batches."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter

from pyspark.sql import functions as F
from tabvec.streaming import questions as squestions
from tabvec.sources.tables import read_table
from tabvec.workspace import delete_path, run_dir


class Logged:
    """A model that writes down what it was sent; texts that hold ``bad`` fail while ``strict``."""

    def __init__(self, strict: bool = False):
        self.folder, self.strict = tempfile.mkdtemp(prefix="calls-"), strict

    def __call__(self, texts: list[str]) -> list:
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w", encoding="utf-8") as f:
            f.write("\x1e".join(texts) + "\x1e")
        assert len(texts) <= 5
        if self.strict and any("broken" in t for t in texts):
            raise RuntimeError("made up for the test")
        return [None if self.strict and "bad" in t else [float(len(t)), 1.0] for t in texts]

    def sent(self) -> Counter:
        return Counter(t for name in os.listdir(self.folder) for t in open(os.path.join(self.folder, name), encoding="utf-8").read().split("\x1e")[:-1])


def test_replayed_stream_batch_sends_nothing(spark, data_dir):
    questions = read_table(spark, data_dir, "questions").limit(60)
    src, out, cp = run_dir(spark, "t-src"), run_dir(spark, "t-out"), run_dir(spark, "t-cp")
    questions.coalesce(1).write.parquet(src)
    model, again = Logged(), Logged()

    def run(model):
        squestions.start_embed_questions(spark.readStream.schema(questions.schema).parquet(src), model, out, cp).awaitTermination()
        return sorted((r.id, r.ok) for r in spark.read.parquet(out).select("id", "ok", F.col("error")).collect())

    first = run(model)
    assert model.sent() and max(model.sent().values()) == 1
    assert delete_path(spark, f"{cp}/commits")  # as if it had stopped before the batch was committed
    assert run(again) == first and not again.sent()

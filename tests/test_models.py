"""Model runner laws: batching, failure isolation, null texts, rate limit, export pages."""

from __future__ import annotations

import time
import uuid

import pytest

import numpy as np
import pandas as pd

from tabvec.operators.models import EchoChatModel, HashingEmbedder, Throttle, _pieces, embed_texts, first_choice_content


class FailsOn:
    """Made-up failing model for the test: raises whenever a marked text is in the batch."""

    def __init__(self, bad: str):
        self.bad = bad
        self.inner = HashingEmbedder(8)

    def __call__(self, texts):
        if self.bad in texts:
            raise RuntimeError("service unavailable")
        return self.inner(texts)


class AlwaysFails:
    def __call__(self, texts):
        raise TimeoutError("no answer")


def _pages(spark, n=12):
    # made-up question rows for the test
    rows = [(0, i, 100 + i, f"title {i}", f"body {i}") for i in range(n)]
    return spark.createDataFrame(rows, "chunk_id bigint, pos bigint, id bigint, title string, body string")


def test_null_text_is_not_sent(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None), (3, "a b")], "id bigint, text string")
    out = {r.id: r for r in embed_texts(df, "text", HashingEmbedder(16), batch_size=2).collect()}
    assert out[2].embedding is None and out[2].ok is False and out[2].error is None
    assert out[1].embedding == out[3].embedding
    assert abs(np.linalg.norm(out[1].embedding) - 1.0) < 1e-6


def test_throttle_spaces_calls():
    t = Throttle(20.0)
    start = time.monotonic()
    for _ in range(5):
        t.wait()
    assert time.monotonic() - start >= 0.19


def test_chat_reply_path():
    reply = EchoChatModel()([{"role": "user", "content": "one two"}])
    assert first_choice_content(reply) == "Noted 2 words."
    assert first_choice_content('{"choices": []}') is None
    assert first_choice_content({"choices": [{"message": {"content": None}}]}) is None


class Recorder:
    """Writes a file per call, named by the time, and fails on texts that hold ``bad``."""

    def __init__(self, folder, bad="-"):
        self.folder, self.bad = str(folder), bad

    def __call__(self, texts):
        with open(f"{self.folder}/{time.time():.6f}-{uuid.uuid4().hex}", "w") as f:
            f.write("\n".join(texts))
        if any(self.bad in t for t in texts):
            raise RuntimeError("made to fail")
        return HashingEmbedder(8)(texts)


def test_rate_holds_in_every_window_with_many_tasks(spark, tmp_path):
    df = spark.createDataFrame([(i, f"text {i}") for i in range(24)], "id bigint, text string")
    embed_texts(df, "text", Recorder(tmp_path), batch_size=1, calls_per_second=8, parallelism=12).collect()
    times = sorted(float(p.name.split("-")[0]) for p in tmp_path.iterdir())
    assert len(times) == 24
    assert all(b - a > 0.9 for a, b in zip(times, times[8:]))


def test_upstream_runs_once_and_only_in_the_action(spark, tmp_path):
    def count(frames):
        for f in frames:
            for i in f["id"]:
                (tmp_path / f"{i}-{uuid.uuid4().hex}").touch()
            yield f.assign(text="t")

    rows = spark.range(50).repartition(3, "id").mapInPandas(count, "id long, text string").repartition(4, "id")
    embedded = embed_texts(rows, "text", HashingEmbedder(4))
    assert not list(tmp_path.iterdir())
    embedded.write.format("noop").mode("overwrite").save()
    assert len(list(tmp_path.iterdir())) == 50


@pytest.mark.parametrize("answer", [None, "text", [None], [[1.0], None], [[1.0], [1.0, 2.0]], [[1.0], "x"]])
def test_malformed_responses_do_not_stop_the_job(spark, answer):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, text string").coalesce(1)
    rows = embed_texts(df, "text", lambda texts: answer, parallelism=1).orderBy("id").collect()
    good = [1] if answer == [[1.0], None] else []
    assert sum(r.ok for r in rows) == len(good)
    assert all(r.ok or (r.embedding is None and r.error) for r in rows)


def test_job_wide_rate_is_respected(spark):
    import time

    df = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "id bigint, text string")
    start = time.monotonic()
    out = embed_texts(df, "text", HashingEmbedder(8), batch_size=1, calls_per_second=20, parallelism=4).collect()
    elapsed = time.monotonic() - start
    assert len(out) == 40 and all(r.ok for r in out)
    assert elapsed >= 40 / 20 * 0.9  # 4 tasks at 5 calls/s each, 10 calls per task


def test_vectors_leave_a_task_in_small_frames():
    frame = pd.DataFrame({"text": [str(i) for i in range(2503)]})
    pieces = list(_pieces(iter([frame]), 7))
    assert pd.concat(pieces, ignore_index=True).equals(frame)
    assert max(map(len, pieces)) <= 1000 and all(len(p) % 7 == 0 for p in pieces[:-1])  # no batch is cut

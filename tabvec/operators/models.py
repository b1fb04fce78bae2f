"""Running pluggable models (embedders, chat models) over DataFrames.

A model is any picklable callable; it is shipped to the executors with the task and called
from ``mapInPandas``, a batch of rows at a time (Arrow transfer, no per-row serialization).

- Embedder: ``model(list[str]) -> list[vector]``, one vector of a fixed length per text.
- Chat model: ``model(list[{"role", "content"}]) -> response`` where
  ``response["choices"][0]["message"]["content"]`` is the reply (a dict or its JSON text).

Failures never stop a job: a call that raises marks its rows ``ok = false`` with the error
text and the job goes on, without retry; so does a response that holds no usable vectors. A
request rate for the whole job gives every task its own time slots (see :class:`Throttle`).

Model calls may have side effects, so results should be written before they are reused
(see :func:`tabvec.operators.materialize.materialize`); Spark re-runs a task after an
executor loss, which repeats that task's calls but not their effect on the stored result.
"""

from __future__ import annotations

import hashlib
import json
import math
import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_ROWS = 1000  # rows whose vectors a task holds before it passes them on
EMBED_FIELDS = [
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
]
CHAT_FIELDS = [
    T.StructField("reply", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
]


class HashingEmbedder:
    """Offline default embedder: signed feature hashing of lower-cased whitespace tokens
    (Weinberger et al., 2009). Each token adds +1 or -1 to one of ``dimensions`` buckets, both
    chosen by the token's MD5; the sum is L2-normalised unless it is zero. It measures word
    overlap, not meaning, and stands in for a real model in tests and offline runs."""

    _CACHE_LIMIT = 1 << 17  # token codes remembered per worker; cleared when full

    def __init__(self, dimensions: int = 768):
        self.dimensions = dimensions
        self._codes: dict[str, int] = {}

    def __getstate__(self):
        return {"dimensions": self.dimensions}

    def __setstate__(self, state):
        self.__init__(state["dimensions"])

    def _code(self, token: str) -> int:
        """2 * bucket + (1 if the sign is negative); MD5 is computed once per distinct token."""
        code = self._codes.get(token)
        if code is None:
            h = hashlib.md5(token.encode("utf-8")).digest()
            code = 2 * (int.from_bytes(h[:8], "big") % self.dimensions) + (h[8] & 1)
            if len(self._codes) >= self._CACHE_LIMIT:
                self._codes.clear()
            self._codes[token] = code
        return code

    def embed_one(self, text: str) -> np.ndarray:
        tokens = text.lower().split()
        if not tokens:
            return np.zeros(self.dimensions, dtype=np.float32)
        codes = np.fromiter((self._code(t) for t in tokens), dtype=np.int64, count=len(tokens))
        counts = np.bincount(codes, minlength=2 * self.dimensions).astype(np.float64)
        v = counts[0::2] - counts[1::2]
        norm = np.sqrt(np.dot(v, v))
        if norm > 0:
            v /= norm
        return v.astype(np.float32)

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [self.embed_one(t) for t in texts]


class EchoChatModel:
    """Offline stand-in for a chat model: the reply is a fixed function of the last user
    message, returned in the usual ``choices[0].message.content`` response shape."""

    def __call__(self, messages: Sequence[dict]) -> dict:
        last = next((m.get("content") for m in reversed(messages) if m.get("role") == "user"), None)
        words = 0 if last is None else len(last.split())
        content = f"Noted {words} words." if last is not None else None
        return {"choices": [{"index": 0, "message": {"role": "assistant", "content": content}}]}


def first_choice_content(response) -> str | None:
    """``choices[0].message.content`` of a response dict or JSON text; None if any step is missing."""
    if isinstance(response, (str, bytes)):
        response = json.loads(response)
    if not isinstance(response, dict):
        return None
    choices = response.get("choices")
    if not isinstance(choices, list) or not choices or not isinstance(choices[0], dict):
        return None
    message = choices[0].get("message")
    if not isinstance(message, dict):
        return None
    content = message.get("content")
    return content if isinstance(content, str) else None


class Throttle:
    """Keeps a whole job to ``per_second`` calls.

    Time is cut into slots of ``1 / per_second`` seconds since the epoch, one call each; task
    ``task`` of ``tasks`` owns every slot whose number leaves that remainder. So tasks need not
    know each other, as long as their machines' clocks agree.
    """

    def __init__(self, per_second: float | None, task: int = 0, tasks: int = 1):
        self.per_second, self.task, self.tasks = per_second, task, tasks
        self.last = -1

    def wait(self) -> None:
        if not self.per_second:
            return
        slot = max(self.last + 1, math.ceil(time.time() * self.per_second))
        slot += (self.task - slot) % self.tasks
        self.last = slot
        while (left := slot / self.per_second - time.time()) > 0:
            time.sleep(left)


def _error_text(e: BaseException) -> str:
    return f"{type(e).__name__}: {e}"


def spread(df: DataFrame, parallelism: int | None = None, key: str | None = None) -> DataFrame:
    """Deal rows to as many tasks as the session plans for a shuffle, at least the cluster's cores.

    Otherwise a small table (one file, one row group) would run its model calls or parsing in a
    single task. With ``key``, rows sharing a key stay in one task. The plan is never asked how
    many partitions it has: under adaptive execution that would run it.
    """
    if df.isStreaming:
        return df
    p = parallelism or _tasks(df)
    return df.repartition(p, key) if key is not None else df.repartition(p)


def _tasks(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _throttle(per_second: float | None, tasks: int) -> Throttle:
    context = TaskContext.get()
    return Throttle(per_second, context.partitionId() if context else 0, tasks)


def _checked(vectors: Sequence, expected: int) -> list[np.ndarray | None]:
    """The vectors of one response; None where it has none. Raises if they can't be vectors."""
    if isinstance(vectors, (str, bytes)) or not hasattr(vectors, "__len__") or len(vectors) != expected:
        raise ValueError(f"model returned no list of {expected} vectors")
    found = [None if v is None else np.asarray(v, dtype=np.float32) for v in vectors]
    if len({v.shape for v in found if v is not None}) > 1 or any(v.ndim != 1 for v in found if v is not None):
        raise ValueError("model returned vectors of unequal lengths")
    return found


def _vector_of(value, dimensions: int) -> np.ndarray | None:
    """``value`` as a vector of ``dimensions`` finite numbers, or None."""
    try:
        vector = np.asarray(value, dtype=np.float32)
    except (TypeError, ValueError, OverflowError):
        return None
    return vector if vector.shape == (dimensions,) and np.isfinite(vector).all() else None


def _response(vectors: Sequence, expected: int, dimensions: int | None) -> list[np.ndarray | None]:
    """The usable vectors of a response; with ``dimensions`` an unusable entry fails alone."""
    if dimensions is None:
        return _checked(vectors, expected)
    if isinstance(vectors, (str, bytes, dict)) or not hasattr(vectors, "__len__") or len(vectors) != expected:
        raise ValueError(f"model returned no list of {expected} vectors")
    return [_vector_of(v, dimensions) for v in vectors]


def _pieces(frames: Iterator[pd.DataFrame], batch_size: int) -> Iterator[pd.DataFrame]:
    """The rows in frames of about ``PIECE_ROWS``, cut between batches: vectors are much larger than their texts."""
    rows = max(1, PIECE_ROWS // batch_size) * batch_size
    for frame in frames:
        for first in range(0, len(frame), rows):
            yield frame.iloc[first: first + rows].reset_index(drop=True)


def _embed_frame(pdf: pd.DataFrame, text_col: str, model: Callable, batch_size: int,
                 batch_col: str | None, throttle: Throttle, dimensions: int | None = None) -> pd.DataFrame:
    texts = pdf[text_col].tolist()
    n = len(texts)
    emb: list = [None] * n
    ok = [False] * n
    err: list = [None] * n
    if batch_col is None:
        groups = [list(range(n))]
    else:
        keys = pdf[batch_col].to_numpy()
        cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if n else np.array([], dtype=int)
        ends = np.r_[cuts[1:], n]
        groups = [list(range(s, e)) for s, e in zip(cuts, ends)]
    for group in groups:
        live = [i for i in group if texts[i] is not None]
        for s in range(0, len(live), batch_size):
            idx = live[s:s + batch_size]
            throttle.wait()
            try:
                vectors = _response(model([texts[i] for i in idx]), len(idx), dimensions)
            except Exception as e:  # a failed request nulls its whole batch; the job goes on
                for i in idx:
                    err[i] = _error_text(e)
                continue
            for i, v in zip(idx, vectors):
                emb[i] = v
                ok[i] = v is not None
                err[i] = "model returned no usable vector" if v is None else None
    out = pdf.copy()
    out["embedding"] = emb
    out["ok"] = ok
    out["error"] = err
    return out


def embed_texts(
    df: DataFrame,
    text_col: str,
    model: Callable | None = None,
    batch_size: int = 5,
    calls_per_second: float | None = None,
    batch_col: str | None = None,
    order_cols: Sequence[str] = (),
    parallelism: int | None = None,
    dimensions: int | None = None,
) -> DataFrame:
    """Add ``embedding array<float>, ok, error`` to every row; no row is ever dropped.

    Texts go to ``model`` in batches of at most ``batch_size``. A null text gets a null vector,
    ``ok = false`` and no error, and is never sent. A batch whose call raises gives all its
    rows a null vector, ``ok = false`` and the error text. With ``batch_col`` the batches are
    fixed by that column (rows sharing a value are kept in one task, ordered by
    ``order_cols``), so results do not depend on partitioning; otherwise batches are cut in
    arrival order within each task. With ``dimensions``, an entry that is no vector of so many
    finite numbers fails its own row only.
    """
    model = model or HashingEmbedder()
    schema = T.StructType(df.schema.fields + EMBED_FIELDS)
    tasks = parallelism or _tasks(df)
    df = spread(df, tasks, batch_col)
    if batch_col is not None:
        df = df.sortWithinPartitions(batch_col, *order_cols)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        throttle = _throttle(calls_per_second, tasks)
        carry = None
        for pdf in _pieces(frames, batch_size):
            if batch_col is not None:
                if carry is not None:
                    pdf = pd.concat([carry, pdf], ignore_index=True)
                    carry = None
                if len(pdf):
                    tail = (pdf[batch_col] == pdf[batch_col].iloc[-1]).to_numpy()
                    carry = pdf[tail].reset_index(drop=True)
                    pdf = pdf[~tail].reset_index(drop=True)
            if len(pdf):
                yield _embed_frame(pdf, text_col, model, batch_size, batch_col, throttle, dimensions)
        if carry is not None and len(carry):
            yield _embed_frame(carry, text_col, model, batch_size, batch_col, throttle, dimensions)

    return df.mapInPandas(run, schema)


def complete_chats(
    df: DataFrame,
    messages_col: str,
    model: Callable | None = None,
    calls_per_second: float | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Add ``reply, ok, error``: one model call per row's ordered message list. A call that
    raises gives reply null, ok false and the error text; the row is never dropped."""
    model = model or EchoChatModel()
    schema = T.StructType(df.schema.fields + CHAT_FIELDS)
    tasks = parallelism or _tasks(df)
    df = spread(df, tasks)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        throttle = _throttle(calls_per_second, tasks)
        for pdf in frames:
            replies, oks, errs = [], [], []
            for msgs in pdf[messages_col]:
                messages = [] if msgs is None else [
                    {"role": m["role"], "content": m["content"]} for m in msgs
                ]
                throttle.wait()
                try:
                    reply = first_choice_content(model(messages))
                except Exception as e:  # recorded per conversation; no retry
                    replies.append(None)
                    oks.append(False)
                    errs.append(_error_text(e))
                    continue
                replies.append(reply)
                oks.append(True)
                errs.append(None)
            out = pdf.copy()
            out["reply"] = replies
            out["ok"] = oks
            out["error"] = errs
            yield out

    return df.mapInPandas(run, schema)

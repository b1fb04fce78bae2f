"""Packing documents into fixed windows of tokens, each window mixed like the whole corpus.

Documents are dealt into shards by a hash of their id. In a shard, every source is a queue;
deficit round-robin credits each queue with its share of a window, lets it send a piece when
its credit covers one, and keeps the rest for later windows. A shard starts with what earlier
shards, by their sizes, still owe each source.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tabvec.llm.tokens import encode, tokenizer_path

SHARD_BYTES = 12 << 20
TURN = 256  # tokens that a source sends at once, unless its document ends before


def take_turns(lengths: np.ndarray, queue: np.ndarray, share: np.ndarray, credit: np.ndarray, window: int) -> np.ndarray:
    """Order pieces of documents by deficit round-robin: rows of document, start, length."""
    waiting = {int(q): np.flatnonzero(queue == q).tolist()[::-1] for q in np.unique(queue)}
    credit, sent, pieces = credit.astype(float), np.zeros(len(lengths), np.int64), []
    while waiting:
        scale = window / sum(share[q] for q in waiting)
        for q in list(waiting):
            credit[q] += share[q] * scale
            docs = waiting[q]
            while docs:
                doc = docs[-1]
                left = int(lengths[doc] - sent[doc])
                if credit[q] < min(left, TURN):
                    break
                size = min(left, int(credit[q]))
                pieces.append((doc, int(sent[doc]), size))
                credit[q] -= size
                sent[doc] += size
                if size == left:
                    docs.pop()
            if not docs:
                del waiting[q]
    return np.array(pieces, np.int64).reshape(-1, 3)


def into_windows(pieces: np.ndarray, window: int) -> np.ndarray:
    """Cut pieces at window ends: rows of document, start, length, window number, offset.

    What is left at the end fills windows of ever smaller powers of two, so nothing is padded.
    """
    ends = np.cumsum(pieces[:, 2])
    total = int(ends[-1]) if len(ends) else 0
    walls = list(range(0, total - total % window + 1, window))
    while walls[-1] < total:
        walls.append(walls[-1] + (1 << ((total - walls[-1]).bit_length() - 1)))
    walls = np.array(walls)
    cuts = np.unique(np.concatenate([walls, ends]))
    begins, sizes = cuts[:-1], np.diff(cuts)
    piece = np.searchsorted(ends, begins, "right")
    number = np.searchsorted(walls, begins, "right") - 1
    start = pieces[piece, 1] + begins - (ends[piece] - pieces[piece, 2])
    return np.stack([pieces[piece, 0], start, sizes, number, begins - walls[number]], axis=1)


def pack(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    window: int = 1024, tokenizer: str | None = None, shares: dict[str | None, float] | None = None,
) -> DataFrame:
    """Place every token of every document in one window of at most ``window`` tokens.

    ``shares`` gives each source's part of a window, by default its part of the corpus in
    bytes; a source that it lacks gets a small one. Returns one row per piece: ``id, start,
    length, ids, doc_tokens, sequence_id, offset``. An end token with id 0 follows each
    document, so null and empty texts have one token. Documents with one id are packed each by
    itself; a null source is a source of its own; extra columns are ignored.
    """
    path = tokenizer or tokenizer_path()
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(source_col).alias("source"))
    total = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(math.ceil(total / SHARD_BYTES), min(partitions, math.ceil(total / (1 << 18))))
    docs = docs.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int"))

    sizes = docs.groupBy("shard", "source").agg(F.sum(F.octet_length("text") + 1).alias("bytes"))
    earlier = (W.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("bytes").alias("all")).withColumn(
        "before", F.coalesce(F.sum("all").over(W.orderBy("shard").rowsBetween(*earlier)), F.lit(0)))
    share = F.sum("bytes").over(W.partitionBy("source")) / F.lit(float(total))
    if shares is not None:
        given = F.lit(1e-6)
        for name, part in shares.items():
            given = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(part))).otherwise(given)
        share = given
    owed = sizes.withColumn("share", share).withColumn(
        "sent", F.coalesce(F.sum("bytes").over(W.partitionBy("source").orderBy("shard").rowsBetween(*earlier)), F.lit(0)))
    owed = owed.join(shards, "shard").select(
        F.col("shard").alias("part"), F.col("source").alias("name"), "share", (F.col("share") * F.col("before") - F.col("sent")).alias("owed"))

    def run(table: pa.Table, owed: pa.Table) -> pa.Table:
        table = table.append_column("order", pa.array([zlib.crc32(str(x).encode()) for x in table["id"].to_pylist()], pa.int64()))
        table = table.sort_by([("order", "ascending"), ("id", "ascending"), ("text", "ascending")])
        ids, first = encode(table["text"], path)
        names = {s: k for k, s in enumerate(sorted(owed["name"].to_pylist(), key=lambda s: (s is None, s or "")))}
        share, credit = np.empty(len(names)), np.empty(len(names))
        per_byte = len(ids) / (pc.sum(pc.binary_length(table["text"])).as_py() + len(table))
        for s, part, due in zip(owed["name"].to_pylist(), owed["share"].to_pylist(), owed["owed"].to_pylist(), strict=True):
            share[names[s]], credit[names[s]] = part, due * per_byte
        queue = np.array([names[s] for s in table["source"].to_pylist()])
        lengths = np.diff(first)
        rows = into_windows(take_turns(lengths, queue, share, np.clip(credit, -window, window), window), window)
        at = first[rows[:, 0]] + rows[:, 1]
        shard = table["shard"][0].as_py()
        return pa.table({
            "id": table["id"].take(pa.array(rows[:, 0])),
            "start": pa.array(rows[:, 1]),
            "length": pa.array(rows[:, 2]),
            "ids": pa.array([ids[a : a + k].astype("<u4").tobytes() for a, k in zip(at, rows[:, 2], strict=True)], pa.binary()),
            "doc_tokens": pa.array(lengths[rows[:, 0]]),
            "sequence_id": pa.array(rows[:, 3] + (shard << 32)),
            "offset": pa.array(rows[:, 4]),
        })

    kind = docs.schema["id"].dataType.simpleString()
    return docs.groupBy("shard").cogroup(owed.groupBy("part")).applyInArrow(
        run, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in windows of 1,024 tokens."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

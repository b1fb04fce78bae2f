"""Order MinHash fingerprints: sketches that follow the edit distance between texts.

A text is its sequence of overlapping character runs, each numbered by how often it occurred
before. Each of SLOTS random orders selects the two smallest of them; their hashes, joined in
the order in which they stand in the text, are one slot of the fingerprint. Moving, inserting
or deleting text changes slots in proportion.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.llm.chunks import ordered_chunks
from tabvec.llm.hashing import mix, rolling

SLOTS = 64
RUN = 8

_SEED = mix(np.arange(1, 2 * SLOTS + 1, dtype=np.uint64) + np.uint64(7_000_003))
_FACTOR = (_SEED[:SLOTS] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_SHIFT = (_SEED[SLOTS:] >> np.uint64(32)).astype(np.uint32)[:, None]
_ROW = np.arange(SLOTS)


def numbered_runs(text: str) -> np.ndarray:
    """Hashes of all character runs of a text, repeated runs telling their number."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    runs = mix(rolling(mix(codes), min(RUN, len(codes)))) if len(codes) else codes
    mask = np.uint64((1 << len(runs).bit_length()) - 1)
    order = (runs & ~mask) | np.arange(len(runs), dtype=np.uint64)
    order.sort()
    again = np.flatnonzero((order[1:] ^ order[:-1]) <= mask) + 1
    if len(again):
        first = np.concatenate([[True], np.diff(again) > 1])
        number = np.arange(len(again)) - np.flatnonzero(first)[np.cumsum(first) - 1] + 1
        at = (order[again] & mask).astype(np.int64)
        runs[at] = mix(runs[at] + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return runs


def fingerprint(text: str) -> np.ndarray:
    """SLOTS 32-bit values; all zero for an empty text."""
    runs = numbered_runs(text)
    if not len(runs):
        return np.zeros(SLOTS, np.uint32)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    values, places = [], []
    for lo in range(0, len(short), 4096):
        part = short[None, lo : lo + 4096] * _FACTOR
        part += _SHIFT
        for _ in range(2):
            at = part.argmin(axis=1)
            values.append(part[_ROW, at])
            places.append(at + lo)
            part[_ROW, at] = 2**32 - 1
    if len(values) > 2:
        best = np.argsort(np.array(values), axis=0, kind="stable")[:2]
        places = np.take_along_axis(np.array(places), best, axis=0)
    left, right = runs[np.minimum(*places)], runs[np.maximum(*places)]
    return (mix(left * np.uint64(3) + mix(right)) >> np.uint64(32)).astype(np.uint32)


def with_edited_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part: int = 4) -> DataFrame:
    """Fingerprint every text, and a copy whose end is replaced by the next document's beginning.

    The last ``1 / part`` of the characters gives way to as many (or all) of the document with
    the next larger id; after the last document comes the first. Returns ``id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint`` (hexadecimal) and the share of equal slots
    between the text and its edited copy (``near_edited``) and the next document
    (``near_next``). Null texts count as empty; empty texts are alike; rows without an id are
    left out; extra columns are ignored.
    """
    chunks, _, n = ordered_chunks(docs, id_col, text_col)
    chunks = chunks.withColumn("head", F.lit(False))
    heads = chunks.where("opens").withColumn("head", F.lit(True)).withColumn("chunk", F.pmod(F.col("chunk") - 1, F.lit(n)))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("head", "ascending"), ("id", "ascending"), ("text", "ascending")])
        own = len(table) - sum(table["head"].to_pylist())
        texts = table["text"].to_pylist()[: own + 1]
        prints = [fingerprint(t) for t in texts]
        rows = []
        for k in range(own):
            text, cut = texts[k], len(texts[k]) // part
            edited = text[: len(text) - cut] + texts[k + 1][:cut]
            other = fingerprint(edited)
            rows.append((
                len(text), hashlib.sha256(edited.encode()).hexdigest(), prints[k].tobytes().hex(), other.tobytes().hex(),
                float((prints[k] == other).mean()), float((prints[k] == prints[k + 1]).mean())))
        names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        return pa.table([table["id"][:own], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return chunks.unionByName(heads).groupBy("chunk").applyInArrow(
        run, f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, each with a test of how it follows an edit."""
    return with_edited_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")

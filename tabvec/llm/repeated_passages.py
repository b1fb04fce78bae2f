"""Removing word passages that already stand earlier in the corpus.

Every window of consecutive words gets a Rabin-Karp hash. A chunk of documents first sends 32 bits
of each distinct hash to the group that owns its leading bits, which tells the chunk what may also
occur elsewhere. Only these hashes travel whole, with a second hash, as 64 bits alone would take
some different windows of a large corpus for equal. They stand in document order, so their group
sees which of them occur in an earlier chunk and answers with one bit each. The chunk then merges
all repeated windows into maximal intervals and cuts them out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.llm.chunks import ordered_chunks
from tabvec.llm.hashing import Words, covered, mix, rolling, seen_before, whole_windows
from tabvec.operators.materialize import materialize

GROUP_BYTES = 4 << 20
WIDEST_BYTES = 64 << 20


def group_bits(units: int) -> int:
    """Leading hash bits that name a group, so that a group holds about GROUP_BYTES of hashes.

    Groups of a large corpus hold up to WIDEST_BYTES, as every chunk writes a row for each group.
    """
    fine, coarse = ((units * 8 // size).bit_length() for size in (GROUP_BYTES, WIDEST_BYTES))
    return max(4, min(15, fine), coarse)


def by_leading_bits(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by leading bits, and where each group begins in it."""
    group = (hashes >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int64)
    return np.argsort(group, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(group, minlength=1 << bits))])


class Passages:
    """All windows of ``length`` words within one text of a chunk, by two hashes each.

    ``starts`` are their first words and ``again`` marks those that repeat an earlier one here.
    """

    def __init__(self, texts: pa.ChunkedArray, length: int):
        self.words = Words(texts)
        self.starts = np.flatnonzero(whole_windows(self.words.first, length, len(self.words.hashes)))
        self.hashes = rolling(self.words.hashes, length)[self.starts]
        self.more = mix(rolling(mix(self.words.hashes), length)[self.starts])
        self.again = seen_before(self.hashes, self.more)

    def marked(self, among: np.ndarray, answers: pa.Table, bits: int) -> np.ndarray:
        """Those of the windows ``among`` that the groups' answers flag."""
        order, cuts = by_leading_bits(self.hashes[among], bits)
        found = [among[:0]]
        for part, flags in zip(answers["part"].to_pylist(), answers["bits"].to_pylist(), strict=True):
            own = among[order[cuts[part] : cuts[part + 1]]]
            found.append(own[np.unpackbits(np.frombuffer(flags, np.uint8), count=len(own)).view(bool)])
        return np.sort(np.concatenate(found))


def to_groups(chunk: int, keys: np.ndarray, bits: int, **columns: np.ndarray) -> pa.Table:
    """One row per group that owns some of the hashes, with the bytes of its part of each column; ``keys`` are the hashes."""
    order, cuts = by_leading_bits(keys, bits)
    parts = np.flatnonzero(np.diff(cuts))
    table = {"chunk": pa.array(np.full(len(parts), chunk, np.int32)), "part": pa.array(parts.astype(np.int32))}
    for name, values in columns.items():
        values = values[order]
        table[name] = pa.array([values[cuts[p] : cuts[p + 1]].tobytes() for p in parts], pa.binary())
    return pa.table(table)


def answer(table: pa.Table, flags: np.ndarray, sizes: list[int], final: bool) -> pa.Table:
    """One bit per hash for each row of a group; rows without any set bit are left out."""
    bits = [np.packbits(x).tobytes() if x.any() else None for x in np.split(flags, np.cumsum(sizes)[:-1])]
    rows = {"chunk": table["chunk"], "part": table["part"], "final": pa.array([final] * len(bits)), "bits": pa.array(bits, pa.binary())}
    return pa.table(rows).filter(pa.array([x is not None for x in bits]))


def find_shared(table: pa.Table) -> pa.Table:
    """Which short hashes occur more than once."""
    parts = [np.frombuffer(x.as_py(), np.uint32) for x in table["short"]]
    every = np.concatenate(parts)
    ordered = np.sort(every)
    return answer(table, np.isin(every, ordered[1:][ordered[1:] == ordered[:-1]]), [len(x) for x in parts], False)


def find_repeated(table: pa.Table) -> pa.Table:
    """Which whole hashes occur in an earlier chunk."""
    table = table.sort_by("chunk")
    parts = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]
    more = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["more"]])
    return answer(table, seen_before(np.concatenate(parts), more), [len(x) for x in parts], True)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """Cut every word covered by a window of ``length`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one; windows are
    judged on the input. Returns ``id, n_words, n_removed, spans, text``: the removed intervals
    as ``[first word, end)`` and the kept words joined by single blanks. Null and empty texts
    have no words; documents shorter than the window lose nothing; rows without an id are left
    out; of repeated rows with one id, the order among them is arbitrary. Extra columns are
    ignored.
    """
    chunks, size, _ = ordered_chunks(docs, id_col, text_col)
    bits = group_bits(size // 6)

    def ordered(table: pa.Table) -> pa.Table:
        return table.sort_by([("id", "ascending"), ("text", "ascending")])

    def send_short(table: pa.Table) -> pa.Table:
        own = Passages(ordered(table)["text"], length)
        hashes = own.hashes[~own.again]
        short = (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)  # the bits behind the group's
        return to_groups(table["chunk"][0].as_py(), hashes, bits, short=short)

    def send_whole(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(answers):
            return pa.table({"chunk": pa.array([], pa.int32()), "part": pa.array([], pa.int32()), "hashes": pa.array([], pa.binary()), "more": pa.array([], pa.binary())})
        own = Passages(ordered(table)["text"], length)
        shared = own.marked(np.flatnonzero(~own.again), answers, bits)
        return to_groups(table["chunk"][0].as_py(), own.hashes[shared], bits, hashes=own.hashes[shared], more=own.more[shared])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = ordered(table)
        own = Passages(table["text"], length)
        final = answers["final"].combine_chunks()
        shared = own.marked(np.flatnonzero(~own.again), answers.filter(pc.invert(final)), bits)
        own.again[own.marked(shared, answers.filter(final), bits)] = True
        flagged = np.zeros(len(own.words.hashes), bool)
        flagged[own.starts[own.again]] = True
        return without(table["id"], own.words, covered(flagged, length, len(flagged)))

    by_chunk, reply = chunks.groupBy("chunk"), "chunk int, part int, final boolean, bits binary"
    short = by_chunk.applyInArrow(send_short, "chunk int, part int, short binary")
    # read twice, by tasks that must agree on it
    shared = materialize(short.groupBy("part").applyInArrow(find_shared, reply), "shared-passages")
    whole = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(send_whole, "chunk int, part int, hashes binary, more binary")
    answers = shared.unionByName(whole.groupBy("part").applyInArrow(find_repeated, reply))
    kind = chunks.schema["id"].dataType.simpleString()
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        cut, f"id {kind}, n_words long, n_removed long, spans array<array<long>>, text string")


def without(ids: pa.ChunkedArray, words: Words, gone: np.ndarray) -> pa.Table:
    """One row per document with its removed intervals and its kept words."""
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.begins[~gone]] += 1
    change[words.ends[~gone] + 1] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) > 0
    data = words.data.copy()
    data[words.ends] = 0x20
    data, places = data[keep], np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    data = data.tobytes()
    removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
    spans = []
    for lo, hi, n in zip(words.first[:-1], words.first[1:], np.diff(removed), strict=True):
        edge = np.flatnonzero(np.diff(gone[lo:hi].astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist() if n else []
        spans.append(edge)
    return pa.table({
        "id": ids,
        "n_words": pa.array(np.diff(words.first)),
        "n_removed": pa.array(np.diff(removed)),
        "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
        "text": pa.array([data[a : max(a, b - 1)] for a, b in zip(places[:-1], places[1:], strict=True)], pa.binary()).cast(pa.string()),
    })


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 20 words that an earlier document, or they themselves, already hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "spans")

"""Removing byte strings that already stand earlier in the corpus, found with suffix arrays.

Every string of ``length`` bytes has an anchor: the place with the smallest hash of a few bytes
in it. Equal strings have equal anchors, so only text around anchors that occur twice can
repeat. That text travels to one group per range of anchor hashes, which sorts its suffixes and
answers which strings also start earlier. An anchor in a common line can gather more text than a
group may hold; the strings around it are dealt out one by one instead, by a hash of the whole
string. Documents are cut where strings that start earlier cover them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.llm.chunks import ordered_chunks
from tabvec.llm.hashing import BYTE_VALUES, covered, joined, mix, rolling, seen_before, whole_windows
from tabvec.llm.repeated_passages import by_leading_bits, group_bits
from tabvec.llm.suffix_array import repeats
from tabvec.operators.materialize import materialize

GRAM = 32
SHARED, REPEATED, FREQUENT = range(3)  # what the bits of an answer say of anchors or strings
BLOCK = 1 << 17
MOST = 1 << 15  # stretches around one anchor that are sorted together


def anchor_places(data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, the place in it whose next bytes have the smallest hash."""
    gram = min(GRAM, length)
    width, n = length - gram + 1, len(data) - length + 1
    out = np.empty(max(0, n), np.int32)
    for lo in range(0, n, BLOCK):
        part = data[lo : min(n, lo + BLOCK) + length - 1]
        bits = np.uint64(len(part).bit_length())
        low = (mix(rolling(BYTE_VALUES[part], gram)) >> bits << bits) | np.arange(len(part) - gram + 1, dtype=np.uint64)
        reach = 1
        while 2 * reach <= width:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if reach < width:
            low = np.minimum(low[: len(low) - (width - reach)], low[width - reach :])
        out[lo : lo + len(low)] = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int32) + np.int32(lo)
    return out


def hashes_at(data: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of the ``size`` bytes at each place."""
    out = np.zeros(len(places), np.uint64)
    for lo in range(0, size, 8):
        word = np.zeros((len(places), 8), np.uint8)
        word[:, : min(8, size - lo)] = data[places[:, None] + np.arange(lo, min(size, lo + 8))]
        out = mix(out * np.uint64(3) + word.view(np.uint64)[:, 0] + np.uint64(lo + 1))
    return out


class Stretches:
    """The strings of a chunk of documents, gathered into stretches that share one anchor.

    A stretch holds ``counts`` strings, the first of which starts at ``begins``; strings that
    reach beyond their document are in none. ``anchors`` are the hashes at the anchors.
    """

    def __init__(self, texts: pa.ChunkedArray, length: int):
        self.length = length
        self.data, self.offsets = joined(texts)
        inside = whole_windows(self.offsets, length + 1, len(self.data))  # the line feed behind a text is not part of it
        places = anchor_places(self.data, length)[: len(inside)]
        change = places[1:] != places[:-1]
        new, last = inside.copy(), inside.copy()
        new[1:] &= change | ~inside[:-1]
        last[:-1] &= change | ~inside[1:]
        self.begins = np.flatnonzero(new)
        self.counts = np.flatnonzero(last) - self.begins + 1
        self.anchors = hashes_at(self.data, places[self.begins].astype(np.int64), min(GRAM, length))

    def rows(self, number: np.ndarray) -> list[bytes]:
        """The text of some stretches."""
        begins = self.begins[number]
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(begins, begins + self.counts[number] + self.length - 1, strict=True)]

    def strings(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings of some stretches start, and a 128-bit name for each."""
        places = members(self.begins, self.counts, number)
        raw = self.data.tobytes()
        return places, np.frombuffer(b"".join([xxhash.xxh3_128_digest(raw[k : k + self.length]) for k in places.tolist()]), "S16")

    def shared(self, answers: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches whose anchor occurs elsewhere: those to send, those around frequent anchors, and copies of one in this chunk."""
        again = seen_before(self.anchors)
        once = np.flatnonzero(~again)
        order, cuts = by_leading_bits(self.anchors[once], bits)
        elsewhere, frequent = np.zeros((2, len(once)), bool)
        for part, kind, flags in zip(*(answers[c].to_pylist() for c in ("part", "kind", "bits")), strict=True):
            own = order[cuts[part] : cuts[part + 1]]
            (frequent if kind == FREQUENT else elsewhere)[own] = np.unpackbits(np.frombuffer(flags, np.uint8), count=len(own)).view(bool)
        known = np.sort(np.concatenate([self.anchors[again], self.anchors[once[elsewhere]]]))
        at = np.searchsorted(known, self.anchors)
        both = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == self.anchors) if len(known) else at[:0]
        text = np.array([hash_of(x) for x in self.rows(both)], np.uint64)
        copy = seen_before(text)
        often = np.isin(self.anchors[both], self.anchors[once[frequent]])
        return both[~copy & ~often], both[~copy & often], both[copy]


def named_before(names: np.ndarray) -> np.ndarray:
    """For each 128-bit name, whether an equal one stands earlier in the array."""
    out = np.ones(len(names), bool)
    out[np.unique(names, return_index=True)[1]] = False
    return out


def hash_of(text: bytes) -> int:
    """A 64-bit hash of a short byte string that is the same in every process."""
    return xxhash.xxh3_64_intdigest(text)


def ordered(table: pa.Table) -> pa.Table:
    return table.sort_by([("id", "ascending"), ("text", "ascending")])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one; strings are
    judged on the input, overlaps count, and no string spans two documents. Returns ``id,
    n_bytes, spans, kept``: the removed intervals ``[first byte, end)`` and the remaining bytes
    in UTF-8, which may begin or end within a character. Null texts are empty; texts shorter
    than ``length`` lose nothing; rows without an id are left out; of repeated rows with one id,
    the order among them is arbitrary. Extra columns are ignored.
    """
    chunks, size, _ = ordered_chunks(docs, id_col, text_col)
    bits = group_bits(size // 8)
    name_bits = bits + 4  # the names of all strings take up to 16 times the room of the text

    def name_anchors(table: pa.Table) -> pa.Table:
        own = Stretches(ordered(table)["text"], length)
        anchors = own.anchors[~seen_before(own.anchors)]
        order, cuts = by_leading_bits(anchors, bits)
        anchors = anchors[order]
        every, counts = np.unique(own.anchors, return_counts=True)
        counts = np.minimum(counts, 65535).astype(np.uint16)[np.searchsorted(every, anchors)]
        parts = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "chunk": pa.array(np.full(len(parts), table["chunk"][0].as_py(), np.int32)), "part": pa.array(parts.astype(np.int32)),
            "anchors": pa.array([anchors[cuts[p] : cuts[p + 1]].tobytes() for p in parts], pa.binary()),
            "counts": pa.array([counts[cuts[p] : cuts[p + 1]].tobytes() for p in parts], pa.binary())})

    def find_shared(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), np.uint64) for x in table["anchors"]]
        every = np.concatenate(parts)
        known = np.unique(every[seen_before(every)])
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in table["counts"]])
        again = np.isin(every, known)
        totals = np.bincount(np.searchsorted(known, every[again]), counts[again], minlength=len(known))
        answers = []
        for kind, anchors in ((SHARED, known), (FREQUENT, known[totals > MOST])):
            flags = [np.isin(x, anchors) for x in parts]
            bits = pa.array([np.packbits(x).tobytes() if x.any() else None for x in flags], pa.binary())
            kinds = pa.array(np.full(len(flags), kind, np.int32))
            answers.append(pa.table({"chunk": table["chunk"], "part": table["part"], "kind": kinds, "bits": bits}).filter(bits.is_valid()))
        return pa.concat_tables(answers)

    def send_text(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = Stretches(ordered(table)["text"], length)
        sent, often, _ = own.shared(answers, bits)
        order, cuts = by_leading_bits(own.anchors[sent], bits)
        sent = sent[order]
        rows, counts = own.rows(sent), own.counts[sent].astype(np.int32)
        parts = np.flatnonzero(np.diff(cuts))
        texts = [b"".join(rows[cuts[p] : cuts[p + 1]]) for p in parts]
        counts = [counts[cuts[p] : cuts[p + 1]].tobytes() for p in parts]
        _, names = own.strings(often)
        names = names[~named_before(names)]
        order, cuts = by_leading_bits(leading(names), name_bits)
        names, named = names[order], np.flatnonzero(np.diff(cuts))
        texts += [names[cuts[p] : cuts[p + 1]].tobytes() for p in named]
        parts = np.concatenate([parts, named + (1 << bits)])  # groups of names follow those of text
        return pa.table({
            "chunk": pa.array(np.full(len(parts), table["chunk"][0].as_py(), np.int32)), "part": pa.array(parts.astype(np.int32)),
            "texts": pa.array(texts, pa.binary()), "counts": pa.array(counts + [None] * len(named), pa.binary())})

    def find_repeated(table: pa.Table) -> pa.Table:
        return sort_suffixes(table) if table["part"][0].as_py() < 1 << bits else compare_names(table)

    def compare_names(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        parts = [np.frombuffer(x.as_py(), "S16") for x in table["texts"]]
        flags = np.split(named_before(np.concatenate(parts)), np.cumsum([len(x) for x in parts])[:-1])
        return repeated_answer(table, flags)

    def sort_suffixes(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        counts = [np.frombuffer(x.as_py(), np.int32) for x in table["counts"]]
        every = np.concatenate(counts).astype(np.int64)
        data = b"".join(table["texts"].to_pylist())
        sizes = every + length - 1
        ends = np.cumsum(sizes)
        texts = [data[a:b] for a, b in zip(ends - sizes, ends, strict=True)]
        copy = seen_before(np.array([hash_of(x) for x in texts], np.uint64))
        new = np.flatnonzero(~copy)  # all strings of a stretch repeat where the whole stretch does
        text = np.frombuffer(b"\n".join([*(texts[k] for k in new), b""]), np.uint8).astype(np.uint16) + np.uint16(1)
        stops = np.cumsum(sizes[new] + 1)
        text[stops - 1] = 0
        begins = np.cumsum(every) - every
        flags = np.repeat(copy, every)
        flags[members(begins, every, new)] = repeats(text, members(stops - sizes[new] - 1, every[new], np.arange(len(new))), length)
        return repeated_answer(table, np.split(flags, np.cumsum([x.sum() for x in counts])[:-1]))

    def repeated_answer(table: pa.Table, flags: list[np.ndarray]) -> pa.Table:
        return pa.table({
            "chunk": table["chunk"], "part": table["part"], "kind": pa.array(np.full(len(flags), REPEATED, np.int32)),
            "bits": pa.array([np.packbits(x).tobytes() for x in flags], pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = ordered(table)
        own = Stretches(table["text"], length)
        kinds = answers["kind"].to_numpy()
        sent, often, copies = own.shared(answers.filter(pa.array(kinds != REPEATED)), bits)
        flagged = np.zeros(len(own.data), bool)
        order, cuts = by_leading_bits(own.anchors[sent], bits)
        sent = sent[order]
        places, names = own.strings(often)
        again = named_before(names)
        flagged[places[again]] = True
        places, names = places[~again], names[~again]
        name_order, name_cuts = by_leading_bits(leading(names), name_bits)
        places = places[name_order]
        found = answers.filter(pa.array(kinds == REPEATED))
        for part, flags in zip(found["part"].to_pylist(), found["bits"].to_pylist(), strict=True):
            if part < 1 << bits:
                at = members(own.begins, own.counts, sent[cuts[part] : cuts[part + 1]])
            else:
                at = places[name_cuts[part - (1 << bits)] : name_cuts[part - (1 << bits) + 1]]
            flagged[at] = np.unpackbits(np.frombuffer(flags, np.uint8), count=len(at)).view(bool)
        flagged[members(own.begins, own.counts, copies)] = True
        gone = covered(flagged, length, len(own.data))
        keep = ~gone
        keep[own.offsets[1:] - 1] = False
        places = np.concatenate([[0], np.cumsum(keep)])[own.offsets]
        data = own.data[keep].tobytes()
        edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        first = np.searchsorted(edges[:, 0], own.offsets)
        return pa.table({
            "id": table["id"],
            "n_bytes": pa.array(np.diff(own.offsets) - 1),
            "spans": pa.array([(edges[a:b] - o).tolist() for a, b, o in zip(first[:-1], first[1:], own.offsets[:-1], strict=True)], pa.list_(pa.list_(pa.int64()))),
            "kept": pa.array([data[a:b] for a, b in zip(places[:-1], places[1:], strict=True)], pa.binary())})

    by_chunk = chunks.groupBy("chunk")
    answer = "chunk int, part int, kind int, bits binary"
    known = by_chunk.applyInArrow(name_anchors, "chunk int, part int, anchors binary, counts binary").groupBy("part").applyInArrow(find_shared, answer)
    # both answers are read twice, by tasks that must agree on them
    known = materialize(known, "shared-anchors")
    texts = by_chunk.cogroup(known.groupBy("chunk")).applyInArrow(send_text, "chunk int, part int, texts binary, counts binary")
    found = texts.groupBy("part").applyInArrow(find_repeated, answer)
    kind = chunks.schema["id"].dataType.simpleString()
    return by_chunk.cogroup(known.unionByName(found).groupBy("chunk")).applyInArrow(
        cut, f"id {kind}, n_bytes long, spans array<array<long>>, kept binary")


def leading(names: np.ndarray) -> np.ndarray:
    """The first 64 bits of 128-bit names."""
    return np.ascontiguousarray(names).view(np.uint64)[::2]


def members(first: np.ndarray, counts: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The strings of some stretches, stretch after stretch."""
    sizes = counts[number]
    ends = np.cumsum(sizes)
    return np.arange(sizes.sum()) + np.repeat(first[number] - ends + sizes, sizes)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes that an earlier document, or they themselves, already hold."""
    found = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

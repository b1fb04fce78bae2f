"""Vectorised word splitting and rolling hashes over Arrow text columns.

Everything here runs inside a task on one batch or group: texts are handled as one byte array
with a line feed behind each text, so no loop visits single words or bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (BASE, INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` consecutive 64-bit values."""
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(n, np.uint64)
    powers, inverse = _powers(BLOCK + (1 << length.bit_length()))
    for lo in range(0, n, BLOCK):
        hi = min(n, lo + BLOCK)
        part = values[lo : hi + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[: len(part)], out=sums[1:])
        out[lo:hi] = (sums[length:] - sums[:-length]) * inverse[: hi - lo]
    return out


def joined(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a line feed behind each, and where each begins.

    Null texts count as empty. The second array has one entry more than there are texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    empty, feed = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), empty), empty, feed)
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def range_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[begins, ends)``, which ascend and don't overlap."""
    hashes = np.empty(len(begins), np.uint64)
    lo = 0
    while lo < len(begins):
        start = begins[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, start + BLOCK, "right")))
        part = data[start : ends[hi - 1]]
        powers, inverse = _powers(1 << max(20, len(part).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * powers[: len(part)], out=sums[1:])
        b = begins[lo:hi] - start
        hashes[lo:hi] = mix((sums[ends[lo:hi] - start] - sums[b]) * inverse[b])
        lo = hi
    return hashes


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a column of texts.

    ``begins`` and ``ends`` are byte positions in ``data``, ``hashes`` 64-bit word hashes and
    ``first`` the number of the first word of each text (one entry more than texts).
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        self.data, self.offsets = joined(texts)
        space = np.ones(len(self.data) + 1, bool)
        space[1:] = _SPACE[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.begins, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.begins, self.offsets)
        self.hashes = range_hashes(_LOWER[self.data] if lower else self.data, self.begins, self.ends)


def whole_windows(first: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of the windows of ``length`` units lie within one text; ``first`` as in `Words`."""
    fits = np.ones(max(0, total - length + 1), bool)
    ends = first[1:-1] if len(first) > 2 else first[:0]
    if length > 1 and len(fits):
        change = np.zeros(total + 1, np.int32)
        np.add.at(change, np.maximum(ends - length + 1, 0), 1)
        np.add.at(change, ends, -1)
        fits &= np.cumsum(change)[: len(fits)] == 0
    return fits


def seen_before(values: np.ndarray, more: np.ndarray | None = None) -> np.ndarray:
    """For each value, whether an equal one stands earlier in the array.

    With ``more``, values are equal only if these further hashes are equal too.
    """
    out = np.zeros(len(values), bool)
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        low = np.uint64((1 << 22) - 1)
        table = np.zeros(1 << 22, bool)
        table[twice & low] = True
        at = np.flatnonzero(table[values & low])
        at = at[np.argsort(values[at], kind="stable") if more is None else np.lexsort((more[at], values[at]))]
        same = values[at[1:]] == values[at[:-1]]
        if more is not None:
            same &= more[at[1:]] == more[at[:-1]]
        out[at[1:][same]] = True
    return out


def covered(flags: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` units lie in a window of ``length`` units whose start is flagged."""
    change = np.zeros(total + 1, np.int32)
    at = np.flatnonzero(flags)
    change[at] += 1
    change[at + length] -= 1
    return np.cumsum(change[:-1]) > 0

"""Suffix arrays by induced sorting with queues that overflow to disk.

The suffixes that begin a local minimum are sorted first, through the names of the stretches
between them. Everything else is induced: whoever stands before a sorted suffix joins the queue
of its own symbol, first ascending, then descending. Suffixes travel through the queues in
arrays, so the work per suffix is a few vector operations.
"""

from __future__ import annotations

import tempfile

import numpy as np

from tabvec.llm.hashing import range_hashes

MEMORY = 256 << 20


class Queues:
    """One first-in, first-out queue of positions per symbol; past ``memory`` bytes they go to disk."""

    def __init__(self, symbols: int, memory: int = MEMORY):
        self.parts: list[list] = [[] for _ in range(symbols)]
        self.memory, self.held, self.file = memory, 0, None

    def put(self, places: np.ndarray, symbols: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        places, counts = places[order], np.bincount(symbols)
        ends = np.cumsum(counts)
        for s in np.flatnonzero(counts):
            self.parts[s].append(places[ends[s] - counts[s] : ends[s]])
        self.held += places.nbytes
        if self.held > self.memory:
            self._overflow()

    def _overflow(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for parts in self.parts:
            for k, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[k] = (self.file.seek(0, 2), len(part), part.dtype)
                    self.file.write(part.tobytes())
        self.held = 0

    def take(self, symbol: int) -> np.ndarray:
        """All positions that wait for a symbol, in order."""
        parts, self.parts[symbol] = self.parts[symbol], []
        for k, part in enumerate(parts):
            if isinstance(part, tuple):
                self.file.seek(part[0])
                parts[k] = np.frombuffer(self.file.read(part[1] * part[2].itemsize), part[2])
            else:
                self.held -= part.nbytes
        return np.concatenate(parts) if parts else np.empty(0, np.int32)


def induce(text: np.ndarray, rising: np.ndarray, minima: np.ndarray, symbols: int, memory: int = MEMORY) -> np.ndarray:
    """Order all suffixes, given those that begin local minima in order."""
    seeds, larger = Queues(symbols, memory), Queues(symbols, memory)
    seeds.put(minima, text[minima])
    falls: list[list[np.ndarray]] = []
    for s in range(symbols):
        own = []
        wave = larger.take(s)
        while len(wave):
            own.append(wave)
            before = wave[wave > 0] - 1
            before = before[~rising[before]]
            larger.put(before, text[before])
            wave = larger.take(s)
        falls.append(own)
        before = seeds.take(s)
        before = before[before > 0] - 1
        larger.put(before, text[before])
    smaller = Queues(symbols, memory)
    smaller.put(np.array([len(text) - 1], np.int32), text[-1:])  # nothing behind it could induce it
    out = []
    for s in range(symbols - 1, -1, -1):
        wave = smaller.take(s)
        while len(wave):
            out.append(wave)
            before = wave[wave > 0] - 1
            before = before[rising[before]]
            smaller.put(before, text[before])
            wave = smaller.take(s)
        for part in reversed(falls[s]):
            part = part[::-1]
            out.append(part)
            before = part[part > 0] - 1
            before = before[rising[before]]
            smaller.put(before, text[before])
    return np.concatenate(out)[::-1]


def sorted_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs of ranks stand in ascending order, and one number per pair in that order."""
    bits = (len(first) + 2).bit_length()
    key = (first.astype(np.uint64) << np.uint64(bits)) | second.astype(np.uint64)
    if 3 * bits > 64:
        order = np.argsort(key)
        return order, key[order]
    key = (key << np.uint64(bits)) | np.arange(len(first), dtype=np.uint64)  # sorting values is far faster than sorting places
    key.sort()
    return (key & np.uint64((1 << bits) - 1)).astype(np.int64), key >> np.uint64(bits)


def ranks_by_doubling(names: np.ndarray, depth: int) -> np.ndarray:
    """The order of all suffixes of a sequence of names, by their first ``depth`` names at least."""
    rank, reach = names.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-reach] = rank[reach:] + 1
        order, key = sorted_pairs(rank, after)
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank = np.empty(len(rank), np.int64)
        rank[order] = new
        reach *= 2
        if new[-1] == len(rank) - 1 or reach >= min(depth, len(rank)):
            return order


def suffix_array(text: np.ndarray, depth: int | None = None, memory: int = MEMORY) -> np.ndarray:
    """Sort the suffixes of an array of small symbols, by their first ``depth`` symbols at least.

    The text must end with a 0 that occurs nowhere else, or with any 0 if ``depth`` never
    reaches beyond one.
    """
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    symbols = int(text.max()) + 1
    turn = np.where(text[1:] != text[:-1], np.arange(n - 1), n)  # where the next symbol differs
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    rising = np.ones(n, bool)
    inside = turn < n
    at = turn[inside]
    rising[:-1][inside] = text[at] < text[at + 1]
    minima = (np.flatnonzero(rising[1:] & ~rising[:-1]) + 1).astype(np.int32)
    if len(minima) > 1:
        order = induce(text, rising, minima, symbols, memory)
        is_low = np.zeros(n, bool)
        is_low[minima] = True
        order = order[is_low[order]]
        # stretches reach from one minimum to the next; the next one's first symbol is implied by the following name
        ends = np.append(minima[1:], n)
        raw = text.astype("<u2").view(np.uint8)
        stretch = range_hashes(raw, minima.astype(np.int64) * 2, ends.astype(np.int64) * 2)
        following = text[np.minimum(ends, n - 1)].astype(np.uint64) + np.uint64(1)
        stretch = stretch + following * np.uint64(0x9E3779B97F4A7C15)
        number = np.searchsorted(minima, order)
        new = np.concatenate([[0], np.cumsum(stretch[number][1:] != stretch[number][:-1])])
        names = np.empty(len(minima), np.int64)
        names[number] = new
        minima = minima[ranks_by_doubling(names, depth or n)]
    return induce(text, rising, minima, symbols, memory)


def repeats(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start (ascending), whether the ``length`` bytes there also begin at an earlier start.

    ``text`` holds bytes plus one, and a 0 behind each piece; no start's bytes reach a 0.
    """
    number = np.full(len(text), -1, np.int64)
    number[starts] = np.arange(len(starts))
    order = suffix_array(text, length)
    order = order[number[order] >= 0]
    same = np.arange(1, len(order))  # neighbours whose common prefix may reach the length
    for k in range(length - 1, -1, -1):
        if not len(same):
            break
        same = same[text[order[same] + k] == text[order[same - 1] + k]]
    equal = np.zeros(len(order), bool)
    equal[same] = True
    number = number[order]
    heads = np.flatnonzero(~equal)
    out = np.ones(len(starts), bool)
    if len(heads):
        out[np.minimum.reduceat(number, heads)] = False
    return out

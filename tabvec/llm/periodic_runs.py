"""Finding and collapsing text that repeats itself: the same words over and over in one document.

A run is a stretch of consecutive words with smallest period q, at least three periods and
``least`` words long, that no neighbouring word extends. It is found by seed and extension:

1. For periods q with k/2 < q <= k, a run of three periods holds k-grams of words that return
   q words later. A k-gram is not shorter than the period, so its next occurrence in the
   document stands exactly one smallest period on: only neighbouring occurrences are paired,
   never all pairs of a frequent k-gram.
2. Each pair lies on the diagonal of its lag. It is extended both ways to the whole stretch in
   which words one lag apart are equal.
3. A table keeps, per lag, how far extended stretches reach, and skips seeds inside them.

k doubles from 16 until a third of the document. Only places whose k-grams occur twice are
looked at for longer ones, so ordinary text ends at the first step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from tabvec.llm.hashing import slices

SEED = 16  # words that surely return within a run of 24 words and three periods, for periods up to 16
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.schema([
    ("n_words", pa.int64()), ("n_runs", pa.int64()), *RUN, ("exponent_milli", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def longer_grams(grams: np.ndarray, size: int) -> np.ndarray:
    """Number the stretches of ``2 * size`` words from the numbers of those of ``size`` words.

    Equal stretches get equal numbers; -1 marks stretches that occur once or leave the text.
    """
    out = np.full(len(grams), -1, np.int64)
    ahead = np.full(len(grams), -1, np.int64)
    ahead[: max(0, len(grams) - size)] = grams[size:]
    at = np.flatnonzero((grams >= 0) & (ahead >= 0))
    if len(at):
        _, number, count = np.unique(grams[at] * (grams.max() + 1) + ahead[at], return_inverse=True, return_counts=True)
        out[at] = np.where(count[number] > 1, number, -1)
    return out


def next_places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose gram occurs again, in order, and how many words later it does so first."""
    at = np.flatnonzero(grams >= 0)
    order = at[np.argsort(grams[at], kind="stable")]
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    places, lags = order[again], order[again + 1] - order[again]
    by_place = np.argsort(places)
    return places[by_place], lags[by_place]


def reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many places from ``at`` on, in direction ``step``, hold the same word as ``lag`` later."""
    total, size = 0, 32
    while True:
        if step > 0:
            a, b = words[at + total : at + total + size], words[at + total + lag : at + total + lag + size]
            a = a[: len(b)]
        else:
            low = max(0, at + 1 - total - size)
            a, b = words[low : at + 1 - total][::-1], words[low + lag : at + 1 - total + lag][::-1]
        differ = np.flatnonzero(a != b)
        if len(differ):
            return total + int(differ[0])
        total += len(a)
        if len(a) < size:
            return total
        size *= 2


def find_runs(words: np.ndarray, least: int = 24) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a text given as word numbers, by start, then period.

    ``least`` is at least 24, which makes sure that a run holds a seed.
    """
    found: list[tuple[int, int, int]] = []
    grams, size = words.astype(np.int64), 1
    while size < SEED:
        grams, size = longer_grams(grams, size), 2 * size
    shortest = 1
    while (grams >= 0).any() and 3 * shortest <= len(words):
        covered: dict[int, int] = {}
        places, lags = next_places(grams)
        wanted = (lags >= shortest) & (lags <= size)
        for place, lag in zip(places[wanted].tolist(), lags[wanted].tolist(), strict=True):
            if place < covered.get(lag, 0):
                continue
            start = place - reach(words, place - 1, lag, -1)
            covered[lag] = end = place + reach(words, place, lag, 1)
            if end + lag - start >= max(least, 3 * lag):
                found.append((start, end + lag - start, lag))
        shortest = size + 1
        grams, size = longer_grams(grams, size), 2 * size
    return sorted(found, key=lambda run: (run[0], run[2]))


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods; ties go to the smallest start, then the smallest period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def collapse(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words stay if every run keeps only its first period."""
    edges = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:-1]) == 0


def judge(text: str, least: int) -> dict:
    """The columns of ``FOUND`` for one text."""
    words = text.encode().split()
    runs = find_runs(pd.factorize(np.array(words, object))[0], least) if len(words) >= least else []
    found = {"n_words": len(words), "n_runs": len(runs), "runs": [dict(zip(RUN.names, r, strict=True)) for r in runs]}
    if runs:
        start, length, period = strongest(runs)
        found |= {"start": start, "length": length, "period": period, "exponent_milli": 1000 * length // period}
        words = [words[i] for i in np.flatnonzero(collapse(len(words), runs))]
    return found | {"collapsed": b" ".join(words).decode()}


def collapse_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24) -> DataFrame:
    """One row per document: its runs, the strongest one, and its text with each run cut to one period.

    Words are what ASCII white space divides. Returns ``id`` and the columns of ``FOUND``;
    ``start`` counts words from 0, and ``exponent_milli`` is the number of periods in thousandths,
    rounded down. ``collapsed`` joins the words that stay with single blanks. Null and empty texts
    have no words and no run, and null in the four columns of the strongest run. Rows with equal or
    null ids are judged each by itself, other columns are ignored, and an empty table gives no rows.
    No row leaves its partition; a task holds one text at a time besides its batch.
    """
    if least < 24:
        raise ValueError("runs shorter than 24 words need not hold a seed")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                found = pa.Table.from_pylist([judge(text.as_py() or "", least) for text in part["text"]], FOUND)
                yield from found.add_column(0, "id", part["id"]).to_batches()

    return rows.mapInArrow(run, T.StructType([rows.schema["id"], *from_arrow_schema(FOUND)]))


def periodic_text(docs: DataFrame) -> DataFrame:
    """Per document of ``docs (doc_id, text)``, its strongest run and hashes of all runs and of the collapsed text."""
    line = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return collapse_periodic_runs(docs).select(
        F.col("id").alias("doc_id"), "n_runs", "start", "length", "period", "exponent_milli",
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

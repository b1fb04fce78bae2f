import hashlib
import random
import time

import numpy as np
from pyspark.sql import functions as F

from tabvec.llm.periodic_runs import collapse_periodic_runs, find_runs, periodic_text
from tests.llm.samples import SCHEMA, WORD, corpus


def brute(words: list, least: int = 24) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period, tried for every period; only the smallest period counts."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i) + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def kept(words: list, runs: list) -> list:
    return [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]


def planted(r: random.Random) -> list[int]:
    """Random words with stretches that repeat, some nested, some cut or with one word changed."""
    words = [r.randrange(r.choice([2, 3, 50])) for _ in range(r.randrange(120))]
    for _ in range(r.randrange(4)):
        unit = r.choices(range(r.choice([2, 5])), k=r.choice([1, 2, 3, 7, 8, 9, 16, 17, 20, 33, 40]))
        if r.random() < 0.3:
            unit = unit[: len(unit) // 2] * 3 + unit
        at = r.randrange(len(words) + 1)
        words[at:at] = (unit * r.randrange(2, 7))[: r.randrange(10, 250)]
        if r.random() < 0.3:
            words[r.randrange(len(words))] = 1
    return words


def test_runs_equal_brute_force():
    r = random.Random(4)
    found = 0
    for _ in range(800):
        words = planted(r)
        want = brute(words)
        found += len(want)
        assert find_runs(np.array(words, np.int64)) == want, words
    assert found > 500


def test_units_whose_every_gram_returns_within_a_period():
    for unit in ([0, 0, 1, 1], [0, 1, 0, 1, 0, 1, 0, 1, 0, 0] * 2 + [1], ([5] * 17 + [6]) * 2 + [5] * 16 + [7]):
        words = [9, *(unit * 5), 8]
        assert find_runs(np.array(words)) == brute(words)


def test_documents_with_odd_rows(spark):
    rows = [*corpus(2), *[(5000, "a b c " * 20, "en", "a", 0, "x", None)] * 2, (None, "z " * 30, None, None, 0, None, None)]
    got = collapse_periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = sorted(((r[0] is None, r[0] or 0), WORD.findall(r[1] or "")) for r in rows)
    for (_, words), row in zip(texts, sorted(got, key=lambda r: (r.id is None, r.id or 0)), strict=True):
        runs = brute(words)
        assert [tuple(run) for run in row.runs] == runs
        assert (row.n_words, row.n_runs, WORD.findall(row.collapsed)) == (len(words), len(runs), kept(words, runs))
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2])) if runs else (None,) * 3
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert collapse_periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_hashes_of_runs_and_of_what_stays(spark):
    row = periodic_text(spark.createDataFrame([(1, "x " + "a b\n" * 20), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 1, 1, 40, 2, 20000)
    assert row[0].runs_sha256 == hashlib.sha256(b"1,40,2\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"x a b").hexdigest()
    assert row[1][:6] == (2, 0, None, None, None, None)
    assert row[1].runs_sha256 == row[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_long_texts_take_near_linear_time(spark):
    docs = spark.range(4).select("id", F.element_at(F.array(
        F.repeat(F.lit("same "), 600_000), F.repeat(F.lit("a b a b a a b b "), 60_000),
        F.array_join(F.transform(F.sequence(F.lit(0), F.lit(400_000)), lambda i: F.crc32(i.cast("string")) % 3), " "),
        F.array_join(F.transform(F.sequence(F.lit(0), F.lit(400_000)), lambda i: i % 100_000), " ")), F.col("id").cast("int") + 1).alias("text"))
    start = time.monotonic()
    got = {r.id: r for r in collapse_periodic_runs(docs, "id").select("id", "length", "period").collect()}
    assert (got[0].length, got[0].period) == (600_000, 1)
    assert (got[1].length, got[1].period) == (480_000, 8)
    assert (got[3].length, got[3].period) == (400_001, 100_000)
    assert time.monotonic() - start < 60

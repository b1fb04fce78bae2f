import random

import numpy as np
import pytest

from tabvec.llm.components import components
from tabvec.llm.near_duplicates import link_near_duplicates
from tabvec.llm.set_sketch import likely_similarity, merge, registers
from tests.llm.samples import SCHEMA, WORD, corpus


def brute(rows, width=5):
    sets = {}
    for doc_id, text, *_ in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def near_copies(seed):
    """Chains of ever more edited copies, in which only neighbours are similar enough."""
    r = random.Random(seed)
    rows = []
    for k in range(12):
        words = [f"W{r.randrange(10**6)}" for _ in range(r.choice([4, 40, 200]))]
        for _ in range(r.choice([1, 3, 15])):
            rows.append((10_000 - len(rows), " ".join(words), None, None, 0, "", ""))
            words = list(words)
            for _ in range(len(words) // 60):
                words[r.randrange(len(words))] = "new"
    return rows


@pytest.mark.parametrize("rows", [corpus(4), near_copies(1), near_copies(2)])
def test_equals_brute_force(spark, rows):
    got = link_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == brute(rows)


def test_pairs_among_many_texts_of_one_template(spark):
    """Texts of one template stay just below the similarity; pairs that share one more passage reach it."""
    r = random.Random(3)

    def words(n):
        return [f"w{r.randrange(10**9)}" for _ in range(n)]

    template, rows, want = words(172), [], {}
    for k in range(1500):
        extra = words(4)
        for i in (k, 10_000 + k):
            rows.append((i, " ".join(template + extra + words(28)), None, None, 0, "", ""))
            want[i] = k
    r.shuffle(rows)
    got = link_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {x.id: x.component for x in got} == want


def test_empty_table(spark):
    assert link_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 0), 101: 100}


def test_sketches_merge_and_estimate():
    r = np.random.default_rng(0)
    shared, a, b = (r.integers(0, 2**64, n, dtype=np.uint64) for n in (3000, 500, 500))
    a, b = np.concatenate([shared, a]), np.concatenate([shared, b])
    both = registers(np.concatenate([a, b]))
    assert (merge(registers(a), registers(b)) == both).all()
    sizes = np.array([3500.0])
    assert abs(likely_similarity(registers(a)[None], registers(b)[None], sizes, sizes)[0] - 0.75) < 0.15

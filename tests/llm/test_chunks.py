import numpy as np

from tabvec.llm.chunks import chunk_starts, ordered_chunks, target_bytes
from tabvec.llm.hashing import seen_before
from tabvec.llm.repeated_bytes import remove_repeated_bytes
from tabvec.llm.repeated_passages import group_bits


def test_long_texts_side_by_side_are_spread(spark):
    # Made up: a tenth of the documents, next to each other, hold nearly all text; one exceeds any chunk.
    sizes = [20_000 if 500 <= i < 600 else 10 for i in range(1000)]
    sizes[700] = 300_000
    docs = spark.createDataFrame([(i, "x" * n) for i, n in enumerate(sizes)], "k long, t string").repartition(5)
    rows, size, n = ordered_chunks(docs, "k", "t", chunk_bytes=50_000)
    assert size == sum(sizes)
    chunks = {}
    for r in rows.collect():
        chunks.setdefault(r.chunk, []).append(r)
    assert sorted(chunks) == list(range(n))
    upto = -1
    for k in range(n):
        ids = [r.id for r in chunks[k]]
        assert min(ids) == upto + 1 and [r.id for r in chunks[k] if r.opens] == [min(ids)]
        upto = max(ids)
        held = [len(r.text) for r in chunks[k]]
        assert sum(held) <= 100_000 or max(held) == 300_000


def test_few_ids_reach_the_driver(spark):
    sizes = spark.range(100_000).selectExpr("id", "100L AS bytes")
    assert chunk_starts(sizes, 1_000_000).count() <= 10 + 2 * 8
    for size in (10**9, 10**12, 10**14):
        assert size / target_bytes(size, 10_000) <= 3_200_000


def test_text_ids(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [("b", text), ("é", text), ("a", "short"), (None, text), ("Z", text + " end"), ("c", None)]
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.id: len(r.kept) for r in got} == {"Z": len(text) + 4, "a": 5, "b": 0, "c": 0, "é": 0}


def test_groups_of_hashes_stay_bounded():
    for size in (10**6, 10**9, 10**12, 10**14, 10**15):
        assert size * 8 / 2 ** group_bits(size) <= 64 << 20


def test_a_collision_of_the_first_hash_is_no_repeat():
    first = np.array([7, 7, 9, 7, 9], np.uint64)
    assert seen_before(first).tolist() == [False, True, False, True, True]
    assert seen_before(first, np.array([1, 2, 3, 1, 4], np.uint32)).tolist() == [False, False, False, True, False]

import numpy as np

from tabvec.llm.cover_tree import build, highest, nearest_embeddings, search


def brute(ids, x, k, queries):
    out = {}
    for q in queries:
        scores = sorted((-int(x[q] @ x[i]), int(ids[i])) for i in range(len(ids)) if ids[i] != ids[q])
        out[int(ids[q])] = [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return out


def grouped(rows):
    out = {}
    for r in sorted(rows):
        out.setdefault(r[0], []).append(tuple(r[1:]))
    return out


def test_equals_brute_force_with_ties_and_blocks(spark):
    r = np.random.default_rng(1)
    x = np.concatenate([r.integers(-9, 9, (1, 6)) + r.integers(-2, 3, (60, 6)) for _ in range(10)] + [np.ones((40, 6), int)])
    ids = r.permutation(len(x))
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "id long, vector array<long>")
    got = grouped(search(rows.where("id % 7 = 0"), rows, k=5, block=100).collect())
    assert got == brute(ids, x, 5, [n for n in range(len(x)) if ids[n] % 7 == 0])


def test_balls_cover_their_rows_once():
    x = np.random.default_rng(2).normal(size=(1000, 3))
    todo = [build(x)]
    while todo:
        node = todo.pop()
        assert np.linalg.norm(x[node.rows] - node.centre, axis=1).max() <= node.radius + 1e-12
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        todo += node.children


def test_few_rows_and_stored_embeddings(spark, data_dir):
    scores, found = highest(np.ones((1, 2)), np.array([1]), np.ones((1, 2)), np.array([1]), 3)
    assert not np.isfinite(scores).any()
    got = grouped(nearest_embeddings(spark, data_dir).collect())
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    x = np.floor(np.array([r.embedding for r in rows], float) * 1024).astype(int)
    ids = np.array([r.vec_id for r in rows])
    assert got == brute(ids, x, 10, [n for n in range(len(x)) if ids[n] % 100 == 0])

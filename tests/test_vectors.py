"""Vector validation, JSON rendering, exact neighbours and question paging."""

from __future__ import annotations

import json

import numpy as np
import pytest

from tabvec.operators.knn import top_k_block
from tabvec.plans import vectors


def test_json_records_parse_back(spark, data_dir, duck):
    got = {r["id"]: json.loads(r["record"]) for r in vectors.embedding_to_json(spark, data_dir).collect()}
    want = duck.execute(vectors.VALID_VECTORS_SQL).fetchall()
    assert set(got) == {i for i, _ in want}
    for i, vec in want:
        rec = got[i]
        assert set(rec) == {"id", "embedding"} and rec["id"] == str(i)
        assert all(isinstance(x, str) for x in rec["embedding"])
        assert np.array_equal(np.array(rec["embedding"], dtype=np.float32), np.array(vec, dtype=np.float32))


def test_dot_not_cosine_and_ties_to_lower_id():
    C = np.array([[1.0, 0.0], [2.0, 0.0], [2.0, 0.0]])
    q, r, c, s = top_k_block(np.array([[1.0, 0.0]]), np.array([7]), C, np.array([5, 9, 3]), 3, "dot")
    assert list(c) == [3, 9, 5] and list(r) == [0, 1, 2] and list(s) == [2.0, 2.0, 1.0]


def test_blocked_search_equals_single_block(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(300, 16)).astype(np.float32)
    vecs[5] = vecs[6]  # an exact duplicate: the lower id must win the tie
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(vecs)]
    df = spark.createDataFrame(rows, "id bigint, embedding array<float>")
    one = vectors.exact_neighbours(df, k=7, metric="dot")
    from tabvec.operators.knn import knn
    corpus = df.selectExpr("id", "embedding AS vector")
    queries = df.selectExpr("id AS query_id", "embedding AS vector")
    many = knn(corpus, queries, k=7, metric="dot", block_rows=40)
    assert sorted(one.collect()) == sorted(many.collect())
    l2_one = sorted(knn(corpus, queries, k=5, metric="l2").collect())
    l2_many = sorted(knn(corpus, queries, k=5, metric="l2", block_rows=64).collect())
    assert l2_one == l2_many
    top = {(r.query_id, r.rank): r.id for r in l2_one}
    assert top[(6, 0)] == 5 and top[(5, 0)] == 5


def test_unnormalised_vectors_rank_exactly():
    rng = np.random.default_rng(11)
    Q = rng.normal(size=(40, 64)) * rng.uniform(0.01, 100, size=(40, 1))
    C = rng.normal(size=(300, 64)) * rng.uniform(0.01, 1000, size=(300, 1))
    C[7] = C[3]
    for metric in ("dot", "l2"):
        q, r, c, s = top_k_block(Q, np.arange(40), C, np.arange(300), 5, metric)
        for qi in range(40):
            exact = [float(np.cumsum(Q[qi] * C[j])[-1]) if metric == "dot"
                     else float(np.sqrt(np.cumsum((Q[qi] - C[j]) ** 2)[-1])) for j in range(300)]
            order = sorted(range(300), key=lambda j: ((-exact[j]) if metric == "dot" else exact[j], j))[:5]
            assert list(c[q == qi]) == order

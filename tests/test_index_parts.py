"""Parts of the vector index: its search tree, its codes, updates, and search by Euclidean distance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabvec.operators.knn import knn, meet, packed
from tabvec.plans import vectors

SCHEMA = "id bigint, embedding array<float>"


def clusters(n: int, d: int, groups: int, seed: int = 0) -> np.ndarray:
    """Rows around a few centres, those of one centre side by side."""
    r = np.random.default_rng(seed)
    return (np.repeat(r.normal(size=(groups, d)), n // groups, axis=0) + 0.15 * r.normal(size=(n, d))).astype(np.float32)


def frame(spark, x: np.ndarray, first: int = 0):
    return spark.createDataFrame([(first + k, v.tolist()) for k, v in enumerate(x)], SCHEMA)


def asked(df):
    return df.select(F.col("id").alias("query_id"), F.col("embedding").alias("vector"))


def exact(df, k: int = 10, metric: str = "dot"):
    return sorted(knn(df.select("id", F.col("embedding").alias("vector")), asked(df), k, metric).collect())


def test_listed_ids_are_sought_in_their_own_block_only(spark):
    corpus = spark.createDataFrame([(0, 1, [1.0]), (1, 2, [2.0]), (1, 3, [3.0])], "block int, id long, vector array<float>")
    queries = spark.createDataFrame([(0, 7, [1.0], [1, 2, 3], [0, 1, 0])], "block int, query_id long, vector array<float>, listed array<long>, homes array<int>")
    found = meet(packed(queries, "query_id", ("listed", "homes")), packed(corpus, "id"), 5, "dot", 12)
    assert sorted((r.query_id, r.id, r.score) for r in found.collect()) == [(7, 1, 1.0), (7, 2, 2.0)]  # 3 was named with another block

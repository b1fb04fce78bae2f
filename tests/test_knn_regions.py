import contextlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabvec.operators import knn_regions
from tabvec.operators.knn import knn


@pytest.fixture(scope="module")
def clustered(spark):
    # Made up: 12 tight clusters, one of which holds a third of all vectors, and exact copies.
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(12, 16)) * 5
    of = np.where(rng.random(1500) < 0.33, 0, rng.integers(0, 12, 1500))
    vectors = (middle[of] + rng.normal(size=(1500, 16)) * 0.1).astype(np.float32)
    vectors[900:940] = vectors[10]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<float>")


@pytest.mark.parametrize("metric", ["l2", "dot"])
def test_same_rows_from_fewer_regions(spark, clustered, metric, monkeypatch):
    sent = []
    real = knn_regions.regions_left
    monkeypatch.setattr(knn_regions, "regions_left", lambda q, c, r, m: sent.append((real(q, c, r, m), len(c))) or sent[-1][0])
    queries = clustered.where("id % 3 = 0").select(F.col("id").alias("query_id"), F.col("vector").alias("vector"))
    got = knn_regions.knn_by_region(clustered, queries, 7, metric, block_rows=60).collect()
    assert sorted(got) == sorted(knn(clustered, queries, 7, metric).collect())
    left, regions = sent[0]
    assert regions > 12
    assert left.count() < 0.5 * 500 * (regions - 1)


def test_vectors_without_clusters_and_small_regions(spark):
    rng = np.random.default_rng(5)
    rows = [(f"v{i}", rng.normal(size=8).tolist()) for i in range(200)]
    corpus = spark.createDataFrame(rows, "id string, vector array<float>")
    queries = corpus.select(F.xxhash64("id").alias("query_id"), "vector")
    for metric in ("l2", "dot"):
        got = knn_regions.knn_by_region(corpus, queries, 30, metric, block_rows=10).collect()
        assert sorted(got) == sorted(knn(corpus, queries, 30, metric).collect())


@pytest.mark.parametrize("metric", ["dot", "l2"])
def test_vectors_are_shuffled_once_however_many_blocks_they_meet(spark, clustered, metric):
    queries = clustered.select(F.col("id").alias("query_id"), "vector")
    for search in (knn, knn_regions.knn_by_region):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            search(clustered, queries, 7, metric, block_rows=60).explain()
        assert "CartesianProduct" in out.getvalue()
        assert "Generate" not in out.getvalue()  # no copies of rows


@pytest.mark.parametrize("metric", ["dot", "l2"])
def test_omitted_ids_make_room_for_the_next_best(spark, clustered, metric):
    queries = clustered.where("id % 50 = 0").select(F.col("id").alias("query_id"), "vector")
    found = knn(clustered, queries, 30, metric, block_rows=200)
    known = found.where("rank % 2 = 0").groupBy("query_id").agg(F.collect_list("id").alias("omitted"))
    got = knn(clustered, queries.join(known, "query_id"), 15, metric, block_rows=200)
    want = found.where("rank % 2 = 1").withColumn("rank", F.expr("cast((rank - 1) / 2 as int)"))
    assert got.count() == 450 and sorted(got.collect()) == sorted(want.collect())

"""Exact nearest neighbours that skip regions which can't hold any.

The corpus is dealt to the nearest of a few centres, which gives regions with a radius. A query
is first searched in its own region; its k-th best score there rules out every region whose
centre is too far for its radius. Queries of one region are packed together, and a block of them
meets only regions that are left for one of its queries. Vectors without clusters rule out little
and cost as much as a search of all block pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabvec.operators.knn import _stack, best, knn, meet, packed, vector_bytes
from tabvec.operators.materialize import materialize

MOST_REGIONS = 1024  # bounds what every task holds: this many centres
SAMPLE = 8  # vectors drawn for each centre


def spread_centres(vectors: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the vectors, each the furthest from those before it."""
    chosen, gap = [0], np.full(len(vectors), np.inf)
    while len(chosen) < min(n, len(vectors)):
        gap = np.minimum(gap, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        if not gap.max() > 0:
            break
        chosen.append(int(gap.argmax()))
    return vectors[chosen]


def distances(a: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (centres * centres).sum(axis=1)[None, :] - 2 * a @ centres.T
    return np.sqrt(np.maximum(squares, 0))


def with_region(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's number (``region``) and its distance (``reach``)."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = distances(_stack(batch["vector"]), centres)
                yield batch.assign(region=far.argmin(axis=1).astype(np.int32), reach=far.min(axis=1))

    return rows.mapInPandas(place, rows.select("*").schema.add("region", "integer").add("reach", "double"))


def regions_left(queries: DataFrame, centres: np.ndarray, radii: np.ndarray, metric: str) -> DataFrame:
    """One row per query and region, other than its own, that may hold a score as good as ``worst``."""
    widest = float(np.sqrt((centres * centres).sum(axis=1)).max() + radii.max())

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            q = _stack(batch["vector"])
            norm = np.sqrt((q * q).sum(axis=1))[:, None]
            worst = batch["worst"].to_numpy(float)[:, None]  # not a number if fewer than k were found
            if metric == "l2":
                hopeless = distances(q, centres) - radii > worst + 1e-6 * (norm + widest)
            else:
                hopeless = q @ centres.T + norm * radii < worst - 1e-6 * (norm * widest + 1)
            hopeless[np.arange(len(q)), batch["region"]] = True
            row, region = np.nonzero(~hopeless)
            yield batch[["query_id", "block"]].iloc[row].assign(region=region.astype(np.int32))

    return queries.select("query_id", "block", "vector", "region", "worst").mapInPandas(choose, "query_id long, block int, region int")


def in_blocks(rows: DataFrame, key: str, block_rows: int) -> DataFrame:
    """Add the ``block`` of each row: about ``block_rows`` rows of one region, numbered from 0."""
    sizes = materialize(rows.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks")), "region-blocks")
    upto = F.sum("blocks").over(Window.orderBy("region")) - F.col("blocks")  # one row per region
    sizes = F.broadcast(sizes.withColumn("first", upto.cast("int")))
    return rows.join(sizes, "region").withColumn("block", F.col("first") + F.pmod(F.xxhash64(key), "blocks").cast("int")).drop("first", "blocks")


def knn_by_region(corpus: DataFrame, queries: DataFrame, k: int, metric: str = "dot", block_rows: int = 2048) -> DataFrame:
    """The same rows as `knn`, from fewer pairs of blocks where the vectors have clusters.

    Query ids must be unique. A corpus of fewer than two blocks is searched whole.
    """
    regions = min(MOST_REGIONS, corpus.count() // block_rows)
    if regions < 2:
        return knn(corpus, queries, k, metric, block_rows)
    drawn = corpus.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE * regions).toPandas()
    centres = spread_centres(_stack(drawn["vector"]), regions)
    size = vector_bytes(corpus, corpus.count())
    corpus = materialize(in_blocks(with_region(corpus.select("id", "vector"), centres), "id", block_rows), "regions")
    radii = np.zeros(len(centres))
    for r in corpus.groupBy("region").agg(F.max("reach").alias("radius")).collect():
        radii[r.region] = r.radius
    queries = materialize(in_blocks(with_region(queries.select("query_id", "vector"), centres), "query_id", block_rows), "asked")

    def blocks(rows: DataFrame, key: str, *keep: str) -> DataFrame:
        return packed(rows, key, ("region", *keep)).withColumn("region", F.get("region", F.lit(0)))  # all the same

    stored = materialize(blocks(corpus, "id"), "packed-regions")
    own = F.col("region") == F.col("c_region")
    first = materialize(best(meet(blocks(queries, "query_id"), stored, k, metric, size, own), k, metric), "own-region")
    worst = first.filter(F.col("rank") == k - 1).select("query_id", F.col("score").alias("worst"))
    queries = materialize(queries.join(worst, "query_id", "left"), "bounded-queries")
    left = regions_left(queries, centres, radii, metric).groupBy("block").agg(F.collect_set("region").alias("regions"))
    others = blocks(queries, "query_id", "worst").join(F.broadcast(left), "block")  # one row per block
    found = meet(others, stored, k, metric, size, F.array_contains("regions", F.col("c_region")))
    return best(first.drop("rank").unionByName(found), k, metric)

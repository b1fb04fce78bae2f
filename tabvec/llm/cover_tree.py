"""Exact search for the largest inner products with two cover trees.

Vectors are dealt into blocks, queries too; each pair of blocks is one group. There, a cover
tree over the queries and one over the vectors are searched together: a pair of nodes is left
out when the inner product of their centres, widened by both covering radii, stays below the
worst k-th score among the node's queries. The best of all blocks are ranked at the end.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

LEAF = 64
SHARE = 16


@dataclass
class Node:
    """A centre that covers all its rows within ``radius``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)

    def __post_init__(self):
        self.length = float(np.linalg.norm(self.centre))


def build(points: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None) -> Node:
    """Cover the rows by balls of half the radius, and these again, down to LEAF rows.

    Centres are rows of the data, and no two on one level lie within that level's radius. A node
    stays whole where half the radius gathers fewer than SHARE rows per ball: such balls would
    cost more to compare than their rows.
    """
    rows = np.arange(len(points)) if rows is None else rows
    centre = rows[0] if centre is None else centre
    away = np.linalg.norm(points[rows] - points[centre], axis=1)
    node = Node(points[centre], float(away.max()), rows)
    if len(rows) > LEAF and node.radius > 0:
        left, distance, middle, balls = rows, away, centre, []
        while len(left):
            if len(balls) * SHARE >= len(rows):
                return node
            near = distance <= node.radius / 2
            balls.append((left[near], middle))
            left = left[~near]
            if len(left):
                middle = left[0]
                distance = np.linalg.norm(points[left] - points[middle], axis=1)
        node.children = [build(points, *ball) for ball in balls]
    return node


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of each row, in any order; of equal scores those with smaller ids."""
    if scores.shape[1] > k:
        order = np.argsort(ids)
        scores, ids = scores[:, order], ids[order]
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        above, equal = scores > least, scores == least
        room = k - above.sum(axis=1, keepdims=True)
        at = np.flatnonzero(above | (equal & (np.cumsum(equal, axis=1) <= room))).reshape(-1, k) % scores.shape[1]
        return np.take_along_axis(scores, at, 1), ids[at]
    return scores, np.broadcast_to(ids, scores.shape)


def highest(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best rows per query, ties to smaller ids; -inf where there are none."""
    scores = np.full((len(queries), k), -np.inf)
    found = np.zeros((len(queries), k), np.int64)
    seat = 0

    def bound(q: Node, p: Node) -> float:
        return float(q.centre @ p.centre) + q.length * p.radius + p.length * q.radius + q.radius * p.radius

    def entry(q: Node, p: Node) -> tuple[float, int, Node, Node]:
        nonlocal seat
        seat += 1
        return -bound(q, p), seat, q, p

    heap = [entry(build(queries), build(points))]
    while heap:
        best, _, q, p = heapq.heappop(heap)
        if -best * (1 + 1e-9) + 1e-6 < scores[q.rows, -1].min():
            continue
        if q.children and (q.radius >= p.radius or not p.children):
            for child in q.children:
                heapq.heappush(heap, entry(child, p))
        elif p.children:
            for child in p.children:
                heapq.heappush(heap, entry(q, child))
        else:
            new = queries[q.rows] @ points[p.rows].T
            new[query_ids[q.rows][:, None] == ids[p.rows][None, :]] = -np.inf
            new, own = best_of(new, ids[p.rows], k)
            new = np.concatenate([scores[q.rows], new], axis=1)
            own = np.concatenate([found[q.rows], own], axis=1)
            order = np.lexsort((own, -new), axis=1)[:, :k]
            scores[q.rows], found[q.rows] = np.take_along_axis(new, order, 1), np.take_along_axis(own, order, 1)
    return scores, found


def search(queries: DataFrame, vectors: DataFrame, k: int = 10, block: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, never the one with its own id.

    Both tables have columns ``id`` (long) and ``vector`` (whole numbers, equal lengths).
    Returns ``query_id, rank, id, score``; ties go to smaller ids.
    """
    def dealt(df: DataFrame, n: int, salt: int, name: str) -> DataFrame:
        return df.select("id", "vector", F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int").alias(name))

    def every(n: int, name: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    n_vectors, n_queries = -(-max(1, vectors.count()) // block), -(-max(1, queries.count()) // block)
    left = dealt(queries, n_queries, 1, "qb").select("id", "vector", "qb", every(n_vectors, "vb"))
    right = dealt(vectors, n_vectors, 2, "b").select(F.col("id").alias("vid"), F.col("vector").alias("v"), every(n_queries, "q"), F.col("b").alias("v_b"))

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        ids, own = vectors["vid"].to_numpy(), queries["id"].to_numpy()
        a, b = (np.array(c.combine_chunks().flatten(), float).reshape(len(c), -1) for c in (queries["vector"], vectors["v"]))
        scores, found = highest(a, own, b, ids, k)
        there = np.isfinite(scores)
        return pa.table({
            "query_id": pa.array(np.repeat(own, k)[there.ravel()]), "id": pa.array(found[there]), "score": pa.array(scores[there].astype(np.int64))})

    best = left.groupBy("qb", "vb").cogroup(right.groupBy("q", "v_b")).applyInArrow(run, "query_id long, id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the largest inner product, in steps of 1/1024."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), "embedding")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.col("id").isNotNull() & usable).select(
        "id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return search(vectors.where("id % 100 = 0"), vectors).select("query_id", "rank", F.col("id").alias("vec_id"), "score")

"""Exact k-nearest-neighbour search as a join of packed blocks.

Scoring every query against every corpus vector is inherently quadratic, but neither pairs nor
repeated vectors need to be stored. Queries and corpus are packed into rows that hold about
``block_rows`` vectors each. The cross join of these rows reads both sides where they lie, so what
is shuffled grows with the tables, not with their product. A task meets one query block with one
corpus block after another and keeps only each query's best candidates so far. When the corpus
spans several partitions, their winners (k per query and partition) are merged with a per-query
top-k window, which Spark evaluates as a group limit before the shuffle.

Exactness: the matrix product (in float32, for speed) is only used to *select* candidates.
Every candidate within a tolerance of the k-th best — far wider than the product's rounding
error — is re-scored with a strictly left-to-right sum in double, the same order as
``aggregate(zip_with(...))`` in SQL, and ranked by (score, id). Near-ties at the cut therefore
resolve exactly as a sequential evaluation would.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRICS = ("dot", "l2")

PAIRS_PER_TASK = 8
PARTITION_BYTES = 1 << 27  # corpus vectors that a task keeps in memory beside the queries it reads
_PAIR_CHUNK = 256  # candidate pairs re-scored per numpy step, which then stay in a core's cache


def exact_scores(a: np.ndarray, b: np.ndarray, metric: str) -> np.ndarray:
    """Row-wise score of paired vectors, summed strictly left to right in double."""
    if metric == "dot":
        return np.cumsum(a * b, axis=1)[:, -1]
    d = a - b
    return np.sqrt(np.cumsum(d * d, axis=1)[:, -1])


def paired_scores(Q: np.ndarray, qi: np.ndarray, C: np.ndarray, ci: np.ndarray, metric: str) -> np.ndarray:
    """Exact scores of the pairs of rows ``Q[qi]`` and ``C[ci]``."""
    score = np.empty(len(qi), dtype=np.float64)
    for s in range(0, len(qi), _PAIR_CHUNK):
        e = s + _PAIR_CHUNK
        score[s:e] = exact_scores(Q[qi[s:e]].astype(np.float64, copy=False), C[ci[s:e]].astype(np.float64, copy=False), metric)
    return score


def _rounding(Q: np.ndarray, C: np.ndarray, metric: str) -> np.ndarray:
    """Rounding bound per query of costs by float32 products (d terms, unit roundoff 2^-24,
    Cauchy-Schwarz), doubled because both a candidate's cost and the cut carry it."""
    q_norm = np.sqrt(np.einsum("ij,ij->i", Q, Q, dtype=np.float64))
    c_max = float(np.sqrt(np.einsum("ij,ij->i", C, C, dtype=np.float64).max()))
    rel = 4.0 * Q.shape[1] * 2.0 ** -24
    return rel * (q_norm * c_max if metric == "dot" else (q_norm + c_max) ** 2) + 1e-12


def _highest_cost(worst: np.ndarray, metric: str) -> np.ndarray:
    return np.where(np.isnan(worst), np.inf, -worst if metric == "dot" else worst * worst)


def may_reach(Q: np.ndarray, qi: np.ndarray, C: np.ndarray, ci: np.ndarray, metric: str, worst: np.ndarray) -> np.ndarray:
    """Which pairs of rows ``Q[qi]`` and ``C[ci]`` may score as well as ``worst``, given per query (not a number: any)."""
    Q32, C32 = Q.astype(np.float32, copy=False), C.astype(np.float32, copy=False)
    product = np.empty(len(qi), np.float32)
    for s in range(0, len(qi), _PAIR_CHUNK):
        e = s + _PAIR_CHUNK
        product[s:e] = np.einsum("ij,ij->i", Q32[qi[s:e]], C32[ci[s:e]])
    cost = -product if metric == "dot" else (Q32 * Q32).sum(axis=1)[qi] + (C32 * C32).sum(axis=1)[ci] - 2.0 * product
    return cost <= (_highest_cost(worst, metric) + _rounding(Q, C, metric))[qi]


def top_k_block(Q: np.ndarray, qids: np.ndarray, C: np.ndarray, cids: np.ndarray, k: int, metric: str,
                allowed: np.ndarray | None = None, worst: np.ndarray | None = None, omitted: tuple | None = None):
    """Best ``k`` corpus rows per query inside one block pair: (query_id, rank, id, score) arrays.
    ``allowed`` (queries x corpus rows) leaves pairs out, and so do ``omitted`` (positions of queries
    and of corpus rows) and ``worst``: the score per query that a row must reach (not a number: any)."""
    nq, nc = Q.shape[0], C.shape[0]
    kk = min(k, nc)
    if nq == 0 or kk == 0:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.float64),)
    Q32, C32 = Q.astype(np.float32, copy=False), C.astype(np.float32, copy=False)
    prod = Q32 @ C32.T
    if metric == "dot":
        cost = -prod
    else:
        cost = (Q32 * Q32).sum(axis=1)[:, None] + (C32 * C32).sum(axis=1)[None, :] - 2.0 * prod
    if allowed is not None:
        cost[~allowed] = np.inf
    if omitted is not None:
        cost[omitted] = np.nan  # never within a cut
    tol = _rounding(Q, C, metric)
    cut = np.full(nq, np.inf) if worst is None else _highest_cost(worst, metric)
    near = cost <= (cut + tol)[:, None]
    many = np.flatnonzero(np.count_nonzero(near, axis=1) > kk)
    if len(many):
        cut[many] = np.minimum(cut[many], np.partition(cost[many], kk - 1, axis=1)[:, kk - 1])
        near[many] = cost[many] <= (cut + tol)[many, None]
    qi, ci = np.nonzero(near if allowed is None else near & allowed)
    score = paired_scores(Q, qi, C, ci, metric)
    key = -score if metric == "dot" else score
    order = _lexsort([cids[ci], key, qi])
    qi, ci, score = qi[order], ci[order], score[order]
    starts = np.flatnonzero(np.r_[True, qi[1:] != qi[:-1]])
    lengths = np.diff(np.r_[starts, len(qi)])
    rank = np.arange(len(qi)) - np.repeat(starts, lengths)
    keep = rank < kk
    return qids[qi[keep]], rank[keep], cids[ci[keep]], score[keep]


def _lexsort(keys: list[np.ndarray]) -> np.ndarray:
    """Indices sorting by the last key, then the one before, ...; works for object (string) keys."""
    order = np.arange(len(keys[0]))
    for key in keys:
        order = order[np.argsort(key[order], kind="stable")]
    return order


def _stack(col: pd.Series) -> np.ndarray:
    if len(col) == 0:
        return np.empty((0, 0), dtype=np.float64)
    return np.stack(col.to_numpy()).astype(np.float64, copy=False)


def block_of(key: str, blocks: int):
    """Block number in [0, blocks) from a hash of ``key``, as int."""
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def cogroup_partitions(spark, groups: int) -> int:
    """Tasks for ``groups`` block pairs: ``PAIRS_PER_TASK`` pairs each, about 100 MB of shuffled
    vectors, handled one after another; fewer pairs each while that leaves cores idle."""
    return max(1, math.ceil(groups / PAIRS_PER_TASK), min(groups, 4 * spark.sparkContext.defaultParallelism))


def packed(rows: DataFrame, key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``block`` of ``rows (block, <key>, vector)``: its ``ids`` and its ``vectors``, one after
    another in numbers of ``width`` bytes.

    The columns ``keep`` become arrays in the order of the ids."""
    width = 8 if isinstance(rows.schema["vector"].dataType.elementType, T.DoubleType) else 4

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(block["vector"].to_numpy()).astype(f"f{width}", copy=False)
        return pd.DataFrame({
            "block": block["block"].iloc[:1].to_numpy(), "width": width, "ids": [block[key].to_numpy()], "vectors": [vectors.tobytes()],
            **{name: [block[name].to_numpy()] for name in keep}})

    arrays = "".join(f", {name} array<{rows.schema[name].dataType.simpleString()}>" for name in keep)
    ids = rows.schema[key].dataType.simpleString()
    return rows.select("block", key, "vector", *keep).groupBy("block").applyInPandas(
        pack, f"block int, width int, ids array<{ids}>, vectors binary{arrays}")


def _unpacked(ids: np.ndarray, vectors: bytes, width: int) -> np.ndarray:
    return np.frombuffer(vectors, f"f{width}").reshape(len(ids), -1)


def meet(queries: DataFrame, corpus: DataFrame, k: int, metric: str, bytes_c: int, on: Column | None = None) -> DataFrame:
    """The best ``k`` per query and partition of the corpus: ``query_id, id, score``.

    Both sides are `packed`; ``bytes_c`` is the size of the corpus, and ``on`` names the pairs of
    blocks to score (default: all). Queries may carry ``worst``, the score that a row must reach,
    ``listed``, the ids that alone are scored, with the corpus block of each as ``homes``, or ``omitted``,
    ids that are not."""
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    parts_c = max(1, math.ceil(bytes_c / PARTITION_BYTES))
    parts_q = max(1, math.ceil(3 * cores / parts_c))
    kind = corpus.schema["ids"].dataType.elementType
    bounded, named = "worst" in queries.columns, [name for name in ("listed", "omitted") if name in queries.columns]
    short = "listed" in named
    c = corpus.select(*(F.col(name).alias(f"c_{name}") for name in corpus.columns))
    c = c.repartitionById(parts_c, F.pmod("c_block", F.lit(parts_c)).cast("int"))
    q = queries.repartitionById(parts_q, F.pmod("block", F.lit(parts_q)).cast("int"))
    pairs = q.join(c.hint("shuffle_replicate_nl"), F.lit(True) if on is None else on)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, found = None, None
        for batch in batches:
            for pair in batch.itertuples(index=False):
                if pair.block != block:
                    if found is not None:
                        yield found
                    block, found = pair.block, None
                    Q = _unpacked(pair.ids, pair.vectors, pair.width)
                    worst = np.array(pair.worst, np.float64) if bounded else np.full(len(Q), np.nan)
                    if named:
                        lists = getattr(pair, named[0])
                        names, owner = np.concatenate(lists), np.repeat(np.arange(len(Q)), [len(own) for own in lists])
                    if short:
                        homes = np.concatenate(pair.homes)
                        order = np.argsort(homes, kind="stable")
                        names, owner, homes = names[order], owner[order], homes[order]
                C = _unpacked(pair.c_ids, pair.c_vectors, pair.c_width)
                if named:
                    own = slice(*np.searchsorted(homes, [pair.c_block, pair.c_block + 1])) if short else slice(None)
                    at = pd.Index(pair.c_ids).get_indexer(names[own])
                    row, at = owner[own][at >= 0], at[at >= 0]
                if short:
                    hopeful = may_reach(Q, row, C, at, metric, worst)
                    row, at = row[hopeful], at[hopeful]
                    ids, score = pair.c_ids[at], paired_scores(Q, row, C, at, metric)
                else:
                    row, _, ids, score = top_k_block(Q, np.arange(len(Q)), C, pair.c_ids, k, metric, worst=worst, omitted=(row, at) if named else None)
                more = pd.DataFrame({"row": row, "query_id": pair.ids[row], "id": ids, "score": score})
                found = _best_rows(more if found is None else pd.concat([found, more], ignore_index=True), k, metric)
                place = found.groupby("row").cumcount().to_numpy()
                last = found[place == k - 1]
                worst[last["row"]] = last["score"]
        if found is not None:
            yield found

    columns = ["block", "width", "ids", "vectors", "c_width", "c_ids", "c_vectors"] + ["worst"] * bounded + named + ["homes", "c_block"] * short
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("query_id", T.LongType()),
                           T.StructField("id", kind), T.StructField("score", T.DoubleType())])
    return pairs.select(*columns).mapInPandas(search, schema).drop("row")


def _best_rows(found: pd.DataFrame, k: int, metric: str) -> pd.DataFrame:
    """The ``k`` best of each ``row``, best first."""
    score = found["score"].to_numpy()
    found = found.iloc[_lexsort([found["id"].to_numpy(), -score if metric == "dot" else score, found["row"].to_numpy()])]
    return found[found.groupby("row").cumcount().to_numpy() < k].reset_index(drop=True)


def best(found: DataFrame, k: int, metric: str) -> DataFrame:
    """The ``k`` best of ``found (query_id, id, score)`` per query, ranked from 0."""
    order = F.desc("score") if metric == "dot" else F.asc("score")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(order, F.asc("id")))
    return found.select("query_id", "id", "score", place.alias("n")).filter(F.col("n") <= k).select(
        "query_id", (F.col("n") - 1).cast("int").alias("rank"), "id", "score")


def vector_bytes(rows: DataFrame, n: int) -> int:
    """The size of ``n`` packed vectors like the first."""
    first = rows.select(F.size("vector")).first()
    return 8 * n if first is None else 4 * n * first[0]


def knn(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "dot",
    block_rows: int = 2048,
) -> DataFrame:
    """Exact top-``k`` per query: ``corpus (id bigint, vector array<float>)`` searched by
    ``queries (query_id bigint, vector array<float>)``. Returns (query_id, rank, id, score),
    rank from 0; ``dot`` ranks by inner product descending, ``l2`` by Euclidean distance
    ascending; ties go to the lower id. Queries may also carry ``omitted``: an array of ids that
    they don't look for.

    The corpus id may be any orderable type (bigint or string). Both inputs are counted once
    to size the blocks, so pass materialized tables.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    n_c, n_q = corpus.count(), queries.count()
    least = 3 * corpus.sparkSession.sparkContext.defaultParallelism
    blocks_c = max(1, math.ceil(n_c / block_rows))
    blocks_q = max(1, math.ceil(n_q / block_rows), min(least, n_q // 256))
    c = packed(corpus.withColumn("block", block_of("id", blocks_c)), "id")
    q = packed(queries.withColumn("block", block_of("query_id", blocks_q)), "query_id", ("omitted",) if "omitted" in queries.columns else ())
    return best(meet(q, c, k, metric, vector_bytes(corpus, n_c)), k, metric)

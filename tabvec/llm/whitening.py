"""Whitening embeddings: rotate them to their principal components and scale each to variance one.

Entries are scaled to whole numbers, so their sums and products are added up exactly and the
covariance, rounded once, depends neither on partitions nor on a large common offset. Its
components come from spectral divide and conquer:

1. The polar factor of the covariance minus a shift is found by the QDWH iteration (a dynamically
   weighted Halley iteration in QR form). Half of it plus half the identity projects on the
   components whose variance lies above the shift.
2. A pivoted choice of columns and a QR factorisation turn the projector into bases of the two
   invariant subspaces, and each diagonal block is divided again until it has one row.

Only the covariance, one row and column per dimension, reaches the driver. The leading components
are sent back with the plan, and every vector is projected where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.operators.materialize import materialize

EPS = np.finfo(float).eps
BLOCK = 4096  # vectors multiplied at once
PRODUCTS = "size int, i int, j int, value decimal(38, 0)"


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues turned into their signs."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = max(float(np.linalg.svd(x, compute_uv=False)[-1]) * 0.9, EPS)
    for _ in range(30):
        square = low * low
        root = (4 * (1 - square) / (square * square)) ** (1 / 3)
        p = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        upper, lower = np.split(np.linalg.qr(np.concatenate([np.sqrt(r) * x, np.eye(n)]))[0], 2)
        after = (q / r) * x + (p - q / r) / np.sqrt(r) * (upper @ lower.T)
        after = (after + after.T) / 2
        low = min(1.0, low * (p + q * square) / (1 + r * square))
        done = np.linalg.norm(after - x) < 1e-13 * np.sqrt(n) or (1 - low < 1e-15 and np.linalg.norm(after - x) < EPS ** (1 / 3))
        x = after
        if done:
            break
    return x


def bases(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthogonal matrix whose first ``rank`` columns span the range of a projector."""
    rest, picked = projector.copy(), []
    for _ in range(rank):  # pivoted QR: the column that is longest beside those already picked
        picked.append(int(np.argmax((rest * rest).sum(axis=0))))
        unit = rest[:, picked[-1]] / np.linalg.norm(rest[:, picked[-1]])
        rest -= np.outer(unit, unit @ rest)
    first = np.linalg.qr(projector @ np.linalg.qr(projector[:, picked])[0])[0]
    return np.linalg.qr(np.concatenate([first, np.eye(len(projector)) - first @ first.T], axis=1))[0]


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors in columns of a symmetric matrix."""
    size = np.linalg.norm(a)

    def divide(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(a)
        diagonal = np.diag(a).copy()
        if n == 1 or np.linalg.norm(a - np.diag(diagonal)) <= EPS * size:
            return diagonal, np.eye(n)
        for shift in shifts(a):
            projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
            rank = int(round(np.trace(projector)))
            if 0 < rank < n:
                break
        else:  # all eigenvalues equal up to rounding
            return diagonal, np.eye(n)
        basis = bases(projector, rank)
        turned = basis.T @ a @ basis
        values, vectors = zip(*(divide((b + b.T) / 2) for b in (turned[:rank, :rank], turned[rank:, rank:])), strict=True)
        return np.concatenate(values), np.concatenate([basis[:, :rank] @ vectors[0], basis[:, rank:] @ vectors[1]], axis=1)

    values, vectors = divide((a + a.T) / 2)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def shifts(a: np.ndarray) -> Iterator[float]:
    """Values to divide a spectrum at: the median of the diagonal, then points between its bounds."""
    yield float(np.median(np.diag(a)))
    mean = float(np.trace(a)) / len(a)
    yield mean
    spread = np.linalg.norm(a - mean * np.eye(len(a)))
    for part in (0.5, 0.25, 0.1, 0.01, 1e-4, 1e-6, 1e-8, 1e-11):
        yield mean + part * spread
        yield mean - part * spread


@dataclass
class Whitening:
    """``n`` vectors with sums ``total``, and the ``values``, falling, and ``vectors`` (in columns) of their leading components.

    ``explained`` is each component's part of the whole variance.
    """

    n: int
    total: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Coordinates with variance one of rows of whole numbers; NaN for components without variance."""
        near = np.array([t // self.n for t in self.total])
        rest = np.array([t % self.n / self.n for t in self.total])
        return ((x - near) - rest) @ self.vectors / np.sqrt(np.where(self.values > 0, self.values, np.nan))

    def deviations(self, x: np.ndarray) -> list[int]:
        """``n`` squared times the squared distance of each row from the mean, exactly."""
        near, rest = np.array([divmod(t, self.n) for t in self.total], object).T
        away = x - near.astype(np.int64)
        largest = int(np.abs(away).max(initial=0)) + 1
        kind = np.int64 if (largest * self.n) ** 2 * x.shape[1] < 1 << 63 else object
        away = away.astype(kind) * self.n - rest.astype(kind)
        return (away * away).sum(axis=1).tolist()


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def products(x: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of columns of whole numbers, as Python numbers."""
    largest = int(np.abs(x).max(initial=1))
    rows = min(BLOCK, (1 << 53) // largest**2)  # sums below 2^53 are exact as doubles
    total = np.zeros((x.shape[1],) * 2, object)
    for lo in range(0, len(x), max(1, rows)):
        part = x[lo : lo + max(1, rows)].astype(float if rows else object)
        total += (part.T @ part).astype(np.int64 if rows else object).astype(object)
    return total


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Products of a partition's vectors by size, each with a column of ones added for sums and count."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = pc.list_value_length(batch["vector"])
        for size in pc.unique(sizes).to_pylist():
            x = matrix(batch.filter(pc.equal(sizes, size)))
            totals[size] = totals.get(size, 0) + products(np.concatenate([x, np.ones((len(x), 1), np.int64)], axis=1))
    for size, total in totals.items():
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_pydict(
            {"size": np.full(len(i), size, np.int32), "i": i.astype(np.int32), "j": j.astype(np.int32),
             "value": pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))})


def fit(vectors: DataFrame, vector_col: str = "vector", keep: int = 8) -> Whitening | None:
    """Learn the leading components of all vectors of whole numbers ``vector_col array<long>``.

    Vectors of another length than most (ties: the longer) are left out, as are null ones; a null
    entry counts as no vector. None if nothing is left.
    """
    rows = usable(vectors.select(F.col(vector_col).alias("vector")))
    sums = materialize(rows.mapInArrow(_products, PRODUCTS).groupBy("size", "i", "j").agg(F.sum("value").alias("value")), "products")
    most = sums.where("i = size and j = size").orderBy(F.desc("value"), F.desc("size")).first()
    if most is None:
        return None
    d, n = most["size"], int(most["value"])
    total = np.zeros((d + 1, d + 1), object)
    for r in sums.where(F.col("size") == d).toLocalIterator():
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["value"])
    sides = total[:d, d]
    covariance = (n * total[:d, :d] - np.outer(sides, sides)) / (n * n)
    values, found = components(covariance.astype(float))
    whole = max(float(np.trace(covariance)), 0.0)
    values = np.where(values > d * EPS * whole, values, 0.0)
    return Whitening(n, sides.tolist(), values[:keep], found[:, :keep], values[:keep] / (whole or 1.0))


def usable(rows: DataFrame) -> DataFrame:
    return rows.where((F.size("vector") > 0) & ~F.exists("vector", F.isnull))


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """``id, deviation, whitened`` for every vector that `fit` would take: ``deviation decimal(38, 0)`` is
    n squared times the squared distance from the mean, ``whitened array<double>`` has one coordinate per
    component, null where the component has no variance.

    Repeated rows and null ids stay; other columns are ignored; without a model there are no rows.
    """
    rows = usable(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")))
    rows = rows.where(F.size("vector") == (len(model.total) if model else -1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch)
                far = pa.array([Decimal(v) for v in model.deviations(x)], pa.decimal128(38, 0))
                found = pa.array(model.project(x).ravel(), from_pandas=True)
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(model.values))
                yield pa.RecordBatch.from_arrays([batch["id"], far, pa.ListArray.from_arrays(ends, found)], ["id", "deviation", "whitened"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, deviation decimal(38, 0), whitened array<double>")


def identity_error(whitened: DataFrame, width: int) -> float | None:
    """The largest difference between the covariance of ``whitened`` and the identity matrix."""
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    found = whitened.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    return max((abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True) if v is not None), default=None)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings on their eight leading components, one row per vector and component.

    Entries are scaled by 1,024 and rounded down. Vectors that are null, or hold null, NaN, infinite
    or such entries as no 40-bit number holds, take no part. A ``deviation`` beyond 64 bits is null.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    fits = F.forall("e", lambda c: c.isNotNull() & (F.abs(c) < 2.0**30))
    rows = rows.where(fits).select("vec_id", F.transform("e", lambda c: F.floor(c * 1024) + 100_000).alias("vector"))
    model = fit(rows)
    found = materialize(whiten(rows, model, "vec_id"), "whitened")
    width = len(model.values) if model else 0
    explained = F.array(*(F.lit(float(v)) for v in (model.explained if model else []))).cast("array<double>")
    return found.select("id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), F.col("value").alias("whitened"),
        F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(found, width) if width else None).cast("double").alias("identity_error"))

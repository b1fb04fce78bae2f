"""Language identification by a byte-level convolutional network written in NumPy.

Texts are cut into windows of fixed length. Filters over two, three and four bytes slide over
a window, the strongest answer of each filter is kept, and a softmax over these gives the
language. The mean over all windows of a text decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.llm.hashing import joined, slices

WINDOW = 256
PIECES = 4  # of a text, to learn from
WIDTHS = (2, 3, 4)
FILTERS = 8
REACH = WINDOW - max(WIDTHS) + 1  # places at which every filter fits
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Network:
    """``filters[width][offset]`` holds the answer of each filter to each byte at that offset."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, padded with zeros, and the text that each belongs to."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[:-1][owner] + number * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < offsets[1:][owner][:, None]
    return np.where(inside, _LOWER[data[np.minimum(at, max(0, len(data) - 1))]] if len(data) else 0, 0).astype(np.uint8), owner


def pooled(net: Network, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest answer of each filter in each window, and where it stands."""
    best, where = [], []
    for width, table in net.filters.items():
        answer = sum(table[k][x[:, k : REACH + k]] for k in range(width))
        best.append(answer.max(axis=1))
        where.append(answer.argmax(axis=1))
    return np.maximum(np.concatenate(best, axis=1) + net.shift, 0), np.concatenate(where, axis=1)


class Reader:
    """The same network for many texts: its filters are tabulated over pairs of bytes."""

    def __init__(self, net: Network):
        self.net = net
        self.left = np.concatenate([(t[0][:, None] + t[1][None, :]).reshape(-1, FILTERS) for t in net.filters.values()], axis=1)
        zero = np.zeros((256, FILTERS), np.float32)
        right = [[*t[2:], zero, zero][:2] for w, t in net.filters.items() if w > 2]
        self.right = np.concatenate([(a[:, None] + b[None, :]).reshape(-1, FILTERS) for a, b in right], axis=1)

    def chances(self, x: np.ndarray) -> np.ndarray:
        """The chance of each language for each window."""
        pairs = (x[:, :-1].astype(np.intp) << 8) | x[:, 1:]
        answer = self.left.take(pairs[:, :REACH], axis=0, mode="clip")
        answer[:, :, FILTERS:] += self.right.take(pairs[:, 2 : REACH + 2], axis=0, mode="clip")
        hidden = np.maximum(answer.max(axis=1) + self.net.shift, 0)
        return softmax(hidden @ self.net.weights + self.net.bias)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit a network with Adam. A language with few windows lends them several times, up to a quarter of the most frequent one's."""
    r = np.random.default_rng(seed)
    languages = sorted(set(labels))
    total = FILTERS * len(WIDTHS)
    net = Network(
        languages, {w: r.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}, np.zeros(total, np.float32),
        r.normal(0, 0.1, (total, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    x, owner = windows_of(*joined(pa.array(texts, pa.string())))
    y = np.array([languages.index(t) for t in labels])[owner]
    own = [np.flatnonzero(y == k) for k in range(len(languages))]
    least = max(map(len, own)) // 4
    rows = np.concatenate([np.resize(at, max(len(at), least)) if len(at) else at for at in own])
    x, y = x[rows], y[rows]
    params = [*net.filters.values(), net.shift, net.weights, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(r.permutation(len(x)), max(1, len(x) // batch)):
            step += 1
            hidden, where = pooled(net, x[rows])
            error = softmax(hidden @ net.weights + net.bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (hidden > 0)
            slopes = []
            for n, w in enumerate(WIDTHS):
                own, slope = slice(n * FILTERS, (n + 1) * FILTERS), np.zeros_like(net.filters[w])
                for k in range(w):
                    np.add.at(slope[k], (x[rows[:, None], where[:, own] + k], np.arange(FILTERS)[None, :]), back[:, own])
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for p, g, (m, v) in zip(params, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def spread_pieces(text: str):
    """Column of up to ``PIECES`` pieces of a text, one window long each, from the middle of equal parts of it."""
    length = F.length(text)
    n = F.least(F.lit(PIECES), F.ceil(length / WINDOW).cast("int"))
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(
        F.col(text), F.greatest(F.lit(1), F.floor((i - 0.5) * length / n).cast("int") - WINDOW // 2 + 1), F.lit(WINDOW)))


def without_language(n: int, seed: int = 3) -> list[str]:
    """Made-up windows that are no language: tables of numbers, rows of signs, random tokens."""
    r = np.random.default_rng(seed)
    digits, signs = list("0123456789"), list("|-_=+*/\\#$%&@!?.,;:<>()[]{}~^'\"")
    tokens = [*digits, *"abcdefABCDEF", *map(chr, range(97, 123)), *map(chr, range(65, 91))]
    found = []
    for k in range(n):
        own = [digits, signs, tokens, digits + signs][k % 4]
        text = ""
        while len(text) < WINDOW:
            text += "".join(r.choice(own, r.integers(1, 30 if own is tokens else 9))) + r.choice(list("  \n\t|,"))
        found.append(text[: WINDOW if k % 3 else r.integers(5, WINDOW)])
    return found


def fit(docs: DataFrame, text_col: str, lang_col: str, id_col: str, rows: int = 6000, others: int = 0) -> Network | None:
    """Train on about ``rows`` documents with text and language, as many of each language as there are, or its equal part.

    They are drawn by a hash of their ids, and each lends pieces from all over its text. So ``rows``
    bounds what reaches the driver, and of more languages than that, the most frequent are learned. With ``others``, the network also learns from so many made-up
    windows to answer ``und`` for text that is no language. None if there are no such documents.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("h"), F.xxhash64(F.col(id_col), F.lit(11)).alias("draw"))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(rows)
    languages = sizes.count()
    if not languages:
        return None
    share = F.least(F.lit(1.0), F.lit(rows / languages) / F.col("n"))
    drawn = known.join(F.broadcast(sizes), "lang").where(F.pmod("draw", F.lit(1_000_000)) < F.ceil(share * 1_000_000))
    sample = drawn.select("h", "lang", F.explode(spread_pieces("text")).alias("text")).collect()
    sample.sort(key=lambda r: (r.h, r.lang, r.text))
    other = without_language(others)
    pieces = [r.text.encode()[:WINDOW].decode(errors="ignore") for r in sample]
    return train([*pieces, *other], [*(r.lang for r in sample), *["und"] * len(other)]) if sample else None


def identify(docs: DataFrame, net: Network | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1), judged from the whole text.

    ``und`` with score 0 marks texts that are null or hold no letter, and all texts if there is
    no network; a network that knows ``und`` may answer so for others. Existing columns with these names are replaced; every other column stays.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    docs = docs.select(*names, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lang_pred"))
    schema = docs.drop("lang_pred").schema.add("lang_pred", "string").add("lang_score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(net) if net else None
        for batch in batches:
            for part in slices(batch, text_col, 1 << 19):
                pred, score = ["und"] * len(part), np.zeros(len(part))
                if net:
                    x, owner = windows_of(*joined(part[text_col]))
                    chances = np.zeros((len(part), len(net.languages)))
                    for lo in range(0, len(x), 32):
                        np.add.at(chances, owner[lo : lo + 32], reader.chances(x[lo : lo + 32]))
                    chances /= np.maximum(1, np.bincount(owner, minlength=len(part)))[:, None]
                    written = part["lang_pred"].to_numpy(zero_copy_only=False)
                    score = np.where(written, chances.max(axis=1), 0.0)
                    pred = [net.languages[k] if w else "und" for k, w in zip(chances.argmax(axis=1), written, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in names), pa.array(pred, pa.string()), pa.array(score, pa.float64())], [*names, "lang_pred", "lang_score"])

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned without those whose id hashes to the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    net = fit(docs.where("not held_out"), "text", "lang", "doc_id")
    return identify(docs.select("doc_id", "held_out", "text"), net).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))

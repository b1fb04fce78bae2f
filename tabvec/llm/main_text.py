"""Main text of web pages, found by a linear-chain conditional random field over leaf blocks.

A page is a chain of blocks, each either main text or not. A block's features are the marks of the
elements around it and of the nearest marked one, its own tag, and its length, links, punctuation
and typical phrases; neighbouring labels depend on each other. Weights are fitted in NumPy on made-up
labelled pages, and Viterbi decoding gives each page its most likely labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.llm.hashing import slices
from tabvec.llm.labelled_pages import WORDS, labelled_pages
from tabvec.llm.page_blocks import Block, Marks, leaf_blocks

PHRASE = 160  # characters up to which the words of a block are features
SENTENCE_END = (".", "!", "?", "。", "”", '"', ":")
MARKS = Marks(WORDS)


def features(block: Block) -> list[str]:
    """The names of all features that hold for a block."""
    text = block.text
    size = min(len(text), 800).bit_length()
    linked = "none" if not block.linked else "all" if block.linked > 0.8 else "some"
    names = [f"tag {block.tag}", f"size {size}", f"links {linked}", f"end {text.endswith(SENTENCE_END)}", f"{block.tag} {size > 6} {linked}"]
    names += [f"in {mark}" for mark in block.around]
    names += [f"near {mark}" for mark in block.nearest] or ["near nothing"]
    if len(text) <= PHRASE:
        where = "marked word" if block.nearest else "word"
        names += {f"{where} {word}" for word in re.findall(r"[^\W\d_]{3,}|©", text.lower())}
    return names


@dataclass
class Field:
    """``weights`` of each feature towards main text, and what pairs of neighbouring labels, first and last labels weigh."""

    weights: dict[str, float]
    pairs: np.ndarray
    first: np.ndarray
    last: np.ndarray


def chances(scores: np.ndarray, pairs: np.ndarray, first: np.ndarray, last: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: the chance of each label at each place, and of each pair of neighbours, summed.

    ``scores`` has one row per page, place and label; places behind a page's length count for nothing.
    """
    n, most, _ = scores.shape
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0] + first
    for t in range(1, most):
        forward[:, t] = scores[:, t] + np.logaddexp(forward[:, t - 1, :1] + pairs[0], forward[:, t - 1, 1:] + pairs[1])
    for t in range(most - 1, -1, -1):
        if t + 1 < most:
            after = scores[:, t + 1] + backward[:, t + 1]
            backward[:, t] = np.logaddexp(pairs[:, 0] + after[:, :1], pairs[:, 1] + after[:, 1:])
        backward[lengths == t + 1, t] = last
    whole = np.logaddexp(*(forward[:, 0] + backward[:, 0]).T)[:, None, None]
    inside = np.arange(most)[None, :] < lengths[:, None]
    single = np.where(inside[..., None], np.exp(np.minimum(forward + backward - whole, 0)), 0)
    both = forward[:, :-1, :, None] + pairs + (scores + backward)[:, 1:, None, :] - whole[..., None]
    return single, np.where(inside[:, 1:, None, None], np.exp(np.minimum(both, 0)), 0).sum(axis=(0, 1))


def train(pages: list[tuple[list[list[str]], list[bool]]], steps: int = 250, rate: float = 0.2, decay: float = 3e-5) -> Field:
    """Fit a field to pages, each given by the features and the label of every block, with Adam.

    Features found on fewer than eight pages are left out.
    """
    pages = [p for p in pages if p[1]]
    seen = Counter(name for blocks, _ in pages for name in {name for block in blocks for name in block})
    number = {name: k for k, name in enumerate(sorted(name for name, n in seen.items() if n >= 8))}
    lengths = np.array([len(labels) for _, labels in pages])
    inside = np.arange(lengths.max())[None, :] < lengths[:, None]
    truth = np.zeros((*inside.shape, 2))
    truth[inside] = np.eye(2)[[int(label) for _, labels in pages for label in labels]]
    pairs_seen = np.einsum("pti,ptj->ij", truth[:, :-1], truth[:, 1:])
    ends = truth[:, 0].sum(axis=0), truth[np.arange(len(pages)), lengths - 1].sum(axis=0)
    x = np.zeros((lengths.sum(), len(number)), np.float32)
    for row, block in enumerate(block for blocks, _ in pages for block in blocks):
        x[row, [number[name] for name in block if name in number]] = 1
    params = [np.zeros(len(number)), np.zeros((2, 2)), np.zeros(2), np.zeros(2)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        weights, pairs, first, last = params
        scores = np.zeros_like(truth)
        scores[inside, 1] = x @ weights.astype(np.float32)
        single, both = chances(scores, pairs, first, last, lengths)
        slopes = [
            x.T @ (single - truth)[inside][:, 1].astype(np.float32), both - pairs_seen,
            single[:, 0].sum(axis=0) - ends[0], single[np.arange(len(pages)), lengths - 1].sum(axis=0) - ends[1]]
        for p, g, (m, v) in zip(params, slopes, moments, strict=True):
            g = g / len(x) + decay * p
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Field(dict(zip(number, params[0].tolist(), strict=True)), *params[1:])


def fit(pages: int = 800, seed: int = 0) -> Field:
    """A field trained on ``pages`` made-up labelled pages."""
    return train([([features(block) for block in leaf_blocks(page, MARKS)], labels) for page, labels in labelled_pages(pages, seed)])


def decode(scores: list[float], field: Field) -> list[bool]:
    """Viterbi: the most likely labels of a chain of blocks with these scores towards main text."""
    if not scores:
        return []
    (oo, om), (mo, mm) = field.pairs.tolist()
    other, main = field.first.tolist()
    last_other, last_main = field.last.tolist()
    main += scores[0]
    came = []
    for score in scores[1:]:
        came.append((main + mo > other + oo, main + mm > other + om))
        other, main = max(other + oo, main + mo), max(other + om, main + mm) + score
    label = main + last_main > other + last_other
    labels = [label]
    for from_main in reversed(came):
        label = from_main[label]
        labels.append(label)
    return labels[::-1]


def main_blocks(page: str, field: Field) -> list[str]:
    """The blocks of a page that are main text, in page order."""
    blocks = leaf_blocks(page, MARKS)
    weight = field.weights.get
    labels = decode([sum(weight(name, 0.0) for name in features(block)) for block in blocks], field)
    return [block.text for block, main in zip(blocks, labels, strict=True) if main]


def extract_main_text(pages: DataFrame, field: Field, html_col: str = "html", name: str = "main_text") -> DataFrame:
    """Add column ``name``: the main text of each page, its blocks joined by an empty line.

    Pages that are null, empty or without main text get an empty string; text without markup is all
    main text. Every row is judged by itself, so repeated rows and ids don't matter. An existing
    column called ``name`` is replaced and every other one stays.
    """
    kept = [c for c in pages.columns if c != name]
    schema = pages.select(kept).schema.add(name, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html_col):
                texts = ["\n\n".join(main_blocks(page.as_py() or "", field)) for page in part[html_col]]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(texts, pa.string())], [*kept, name])

    return pages.select(kept).mapInArrow(run, schema)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page, and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, fit(), name="text").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

"""Toxicity from a weighted lexicon, found in folded text by one Aho-Corasick automaton.

Folding undoes common disguises: letters of other alphabets that look Latin, accents, and
digits or signs in place of letters. The weights of all terms found, less those inside harmless
phrases, are set against the length of the text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.llm.hashing import slices
from tabvec.operators.materialize import materialize

#: Cyrillic and Greek letters and the Latin letters that they look like.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁցһӏԛԝαβγεικνορτυχω", "abekmhopctyxijsdghlqwabyeiknoptuxw", strict=True))
#: Digits and signs written for letters.
STAND_INS = dict(zip("0134578@$|", "oieastbasi", strict=True))
_FOLD = str.maketrans(LOOKALIKES | STAND_INS | {"l": "i"})  # l, 1 and i are told apart by no reader

#: Everyday phrases in which such words insult nobody.
HARMLESS = ("trash can", "trash bag", "trash bin", "white trash bag", "clown fish", "class clown", "idiot proof", "pond scum", "soap scum", "sore loser clause")


def plain(text: str) -> str:
    """Lower case without accents; most texts keep their length."""
    text = text.lower()
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return text


def fold(text: str) -> str:
    """`plain` text with look-alikes and stand-ins replaced, character by character."""
    return plain(text).translate(_FOLD)


@dataclass
class Lexicon:
    """Weights of folded terms, harmless phrases, and the logistic curve from density to score."""

    weights: dict[str, float]
    harmless: tuple[str, ...] = HARMLESS
    slope: float = 1.0
    shift: float = 0.0


class Matcher:
    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.automaton = lexicon, ahocorasick.Automaton()
        for term, weight in lexicon.weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in lexicon.harmless:
            self.automaton.add_word(fold(phrase), (len(phrase), None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def density(self, text: str | None) -> float:
        """Weight of the terms found as whole words, by the root of the number of characters.

        On a logarithmic scale, as one insult in a long text still tells a lot.
        """
        if not text or not self.lexicon.weights:
            return 0.0
        before = plain(text)
        text, found, spared = before.translate(_FOLD), [], []
        for end, (size, weight) in self.automaton.iter(text):
            start = end - size + 1
            if (start and text[start - 1].isalnum()) or (end + 1 < len(text) and text[end + 1].isalnum()):
                continue
            if weight is None:
                spared.append((start, end))
            elif any(c.isalpha() for c in before[start : end + 1]):
                found.append((start, end, weight))
        total, k, reach = 0.0, 0, -1  # of the phrases that begin up to a term, one reaches furthest
        spared.sort()
        for start, end, weight in sorted(found):
            while k < len(spared) and spared[k][0] <= start:
                reach = max(reach, spared[k][1])
                k += 1
            total += weight if end > reach else 0.0
        return float(np.log1p(20 * total / (len(text) + 100) ** 0.5))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.lexicon.slope * self.density(text) + self.lexicon.shift))))


def draw(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of their ids."""
    n = max(1, rows.count())
    return rows.where(F.pmod(F.xxhash64(id_col, F.lit(5)), F.lit(1_000_000)) < F.lit(int(1_000_000 * min(1.0, size / n)) + 1))


def learn(labelled: DataFrame, text_col: str, label_col: str, id_col: str, rows: int = 20_000, common: float = 0.02, sure: float = 2.2) -> Lexicon:
    """Learn terms and weights from about ``rows`` labelled texts, drawn by a hash of their ids.

    A term's weight is the logarithm of how much more often toxic texts hold it. It must occur
    in the share ``common`` of toxic texts and stay clearly above chance by ``sure`` standard
    errors. Equal texts count once. Without texts of both labels the lexicon is empty.
    """
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("text is not null and label is not null")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own = [sorted(set(re.findall(r"[^\W\d_]{3,}", fold(t)))) for t in part["text"].to_pylist()]
                yield pa.record_batch({
                    "word": pa.array([w for x in own for w in x], pa.string()),
                    "label": pa.array(np.repeat(part["label"].to_numpy(), [len(x) for x in own]), pa.int32())})

    sample = materialize(draw(labelled, "id", rows), "labelled-sample")
    single = sample.groupBy(F.xxhash64("text").alias("h"), "label").agg(F.min("id").alias("id")).select("id")
    single = sample.join(single, "id", "left_semi")
    totals = {r.label: r.n for r in single.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    with_word, without = F.sum("label") + 0.5, F.sum(1 - F.col("label")) + 0.5
    weight = F.log(with_word / (toxic + 1)) - F.log(without / (clean + 1))
    terms = single.select("text", "label").mapInArrow(words, "word string, label int").groupBy("word").agg(
        F.sum("label").alias("n"), weight.alias("weight"), (weight - sure * F.sqrt(1 / with_word + 1 / without)).alias("least"))
    # at most 1 / common terms per word of a toxic text can pass, whatever the corpus
    terms = terms.where((F.col("n") >= max(3, common * toxic)) & (F.col("least") > 1)).collect()
    lexicon = Lexicon({r.word: r.weight for r in terms})
    known = with_density(single, lexicon, "text").select("label", "density").collect()
    lexicon.slope, lexicon.shift = curve(np.array([r.density for r in known]), np.array([r.label for r in known]))
    return lexicon


def curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton's method, lightly held back."""
    a, b = 1.0, -1.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p) + 1e-9
        slope = np.array([(x * (p - y)).sum() + 0.01 * a, (p - y).sum() + 0.01 * b])
        bend = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        step = np.linalg.solve(bend, slope)
        a, b = a - np.clip(step[0], -2, 2), b - np.clip(step[1], -2, 2)
    return float(a), float(b)


def _each(docs: DataFrame, lexicon: Lexicon, text_col: str, name: str, what: str) -> DataFrame:
    docs = docs.drop(name)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = getattr(Matcher(lexicon), what)
        for batch in batches:
            values = pa.array([judge(t.as_py()) for t in batch[text_col]], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*columns, name])

    return docs.mapInArrow(run, docs.select("*").schema.add(name, "double"))


def with_density(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``density``: the weight of all terms in a text, set against its length."""
    return _each(docs, lexicon, text_col, "density", "density")


def with_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) of each whole text; null and empty texts score as texts without terms.

    A column of that name is replaced, every other column stays.
    """
    return _each(docs, lexicon, text_col, "toxicity", "score")


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7, rows: int = 20_000) -> DataFrame:
    """Toxicity of every document, learned without the labels of the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    # drawn before the join, about ``rows`` labels are few enough to broadcast, and no text is shuffled
    known = materialize(docs.join(F.broadcast(draw(labels, "doc_id", rows)), "doc_id"), "labelled-documents")
    lexicon = learn(known, "text", "toxic", "doc_id", 2 * rows)
    return with_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= threshold).cast("int").alias("predicted"))

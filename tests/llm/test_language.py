import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabvec.llm.hashing import joined
from tabvec.llm.language import Reader, document_languages, fit, identify, pooled, softmax, train, windows_of
from tests.llm.samples import SCHEMA, corpus


def test_held_out_accuracy(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, data_dir).join(truth, "doc_id").where("held_out and lang is not null")
    right, n = got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100
    assert right > 0.95


def test_texts_without_letters_or_network(spark):
    rows = [(1, None, "en", "", 0, "", ""), (2, "", "en", "", 0, "", ""), (3, "12 !?", "en", "", 0, "", ""), *corpus(1, 5)]
    got = identify(spark.createDataFrame(rows, SCHEMA), None)
    assert {(r.lang_pred, r.lang_score) for r in got.collect()} == {("und", 0.0)}
    assert got.columns[:7] == [c.split()[0] for c in SCHEMA.split(", ")]


def test_pair_tables_equal_plain_filters():
    texts = [r[1] or "" for r in corpus(1)]
    net = train(texts, ["ab"[k % 2] for k in range(len(texts))], epochs=1)
    x, _ = windows_of(*joined(pa.array(texts)))
    plain = softmax(pooled(net, x)[0] @ net.weights + net.bias)
    assert np.allclose(Reader(net).chances(x), plain, atol=1e-4)


def test_learns_from_whole_texts_and_rare_languages(spark):
    """Made-up languages; every text but the rare ones opens with the same foreign lines."""
    r = random.Random(2)
    words = {"aa": "kato mipe luna sori".split(), "bb": "brüst schkn zwerf grmpf".split(), "cc": "ouais éàè çoù nêtre".split()}

    def text(lang: str, n: int) -> str:
        return " ".join(r.choice(words[lang]) for _ in range(n))

    opening = text("aa", 220)
    rows = [(k, opening + text(lang, 2500), lang) for k, lang in enumerate(["aa", "bb"] * 150)] + [(1000 + k, text("cc", 300), "cc") for k in range(3)]
    net = fit(spark.createDataFrame(rows, "id long, text string, lang string"), "text", "lang", "id", rows=200)
    tests = [(k, text(lang, 100), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 20)]
    got = identify(spark.createDataFrame(tests, "id long, text string, lang string"), net).collect()
    assert np.mean([g.lang == g.lang_pred for g in got]) > 0.95

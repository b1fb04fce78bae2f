from tabvec.llm.toxicity import Lexicon, Matcher, document_toxicity, fold, with_toxicity
from tests.llm.samples import SCHEMA, corpus


def test_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    rows = document_toxicity(spark, data_dir).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r for r in rows if r.toxic == k] for k in (1, 0))
    assert len(toxic) > 5
    # about a fifth of the toxic labels in this small table stand on texts without any insult
    assert sum(r.predicted for r in toxic) >= 0.75 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)


def test_disguises_words_and_phrases():
    # A made-up word stands for an insult.
    m = Matcher(Lexicon({fold("blorkel"): 5.0}, harmless=("blorkel tree",)))
    for text in ("blorkel", "You BLORKEL!", "bl0rk3l", "ВLОRКЕL", "blörkél", "b1orke1"):
        assert m.density(text) > 0, text
    for text in (None, "", "blorkels", "ablorkel", "a blorkel tree", "8108431", "nothing"):
        assert m.density(text) == 0, text
    assert m.score("blorkel") > m.score("blorkel " + "calm words " * 50) > m.score("calm words")


def test_no_lexicon(spark):
    got = with_toxicity(spark.createDataFrame(corpus(1), SCHEMA), Lexicon({}, shift=-3)).collect()
    assert {round(r.toxicity, 3) for r in got} == {0.047}

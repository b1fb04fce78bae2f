import hashlib

from tabvec.llm.order_minhash import fingerprint, with_edited_copies
from tests.llm.samples import SCHEMA, corpus


def plain_fingerprints_agree(a, b):
    return float((fingerprint(a) == fingerprint(b)).mean())


def test_edits_and_neighbours(spark):
    rows = sorted(corpus(7))
    got = {r.id: r for r in with_edited_copies(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(got) == len(rows)
    texts = [r[1] or "" for r in rows]
    for k, row in enumerate(rows):
        text, after = texts[k], texts[(k + 1) % len(texts)]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        r = got[row[0]]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == fingerprint(text).tobytes().hex()
        assert r.near_edited == plain_fingerprints_agree(text, edited)
        assert r.near_next == plain_fingerprints_agree(text, after)


def test_follows_edits_and_order():
    words = [f"word{i}" for i in range(3000)]
    text = " ".join(words)
    few = " ".join(words[:1500] + ["new"] + words[1501:])
    many = " ".join(w if i % 10 else "new" for i, w in enumerate(words))
    moved = " ".join(words[1500:] + words[:1500])
    assert plain_fingerprints_agree(text, few) > 0.9
    assert 0.1 < plain_fingerprints_agree(text, many) < plain_fingerprints_agree(text, few)
    assert plain_fingerprints_agree(text, moved) < 0.8
    assert plain_fingerprints_agree("ab" * 50, "ab" * 90) < 1


def test_empty_and_single(spark):
    assert with_edited_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    (r,) = with_edited_copies(spark.createDataFrame([(1, "abcdefgh", "", "", 0, "", "")], SCHEMA)).collect()
    assert (r.near_next, r.edited_sha256) == (1.0, hashlib.sha256(b"abcdefab").hexdigest())

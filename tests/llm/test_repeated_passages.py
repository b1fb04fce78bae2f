from tabvec.llm.repeated_passages import remove_repeated_passages
from tests.llm.samples import SCHEMA, WORD, corpus


def brute(rows, length):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        out[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def test_equals_brute_force(spark):
    for seed, length in ((1, 20), (2, 5), (3, 1)):
        rows = corpus(seed)
        got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length=length).collect()
        assert {r.id: (r.n_words, r.n_removed, r.text) for r in got} == brute(rows, length)
        assert all(sum(b - a for a, b in r.spans) == r.n_removed for r in got)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0

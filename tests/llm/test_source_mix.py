import pytest

from tabvec.llm.source_mix import mix_sources
from tests.llm.samples import SCHEMA, WORD, corpus


def shared(sizes, weights, total, most):
    """Targets by plain repetition: share, cap, share the excess again."""
    target = dict.fromkeys(sizes, 0.0)
    for _ in range(200):
        open_ = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        rest = total - sum(target.values())
        if rest <= 1e-9 or not open_:
            break
        w = sum(weights[s] for s in open_)
        for s in open_:
            target[s] = min(most * sizes[s], target[s] + rest * weights[s] / w)
    return target


def test_targets_and_shares(spark):
    rows = corpus(5, 200)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert sorted(r.id for r in got) == sorted(r[0] for r in rows)
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    source = {r[0]: r[3] for r in rows}
    names = sorted({r[3] for r in rows}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(size[i] for i in size if source[i] == s) for s in names}
    want = shared(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values()), 2)
    for r in got:
        assert r.size == size[r.id] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source], rel=1e-6)
        assert 0 <= r.copies <= 2
    for s in names:
        taken = sum(r.copies * r.size for r in got if r.source == s)
        assert taken == pytest.approx(want[s], rel=0.01)
    again = mix_sources(docs.repartition(5)).collect()
    assert {(r.id, r.copies) for r in again} == {(r.id, r.copies) for r in got}


def test_empty_and_wordless(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, "en", "a", 0, "", ""), (2, "", "en", None, 0, "", "")]
    assert [r.copies for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()] == [0, 0]

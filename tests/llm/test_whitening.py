import numpy as np
import pytest

from tabvec.llm.whitening import components, fit, identity_error, polar_factor, whiten, whitened_embeddings

SCHEMA = "id long, vector array<long>, whitened string, deviation int"


def spectra():
    r = np.random.default_rng(3)
    turn = np.linalg.qr(r.normal(size=(20, 20)))[0]
    x = r.normal(size=(12, 40))
    for values in (np.arange(20.0), [5.0] * 7 + [2.0] * 7 + [0.0] * 6, 10.0 ** -np.arange(20), 5 + 1e-13 * np.arange(20), np.linspace(-3, 3, 20)):
        yield turn @ np.diag(values) @ turn.T
    yield from (x.T @ x, x @ x.T, np.zeros((4, 4)), np.eye(5), np.array([[1.0, 1.0], [1.0, 1.0]]), np.array([[7.0]]))


def test_components_of_any_spectrum():
    for a in spectra():
        values, vectors = components(a)
        size = max(1e-300, abs(a).max()) * len(a)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-14 * size, rtol=0)
        assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
        assert np.allclose(a @ vectors, vectors * values, atol=1e-14 * size, rtol=0)


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    values = np.array([1e-9, -1e-6, 3, -2, 1, -1])
    assert np.allclose(polar_factor(turn @ np.diag(values) @ turn.T), turn @ np.diag(np.sign(values)) @ turn.T, atol=1e-5)


def test_odd_rows_far_from_zero(spark):
    r = np.random.default_rng(5)
    x = (r.normal(size=(300, 5)) * [40, 20, 9, 3, 1]).astype(int) + 10**9
    x[:, 4] = 17  # a dimension without variance
    x[7] = x[8]
    rows = [(i if i % 9 else None, v.tolist(), "x", 0) for i, v in enumerate(x)]
    odd = [(900, None, None, None), (901, [], None, None), (902, [1, None, 3, 4, 5], None, None), (903, [1, 2], None, None)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(7)
    model = fit(df, keep=9)
    got = whiten(df, model).collect()
    assert model.n == len(got) == 300 and model.values[4] == 0
    near = x - x[0]  # so that doubles hold the plain version, too
    away = near - near.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / 300)
    want = away @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    found = np.array([r.whitened[:4] for r in got], float)
    assert {r.whitened[4] for r in got} == {None}
    assert np.allclose(np.sort(abs(found), axis=0), np.sort(abs(want), axis=0), atol=1e-9)
    exact = [sum((300 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0), strict=True)) for v in x]
    assert sorted(int(r.deviation) for r in got) == sorted(exact)
    assert identity_error(whiten(df, model), 5) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, "", 0)], [(1, [3, 4], "", 0)]])
def test_few_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = whiten(df, fit(df)).collect()
    assert [tuple(r) for r in got] == [(1, 0, [None, None]) for r in rows if r[1]]


def test_entries_too_large_for_doubles(spark):
    big = 1 << 39
    df = spark.createDataFrame([(k, [big + k, -big * (k % 2)]) for k in range(4)], "id long, vector array<long>")
    got = {r.id: int(r.deviation) for r in whiten(df, fit(df)).collect()}
    assert got == {k: (4 * k - 6) ** 2 + (4 * big * (k % 2) - 2 * big) ** 2 for k in range(4)}


def test_stored_embeddings(spark, data_dir):
    rows = whitened_embeddings(spark, data_dir).collect()
    x = np.floor(np.array([r.embedding for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").collect()], float) * 1024)
    away = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    want = (away @ vectors / np.sqrt(values))[:, :-9:-1]
    found = np.array([r.whitened for r in sorted(rows)]).reshape(-1, 8)
    assert np.allclose(abs(found), abs(want), atol=1e-9)
    assert {r.n for r in rows} == {len(x)}
    assert max(r.identity_error for r in rows) < 1e-9
    assert np.allclose([r.explained for r in sorted(rows)[:8]], values[:-9:-1] / values.sum())

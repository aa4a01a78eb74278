"""Spectrum slicing against numpy's eigenvalues, and whitened vectors against a plain restatement."""

import numpy as np
import pytest

from storelens.llm.whitening import eigenvalues_above, leading_components, whiten


def _covariance(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


def test_counts_of_eigenvalues():
    values = [-3.0, -1, -1, 0.5, 2, 2, 9]
    matrix = _covariance(values)
    for shift in (-4, -2, -0.5, 0, 1, 3, 10):
        assert eigenvalues_above(matrix, shift) == sum(v > shift for v in values)
    assert eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0) == 1
    assert eigenvalues_above(np.zeros((3, 3)), 0) == 0


@pytest.mark.parametrize("values", [
    [5.0, 4, 3, 2, 1], [7, 7, 7, 1, 1], [1 + 1e-7, 1, 1 - 1e-7, 0.5], [1e6, 1, 1e-3], [3, 1, 0, 0], list(np.linspace(1, 1.1, 40)),
])
def test_leading_components(values):
    matrix = _covariance(values, 3)
    found, vectors = leading_components(matrix, 32)
    expected = sorted((v for v in values if v > 0), reverse=True)[:32]
    assert np.allclose(found, expected, rtol=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-9 * max(values))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (None, data[0]), (5, data[1])]
    rows = [(i, v) for i, v in enumerate(data)] + odd
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, n string").repartition(4)
    got = whiten(frame, most=4).collect()
    used = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    x = np.floor(64 * np.array([v for _, v in used])).astype(np.int64) + 1_000_000
    n = len(x)
    assert len(got) == 4 * n and {r.n for r in got} == {n} and {r.component for r in got} == {1, 2, 3, 4}
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    plain = (x - x.mean(0)) @ vectors[:, :4] / np.sqrt(values[:4])
    apart = ((n * x - x.sum(0)) ** 2).sum(1)
    where = {i: at for at, (i, _) in enumerate(used[:300])}
    sign = {}
    for r in got:
        if r.vec_id in where and r.vec_id != 5:
            want = plain[where[r.vec_id], r.component - 1]
            assert r.deviation == apart[where[r.vec_id]]
            assert abs(abs(r.whitened) - abs(want)) < 1e-8
            if abs(want) > 1e-3:
                assert sign.setdefault(r.component, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9
        assert r.identity_error < 1e-9


def test_short_vectors_and_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, None)], schema)).collect() == []
    rows = whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0]), (3, [])], schema)).collect()
    assert {r.vec_id for r in rows} == {1, 2, 3} and {r.component for r in rows} == {1, 2}

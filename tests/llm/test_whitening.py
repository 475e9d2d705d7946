"""Whitening against NumPy's covariance, with exact arithmetic checked on very large numbers."""

from fractions import Fraction

import numpy as np
import pytest

from spark_features.llm.whitening import fit_whitening, whiten


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<long>, size int, at int")


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.rint(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 40 + 1000).astype(int)
    x[250:] = x[:50]  # repeated vectors count once in the fit
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(x)] + [(None, x[0].tolist(), 0, 0), (900, None, 0, 0), (901, [], 0, 0), (902, [1, 2], 0, 0)]
    vectors = frame(spark, rows).repartition(4)
    model = fit_whitening(vectors, 3)
    once = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(once.T, bias=True))
    assert model.n == len(once) and np.allclose(model.variances, values[::-1][:3], rtol=1e-12) and model.identity_error < 1e-12
    got = {r["id"]: r for r in whiten(vectors, model).collect()}
    assert set(got) == {None, *range(300)}
    for i in range(300):
        want = (x[i] - once.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
        assert np.allclose(np.abs(got[i]["whitened"]), np.abs(want), atol=1e-9)
        assert int(got[i]["deviation"]) == ((len(once) * x[i] - once.sum(axis=0)) ** 2).sum()


def test_large_numbers_stay_exact(spark):
    far = 1 << 50
    x = [[far, far + 3], [far + 1, far - 5], [far + 7, far]]
    model = fit_whitening(frame(spark, [(i, v, 0, 0) for i, v in enumerate(x)]), 2)
    mean = [Fraction(sum(c), 3) for c in zip(*x, strict=True)]
    variance = [float(sum((v - m) ** 2 for v in c) / 3) for c, m in zip(zip(*x, strict=True), mean, strict=True)]
    assert model.total_variance == pytest.approx(sum(variance), rel=1e-15) and model.identity_error < 1e-9


def test_constant_vectors_have_no_axes_and_no_vectors_no_model(spark):
    same = frame(spark, [(1, [5, 5], 0, 0), (2, [5, 5], 0, 0)])
    model = fit_whitening(same, 2)
    assert len(model.variances) == 0 and [r["whitened"] for r in whiten(same, model).collect()] == [[], []]
    none = same.where("false")
    assert fit_whitening(none, 2) is None and whiten(none, None).count() == 0

"""PCA by distributed covariance against NumPy on built rows."""

from __future__ import annotations

import numpy as np
import pytest

from histoframe.operators import features as FT


@pytest.fixture(scope="module")
def rows(spark):
    # made-up correlated features, spread over many small partitions
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + rng.normal(size=12)
    x[7] = x[8]
    data = [(int(i), 1, [float(v) for v in r]) for i, r in enumerate(x)]
    df = spark.createDataFrame(data, "instance_id long, cell_type int, features array<double>")
    return x, df.repartition(37)


def test_covariance_matches_numpy(rows):
    x, df = rows
    mean, cov, n = FT.covariance(df)
    assert n == len(x)
    assert np.allclose(mean, x.mean(0), rtol=1e-10, atol=1e-10)
    assert np.allclose(cov, np.cov(x, rowvar=False), rtol=1e-9, atol=1e-9)


def test_projection_and_variance(spark, rows):
    x, df = rows
    fit = FT.fit_pca(df, k=5)
    centred = x - x.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:5]
    assert np.allclose(fit.variance, vals[order], rtol=1e-9)
    got = {r.instance_id: r.scores for r in
           FT.project(df, fit, ["instance_id"]).collect()}
    want = centred @ fit.components
    assert np.allclose(np.array([got[i] for i in range(len(x))]), want, rtol=1e-9, atol=1e-9)
    # each component is signed so that its largest loading is positive
    big = np.argmax(np.abs(fit.components), axis=0)
    assert (fit.components[big, np.arange(5)] > 0).all()
    ev = FT.explained_variance(fit, spark).orderBy("component").collect()
    total = np.trace(np.cov(x, rowvar=False))
    assert ev[0].ratio == pytest.approx(vals[order][0] / total, rel=1e-9)
    assert ev[-1].cumulative == pytest.approx(vals[order].sum() / total, rel=1e-9)

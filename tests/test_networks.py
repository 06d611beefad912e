"""Epoch figures of the network trainer against the macro metrics and a NumPy loss."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from histoframe.functions.arrays import argmax
from histoframe.operators import networks as N
from histoframe.operators.metrics import macro_metrics
from histoframe.plans import models


def test_epoch_figures_match_macro_metrics(spark):
    # made-up predictions: class 3 is never predicted, class 2 never true, one exact tie
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        split = "train" if i % 3 else "val"
        label = int(rng.choice([0, 1, 3]))
        p = rng.dirichlet(np.ones(4))
        p[3] = 0.0
        p = p / p.sum()
        if i == 7:
            p = np.array([0.5, 0.5, 0.0, 0.0])
        rows.append((i, split, label, [float(v) for v in p]))
    df = spark.createDataFrame(rows, "instance_id long, split string, label int, "
                                     "probability array<double>")
    weights = [1.0, 2.0, 0.5, 1.5]
    eps = 0.05
    got = N._epoch_figures(df, 4, eps, weights)
    m = macro_metrics(df.withColumn("prediction", argmax(F.col("probability")))
                      .withColumn("task", F.lit("t")).withColumn("model", F.lit("net")),
                      ["split"]).collect()
    for r in m:
        assert got[r["split"]]["acc"] == pytest.approx(r["accuracy"], rel=1e-12)
        assert got[r["split"]]["f1"] == pytest.approx(r["f1_macro"], rel=1e-12)
    for split in ("train", "val"):
        sel = [r for r in rows if r[1] == split]
        w = np.array(weights)
        num = den = 0.0
        for _, _, y, p in sel:
            logp = np.log(np.maximum(np.array(p), 1e-12))
            num += -(1 - eps) * w[y] * logp[y] - (eps / 4) * (w * logp).sum()
            den += w[y]
        assert got[split]["loss"] == pytest.approx(num / den, rel=1e-9)


def test_training_goes_on_after_a_stop(spark, sf0001, monkeypatch):
    figures, calls = N._epoch_figures, []

    def stopping(*args):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return figures(*args)

    monkeypatch.setattr(N, "_epoch_figures", stopping)
    with pytest.raises(KeyboardInterrupt):
        models.network_training(spark, sf0001, epochs=4)
    resumed = models.network_training(spark, sf0001, epochs=4).orderBy("epoch").collect()
    assert [r.epoch for r in resumed] == [1, 2, 3, 4] and len(calls) == 5
    unbroken = models.network_training(spark, sf0001, epochs=4).orderBy("epoch").collect()
    assert len(calls) == 9
    for a, b in zip(resumed, unbroken):
        assert a.train_loss == pytest.approx(b.train_loss, rel=1e-6) and a.val_f1 == pytest.approx(b.val_f1)


def test_a_training_step_changes_weights_and_moments_in_place(monkeypatch):
    monkeypatch.setattr(N, "ADAM_CHUNK", 7)
    rng = np.random.default_rng(6)
    p, g, m, v = rng.random((4, 5, 6))
    m2, v2 = 0.9 * m + 0.1 * (g + 0.01 * p), 0.999 * v + 0.001 * (g + 0.01 * p) ** 2
    want = p - 0.1 * 0.2 * p - 0.1 * (m2 / (1 - 0.9 ** 3)) / (np.sqrt(v2 / (1 - 0.999 ** 3)) + 1e-8)
    N._adam_step(p, g, m, v, 3, 0.1, l2=0.01, decay=0.2)
    assert np.allclose(p, want) and np.allclose(m, m2) and np.allclose(v, v2)


def test_convolution_of_channel_last_images():
    rng = np.random.default_rng(7)
    x, w, b = rng.normal(size=(2, 5, 4, 3)), rng.normal(size=(6, 3, 3, 3)), rng.normal(size=6)
    pad = np.pad(x, ((0, 0), (1, 1), (1, 1), (0, 0)))
    want = [[[[(pad[i, r:r + 3, c:c + 3] * w[o].transpose(1, 2, 0)).sum() + b[o] for o in range(6)] for c in range(4)]
             for r in range(5)] for i in range(2)]
    assert np.allclose(N._conv3x3(x, w, b), want)

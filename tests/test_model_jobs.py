"""Whole model jobs on small tables: winners, score tables, training logs and how often images are read."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from histoframe.operators import networks as N
from histoframe.plans import images, models
from histoframe.sources.merged_table import read_merged


def folder():
    return os.path.join(tempfile.mkdtemp(prefix="models-"), "run")


@pytest.fixture
def built(monkeypatch):
    """Counts how often a job builds the feature table, and so decodes images."""
    calls, build = [], models.stored_features
    monkeypatch.setattr(models, "stored_features", lambda *a, **k: calls.append(1) or build(*a, **k))
    return calls


def test_rounds_move_no_training_rows(spark, monkeypatch):
    # Made-up points of two separate classes.
    rng = np.random.default_rng(1)
    rows = [(i, [float(v) for v in rng.normal(3.0 * (i % 2), 1.0, 4)], i % 2) for i in range(400)]
    train = spark.createDataFrame(rows, "instance_id long, x array<double>, label int")
    plans, one = [], N.train_round

    def watched(data, *args):
        plans.append(data._jdf.queryExecution().executedPlan().toString())
        return one(data, *args)

    monkeypatch.setattr(N, "train_round", watched)
    fit = lambda: N.fit_mlp(train.select("instance_id", N.array_to_vector("x").alias("features"), "label"), 2, (8,), max_rounds=30, lr=0.02)
    flat, sizes = fit()
    assert len(plans) == 30 and not any("Exchange" in p or "Sort" in p for p in plans)
    scored = N.predict(train, flat, sizes).select("label", F.expr("probability[1] > 0.5").cast("int").alias("p")).collect()
    assert sum(r.label == r.p for r in scored) >= 380
    assert np.allclose(fit()[0], flat)


def test_scores_add_to_one_table(spark, sf0001, built):
    table = folder()
    first = models.score_cells(spark, sf0001, ["logreg"], True, table, epochs=2)
    assert len(built) == 1
    again = models.score_cells(spark, sf0001, ["logreg", "mlp"], False, table)
    merged = read_merged(spark, table)
    assert merged.count() == merged.select("instance_id", "task", "model").distinct().count()
    count = lambda rows: {(r.task, r.model): r["count"] for r in rows.groupBy("task", "model").count().collect()}
    assert count(merged) == count(first) | count(again)
    newest = merged.where("model = 'logreg'").agg(F.min("scored_at")).first()[0]
    assert newest == again.agg(F.min("scored_at")).first()[0]
    old, new = ({(r.instance_id, r.task): r.probability for r in rows.where("model = 'logreg'").collect()} for rows in (first, again))
    assert old.keys() == new.keys() and all(np.allclose(old[k], new[k]) for k in old)


def test_sweep_and_ablation_build_features_once(spark, sf0001, built):
    sweep = models.lr_sweep(spark, sf0001, (1e-2, 1e-4), epochs=2).collect()
    assert len(built) == 1 and [r.epochs for r in sweep] == [2, 2] and sum(r.is_best for r in sweep) == 1
    best = max(sweep, key=lambda r: (r.peak_val_f1, -r.learning_rate))
    assert best.is_best
    runs = models.augmentation_ablation(spark, sf0001, epochs=2).collect()
    assert len(built) == 2 and {r.augment for r in runs} == {True, False} and all(0 <= r.peak_val_f1 <= 1 for r in runs)


def test_transfer_features_are_repeatable(spark, sf0001):
    out = models.transfer_features(spark, sf0001)
    again = {r.instance_id: r.embedding for r in models.transfer_features(spark, sf0001).collect()}
    rows = out.collect()
    assert len(rows) == images.features(spark, sf0001).count() and len({len(r.embedding) for r in rows}) == 1
    assert all(np.allclose(again[r.instance_id], r.embedding) for r in rows)


def test_class_mean_image_against_numpy(spark, sf0001):
    cells = images.features(spark, sf0001).where("is_cancerous is not null").select("is_cancerous", "features").collect()
    got = images.class_mean_image(spark, sf0001).where("task = 'binary'").collect()
    assert got
    for r in got:
        own = np.array([c.features for c in cells if c.is_cancerous == r["class"]])
        values = next(v for v in r.asDict().values() if isinstance(v, list))
        assert len(own) in r.asDict().values() and np.allclose(np.ravel(values), own.mean(axis=0), atol=1e-6)

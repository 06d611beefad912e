"""Laws of the class-balance, path, calibration, patient and winner reports."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from histoframe.functions.boosting import fit_booster
from histoframe.plans import evaluation, labels, splits


def test_split_class_balance(spark, sf001):
    out = splits.split_class_balance(spark, sf001)
    assert out.count() == 18
    assert out.where("task = 'binary'").agg(F.sum("cells")).first()[0] == labels.label_ingest(spark, sf001).count()
    for r in out.groupBy("task", "split").agg(F.sum("class_share").alias("s")).collect():
        assert abs(r.s - 1) < 1e-9


def test_labelled_image_paths(spark, sf001):
    out = labels.labelled_image_paths(spark, sf001)
    audit = labels.missing_image_audit(spark, sf001).where("source = 'all'").first()
    assert out.count() == audit["with_file"] == out.select("instance_id").distinct().count()
    assert out.where("NOT endswith(path, '/' || image_name)").count() == 0


def test_patient_metrics_add_up(spark, sf001):
    per = evaluation.patient_metrics(spark, sf001).groupBy("task", "model").agg(
        F.sum("cells").alias("n"), (F.sum(F.col("accuracy") * F.col("cells")) / F.sum("cells")).alias("accuracy"))
    whole = {(r.task, r.model): r for r in evaluation.macro_metrics(spark, sf001).where("split = 'test'").collect()}
    for r in per.collect():
        assert r.n == whole[r.task, r.model]["rows"] and abs(r.accuracy - whole[r.task, r.model]["accuracy"]) < 1e-9


def test_calibration_table(spark, sf001):
    for r in evaluation.calibration_table(spark, sf001).collect():
        assert 0 <= r.bin <= 9 and r.bin / 10 - 1e-9 <= r.mean_score <= (r.bin + 1) / 10 + 1e-9 and 0 <= r.positive_share <= 1


def test_winner_test_confusion(spark, sf001):
    out = evaluation.winner_test_confusion(spark, sf001).collect()
    assert sorted((r.task, r.label, r.prediction) for r in out) == sorted(
        [("binary", i, j) for i in range(2) for j in range(2)] + [("multiclass", i, j) for i in range(4) for j in range(4)])
    assert all(r.label_name and r.prediction_name for r in out)


def test_booster_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.standard_normal((1200, 6))
    y = (x[:, 0] > 0) * 2 + (x[:, 1] > 0)
    p = fit_booster(x[:800], y[:800], 4, rounds=40, depth=3, row_share=0.8, column_share=0.8).probabilities(x[800:])
    assert np.allclose(p.sum(axis=1), 1) and (p.argmax(axis=1) == y[800:]).mean() > 0.9

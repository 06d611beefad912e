"""Reports on how far a result holds: other patients, other cohorts, other stains, and the image folder's health."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from histoframe.operators import images as I
from histoframe.operators import metrics as M
from histoframe.plans import images, models


def _f1(label, prediction):
    seen = np.union1d(label, prediction)
    return np.mean([2 * np.sum((label == c) & (prediction == c)) / (np.sum(label == c) + np.sum(prediction == c))
                    for c in seen])


@pytest.mark.parametrize("block", [2000, 4])
def test_score_intervals_match_plain_resampling(spark, monkeypatch, block):
    monkeypatch.setattr(M, "BLOCK_PATIENTS", block)
    rng = np.random.default_rng(3)
    rows = [(int(p), "binary", "m", int(y), int(y if rng.random() > 0.05 * (p % 9) else 1 - y))
            for p in range(25) for y in rng.integers(0, 2, 4 + p)]
    df = spark.createDataFrame(rows, "patient_id long, task string, model string, label int, prediction int")
    targets = F.create_map(F.lit("binary"), F.lit(0.8))
    (got,) = M.score_intervals(df, targets).collect()
    assert got == M.score_intervals(df.repartition(3), targets).first()
    table = np.array([(r[0], r[3], r[4]) for r in rows])
    cells = [table[table[:, 0] == p] for p in range(25)]
    scores = []
    for _ in range(4000):
        drawn = np.concatenate([cells[p] for p in rng.integers(0, 25, 25)])
        scores.append(_f1(drawn[:, 1], drawn[:, 2]))
    scores = np.array(scores)
    assert got.patients == 25 and abs(got.f1_macro - _f1(table[:, 1], table[:, 2])) < 1e-9
    assert 0.01 <= np.mean(scores <= got.low) and np.mean(scores < got.low) <= 0.04
    assert 0.01 <= np.mean(scores >= got.high) and np.mean(scores > got.high) <= 0.04
    assert abs(np.mean(scores >= 0.8) - got.reach_target) < 0.05


def test_folder_health_counts_late_files(spark):
    files = spark.createDataFrame(
        [("a", datetime(2026, 1, 1, 12), None), ("b", datetime(2026, 2, 19, 12), "cut off"),
         ("c", datetime(2026, 2, 19, 12, 0, 1), None), ("d", datetime(2026, 2, 19), None)],
        "image_name string, modification_time timestamp, error string")
    owners = spark.createDataFrame([("a", "main", 1), ("b", "extra", 1), ("c", "main", 1)],
                                   "image_name string, cohort string, patient_id long")
    got = {tuple(r) for r in I.folder_health(files, owners).collect()}
    assert got == {(date(2026, 1, 1), "main", 1, 1, 0, 0), (date(2026, 2, 19), "extra", 1, 0, 1, 0),
                   (date(2026, 2, 19), "main", 1, 1, 0, 1), (date(2026, 2, 19), "none", 1, 1, 0, 0)}


def test_folder_report_counts_every_file(spark, sf001):
    total = images.image_quarantine_report(spark, sf001).agg(F.sum("files"), F.sum("undecodable")).first()
    bad = images.undecodable_images(spark, sf001).count()
    assert tuple(total) == (spark.read.parquet(f"{sf001}/image_files.parquet").count(), bad)


def test_training_colours_have_no_shift_on_average(spark, sf001):
    profile = images.patient_colour_profile(spark, sf001)
    train = images.features(spark, sf001, "split = 'train'").select("source", "patient_id").distinct()
    for r in profile.join(train, ["source", "patient_id"]).groupBy("channel").agg(
            F.sum(F.col("shift") * F.col("cells")).alias("s")).collect():
        assert abs(r.s) < 1e-6
    assert profile.where("channel = 0").agg(F.sum("cells")).first()[0] == images.features(spark, sf001).count()


def test_cohort_transfer_trains_on_one_cohort(spark, sf001):
    rows = {(r.train_cohort, r.test_cohort): r for r in models.cohort_transfer(spark, sf001).collect()}
    assert len(rows) == 6
    for test in ("main", "extra"):
        assert rows["all", test].train_cells == rows["main", test].train_cells + rows["extra", test].train_cells
        assert len({rows[t, test].test_cells for t in ("main", "extra", "all")}) == 1
    assert rows["all", "main"].accuracy > 0.6


def test_cross_validation_predicts_each_cell_once(spark, sf001, tmp_path):
    out = str(tmp_path / "folds")
    figures = models.write_cross_validation(spark, sf001, out)
    held_out = spark.read.parquet(f"{out}/predictions")
    cells = images.features(spark, sf001)
    assert held_out.groupBy("task", "instance_id").count().where("count > 1").isEmpty()
    assert held_out.groupBy("patient_id").agg(F.countDistinct("fold").alias("n")).where("n > 1").isEmpty()
    total = dict(figures.groupBy("task").agg(F.sum("cells")).collect())
    assert total == {"binary": cells.count(), "multiclass": cells.where("cell_type is not null").count()}

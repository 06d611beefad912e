"""Classical model layer on built rows: class weights, probabilities and the hold-out search."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from histoframe.plans import models


@pytest.fixture(scope="module")
def inputs(spark):
    # made-up cells: two well separated classes in 6 features, three splits, four types
    rng = np.random.default_rng(11)
    rows = []
    for i in range(360):
        y = int(i % 3 == 0)
        x = rng.normal(size=6) + (2.5 if y else -2.5)
        split = ("train", "val", "test")[i % 5 % 3]
        rows.append((i, i // 20, "main", split, y, int(i % 4), [float(v) for v in x],
                     [float(v) for v in x]))
    return spark.createDataFrame(
        rows, "instance_id long, patient_id long, source string, split string, "
              "is_cancerous int, cell_type int, features array<double>, z array<double>")


def test_saved_winners_score_new_patches(spark, sf001, tmp_path):
    from histoframe.plans import labels, models
    models.write_tuning(spark, sf001, str(tmp_path / "tuning"), ["logreg"])
    scored = models.score_new_patches(spark, sf001, str(tmp_path / "tuning" / "models"))
    rows = scored.collect()
    assert {(r.task, len(r.probability)) for r in rows} == {("binary", 2), ("multiclass", 4)}
    assert len(rows) == 2 * len({r.path for r in rows}) <= 2 * labels.orphan_image_files(spark, sf001).count()
    assert sorted(rows) == sorted(scored.collect())

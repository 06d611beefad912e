"""Jobs write the tables that they promise, next to the one that they return."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from histoframe.operators.scores import quarantine_scores
from histoframe.plans import evaluation, images, labels, splits
from histoframe.sources.tables import read_table


def _folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="written-"), "run")


def test_labels_and_their_quarantine(spark, sf001):
    out = _folder()
    rows = labels.write_label_tables(spark, sf001, out)
    assert spark.read.parquet(f"{out}/labels").count() == rows.count() > 0
    assert spark.read.parquet(f"{out}/label_quarantine").count() == labels.label_quarantine(spark, sf001).count() > 0


def test_patient_split(spark, sf001):
    out = _folder()
    rows = splits.write_patient_split(spark, sf001, out)
    assert spark.read.parquet(f"{out}/patient_split").count() == rows.select("patient_id").distinct().count()


def test_images_and_their_quarantine_partition_the_files(spark, sf001):
    out = _folder()
    good = images.write_images(spark, sf001, out)
    bad = spark.read.parquet(f"{out}/image_quarantine")
    assert bad.count() > 0 and {"path", "length"} <= set(bad.columns)
    assert good.count() + bad.count() == read_table(spark, sf001, "image_files").count()
    table = images.write_feature_table(spark, sf001, out, good)
    assert {d for d in os.listdir(f"{out}/features") if "=" in d} == {"split=train", "split=val", "split=test"}
    direct = images.features(spark, sf001)
    assert table.columns == direct.columns and table.exceptAll(direct).isEmpty() and table.count() == direct.count()


def test_scores_and_their_quarantine(spark, sf001):
    out = _folder()
    scores = read_table(spark, sf001, "model_scores")
    # One made-up score without probabilities.
    scores = scores.union(scores.limit(1).withColumn("probability", F.lit(None).cast("array<double>")))
    rows = evaluation.write_scores(scores, out)
    assert rows.exceptAll(evaluation.current(spark, sf001)).isEmpty()
    assert spark.read.parquet(f"{out}/score_quarantine").count() == quarantine_scores(scores).count() > 0

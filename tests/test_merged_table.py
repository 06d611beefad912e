"""Merged tables: any order of batches, repeated and stopped merges. All rows are made up here."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from histoframe.operators import scores as S
from histoframe.plans import evaluation
from histoframe.sources import merged_table as T
from histoframe.sources.tables import MODEL_SCORES, read_table


def batch(spark, cells, day, p):
    at = datetime(2026, 3, 1) + timedelta(days=day)
    return spark.createDataFrame([(i, 1, "main", "val", "binary", "net", 0, [1 - p, p], at) for i in cells], MODEL_SCORES)


def state(table):
    return {r.instance_id: (round(r.probability[1], 3), r.prediction) for r in table.collect()}


def merge(rows, path):
    return T.merge_rows(rows, path, S.KEY, S.current_scores, buckets=8)


def test_batches_in_any_order_and_twice(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="merged-"), "scores")
    old, new = batch(spark, range(0, 60), 1, 0.2), batch(spark, range(40, 90), 2, 0.9)
    bad = batch(spark, [3, 200], 5, 0.5).withColumn("probability", F.lit(None).cast("array<double>"))
    want = {i: (0.2, 0) if i < 40 else (0.9, 1) for i in range(90)}
    assert state(merge(new, path)) == {i: (0.9, 1) for i in range(40, 90)}
    for rows in (old, new, old, bad, old.limit(0)):
        assert state(merge(rows, path)) == want == state(T.read_merged(spark, path))
    assert len(state(T.read_merged(spark, path, version=1))) == 50
    with pytest.raises(FileNotFoundError):
        T.read_merged(spark, path + "-none")


def test_a_merge_that_stops_leaves_the_table_as_it_was(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="merged-"), "scores")
    before = state(merge(batch(spark, range(20), 1, 0.2), path))
    add = T._add_version

    def stop(*_args):
        raise KeyboardInterrupt

    monkeypatch.setattr(T, "_add_version", stop)
    with pytest.raises(KeyboardInterrupt):
        merge(batch(spark, range(10, 40), 2, 0.9), path)
    assert state(T.read_merged(spark, path)) == before

    # Another merge comes first: this one starts over and keeps both.
    def overtaken(*args):
        monkeypatch.setattr(T, "_add_version", add)
        merge(batch(spark, [100], 1, 0.7), path)
        return add(*args)

    monkeypatch.setattr(T, "_add_version", overtaken)
    after = state(merge(batch(spark, range(10, 40), 2, 0.9), path))
    assert after == {**{i: (0.2, 0) for i in range(10)}, **{i: (0.9, 1) for i in range(10, 40)}, 100: (0.7, 1)}


def test_recorded_scores_merge_into_a_named_table(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="merged-"), "scores")
    scores = read_table(spark, sf001, "model_scores")
    first = F.col("scored_at") < F.lit("2026-05-01").cast("timestamp")
    for part in (scores.where(~first), scores.where(first)):
        evaluation.write_scores(part, os.path.join(tempfile.mkdtemp(prefix="merged-"), "run"), path)
    merged = evaluation.score_upsert(spark, sf001, path)
    want = evaluation.current(spark, sf001)
    assert merged.count() == want.count() and merged.select(*want.columns).exceptAll(want).isEmpty()

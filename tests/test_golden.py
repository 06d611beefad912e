"""Small hand-built cases with known answers for the edge semantics."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from histoframe.operators import history as H
from histoframe.operators import metrics as M
from histoframe.operators import scores as S
from histoframe.operators import splits as SP


def preds(spark, truth, pred, **const):
    rows = [dict(instance_id=i, label=t, prediction=p, **const)
            for i, (t, p) in enumerate(zip(truth, pred))]
    return spark.createDataFrame(rows)


def test_macro_metrics_x4(spark):
    df = preds(spark, [0, 0, 0, 0, 1, 1, 2, 2], [0, 0, 0, 1, 1, 3, 0, 1],
               task="multiclass", model="m", split="val")
    r = M.macro_metrics(df).collect()[0]
    assert r["rows"] == 8
    assert r["accuracy"] == pytest.approx(0.5)
    assert r["precision_macro"] == pytest.approx(float(Fraction(13, 48)))
    assert r["recall_macro"] == pytest.approx(float(Fraction(5, 16)))
    assert r["f1_macro"] == pytest.approx(float(Fraction(23, 80)))


def test_dense_confusion_and_normalised_x5(spark):
    df = preds(spark, [0, 0, 0, 0, 1, 1, 2, 2], [0, 0, 0, 1, 1, 3, 0, 1],
               task="multiclass", model="m", split="val", source="main")
    counts = M.dense_confusion(df)
    allc = {(r.label, r.prediction): r["count"] for r in counts.where("cohort = 'all'").collect()}
    assert [[allc[(t, p)] for p in range(4)] for t in range(4)] == [
        [3, 1, 0, 0], [0, 1, 0, 1], [1, 1, 0, 0], [0, 0, 0, 0]]
    shares = {(r.label, r.prediction): r.share
              for r in M.normalise_confusion(counts).where("cohort = 'main'").collect()}
    assert shares[(0, 0)] == pytest.approx(0.75)
    assert all(shares[(3, p)] == 0 for p in range(4))


@pytest.mark.parametrize("sizes,frac,expected", [
    ([60, 39, 3, 2, 1], 0.2, [(12, 12, 36), (8, 8, 23), (1, 1, 1), (1, 1, 0), (1, 0, 0)]),
    ([10, 14], 0.25, [(2, 2, 6), (4, 4, 6)]),
])
def test_split_sizes_x2_x3(spark, sizes, frac, expected):
    rows, pid = [], 0
    for s_idx, n in enumerate(sizes):
        for _ in range(n):
            pid += 1
            rows.append((pid, f"s{s_idx}"))
    df = spark.createDataFrame(rows, "patient_id long, source string")
    out = SP.patient_split(df, test_frac=frac, val_frac=frac)
    got = dict(((r.source, r.split), r.n) for r in
               out.join(df, "patient_id").groupBy("source", "split").agg(F.count("*").alias("n")).collect())
    for s_idx, (t, v, tr) in enumerate(expected):
        src = f"s{s_idx}"
        assert (got.get((src, "test"), 0), got.get((src, "val"), 0), got.get((src, "train"), 0)) == (t, v, tr)


def test_split_is_stable_under_repartition(spark):
    df = spark.createDataFrame([(i, "main" if i % 3 else "extra") for i in range(200)],
                               "patient_id long, source string")
    a = sorted(SP.patient_split(df).collect())
    b = sorted(SP.patient_split(df.repartition(7)).collect())
    assert a == b


def test_class_weights_formula_x6(spark):
    merged = spark.createDataFrame(
        [(1, 1, 0, 0), (2, 1, 0, 0), (3, 1, 0, 0), (4, 1, 1, 0)],
        "instance_id long, patient_id long, cell_type int, is_cancerous int")
    assignment = spark.createDataFrame([(1, "train")], "patient_id long, split string")
    w = {(r.task, r["class"]): r.weight for r in SP.class_weights(merged, assignment).collect()}
    # Types 0,0,0,1 over K=4: counts 3,1,0,0 -> c 3,1,1,1, S=6.
    assert w[("multiclass", 0)] == pytest.approx(6 / 12)
    assert w[("multiclass", 2)] == pytest.approx(6 / 4)


def _scores(spark, rows):
    return spark.createDataFrame(rows, "instance_id long, patient_id long, source string, "
                                       "split string, task string, model string, label int, "
                                       "probability array<double>, scored_at timestamp")


def test_soft_vote_tie_and_weights_x7(spark):
    import datetime as dt
    ts = dt.datetime(2026, 3, 1)
    cur = S.current_scores(_scores(spark, [
        (1, 1, "main", "val", "binary", "a", 0, [0.75, 0.25], ts),
        (1, 1, "main", "val", "binary", "b", 1, [0.25, 0.75], ts)]))
    eq = S.soft_vote(cur).collect()[0]
    assert eq.probability == [0.5, 0.5] and eq.prediction == 0
    wv = S.weighted_soft_vote(cur, {"binary": {"a": 1, "b": 3}}).collect()[0]
    assert wv.probability == pytest.approx([0.375, 0.625]) and wv.prediction == 1
    with pytest.raises(ValueError):
        S.weighted_soft_vote(cur, {"binary": {"a": 0, "b": 0}})
    with pytest.raises(ValueError):
        S.weighted_soft_vote(cur, {"binary": {"a": 1}})


def test_upsert_keeps_latest_valid(spark):
    import datetime as dt
    t1, t2, t3 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)
    raw = _scores(spark, [
        (1, 1, "main", "val", "binary", "a", 0, [0.9, 0.1], t1),
        (1, 1, "main", "val", "binary", "a", 0, [0.9, 0.1], t1),
        (1, 1, "main", "val", "binary", "a", 0, [0.2, 0.8], t2),
        (1, 1, "main", "val", "binary", "a", 0, [0.2], t3),          # one element short
        (1, 1, "main", "val", "binary", "a", 0, [float("nan"), 0.5], t3),
        (1, 1, "main", "val", "binary", "a", 0, None, t3)])
    cur = S.current_scores(raw).collect()
    assert len(cur) == 1 and cur[0].probability == [0.2, 0.8] and cur[0].prediction == 1
    assert S.quarantine_scores(raw).count() == 3


def test_threshold_sweep_x8(spark):
    rows = spark.createDataFrame(
        [("m", "val", t, s) for t, s in zip([0, 0, 0, 1, 1, 1], [.05, .21, .35, .41, .47, .95])],
        "model string, split string, label int, score double").withColumn(
        "b", M.threshold_bucket(F.col("score")))
    sweep = M.threshold_sweep(rows)
    by_i = {r.i: r for r in sweep.collect()}
    assert len(by_i) == 41
    best = max(by_i.values(), key=lambda r: (r.f1_macro, -r.i))
    assert best.threshold == pytest.approx(0.36) and best.f1_macro == pytest.approx(1.0)
    assert by_i[20].f1_macro == pytest.approx(5 / 8)
    # bucket equals the count of thresholds at or below the score, minus one
    for r in rows.collect():
        exact = sum(1 for i in range(41) if 0.1 + i * (0.8 / 40) <= r.score) - 1
        assert r.b == exact


@pytest.mark.parametrize("a,b,expected", [
    ([0, 0, 1, 1], [1, 1, 0, 0], 1.0),
    ([0, 0, 1, 1], [0, 1, 0, 1], -0.5),
    ([0, 0, 1, 2], [0, 0, 1, 1], 4 / 7),
])
def test_ari_x9(spark, a, b, expected):
    cont = spark.createDataFrame([("k", x, y) for x, y in zip(a, b)], "k string, x int, y int") \
        .groupBy("k", "x", "y").agg(F.count("*").alias("n"))
    r = M.ari_from_contingency(cont, ["k"]).collect()[0]
    assert r.ari == pytest.approx(expected)


def test_early_stop_x10(spark):
    hist = spark.createDataFrame([("r", e + 1, f) for e, f in enumerate([.5, .6, .6, .55, .7])],
                                 "run string, epoch int, val_f1 double")
    r = H.early_stop(hist, patience=2).collect()[0]
    assert (r.stop_epoch, r.best_epoch, r.stopped_early, r.epochs_logged) == (4, 2, True, 4)


def test_cohort_metrics_and_gap_x12(spark):
    rows = [dict(instance_id=i, patient_id=i, source="main", split="test", task="binary",
                 model="m", label=t, prediction=p)
            for i, (t, p) in enumerate(zip([1, 1, 1, 0], [1, 0, 0, 0]))]
    rows += [dict(instance_id=10 + i, patient_id=10 + i, source="extra", split="test",
                  task="binary", model="m", label=t, prediction=t)
             for i, t in enumerate([0, 0, 0, 1])]
    cm = M.cohort_metrics(spark.createDataFrame(rows))
    got = {r.subset: (r.f1_macro, r.positive_recall) for r in cm.collect()}
    assert got == {"all": (0.733, 0.5), "main": (0.5, 0.333), "extra": (1.0, 1.0)}
    gap = M.cohort_gap(cm).collect()[0]
    assert gap.gap == pytest.approx(-0.5)


def test_verdict_x13(spark):
    df = spark.createDataFrame([(f,) for f in [.90, .89, .885, .8849]], "f double")
    got = [r.v for r in df.select(M.verdict(F.col("f"), F.lit(0.9)).alias("v")).collect()]
    assert got == ["met", "within noise", "within noise", "missed"]


def test_leakage_audit_x14(spark):
    df = spark.createDataFrame([(7, 1, "train"), (7, 2, "test"), (8, 3, "val")],
                               "patient_id long, instance_id long, split string")
    r = SP.split_leakage_audit(df).collect()
    assert [(x.patient_id, x.splits, x.cells) for x in r] == [(7, ["test", "train"], 2)]

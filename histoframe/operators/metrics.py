"""Classification metrics derived from one count table.

Every metric here starts from a confusion count table
``(*by, label, prediction, n)``: one partial aggregation over the
predictions, after which all work runs on a table of at most
groups x K x K rows. Macro values average over the classes seen in truth
or prediction within each group, with 0 for an empty denominator.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arrays import classes_for_task
from ..session import ship_package

THRESHOLDS = 41


def confusion(pred: DataFrame, by: list[str]) -> DataFrame:
    """Sparse confusion counts ``(*by, label, prediction, n)``."""
    return pred.groupBy(*by, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def class_stats(conf: DataFrame, by: list[str]) -> DataFrame:
    """Per group and class: support, predicted count and true positives."""
    zero = F.lit(0).cast("long")
    per = conf.select(*by, F.explode(F.array(
        F.struct(F.col("label").alias("cls"), F.col("n").alias("support"),
                 zero.alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(zero).alias("tp")),
        F.struct(F.col("prediction").alias("cls"), zero.alias("support"),
                 F.col("n").alias("predicted"), zero.alias("tp")))).alias("s"))
    return per.select(*by, "s.*").groupBy(*by, "cls").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
        F.sum("tp").alias("tp"))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def macro_from_confusion(conf: DataFrame, by: list[str]) -> DataFrame:
    """rows, accuracy, macro precision/recall/F1 and class-1 recall per group."""
    cs = class_stats(conf, by)
    rec = _ratio(F.col("tp"), F.col("support"))
    return cs.groupBy(*by).agg(
        F.sum("support").alias("rows"),
        F.try_divide(F.sum("tp").cast("double"), F.sum("support").cast("double")).alias("accuracy"),
        F.avg(_ratio(F.col("tp"), F.col("predicted"))).alias("precision_macro"),
        F.avg(rec).alias("recall_macro"),
        F.avg(_ratio(2 * F.col("tp"), F.col("support") + F.col("predicted"))).alias("f1_macro"),
        F.coalesce(F.max(F.when(F.col("cls") == 1, rec)), F.lit(0.0)).alias("positive_recall"))


def macro_metrics(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Accuracy and macro precision, recall and F1 per (task, model, split)."""
    by = by or ["task", "model", "split"]
    m = macro_from_confusion(confusion(pred, by), by)
    return m.select(*by, "rows", "accuracy", "precision_macro", "recall_macro", "f1_macro")


def dense_confusion(pred: DataFrame) -> DataFrame:
    """Zero-filled confusion matrices per (task, model, split, cohort).

    cohort is the row's source or 'all'. Sparse counts by source are
    summed into 'all' on the small table; the K x K grid is generated per
    group with ``sequence`` rather than joined in.
    """
    keys = ["task", "model", "split", "source"]
    by_source = confusion(pred, keys).withColumnRenamed("source", "cohort")
    every = (by_source.groupBy("task", "model", "split", "label", "prediction")
             .agg(F.sum("n").alias("n")).withColumn("cohort", F.lit("all")))
    sparse = by_source.unionByName(every)
    groups = sparse.select("task", "model", "split", "cohort").distinct()
    k = classes_for_task(F.col("task"))
    grid = (groups.withColumn("label", F.explode(F.sequence(F.lit(0), k - 1)))
            .withColumn("prediction", F.explode(F.sequence(F.lit(0), k - 1))))
    g = ["task", "model", "split", "cohort", "label", "prediction"]
    return grid.join(sparse, g, "left").select(
        *g, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))


def normalise_confusion(counts: DataFrame) -> DataFrame:
    """share = count / max(row total, 1) within each true class."""
    w = Window.partitionBy("task", "model", "split", "cohort", "label")
    return counts.withColumn(
        "share", F.col("count") / F.greatest(F.sum("count").over(w), F.lit(1)).cast("double"))


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Models per task ranked by unrounded val macro-F1, ties by model name."""
    wide = metrics.groupBy("task", "model").agg(
        F.count_if(F.col("split") == "val").alias("has_val"),
        F.max(F.when(F.col("split") == "val", F.col("accuracy"))).alias("val_acc"),
        F.max(F.when(F.col("split") == "val", F.col("f1_macro"))).alias("val_f1"),
        F.max(F.when(F.col("split") == "test", F.col("accuracy"))).alias("test_acc"),
        F.max(F.when(F.col("split") == "test", F.col("f1_macro"))).alias("test_f1"))
    ranked = wide.where(F.col("has_val") > 0).withColumn(
        "rank", F.row_number().over(Window.partitionBy("task").orderBy(
            F.col("val_f1").desc(), F.col("model").asc())).cast("int"))
    return ranked.select("task", "rank", "model",
                         *[F.bround(c, 4).alias(c) for c in ["val_acc", "val_f1", "test_acc", "test_f1"]])


def select_then_test(metrics: DataFrame) -> DataFrame:
    """Per task the model with the best val macro-F1 (ties by name) and its test figures.

    The choice reads 'val' rows only; test figures are joined afterwards.
    """
    val = metrics.where(F.col("split") == "val")
    winner = (val.withColumn("r", F.row_number().over(Window.partitionBy("task").orderBy(
        F.col("f1_macro").desc(), F.col("model").asc())))
        .where(F.col("r") == 1).select("task", "model", F.col("f1_macro").alias("val_f1")))
    test = metrics.where(F.col("split") == "test").select(
        "task", "model", F.col("rows").alias("test_rows"), F.col("accuracy").alias("test_acc"),
        F.col("f1_macro").alias("test_f1"))
    return winner.join(test, ["task", "model"], "left").select(
        "task", "model", "val_f1", "test_rows", "test_acc", "test_f1")


def winner_test_confusion(counts: DataFrame, winners: DataFrame) -> DataFrame:
    """The test confusion counts (all cohorts) of each task's chosen model."""
    return counts.where((F.col("split") == "test") & (F.col("cohort") == "all")).join(
        winners.select("task", "model"), ["task", "model"], "left_semi")


def cohort_metrics(pred: DataFrame) -> DataFrame:
    """Test metrics per (task, model) over all cells and within each cohort."""
    test = pred.where(F.col("split") == "test").withColumn(
        "subset", F.explode(F.array(F.lit("all"), F.col("source"))))
    by = ["task", "model", "subset"]
    m = macro_from_confusion(confusion(test, by), by)
    pats = test.groupBy(*by).agg(F.countDistinct("patient_id").alias("patients"))
    return m.join(pats, by).select(
        *by, "patients", F.col("rows").alias("cells"),
        F.bround("accuracy", 3).alias("accuracy"), F.bround("f1_macro", 3).alias("f1_macro"),
        F.when(F.col("task") == "binary", F.bround("positive_recall", 3)).alias("positive_recall"))


def cohort_gap(cohorts: DataFrame) -> DataFrame:
    """main minus extra macro-F1 (of already rounded values) per task and model."""
    wide = cohorts.groupBy("task", "model").agg(
        F.max(F.when(F.col("subset") == "main", F.col("f1_macro"))).alias("main_f1"),
        F.max(F.when(F.col("subset") == "extra", F.col("f1_macro"))).alias("extra_f1"),
        F.count_if(F.col("subset") == "main").alias("nm"),
        F.count_if(F.col("subset") == "extra").alias("ne"))
    return wide.where((F.col("nm") > 0) & (F.col("ne") > 0)).select(
        "task", "model", "main_f1", "extra_f1",
        F.bround(F.col("main_f1") - F.col("extra_f1"), 3).alias("gap"))


def verdict(f1: Column, target: Column, noise: float = 0.015) -> Column:
    """'met', 'within noise' (within ``noise`` below) or 'missed'."""
    return (F.when(f1 >= target, "met").when(f1 >= target - noise, "within noise")
            .otherwise("missed"))


def scorecard(final: DataFrame, targets: Column) -> DataFrame:
    """Grade final test figures ``(task, final_model, accuracy, f1_macro)`` against targets."""
    acc = F.bround("accuracy", 4)
    f1 = F.bround("f1_macro", 4)
    target = F.try_element_at(targets, F.col("task"))
    return final.select("task", "final_model", acc.alias("accuracy"), f1.alias("f1_macro"),
                        target.alias("target")).withColumn(
        "verdict", verdict(F.col("f1_macro"), F.col("target")))


def threshold_value(i: Column) -> Column:
    """Cut-off i of the sweep: 0.1 + i * (0.8 / 40) in double precision."""
    return F.lit(0.1) + i.cast("double") * F.lit(0.8 / 40)


def threshold_bucket(score: Column) -> Column:
    """Largest i in 0..40 with threshold(i) <= score, or -1.

    A floor estimate, then one exact comparison either way, so the
    inclusive test matches ``score >= threshold(i)`` bit for bit.
    """
    est = F.least(F.greatest(F.floor((score - F.lit(0.1)) / F.lit(0.8 / 40)), F.lit(-1)),
                  F.lit(THRESHOLDS - 1)).cast("int")
    return (F.when((est >= 0) & (threshold_value(est) > score), est - 1)
            .when((est < THRESHOLDS - 1) & (threshold_value(est + 1) <= score), est + 1)
            .otherwise(est))


def _binary_f1(tp: Column, fp: Column, pos: Column, neg: Column) -> Column:
    """Macro F1 over the classes seen, from binary counts."""
    fn = pos - tp
    tn = neg - fp
    seen0 = ((neg > 0) | ((fn + tn) > 0)).cast("int")
    seen1 = ((pos > 0) | ((tp + fp) > 0)).cast("int")
    f1_0 = _ratio(2 * tn, neg + fn + tn)
    f1_1 = _ratio(2 * tp, pos + tp + fp)
    return F.try_divide(seen0 * f1_0 + seen1 * f1_1, (seen0 + seen1).cast("double"))


def threshold_sweep(rows: DataFrame) -> DataFrame:
    """Macro F1 at 41 inclusive cut-offs per model from (model, label, score) rows.

    Rows are bucketed by the highest cut-off they reach and counted once;
    the 41 points come from a running sum over buckets, so the sweep costs
    one scan and never multiplies the rows.
    """
    counts = rows.groupBy("model", "b").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"))
    totals = counts.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grid = totals.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(THRESHOLDS - 1))))
    per_i = grid.join(counts.withColumnRenamed("b", "i"), ["model", "i"], "left").fillna(
        0, ["pos", "neg"])
    w = Window.partitionBy("model").orderBy(F.col("i").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = per_i.withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w))
    return cum.select(
        "model", F.col("i").cast("int"), threshold_value(F.col("i")).alias("threshold"),
        (F.col("P") + F.col("N")).cast("bigint").alias("rows"),
        _binary_f1(F.col("tp"), F.col("fp"), F.col("P"), F.col("N")).alias("f1_macro"))


def scored_rows(df: DataFrame, model: Column | None = None) -> DataFrame:
    """(model, split, label, score, b) from binary rows with a probability array."""
    score = F.col("probability")[1]
    return df.select((model if model is not None else F.col("model")).alias("model"),
                     "split", "label", score.alias("score"), threshold_bucket(score).alias("b"))


def tuned_operating_point(sweep: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Best validation cut-off per model and test F1 / recall at 0.5 and at it."""
    best = sweep.groupBy("model").agg(F.max(F.struct(
        F.col("f1_macro"), (-F.col("i")).alias("neg_i"), F.col("threshold"))).alias("b"))
    best = best.select("model", F.col("b.threshold").alias("best_threshold"),
                       F.col("b.f1_macro").alias("val_f1"))
    t = test_rows.join(F.broadcast(best), "model")  # one row per model, whatever the number of cells
    pos = F.col("label") == 1
    agg = t.groupBy("model").agg(
        F.count_if(pos).alias("P"), F.count_if(~pos).alias("N"),
        F.count_if(pos & (F.col("score") >= 0.5)).alias("tp_d"),
        F.count_if(~pos & (F.col("score") >= 0.5)).alias("fp_d"),
        F.count_if(pos & (F.col("score") >= F.col("best_threshold"))).alias("tp_t"),
        F.count_if(~pos & (F.col("score") >= F.col("best_threshold"))).alias("fp_t"))
    m = best.join(agg, "model", "left")
    return m.select(
        "model", "best_threshold", "val_f1",
        _binary_f1(F.col("tp_d"), F.col("fp_d"), F.col("P"), F.col("N")).alias("test_f1_default"),
        _ratio(F.col("tp_d"), F.col("P")).alias("test_recall_default"),
        _binary_f1(F.col("tp_t"), F.col("fp_t"), F.col("P"), F.col("N")).alias("test_f1_tuned"),
        _ratio(F.col("tp_t"), F.col("P")).alias("test_recall_tuned"))


def ari_from_contingency(cont: DataFrame, keys: list[str], x: str = "x", y: str = "y",
                         n: str = "n") -> DataFrame:
    """Adjusted Rand index per group from contingency counts, in double.

    ari = (S - E) / ((A + B)/2 - E) with E = A*B / C(N,2), or 1 when the
    denominator is 0.
    """
    def pairs(c):
        c = c.cast("double")
        return c * (c - 1) / 2

    s = cont.groupBy(*keys).agg(F.sum(pairs(F.col(n))).alias("pair_cells"),
                                F.sum(n).alias("n_cells"))
    a = cont.groupBy(*keys, x).agg(F.sum(n).alias("r")).groupBy(*keys).agg(
        F.sum(pairs(F.col("r"))).alias("pair_rows"))
    b = cont.groupBy(*keys, y).agg(F.sum(n).alias("c")).groupBy(*keys).agg(
        F.sum(pairs(F.col("c"))).alias("pair_cols"))
    j = s.join(a, keys).join(b, keys)
    e = F.coalesce(F.try_divide(F.col("pair_rows") * F.col("pair_cols"), pairs(F.col("n_cells"))),
                   F.lit(0.0))
    den = (F.col("pair_rows") + F.col("pair_cols")) / 2 - e
    ari = F.when(den == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("pair_cells") - e, den))
    return j.select(*keys, F.col("n_cells").cast("bigint").alias("cells"), ari.alias("ari"))


def model_agreement(pred: DataFrame) -> DataFrame:
    """ARI for each unordered pair of labelings (models and 'label') per task and split.

    Model pairs come from an equi-join on the cell (one row per cell and
    model pair, bounded by the model catalogue); truth pairs need no join.
    """
    a = pred.select("task", "split", "instance_id", F.col("model").alias("a"),
                    F.col("prediction").alias("x"))
    b = pred.select("task", "split", "instance_id", F.col("model").alias("b"),
                    F.col("prediction").alias("y"))
    pairs = a.join(b, ["task", "split", "instance_id"]).where(F.col("a") < F.col("b"))
    cont_models = pairs.groupBy("task", "split", "a", "b", "x", "y").agg(
        F.count(F.lit(1)).alias("n"))
    truth = pred.groupBy("task", "split", "model", "label", "prediction").agg(
        F.count(F.lit(1)).alias("n"))
    first = F.col("model") < F.lit("label")
    cont_truth = truth.select(
        "task", "split",
        F.when(first, F.col("model")).otherwise(F.lit("label")).alias("a"),
        F.when(first, F.lit("label")).otherwise(F.col("model")).alias("b"),
        F.when(first, F.col("prediction")).otherwise(F.col("label")).alias("x"),
        F.when(first, F.col("label")).otherwise(F.col("prediction")).alias("y"), "n")
    return ari_from_contingency(cont_models.unionByName(cont_truth),
                                ["task", "split", "a", "b"])


def scored_loss(current: DataFrame, eps: float = 0.05) -> DataFrame:
    """Mean smoothed cross entropy per (task, model, split), joined to macro metrics."""
    from ..functions.arrays import smoothed_loss
    k = classes_for_task(F.col("task"))
    by = ["task", "model", "split"]
    loss = current.groupBy(*by).agg(
        F.avg(smoothed_loss(F.col("probability"), F.col("label"), k, eps)).alias("mean_loss"))
    m = macro_metrics(current, by)
    return m.join(loss, by).select(*by, "rows", "mean_loss", "accuracy", "f1_macro")


def patient_metrics(pred: DataFrame) -> DataFrame:
    """Test accuracy and macro F1 per task, model and patient, with the cells that every model misses."""
    test = pred.where(F.col("split") == "test")
    by = ["task", "model", "patient_id"]
    figures = macro_from_confusion(confusion(test, by), by)
    right = (F.col("label") == F.col("prediction")).cast("int")
    missed = (test.groupBy("task", "patient_id", "instance_id").agg(F.max(right).alias("right"))
              .groupBy("task", "patient_id").agg(F.count_if(F.col("right") == 0).alias("missed_by_all")))
    return figures.join(missed, ["task", "patient_id"]).select(
        *by, F.col("rows").alias("cells"), "accuracy", "f1_macro", "missed_by_all")


def calibration_table(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Mean score and share of positive labels per model and bin of equal width, from (model, label, score) rows."""
    at = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return rows.groupBy("model", at.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
        F.avg((F.col("label") == 1).cast("double")).alias("positive_share"))


def errors_by_type(pred: DataFrame, types: DataFrame) -> DataFrame:
    """Cells and flagged cells per model, cell type and true class; ``types`` holds one name per instance_id."""
    named = pred.join(types.select("instance_id", "cell_type_name"), "instance_id", "left")
    flagged = F.count_if(F.col("prediction") == 1)
    return named.groupBy("model", F.coalesce("cell_type_name", F.lit("untyped")).alias("type_name"), "label").agg(
        F.count(F.lit(1)).alias("cells"), flagged.alias("flagged"), (flagged / F.count(F.lit(1))).alias("flagged_share"))


#: Patients whose draws one task counts at once, on average.
BLOCK_PATIENTS = 2000


def patient_resamples(pred: DataFrame, resamples: int = 2000, seed: int = 0) -> DataFrame:
    """Confusion counts of resampled patients: (task, model, draw, label, prediction, n).

    A draw takes as many patients as there are, with replacement, each with all its cells. Patients lie in
    hashed blocks: how many of a draw's patients fall into each block is drawn first, from the same seed in
    every task, and then which ones within the block, so no task needs all patients of a model.
    """
    ship_package(pred.sparkSession)
    group = ["task", "model"]
    cells = confusion(pred, [*group, "patient_id"]).groupBy(*group, "patient_id").agg(
        F.collect_list(F.struct("label", "prediction", "n")).alias("counts"))  # at most K x K entries
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_PATIENTS)
    placed = cells.join(F.broadcast(cells.groupBy(*group).agg(blocks.alias("blocks"))), group).withColumn(
        "block", F.pmod(F.xxhash64("patient_id"), "blocks"))
    sizes = placed.groupBy(*group, "block").agg(F.count(F.lit(1)).alias("size")).groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("block", "size"))).alias("sizes"))

    def drawn(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        task, model, block = key
        rows = rows.sort_values("patient_id")
        sizes = {int(s["block"]): int(s["size"]) for s in rows["sizes"].iloc[0]}
        total, names = sum(sizes.values()), list(sizes)
        shares = np.array(list(sizes.values())) / total
        start = [seed, *f"{task}/{model}".encode()]
        here = np.random.default_rng(start).multinomial(total, shares, size=resamples)[:, names.index(block)]
        times = np.random.default_rng([*start, block]).multinomial(here, np.full(len(rows), 1 / len(rows)))
        pairs = sorted({(c["label"], c["prediction"]) for cs in rows["counts"] for c in cs})
        counts = np.zeros((len(rows), len(pairs)), np.int64)
        for i, cs in enumerate(rows["counts"]):
            for c in cs:
                counts[i, pairs.index((c["label"], c["prediction"]))] = c["n"]
        n = times @ counts
        draw, pair = np.nonzero(n)
        at = np.array(pairs)[pair]
        return pd.DataFrame({"task": task, "model": model, "draw": draw, "label": at[:, 0],
                             "prediction": at[:, 1], "n": n[draw, pair]})

    return placed.join(sizes, group).groupBy(*group, "block").applyInPandas(
        drawn, "task string, model string, draw int, label int, prediction int, n long")


def score_intervals(pred: DataFrame, targets: Column, resamples: int = 2000, seed: int = 0) -> DataFrame:
    """Macro F1 per task and model with its 95% interval over resampled patients and the share reaching the target."""
    by = ["task", "model"]
    whole = macro_from_confusion(confusion(pred, by), by).select(*by, "f1_macro")
    patients = pred.groupBy(*by).agg(F.countDistinct("patient_id").alias("patients"))
    scores = macro_from_confusion(patient_resamples(pred, resamples, seed), [*by, "draw"])
    target = F.try_element_at(targets, F.col("task"))
    spread = scores.groupBy(*by).agg(
        F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY f1_macro)").alias("low"),
        F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY f1_macro)").alias("high"),
        F.avg((F.col("f1_macro") >= target).cast("double")).alias("reach_target"))
    return patients.join(whole, by).join(spread, by).select(
        *by, "patients", "f1_macro", "low", "high", "reach_target")

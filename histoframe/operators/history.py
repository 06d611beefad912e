"""Training-history operators: compaction, early stopping and run comparisons.

Runs log one row per epoch; restarted runs re-log later epochs. Every
per-run computation partitions by run, whose size is bounded by the
epoch limit, so the windows here never gather unbounded groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["run", "task", "arch", "learning_rate", "augment", "epoch", "train_loss",
                   "val_loss", "train_acc", "val_acc", "val_f1", "logged_at"]
SERIES = ["train_loss", "val_loss", "train_acc", "val_acc", "val_f1"]


def compact_history(log: DataFrame) -> DataFrame:
    """One row per (run, epoch): the row logged last, all columns kept."""
    rest = [c for c in HISTORY_COLUMNS if c not in ("run", "epoch")]
    latest = log.groupBy("run", "epoch").agg(
        F.max_by(F.struct(*rest), "logged_at").alias("r"))
    return latest.select("run", "r.task", "r.arch", "r.learning_rate", "r.augment", "epoch",
                         "r.train_loss", "r.val_loss", "r.train_acc", "r.val_acc", "r.val_f1",
                         "r.logged_at")


def early_stop(history: DataFrame, patience: int = 8) -> DataFrame:
    """Where early stopping with ``patience`` stops each run and which epoch it keeps.

    An epoch improves when its val_f1 is strictly above every earlier one;
    wait counts logged epochs since the last improvement.
    """
    w = Window.partitionBy("run").orderBy("epoch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = (history.select("run", "epoch", "val_f1")
         .withColumn("pos", F.row_number().over(w))
         .withColumn("prev_best", F.max("val_f1").over(before)))
    h = h.withColumn("improves", F.col("prev_best").isNull() | (F.col("val_f1") > F.col("prev_best")))
    h = h.withColumn("last_imp", F.max(F.when(F.col("improves"), F.col("pos"))).over(upto))
    h = h.withColumn("wait", F.col("pos") - F.col("last_imp"))
    per_run = h.groupBy("run").agg(
        F.min(F.when(F.col("wait") >= patience, F.col("pos"))).alias("stop_pos"),
        F.max("pos").alias("last_pos"))
    j = h.join(per_run, "run").withColumn("stop_at", F.coalesce("stop_pos", "last_pos"))
    kept = j.where(F.col("pos") <= F.col("stop_at"))
    return kept.groupBy("run").agg(
        F.max_by("epoch", "pos").alias("stop_epoch"),
        F.first(F.col("stop_pos").isNotNull()).alias("stopped_early"),
        F.max_by(F.when(F.col("improves"), F.col("epoch")),
                 F.when(F.col("improves"), F.col("pos"))).alias("best_epoch"),
        F.max_by(F.when(F.col("improves"), F.col("val_f1")),
                 F.when(F.col("improves"), F.col("pos"))).alias("best_val_f1"),
        F.count(F.lit(1)).cast("int").alias("epochs_logged"))


def learning_curves(history: DataFrame) -> DataFrame:
    """Long form: one row per (run, epoch, series)."""
    return history.unpivot(["run", "task", "arch", "learning_rate", "augment", "epoch"],
                           SERIES, "series", "value")


def run_peaks(history: DataFrame) -> DataFrame:
    """Per run: last epoch, peak val_f1, its earliest epoch and final train loss."""
    agg = history.groupBy("run").agg(
        F.first("task").alias("task"), F.first("arch").alias("arch"),
        F.first("learning_rate").alias("learning_rate"), F.first("augment").alias("augment"),
        F.max("epoch").alias("last_epoch"),
        F.max(F.struct(F.col("val_f1"), (-F.col("epoch")).alias("neg_epoch"))).alias("peak"),
        F.max_by("train_loss", "epoch").alias("final_train_loss"))
    return agg.select("run", "task", "arch", "learning_rate", "augment", "last_epoch",
                      F.col("peak.val_f1").alias("peak_val_f1"),
                      (-F.col("peak.neg_epoch")).alias("peak_epoch"), "final_train_loss")


def best_learning_rate(peaks: DataFrame) -> DataFrame:
    """Per (task, arch, augment, rate): runs, best and mean peak; one rate flagged best."""
    g = peaks.groupBy("task", "arch", "augment", "learning_rate").agg(
        F.count(F.lit(1)).alias("runs"), F.max("peak_val_f1").alias("best_peak"),
        F.avg("peak_val_f1").alias("mean_peak"))
    w = Window.partitionBy("task", "arch", "augment").orderBy(
        F.col("best_peak").desc(), F.col("learning_rate").asc())
    return g.withColumn("is_best", F.row_number().over(w) == 1)


def augmentation_effect(peaks: DataFrame) -> DataFrame:
    """Peak val F1 with and without augmentation at equal task, arch and rate."""
    g = peaks.groupBy("task", "arch", "learning_rate").agg(
        F.max(F.when(F.col("augment"), F.col("peak_val_f1"))).alias("with_aug"),
        F.max(F.when(~F.col("augment"), F.col("peak_val_f1"))).alias("without_aug"),
        F.count_if(F.col("augment")).alias("na"), F.count_if(~F.col("augment")).alias("nn"))
    return g.where((F.col("na") > 0) & (F.col("nn") > 0)).select(
        "task", "arch", "learning_rate", "with_aug", "without_aug",
        (F.col("with_aug") - F.col("without_aug")).alias("delta"))

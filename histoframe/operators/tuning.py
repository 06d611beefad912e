"""Operators over hold-out tuning trials: best points, sweep curves, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The grid parameter each classical family sweeps.
SWEPT_KEY = {"logreg": "C", "svm_rbf": "C", "random_forest": "max_depth",
             "grad_boost": "max_depth", "mlp": "hidden"}


def distinct_trials(trials: DataFrame) -> DataFrame:
    """Trials with exact repeats collapsed ((session, model, trial) is the key)."""
    return trials.dropDuplicates(["session", "model", "trial"])


def best_trial(trials: DataFrame) -> DataFrame:
    """Per (session, model): the best non-null val_f1, ties to the lowest trial."""
    t = distinct_trials(trials)
    agg = t.groupBy("session", "model").agg(
        F.first("task").alias("task"),
        F.max(F.when(F.col("val_f1").isNotNull(),
                     F.struct(F.col("val_f1"), (-F.col("trial")).alias("neg_trial")))).alias("b"),
        F.count(F.lit(1)).cast("int").alias("tried"),
        F.count_if(F.col("val_f1").isNull()).cast("int").alias("failed"))
    best = agg.where(F.col("b").isNotNull()).select(
        "session", "model", "task", (-F.col("b.neg_trial")).alias("trial"),
        F.col("b.val_f1").alias("val_f1"), "tried", "failed")
    params = t.select("session", "model", "trial", "params")
    return best.join(params, ["session", "model", "trial"]).select(
        "session", "model", "task", "trial", "params", "val_f1", "tried", "failed")


def sweep_curve(trials: DataFrame) -> DataFrame:
    """F1 along each family's swept parameter, best point flagged."""
    t = distinct_trials(trials)
    keys = F.create_map(*[x for k, v in SWEPT_KEY.items() for x in (F.lit(k), F.lit(v))])
    param = F.try_element_at(keys, F.col("model"))
    best = best_trial(trials).select("session", "model", "trial", F.lit(True).alias("b"))
    return t.join(best, ["session", "model", "trial"], "left").select(
        "session", "model", "trial", param.alias("param"),
        F.try_element_at(F.col("params"), param).alias("value"), "val_f1",
        F.coalesce(F.col("b"), F.lit(False)).alias("is_best"))


def tuning_summary(trials: DataFrame) -> DataFrame:
    """Per grid point (task, model, trial) across sessions: spread, failures and wins."""
    t = distinct_trials(trials)
    best = best_trial(trials).select("session", "model", "trial", F.lit(1).alias("win"))
    j = t.join(best, ["session", "model", "trial"], "left")
    return j.groupBy("task", "model", "trial").agg(
        F.countDistinct("session").alias("sessions"),
        F.count_if(F.col("val_f1").isNull()).alias("failed"),
        F.avg("val_f1").alias("mean_f1"), F.min("val_f1").alias("min_f1"),
        F.max("val_f1").alias("max_f1"), F.count("win").alias("wins"))


def family_comparison(trials: DataFrame, peaks: DataFrame) -> DataFrame:
    """Classical families and network setups per task ranked by best val F1."""
    classical = trials.groupBy("task", "model").agg(F.max("val_f1").alias("best_f1")).select(
        "task", F.lit("classical").alias("kind"), F.col("model").alias("candidate"), "best_f1")
    cand = F.concat(F.col("arch"), F.when(F.col("augment"), F.lit("_aug")).otherwise(F.lit("")))
    network = peaks.groupBy("task", cand.alias("candidate")).agg(
        F.max("peak_val_f1").alias("best_f1")).select(
        "task", F.lit("network").alias("kind"), "candidate", "best_f1")
    both = classical.unionByName(network)
    w = Window.partitionBy("task").orderBy(F.col("best_f1").desc_nulls_last(),
                                           F.col("candidate").asc())
    return both.withColumn("rank", F.row_number().over(w).cast("int"))

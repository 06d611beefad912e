"""Current scores, predictions and soft-vote ensembles.

Scoring runs append rows; re-scores and repeats arrive later. The current
table keeps, per (cell, task, model), the valid row with the latest
``scored_at``. Everything downstream reads the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import argmax, classes_for_task, valid_probability

KEY = ["instance_id", "task", "model"]
SCORE_COLUMNS = ["instance_id", "patient_id", "source", "split", "task", "model", "label",
                 "probability", "scored_at"]


def is_valid(df: DataFrame):
    """Row validity: a probability of the task's length with no null or NaN."""
    return F.coalesce(valid_probability(F.col("probability"), classes_for_task(F.col("task"))),
                      F.lit(False))


def current_scores(scores: DataFrame) -> DataFrame:
    """Latest valid row per (instance_id, task, model), plus its argmax prediction.

    One aggregation with map-side partial ``max_by``; invalid rows never
    replace a valid one and exact repeats collapse on their own.
    """
    good = scores.where(is_valid(scores))
    latest = good.groupBy(*KEY).agg(F.max_by(
        F.struct("patient_id", "source", "split", "label", "probability", "scored_at"),
        "scored_at").alias("r"))
    return latest.select(
        "instance_id", "r.patient_id", "r.source", "r.split", "task", "model", "r.label",
        "r.probability", "r.scored_at", argmax(F.col("r.probability")).alias("prediction"))


def quarantine_scores(scores: DataFrame) -> DataFrame:
    """Invalid score rows (distinct) with the reason they were set aside."""
    k = classes_for_task(F.col("task"))
    p = F.col("probability")
    reason = (F.when(k.isNull(), "unknown_task")
              .when(p.isNull(), "null_probability")
              .when(F.size(p) != k, "wrong_length")
              .otherwise("null_or_nan_value"))
    return scores.where(~is_valid(scores)).distinct().withColumn("reason", reason)


def prediction_table(current: DataFrame) -> DataFrame:
    """One predicted class per cell, task and model, with truth and context."""
    return current.select("instance_id", "patient_id", "source", "split", "task", "model",
                          "label", "prediction",
                          (F.col("prediction") == F.col("label")).alias("correct"))


def _member_lists(current: DataFrame) -> DataFrame:
    """Per (instance_id, task): the members' rows sorted by model name.

    A cell's group holds at most one row per model of the task (the key of
    the current table), so the list is bounded by the model catalogue.
    """
    return current.groupBy("instance_id", "task").agg(F.array_sort(F.collect_list(F.struct(
        "model", "probability", "patient_id", "source", "split", "label"))).alias("m"))


def soft_vote(current: DataFrame) -> DataFrame:
    """Equal-weight soft vote of all models of each task.

    Cells lacking any member are left out. Probabilities are summed in
    model-name order, then divided by the member count, so the result does
    not depend on partitioning.
    """
    members = current.groupBy("task").agg(F.countDistinct("model").alias("members"))
    lists = _member_lists(current).join(F.broadcast(members), "task")  # valid scores hold two tasks
    full = lists.where(F.size("m") == F.col("members"))
    first = F.col("m")[0]
    total = F.aggregate(
        "m", F.transform(first["probability"], lambda x: F.lit(0.0)),
        lambda acc, r: F.zip_with(acc, r["probability"], lambda a, b: a + b))
    prob = F.transform(total, lambda x: x / F.col("members"))
    out = full.select("instance_id", "task", first["patient_id"].alias("patient_id"),
                      first["source"].alias("source"), first["split"].alias("split"),
                      first["label"].alias("label"), F.col("members").cast("int").alias("members"),
                      prob.alias("probability"))
    return out.withColumn("prediction", argmax(F.col("probability")))


def weighted_soft_vote(current: DataFrame, weights: dict[str, dict[str, float]],
                       max_models: int = 10_000) -> DataFrame:
    """Soft vote with caller-given weights per task and model.

    ``weights`` maps task -> {model: weight >= 0}; weights are normalised to
    sum to 1 per task. A zero sum, a weight for a model the task lacks, or a
    member without a weight raises ``ValueError``. Cells missing any
    weighted member are left out.
    """
    present = (current.select("task", "model").distinct().limit(max_models + 1).collect())
    if len(present) > max_models:
        raise ValueError("too many (task, model) pairs for a weight table")
    models: dict[str, set[str]] = {}
    for task, model in present:
        models.setdefault(task, set()).add(model)
    norm: dict[str, float] = {}
    counts: dict[str, int] = {}
    for task, given in weights.items():
        if task not in models:
            raise ValueError(f"task {task!r} has no scores")
        extra = set(given) - models[task]
        if extra:
            raise ValueError(f"weights for models absent from {task!r}: {sorted(extra)}")
        missing = models[task] - set(given)
        if missing:
            raise ValueError(f"members of {task!r} without a weight: {sorted(missing)}")
        if any(w < 0 for w in given.values()):
            raise ValueError("weights must be non-negative")
        total = float(sum(given.values()))
        if total == 0:
            raise ValueError(f"weights of {task!r} sum to zero")
        for model, w in given.items():
            norm[f"{task}\u0001{model}"] = w / total
        counts[task] = len(given)
    wmap = F.create_map(*[x for k, v in norm.items() for x in (F.lit(k), F.lit(v))])
    cmap = F.create_map(*[x for k, v in counts.items() for x in (F.lit(k), F.lit(v))])
    rows = current.where(F.col("task").isin(list(counts)))
    lists = _member_lists(rows)
    full = lists.where(F.size("m") == F.try_element_at(cmap, F.col("task")))
    first = F.col("m")[0]
    prob = F.aggregate(
        "m", F.transform(first["probability"], lambda x: F.lit(0.0)),
        lambda acc, r: F.zip_with(
            acc, r["probability"],
            lambda a, b: a + F.try_element_at(
                wmap, F.concat(F.col("task"), F.lit("\u0001"), r["model"])) * b))
    out = full.select("instance_id", "task", first["split"].alias("split"),
                      first["label"].alias("label"), prob.alias("probability"))
    return out.withColumn("prediction", argmax(F.col("probability")))

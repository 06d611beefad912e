"""Patient-level splitting, split summaries and class weights.

Fractions count patients, not rows, and each cohort (stratum) is cut on
its own; ``randomSplit`` or ``sampleBy`` would split by row and leak
patients across splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import md5_order_key

SPLITS = ["train", "val", "test"]


#: Leading hex digits of a patient's order key by which a stratum is sorted in parts.
PREFIX = 3


def patient_order(merged: DataFrame, seed: int = 42, stratum: str = "source", group: str = "patient_id") -> DataFrame:
    """Each stratum's patients with their place ``pos`` (from 1) in a seeded order, and the stratum's size ``n``.

    The order follows a hash. Patients are counted by its first digits, so that each task sorts only those who
    share them and adds the number of patients before.
    """
    key = md5_order_key(F.lit(seed), F.col(stratum), F.col(group))
    patients = merged.select(stratum, group).distinct().withColumn("key", key).withColumn("part", F.left("key", F.lit(PREFIX)))
    within = Window.partitionBy(stratum)
    parts = patients.groupBy(stratum, "part").agg(F.count(F.lit(1)).alias("size")).select(
        stratum, "part", F.sum("size").over(within).alias("n"),
        (F.sum("size").over(within.orderBy("part")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy(stratum, "part").orderBy("key", group))
    return patients.withColumn("place", place).join(parts, [stratum, "part"]).select(
        stratum, group, (F.col("before") + F.col("place")).alias("pos"), "n")


def patient_folds(merged: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """One row per patient with its ``fold``, dealt out in turn within each source; of two sources 'main' counts."""
    fold = ((F.col("pos") - 1) % folds).cast("int")
    return patient_order(merged, seed).groupBy("patient_id").agg(F.max_by(fold, "source").alias("fold"))


def patient_split(merged: DataFrame, seed: int = 42, test_frac: float = 0.2,
                  val_frac: float = 0.2, stratum: str = "source",
                  group: str = "patient_id") -> DataFrame:
    """One row per patient with its split.

    Per stratum of n patients, ordered by md5('<seed>:<stratum>:<patient>'),
    the first max(1, round_half_even(n*test_frac)) are test, the next
    max(1, round_half_even(n*val_frac)) val and the rest train. A patient in
    two strata keeps the assignment of the larger stratum name ('main'
    over 'extra').
    """
    ranked = patient_order(merged, seed, stratum, group)
    n_test = F.greatest(F.lit(1), F.bround(F.col("n") * F.lit(test_frac), 0).cast("long"))
    n_val = F.greatest(F.lit(1), F.bround(F.col("n") * F.lit(val_frac), 0).cast("long"))
    assigned = ranked.withColumn(
        "split", F.when(F.col("pos") <= n_test, "test")
        .when(F.col("pos") <= n_test + n_val, "val").otherwise("train"))
    return assigned.groupBy(group).agg(F.max_by("split", stratum).alias("split"))


def assert_single_split(assignment: DataFrame, group: str = "patient_id") -> None:
    """Raise if any patient holds more than one split in ``assignment``."""
    bad = (assignment.groupBy(group).agg(F.countDistinct("split").alias("n"))
           .where(F.col("n") > 1).limit(5).collect())
    if bad:
        raise ValueError(f"patients in more than one split: {[r[0] for r in bad]}")


def with_split(merged: DataFrame, assignment: DataFrame) -> DataFrame:
    """Each label row with its patient's split (rows without a split drop)."""
    return merged.join(assignment, "patient_id", "inner")


def split_summary(merged: DataFrame, assignment: DataFrame) -> DataFrame:
    """Patients, cells, cancerous cells and their share for every split."""
    spark = merged.sparkSession
    agg = with_split(merged, assignment).groupBy("split").agg(
        F.countDistinct("patient_id").alias("patients"),
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("is_cancerous") == 1).alias("cancerous"))
    names = _split_names(spark)
    out = names.join(agg, "split", "left")
    return out.select(
        "split",
        F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce("cancerous", F.lit(0)).cast("bigint").alias("cancerous"),
        F.bround(F.try_divide(F.col("cancerous"), F.col("cells")), 3).alias("frac_cancerous"))


def _split_names(spark: SparkSession) -> DataFrame:
    return spark.range(len(SPLITS)).select(
        F.element_at(F.array(*[F.lit(s) for s in SPLITS]), (F.col("id") + 1).cast("int")).alias("split"))


def task_labels(df: DataFrame) -> DataFrame:
    """Stack rows into (task, class): binary from is_cancerous, multiclass from cell_type."""
    return df.select("*", F.explode(F.array(
        F.struct(F.lit("binary").alias("task"), F.col("is_cancerous").alias("class")),
        F.struct(F.lit("multiclass").alias("task"), F.col("cell_type").alias("class"))
    )).alias("_t")).select("*", "_t.task", "_t.class").drop("_t") \
        .where(F.col("class").isNotNull())


def class_grid(spark: SparkSession) -> DataFrame:
    """(task, K, class) for classes 0..K-1 of both tasks."""
    tasks = spark.range(2).select(
        F.when(F.col("id") == 0, "binary").otherwise("multiclass").alias("task"),
        F.when(F.col("id") == 0, 2).otherwise(4).alias("K"))
    return tasks.select("task", "K", F.explode(F.sequence(F.lit(0), F.col("K") - 1)).alias("class"))


def class_weights(merged: DataFrame, assignment: DataFrame) -> DataFrame:
    """Inverse-frequency weights S / (K * c) per task and class from train rows.

    c is the class count with 0 replaced by 1; S sums c over the task.
    """
    train = with_split(merged, assignment).where(F.col("split") == "train")
    counts = task_labels(train.select("is_cancerous", "cell_type")) \
        .groupBy("task", "class").count()
    grid = class_grid(merged.sparkSession)
    full = grid.join(counts, ["task", "class"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("bigint"))
    c = F.greatest(F.col("count"), F.lit(1)).cast("double")
    s = F.sum(c).over(Window.partitionBy("task"))
    return full.select("task", F.col("class").cast("int"), "count",
                       (s / (F.col("K") * c)).alias("weight"))


def split_leakage_audit(scores: DataFrame) -> DataFrame:
    """Patients that scoring runs recorded under two or more splits."""
    agg = scores.groupBy("patient_id").agg(
        F.array_sort(F.collect_set("split")).alias("splits"),
        F.countDistinct("instance_id").alias("cells"))
    return agg.where(F.size("splits") > 1)


def split_class_balance(merged: DataFrame, assignment: DataFrame) -> DataFrame:
    """Cells per task, class and split (zeros included), with their share of the split and of the class."""
    cells = task_labels(with_split(merged, assignment).select("split", "is_cancerous", "cell_type"))
    counts = cells.groupBy("task", "class", "split").agg(F.count(F.lit(1)).alias("n"))
    grid = class_grid(merged.sparkSession).withColumn("split", F.explode(F.array(*[F.lit(s) for s in SPLITS])))
    full = grid.join(counts, ["task", "class", "split"], "left").withColumn("cells", F.coalesce("n", F.lit(0)).cast("bigint"))
    share = lambda *by: F.try_divide(F.col("cells").cast("double"), F.sum("cells").over(Window.partitionBy("task", *by)).cast("double"))
    return full.select("task", F.col("class").cast("int"), "split", "cells",
                       share("split").alias("class_share"), share("class").alias("split_share"))

"""Evaluation jobs over recorded model scores.

All of them start from the current-score table (latest valid row per
cell, task and model) and derive predictions, ensembles, metrics, cohort
probes and the final scorecard. The ``*_SQL`` constants state the same
results in plain SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lookup import literal_map
from ..operators import metrics as M
from ..operators import scores as S
from ..session import run_folder
from ..sources.merged_table import merge_rows
from ..sources.tables import read_table
from .common import merged_labels, written
from .labels import LABEL_INGEST_SQL

# Example member weights of the weighted vote (binary task).
DEFAULT_VOTE_WEIGHTS = {"binary": {"svm_rbf": 1.0, "grad_boost": 1.0, "small_cnn": 3.0}}


def current(spark: SparkSession, root: str) -> DataFrame:
    return S.current_scores(read_table(spark, root, "model_scores"))


def score_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Current scores: latest valid row per (instance_id, task, model); invalid rows go to quarantine.

    ``table`` names the folder of a current-score table to merge into; without it, a new one is made.
    """
    return write_scores(read_table(spark, root, "model_scores"), run_folder(spark, "scores"), table)


def write_scores(scores: DataFrame, out: str, table: str | None = None) -> DataFrame:
    """Merge ``scores`` into the current-score table and write their quarantine below ``out``; returns the table.

    The table is the folder ``table``, or lies below ``out``. Scores may come in any order and more than once.
    """
    written(S.quarantine_scores(scores), f"{out}/score_quarantine")
    return merge_rows(scores, table or f"{out}/current_scores", S.KEY, S.current_scores)


def score_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid score rows with a reason."""
    return S.quarantine_scores(read_table(spark, root, "model_scores"))


def prediction_table(spark: SparkSession, root: str) -> DataFrame:
    """One predicted class per cell, task and model."""
    return S.prediction_table(current(spark, root))


def soft_vote_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight soft vote of all models of each task."""
    return S.soft_vote(current(spark, root))


def weighted_soft_vote(spark: SparkSession, root: str,
                       weights: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Soft vote with normalised member weights (binary example weights by default)."""
    return S.weighted_soft_vote(current(spark, root), weights or DEFAULT_VOTE_WEIGHTS)


def macro_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro precision, recall, F1 per task, model and split."""
    return M.macro_metrics(current(spark, root))


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dense confusion matrices per task, model, split and cohort."""
    return M.dense_confusion(current(spark, root))


def confusion_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Row-normalised confusion matrices."""
    return M.normalise_confusion(M.dense_confusion(current(spark, root)))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Models ranked per task by validation macro-F1."""
    return M.leaderboard(M.macro_metrics(current(spark, root)))


def select_then_test(spark: SparkSession, root: str) -> DataFrame:
    """Validation winner per task with its test figures; its test confusion is written beside them."""
    out = run_folder(spark, "winners")
    written(winner_test_confusion(spark, root), f"{out}/test_confusion")
    return written(M.select_then_test(M.macro_metrics(current(spark, root))), f"{out}/winners")


def cohort_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Test metrics over all cells and within each cohort."""
    return M.cohort_metrics(current(spark, root))


def cohort_gap(spark: SparkSession, root: str) -> DataFrame:
    """main minus extra test macro-F1 per task and model."""
    return M.cohort_gap(M.cohort_metrics(current(spark, root)))


def _binary_val_test_rows(cur: DataFrame, ens: DataFrame) -> DataFrame:
    models = M.scored_rows(cur.where(F.col("task") == "binary"))
    voted = M.scored_rows(ens.where(F.col("task") == "binary"), F.lit("ensemble"))
    return models.unionByName(voted)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Validation macro-F1 at 41 cut-offs per binary model and the ensemble."""
    cur = current(spark, root)
    rows = _binary_val_test_rows(cur, S.soft_vote(cur))
    return M.threshold_sweep(rows.where(F.col("split") == "val"))


def tuned_operating_point(spark: SparkSession, root: str) -> DataFrame:
    """Cut-off chosen on validation, test F1 and recall at 0.5 and at it."""
    cur = current(spark, root)
    rows = _binary_val_test_rows(cur, S.soft_vote(cur))
    sweep = M.threshold_sweep(rows.where(F.col("split") == "val"))
    return M.tuned_operating_point(sweep, rows.where(F.col("split") == "test"))


def calibration_table(spark: SparkSession, root: str) -> DataFrame:
    """Reliability bins of each binary model's cancer probability on validation."""
    cur = current(spark, root)
    rows = _binary_val_test_rows(cur, S.soft_vote(cur))
    return M.calibration_table(rows.where(F.col("split") == "val"))


def patient_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Test figures per patient and model, to find patients whose cells every model gets wrong."""
    return M.patient_metrics(S.prediction_table(current(spark, root)))


def winner_test_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Test confusion matrix of each task's validation winner, with class names and shares."""
    cur = current(spark, root)
    counts = M.winner_test_confusion(M.normalise_confusion(M.dense_confusion(cur)),
                                     M.select_then_test(M.macro_metrics(cur)))
    types = literal_map(read_table(spark, root, "cell_types"), "cell_type", "cell_type_name")
    named = lambda c: (F.when(F.col("task") == "multiclass", F.try_element_at(types, F.col(c)))
                       .when(F.col(c) == 1, "cancerous").otherwise("non-cancerous"))
    return counts.select("task", "model", "label", named("label").alias("label_name"), "prediction",
                         named("prediction").alias("prediction_name"), "count", "share")


def _with_ensemble(cur: DataFrame) -> DataFrame:
    """Test predictions of every model and of the equal-weight vote, named 'ensemble'."""
    cols = ["instance_id", "patient_id", "task", "model", "label", "prediction"]
    voted = S.soft_vote(cur).withColumn("model", F.lit("ensemble"))
    return S.prediction_table(cur).where("split = 'test'").select(*cols).unionByName(
        voted.where("split = 'test'").select(*cols))


def binary_errors_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Which cell types the cancer models flag or miss on test: a model may only recognise one tissue type."""
    rows = _with_ensemble(current(spark, root).where("task = 'binary'"))
    return M.errors_by_type(rows, merged_labels(spark, root))


def test_score_intervals(spark: SparkSession, root: str) -> DataFrame:
    """How far each model's test macro-F1 could move with other patients, and how likely it reaches its target."""
    targets = literal_map(read_table(spark, root, "task_targets"), "task", "target")
    return M.score_intervals(_with_ensemble(current(spark, root)), targets)


def model_agreement_ari(spark: SparkSession, root: str) -> DataFrame:
    """ARI between each pair of models and each model and the truth."""
    return M.model_agreement(S.prediction_table(current(spark, root)))


def scored_loss_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed cross entropy, accuracy and macro-F1 from recorded probabilities."""
    return M.scored_loss(current(spark, root))


def final_figures(cur: DataFrame) -> DataFrame:
    """Test accuracy and macro-F1 of each task's final model.

    Binary: the equal-weight ensemble. Multiclass: the validation winner.
    """
    ens = S.soft_vote(cur).where((F.col("task") == "binary") & (F.col("split") == "test"))
    ens_m = M.macro_metrics(ens.withColumn("model", F.lit("ensemble")), ["task", "model"])
    winners = M.select_then_test(M.macro_metrics(cur)).where(F.col("task") == "multiclass")
    multi = winners.where(F.col("test_rows").isNotNull()).select(
        "task", "model", F.col("test_acc").alias("accuracy"), F.col("test_f1").alias("f1_macro"))
    return ens_m.select("task", "model", "accuracy", "f1_macro").unionByName(multi) \
        .withColumnRenamed("model", "final_model")


def target_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Final test figures per task graded against the macro-F1 targets."""
    targets = literal_map(read_table(spark, root, "task_targets"), "task", "target")
    return M.scorecard(final_figures(current(spark, root)), targets)


def write_evaluation(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run the whole evaluation of a folder's score table and write every table below ``out``."""
    return evaluate_scores(read_table(spark, root, "model_scores"),
                           read_table(spark, root, "task_targets"), out)


def evaluate_scores(scores: DataFrame, task_targets: DataFrame, out: str) -> DataFrame:
    """Evaluate a score table and write every table below ``out``; returns the scorecard.

    The current-score table is written first and re-read, so each later
    table starts from stored data instead of recomputing the upsert.
    """
    spark = scores.sparkSession
    cur = write_scores(scores, out)
    pred = S.prediction_table(cur)
    pred.write.mode("overwrite").partitionBy("task").parquet(f"{out}/predictions")
    S.soft_vote(cur).write.mode("overwrite").partitionBy("task").parquet(f"{out}/ensemble")
    ens = spark.read.parquet(f"{out}/ensemble")
    metrics = M.macro_metrics(cur)
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    M.leaderboard(metrics).write.mode("overwrite").parquet(f"{out}/leaderboard")
    M.dense_confusion(cur).write.mode("overwrite").parquet(f"{out}/confusion")
    cohorts = M.cohort_metrics(cur)
    cohorts.write.mode("overwrite").parquet(f"{out}/cohort_metrics")
    M.cohort_gap(spark.read.parquet(f"{out}/cohort_metrics")).write.mode("overwrite").parquet(
        f"{out}/cohort_gap")
    rows = _binary_val_test_rows(cur, ens)
    sweep = M.threshold_sweep(rows.where(F.col("split") == "val"))
    sweep.write.mode("overwrite").parquet(f"{out}/threshold_sweep")
    M.tuned_operating_point(spark.read.parquet(f"{out}/threshold_sweep"),
                            rows.where(F.col("split") == "test")) \
        .write.mode("overwrite").parquet(f"{out}/operating_point")
    targets = literal_map(task_targets, "task", "target")
    M.scorecard(final_figures(cur), targets).write.mode("overwrite").parquet(f"{out}/scorecard")
    return spark.read.parquet(f"{out}/scorecard")


# ---------------------------------------------------------------- SQL statements of the results

CURRENT_CTE = """
cur AS (
  SELECT DISTINCT ON (instance_id, task, model)
         instance_id, patient_id, source, split, task, model, label, probability, scored_at,
         CAST(list_position(probability, list_max(probability)) - 1 AS INT) AS prediction
  FROM model_scores
  WHERE probability IS NOT NULL
    AND len(probability) = CASE task WHEN 'binary' THEN 2 WHEN 'multiclass' THEN 4 END
    AND list_count(probability) = len(probability)
    AND NOT list_bool_or(list_transform(probability, lambda x: isnan(x)))
  ORDER BY instance_id, task, model, scored_at DESC)"""

ENSEMBLE_CTE = """
members AS (SELECT task, count(DISTINCT model) AS m FROM cur GROUP BY task),
grp AS (SELECT instance_id, task,
               list(struct_pack(model, probability, patient_id, source, split, label)
                    ORDER BY model) AS l
        FROM cur GROUP BY instance_id, task),
ens0 AS (
  SELECT instance_id, grp.task, l[1].patient_id AS patient_id, l[1].source AS source,
         l[1].split AS split, l[1].label AS label, CAST(m AS INT) AS members,
         list_transform(range(1, len(l[1].probability) + 1),
                        lambda k: list_sum(list_transform(l, lambda r: r.probability[k])) / m)
           AS probability
  FROM grp JOIN members USING (task) WHERE len(l) = m),
ens AS (SELECT *, CAST(list_position(probability, list_max(probability)) - 1 AS INT) AS prediction
        FROM ens0)"""


def macro_sql(src: str, by: list[str]) -> str:
    """SQL body computing macro metrics of ``src`` grouped by ``by``."""
    k = ", ".join(by)
    return f"""
SELECT {k}, CAST(sum(support) AS BIGINT) AS rows, sum(tp) / sum(support) AS accuracy,
       avg(coalesce(tp / nullif(predicted, 0), 0)) AS precision_macro,
       avg(coalesce(tp / nullif(support, 0), 0)) AS recall_macro,
       avg(coalesce(2 * tp / nullif(support + predicted, 0), 0)) AS f1_macro,
       coalesce(max(CASE WHEN cls = 1 THEN coalesce(tp / nullif(support, 0), 0) END), 0)
         AS positive_recall
FROM (
  SELECT {k}, cls, sum(support) AS support, sum(predicted) AS predicted, sum(tp) AS tp
  FROM (SELECT {k}, label AS cls, 1 AS support, 0 AS predicted,
               CASE WHEN label = prediction THEN 1 ELSE 0 END AS tp FROM {src}
        UNION ALL
        SELECT {k}, prediction, 0, 1, 0 FROM {src}) u
  GROUP BY ALL) c
GROUP BY ALL"""


SCORE_UPSERT_SQL = f"WITH {CURRENT_CTE}\nSELECT * FROM cur"

SCORE_QUARANTINE_SQL = """
SELECT DISTINCT *,
       CASE WHEN task NOT IN ('binary', 'multiclass') THEN 'unknown_task'
            WHEN probability IS NULL THEN 'null_probability'
            WHEN len(probability) <> CASE task WHEN 'binary' THEN 2 ELSE 4 END THEN 'wrong_length'
            ELSE 'null_or_nan_value' END AS reason
FROM model_scores
WHERE NOT coalesce(probability IS NOT NULL
    AND len(probability) = CASE task WHEN 'binary' THEN 2 WHEN 'multiclass' THEN 4 END
    AND list_count(probability) = len(probability)
    AND NOT list_bool_or(list_transform(probability, lambda x: isnan(x))), false)"""

PREDICTION_TABLE_SQL = f"""WITH {CURRENT_CTE}
SELECT instance_id, patient_id, source, split, task, model, label, prediction,
       prediction = label AS correct FROM cur"""

BINARY_ERRORS_BY_TYPE_SQL = f"""WITH {CURRENT_CTE},{ENSEMBLE_CTE},
merged AS ({LABEL_INGEST_SQL}),
rows AS (SELECT model, instance_id, label, prediction FROM cur WHERE task = 'binary' AND split = 'test'
         UNION ALL
         SELECT 'ensemble', instance_id, label, prediction FROM ens WHERE task = 'binary' AND split = 'test')
SELECT model, coalesce(cell_type_name, 'untyped') AS type_name, label, count(*) AS cells,
       count(*) FILTER (WHERE prediction = 1) AS flagged,
       count(*) FILTER (WHERE prediction = 1) / count(*) AS flagged_share
FROM rows LEFT JOIN merged USING (instance_id) GROUP BY ALL"""

SOFT_VOTE_ENSEMBLE_SQL = f"WITH {CURRENT_CTE},{ENSEMBLE_CTE}\nSELECT * FROM ens"

MACRO_METRICS_SQL = f"""WITH {CURRENT_CTE}
SELECT task, model, split, rows, accuracy, precision_macro, recall_macro, f1_macro
FROM ({macro_sql('cur', ['task', 'model', 'split'])}) m"""

CONFUSION_COUNTS_SQL = f"""WITH {CURRENT_CTE},
rows AS (SELECT task, model, split, source AS cohort, label, prediction FROM cur
         UNION ALL SELECT task, model, split, 'all', label, prediction FROM cur),
groups AS (SELECT DISTINCT task, model, split, cohort FROM rows),
grid AS (SELECT g.*, CAST(l.x AS INT) AS label, CAST(p.x AS INT) AS prediction
         FROM groups g,
              range(4) l(x), range(4) p(x)
         WHERE l.x < CASE g.task WHEN 'binary' THEN 2 ELSE 4 END
           AND p.x < CASE g.task WHEN 'binary' THEN 2 ELSE 4 END),
cnt AS (SELECT task, model, split, cohort, label, prediction, count(*) AS n FROM rows GROUP BY ALL)
SELECT g.task, g.model, g.split, g.cohort, g.label, g.prediction,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN cnt c USING (task, model, split, cohort, label, prediction)"""

CONFUSION_NORMALISED_SQL = f"""WITH cc AS ({CONFUSION_COUNTS_SQL})
SELECT *, count / greatest(sum(count) OVER (PARTITION BY task, model, split, cohort, label), 1)
  AS share FROM cc"""

LEADERBOARD_SQL = f"""WITH mm AS ({MACRO_METRICS_SQL}),
wide AS (SELECT task, model,
           max(accuracy) FILTER (WHERE split = 'val') AS val_acc,
           max(f1_macro) FILTER (WHERE split = 'val') AS val_f1,
           max(accuracy) FILTER (WHERE split = 'test') AS test_acc,
           max(f1_macro) FILTER (WHERE split = 'test') AS test_f1,
           count(*) FILTER (WHERE split = 'val') AS has_val
         FROM mm GROUP BY task, model)
SELECT task, CAST(row_number() OVER (PARTITION BY task ORDER BY val_f1 DESC, model) AS INT) AS rank,
       model, round_even(val_acc, 4) AS val_acc, round_even(val_f1, 4) AS val_f1,
       round_even(test_acc, 4) AS test_acc, round_even(test_f1, 4) AS test_f1
FROM wide WHERE has_val > 0"""

SELECT_THEN_TEST_SQL = f"""WITH mm AS ({MACRO_METRICS_SQL}),
w AS (SELECT task, model, f1_macro AS val_f1 FROM (
        SELECT *, row_number() OVER (PARTITION BY task ORDER BY f1_macro DESC, model) AS r
        FROM mm WHERE split = 'val') x WHERE r = 1)
SELECT w.task, w.model, w.val_f1, t.rows AS test_rows, t.accuracy AS test_acc,
       t.f1_macro AS test_f1
FROM w LEFT JOIN mm t ON t.task = w.task AND t.model = w.model AND t.split = 'test'"""

COHORT_METRICS_SQL = f"""WITH {CURRENT_CTE},
t AS (SELECT task, model, source AS subset, patient_id, label, prediction FROM cur
      WHERE split = 'test'
      UNION ALL SELECT task, model, 'all', patient_id, label, prediction FROM cur
      WHERE split = 'test'),
m AS ({macro_sql('t', ['task', 'model', 'subset'])}),
p AS (SELECT task, model, subset, count(DISTINCT patient_id) AS patients FROM t GROUP BY ALL)
SELECT m.task, m.model, m.subset, p.patients, m.rows AS cells,
       round_even(accuracy, 3) AS accuracy, round_even(f1_macro, 3) AS f1_macro,
       CASE WHEN m.task = 'binary' THEN round_even(positive_recall, 3) END AS positive_recall
FROM m JOIN p USING (task, model, subset)"""

COHORT_GAP_SQL = f"""WITH cm AS ({COHORT_METRICS_SQL}),
w AS (SELECT task, model, max(f1_macro) FILTER (WHERE subset = 'main') AS main_f1,
             max(f1_macro) FILTER (WHERE subset = 'extra') AS extra_f1,
             count(*) FILTER (WHERE subset = 'main') AS nm,
             count(*) FILTER (WHERE subset = 'extra') AS ne
      FROM cm GROUP BY task, model)
SELECT task, model, main_f1, extra_f1, round_even(main_f1 - extra_f1, 3) AS gap
FROM w WHERE nm > 0 AND ne > 0"""

_SWEEP_CTE = """
r AS (SELECT model, split, label, probability[2] AS score FROM cur WHERE task = 'binary'
      UNION ALL
      SELECT 'ensemble', split, label, probability[2] FROM ens WHERE task = 'binary'),
th AS (SELECT CAST(i AS INT) AS i, 0.1::DOUBLE + i * (0.8::DOUBLE / 40) AS threshold
       FROM range(41) t(i)),
cnt AS (SELECT model, i, threshold, count(*) AS rows,
               count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
               count(*) FILTER (WHERE label <> 1 AND score >= threshold) AS fp,
               count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N
        FROM r, th WHERE split = 'val' GROUP BY ALL),
sweep AS (
  SELECT model, i, threshold, rows,
         ((CASE WHEN N > 0 OR (P - tp) + (N - fp) > 0 THEN 1 ELSE 0 END)
            * coalesce(2 * (N - fp) / nullif(N + (P - tp) + (N - fp), 0), 0)
          + (CASE WHEN P > 0 OR tp + fp > 0 THEN 1 ELSE 0 END)
            * coalesce(2 * tp / nullif(P + tp + fp, 0), 0))
         / ((CASE WHEN N > 0 OR (P - tp) + (N - fp) > 0 THEN 1 ELSE 0 END)
            + (CASE WHEN P > 0 OR tp + fp > 0 THEN 1 ELSE 0 END)) AS f1_macro
  FROM cnt)"""

THRESHOLD_SWEEP_SQL = f"""WITH {CURRENT_CTE},{ENSEMBLE_CTE},{_SWEEP_CTE}
SELECT model, i, threshold, rows, f1_macro FROM sweep"""

TUNED_OPERATING_POINT_SQL = f"""WITH {CURRENT_CTE},{ENSEMBLE_CTE},{_SWEEP_CTE},
best AS (SELECT model, threshold AS best_threshold, f1_macro AS val_f1 FROM (
           SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1_macro DESC, i) AS rn
           FROM sweep) x WHERE rn = 1),
tc AS (SELECT b.model, b.best_threshold, b.val_f1,
              count(r.label) FILTER (WHERE r.label = 1) AS P,
              count(r.label) FILTER (WHERE r.label <> 1) AS N,
              count(r.label) FILTER (WHERE r.label = 1 AND r.score >= 0.5) AS tpd,
              count(r.label) FILTER (WHERE r.label <> 1 AND r.score >= 0.5) AS fpd,
              count(r.label) FILTER (WHERE r.label = 1 AND r.score >= b.best_threshold) AS tpt,
              count(r.label) FILTER (WHERE r.label <> 1 AND r.score >= b.best_threshold) AS fpt
       FROM best b LEFT JOIN r ON r.model = b.model AND r.split = 'test' GROUP BY ALL)
SELECT model, best_threshold, val_f1,
  ((CASE WHEN N > 0 OR (P - tpd) + (N - fpd) > 0 THEN 1 ELSE 0 END)
     * coalesce(2 * (N - fpd) / nullif(N + (P - tpd) + (N - fpd), 0), 0)
   + (CASE WHEN P > 0 OR tpd + fpd > 0 THEN 1 ELSE 0 END) * coalesce(2 * tpd / nullif(P + tpd + fpd, 0), 0))
  / nullif((CASE WHEN N > 0 OR (P - tpd) + (N - fpd) > 0 THEN 1 ELSE 0 END)
     + (CASE WHEN P > 0 OR tpd + fpd > 0 THEN 1 ELSE 0 END), 0) AS test_f1_default,
  coalesce(tpd / nullif(P, 0), 0) AS test_recall_default,
  ((CASE WHEN N > 0 OR (P - tpt) + (N - fpt) > 0 THEN 1 ELSE 0 END)
     * coalesce(2 * (N - fpt) / nullif(N + (P - tpt) + (N - fpt), 0), 0)
   + (CASE WHEN P > 0 OR tpt + fpt > 0 THEN 1 ELSE 0 END) * coalesce(2 * tpt / nullif(P + tpt + fpt, 0), 0))
  / nullif((CASE WHEN N > 0 OR (P - tpt) + (N - fpt) > 0 THEN 1 ELSE 0 END)
     + (CASE WHEN P > 0 OR tpt + fpt > 0 THEN 1 ELSE 0 END), 0) AS test_f1_tuned,
  coalesce(tpt / nullif(P, 0), 0) AS test_recall_tuned
FROM tc"""

MODEL_AGREEMENT_ARI_SQL = f"""WITH {CURRENT_CTE},
lab AS (SELECT task, split, instance_id, model AS name, prediction AS v FROM cur
        UNION
        SELECT DISTINCT task, split, instance_id, 'label', label FROM cur),
cont AS (SELECT a.task, a.split, a.name AS a, b.name AS b, a.v AS x, b.v AS y, count(*) AS n
         FROM lab a JOIN lab b ON a.task = b.task AND a.split = b.split
                               AND a.instance_id = b.instance_id AND a.name < b.name
         GROUP BY ALL),
s AS (SELECT task, split, a, b, sum(n * (n - 1) / 2) AS pair_cells, sum(n) AS n_cells
      FROM cont GROUP BY ALL),
ra AS (SELECT task, split, a, b, sum(r * (r - 1) / 2) AS pair_rows FROM (
         SELECT task, split, a, b, x, sum(n) AS r FROM cont GROUP BY ALL) q GROUP BY ALL),
cb AS (SELECT task, split, a, b, sum(c * (c - 1) / 2) AS pair_cols FROM (
         SELECT task, split, a, b, y, sum(n) AS c FROM cont GROUP BY ALL) q GROUP BY ALL),
j AS (SELECT *, coalesce(pair_rows * pair_cols / nullif(n_cells * (n_cells - 1) / 2, 0), 0)
                  AS expected
      FROM s JOIN ra USING (task, split, a, b) JOIN cb USING (task, split, a, b))
SELECT task, split, a, b, CAST(n_cells AS BIGINT) AS cells,
       CASE WHEN (pair_rows + pair_cols) / 2 - expected = 0 THEN 1.0
            ELSE (pair_cells - expected) / ((pair_rows + pair_cols) / 2 - expected) END AS ari
FROM j"""

SCORED_LOSS_METRICS_SQL = f"""WITH {CURRENT_CTE},
m AS ({macro_sql('cur', ['task', 'model', 'split'])}),
l AS (SELECT task, model, split,
             avg(-(1 - 0.05) * ln(greatest(probability[label + 1], 1e-12))
                 - (0.05 / len(probability))
                   * list_sum(list_transform(probability, lambda x: ln(greatest(x, 1e-12)))))
               AS mean_loss
      FROM cur GROUP BY ALL)
SELECT task, model, split, rows, mean_loss, accuracy, f1_macro FROM m JOIN l USING (task, model, split)"""

TARGET_SCORECARD_SQL = f"""WITH {CURRENT_CTE},{ENSEMBLE_CTE},
et AS (SELECT task, 'ensemble' AS model, label, prediction FROM ens
       WHERE task = 'binary' AND split = 'test'),
em AS ({macro_sql('et', ['task', 'model'])}),
mm AS ({macro_sql('cur', ['task', 'model', 'split'])}),
w AS (SELECT task, model FROM (
        SELECT *, row_number() OVER (PARTITION BY task ORDER BY f1_macro DESC, model) AS r
        FROM mm WHERE split = 'val' AND task = 'multiclass') x WHERE r = 1),
fin AS (SELECT task, model, accuracy, f1_macro FROM em
        UNION ALL
        SELECT mm.task, mm.model, mm.accuracy, mm.f1_macro FROM mm JOIN w USING (task, model)
        WHERE mm.split = 'test'),
g AS (SELECT f.task, f.model AS final_model, round_even(f.accuracy, 4) AS accuracy,
             round_even(f.f1_macro, 4) AS f1_macro, t.target
      FROM fin f LEFT JOIN task_targets t USING (task))
SELECT *, CASE WHEN f1_macro >= target THEN 'met'
               WHEN f1_macro >= target - 0.015 THEN 'within noise' ELSE 'missed' END AS verdict
FROM g"""

EVALUATION_REPORT_SQL = TARGET_SCORECARD_SQL

WEIGHTED_SOFT_VOTE_SQL = f"""WITH {CURRENT_CTE},
w AS (SELECT * FROM (VALUES ('binary', 'svm_rbf', 0.2), ('binary', 'grad_boost', 0.2),
                            ('binary', 'small_cnn', 0.6)) v(task, model, w)),
grp AS (SELECT instance_id, cur.task,
               list(struct_pack(model, w, probability, split, label) ORDER BY model) AS l
        FROM cur JOIN w USING (task, model) GROUP BY instance_id, cur.task),
v AS (SELECT instance_id, task, l[1].split AS split, l[1].label AS label,
             list_transform(range(1, len(l[1].probability) + 1),
                            lambda k: list_sum(list_transform(l, lambda r: r.w * r.probability[k])))
               AS probability
      FROM grp WHERE len(l) = 3)
SELECT *, CAST(list_position(probability, list_max(probability)) - 1 AS INT) AS prediction FROM v"""


def evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole evaluation run written to a fresh folder; returns the scorecard."""
    return write_evaluation(spark, root, run_folder(spark, "evaluation"))

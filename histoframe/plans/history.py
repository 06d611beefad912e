"""Jobs over training logs and tuning trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as H
from ..operators import tuning as T
from ..session import run_folder
from ..sources.tables import read_table
from .common import written


def compacted(spark: SparkSession, root: str) -> DataFrame:
    return H.compact_history(read_table(spark, root, "epoch_log"))


def history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """One row per run and epoch, the last logged row winning, written as the compacted log."""
    return written(compacted(spark, root), run_folder(spark, "history"))


def early_stop_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Stop and kept epoch of each run under patience 8."""
    return H.early_stop(compacted(spark, root))


def learning_curves(spark: SparkSession, root: str) -> DataFrame:
    """Every metric series per run and epoch in long form."""
    return H.learning_curves(compacted(spark, root))


def run_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Peak validation F1, its epoch, epochs run and final loss per run."""
    return H.run_peaks(compacted(spark, root))


def best_learning_rate(spark: SparkSession, root: str) -> DataFrame:
    """Which learning rate gave the best peak per task, arch and augmentation."""
    return H.best_learning_rate(H.run_peaks(compacted(spark, root)))


def augmentation_effect(spark: SparkSession, root: str) -> DataFrame:
    """Peak validation F1 with and without augmentation."""
    return H.augmentation_effect(H.run_peaks(compacted(spark, root)))


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    """Best grid point per tuning session and family."""
    return T.best_trial(read_table(spark, root, "tuning_trials"))


def sweep_curve(spark: SparkSession, root: str) -> DataFrame:
    """Validation F1 along each family's swept parameter."""
    return T.sweep_curve(read_table(spark, root, "tuning_trials"))


def tuning_summary(spark: SparkSession, root: str) -> DataFrame:
    """How each grid point fares across sessions."""
    return T.tuning_summary(read_table(spark, root, "tuning_trials"))


def model_family_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Classical families and network setups ranked per task."""
    return T.family_comparison(read_table(spark, root, "tuning_trials"),
                               H.run_peaks(compacted(spark, root)))


def write_history(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the compacted history table below ``out`` and return it."""
    compacted(spark, root).write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


HIST_CTE = """
hist AS (SELECT DISTINCT ON (run, epoch) run, task, arch, learning_rate, augment, epoch,
                train_loss, val_loss, train_acc, val_acc, val_f1, logged_at
         FROM epoch_log ORDER BY run, epoch, logged_at DESC)"""

PEAKS_CTE = HIST_CTE + """,
peaks AS (
  SELECT run, any_value(task) AS task, any_value(arch) AS arch,
         any_value(learning_rate) AS learning_rate, any_value(augment) AS augment,
         max(epoch) AS last_epoch, max(val_f1) AS peak_val_f1,
         min(epoch) FILTER (WHERE val_f1 = (SELECT max(val_f1) FROM hist h2 WHERE h2.run = hist.run))
           AS peak_epoch,
         arg_max(train_loss, epoch) AS final_train_loss
  FROM hist GROUP BY run)"""

HISTORY_COMPACTION_SQL = f"WITH {HIST_CTE}\nSELECT * FROM hist"

EARLY_STOP_EPOCH_SQL = f"""WITH {HIST_CTE},
h AS (SELECT run, epoch, val_f1, row_number() OVER w AS pos,
             max(val_f1) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM hist WINDOW w AS (PARTITION BY run ORDER BY epoch)),
i AS (SELECT *, prev IS NULL OR val_f1 > prev AS improves FROM h),
l AS (SELECT *, max(CASE WHEN improves THEN pos END)
                  OVER (PARTITION BY run ORDER BY epoch) AS last_imp FROM i),
s AS (SELECT run, min(pos) FILTER (WHERE pos - last_imp >= 8) AS stop_pos, max(pos) AS last_pos
      FROM l GROUP BY run),
k AS (SELECT l.*, s.stop_pos, coalesce(s.stop_pos, s.last_pos) AS stop_at
      FROM l JOIN s USING (run))
SELECT run, arg_max(epoch, pos) AS stop_epoch, bool_or(stop_pos IS NOT NULL) AS stopped_early,
       arg_max(epoch, pos) FILTER (WHERE improves) AS best_epoch,
       arg_max(val_f1, pos) FILTER (WHERE improves) AS best_val_f1,
       CAST(count(*) AS INT) AS epochs_logged
FROM k WHERE pos <= stop_at GROUP BY run"""

LEARNING_CURVES_SQL = f"""WITH {HIST_CTE}
SELECT run, task, arch, learning_rate, augment, epoch, series, value FROM hist
UNPIVOT (value FOR series IN (train_loss, val_loss, train_acc, val_acc, val_f1))"""

RUN_PEAKS_SQL = f"WITH {PEAKS_CTE}\nSELECT * FROM peaks"

BEST_LEARNING_RATE_SQL = f"""WITH {PEAKS_CTE},
g AS (SELECT task, arch, augment, learning_rate, count(*) AS runs, max(peak_val_f1) AS best_peak,
             avg(peak_val_f1) AS mean_peak FROM peaks GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY task, arch, augment
                             ORDER BY best_peak DESC, learning_rate) = 1 AS is_best
FROM g"""

AUGMENTATION_EFFECT_SQL = f"""WITH {PEAKS_CTE},
g AS (SELECT task, arch, learning_rate,
             max(peak_val_f1) FILTER (WHERE augment) AS with_aug,
             max(peak_val_f1) FILTER (WHERE NOT augment) AS without_aug,
             count(*) FILTER (WHERE augment) AS na, count(*) FILTER (WHERE NOT augment) AS nn
      FROM peaks GROUP BY ALL)
SELECT task, arch, learning_rate, with_aug, without_aug, with_aug - without_aug AS delta
FROM g WHERE na > 0 AND nn > 0"""

TRIALS_CTE = """
t AS (SELECT DISTINCT ON (session, model, trial) * FROM tuning_trials
      ORDER BY session, model, trial),
bt AS (SELECT session, model, task, trial, params, val_f1, tried, failed FROM (
         SELECT *, row_number() OVER (PARTITION BY session, model
                                      ORDER BY val_f1 DESC NULLS LAST, trial) AS r,
                CAST(count(*) OVER (PARTITION BY session, model) AS INT) AS tried,
                CAST(count(*) FILTER (WHERE val_f1 IS NULL)
                       OVER (PARTITION BY session, model) AS INT) AS failed
         FROM t) x WHERE r = 1 AND val_f1 IS NOT NULL)"""

BEST_TRIAL_SQL = f"WITH {TRIALS_CTE}\nSELECT * FROM bt"

SWEEP_CURVE_SQL = f"""WITH {TRIALS_CTE},
k AS (SELECT * FROM (VALUES ('logreg', 'C'), ('svm_rbf', 'C'), ('random_forest', 'max_depth'),
                            ('grad_boost', 'max_depth'), ('mlp', 'hidden')) v(model, param))
SELECT t.session, t.model, t.trial, k.param, t.params[k.param] AS value, t.val_f1,
       bt.trial IS NOT NULL AS is_best
FROM t LEFT JOIN k USING (model)
LEFT JOIN bt ON bt.session = t.session AND bt.model = t.model AND bt.trial = t.trial"""

TUNING_SUMMARY_SQL = f"""WITH {TRIALS_CTE}
SELECT t.task, t.model, t.trial, count(DISTINCT t.session) AS sessions,
       count(*) FILTER (WHERE t.val_f1 IS NULL) AS failed, avg(t.val_f1) AS mean_f1,
       min(t.val_f1) AS min_f1, max(t.val_f1) AS max_f1, count(bt.trial) AS wins
FROM t LEFT JOIN bt ON bt.session = t.session AND bt.model = t.model AND bt.trial = t.trial
GROUP BY ALL"""

MODEL_FAMILY_COMPARISON_SQL = f"""WITH {PEAKS_CTE},
c AS (SELECT task, 'classical' AS kind, model AS candidate, max(val_f1) AS best_f1
      FROM tuning_trials GROUP BY ALL
      UNION ALL
      SELECT task, 'network', arch || CASE WHEN augment THEN '_aug' ELSE '' END,
             max(peak_val_f1) FROM peaks GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY task ORDER BY best_f1 DESC NULLS LAST, candidate)
          AS INT) AS rank FROM c"""

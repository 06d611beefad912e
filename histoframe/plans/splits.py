"""Jobs for the patient split, its summary, class weights and the leakage audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import splits as S
from ..session import run_folder
from ..sources.tables import read_table
from .common import assignment, merged_labels, written
from .labels import with_merged

PATIENT_SPLIT_CTE = """
, pats AS (SELECT DISTINCT source, patient_id FROM merged),
ranked AS (
  SELECT source, patient_id,
         row_number() OVER (PARTITION BY source ORDER BY md5('42:' || source || ':' || patient_id),
                            patient_id) AS pos,
         count(*) OVER (PARTITION BY source) AS n
  FROM pats),
cut AS (
  SELECT source, patient_id,
         CASE WHEN pos <= greatest(1, round_even(n * 0.2, 0)) THEN 'test'
              WHEN pos <= greatest(1, round_even(n * 0.2, 0)) + greatest(1, round_even(n * 0.2, 0))
              THEN 'val' ELSE 'train' END AS split
  FROM ranked),
assignment AS (SELECT patient_id, arg_max(split, source) AS split FROM cut GROUP BY patient_id)
"""

PATIENT_SPLIT_SQL = with_merged(PATIENT_SPLIT_CTE + "SELECT patient_id, split FROM assignment")

SPLIT_SUMMARY_SQL = with_merged(PATIENT_SPLIT_CTE + """
, s AS (SELECT * FROM merged JOIN assignment USING (patient_id)),
names AS (SELECT * FROM (VALUES ('train'), ('val'), ('test')) v(split))
SELECT n.split, CAST(count(DISTINCT s.patient_id) AS BIGINT) AS patients,
       CAST(count(s.patient_id) AS BIGINT) AS cells,
       CAST(count(*) FILTER (WHERE s.is_cancerous = 1) AS BIGINT) AS cancerous,
       round_even(count(*) FILTER (WHERE s.is_cancerous = 1) / nullif(count(s.patient_id), 0), 3)
         AS frac_cancerous
FROM names n LEFT JOIN s USING (split) GROUP BY n.split
""")

CLASS_WEIGHTS_SQL = with_merged(PATIENT_SPLIT_CTE + """
, tr AS (SELECT * FROM merged JOIN assignment USING (patient_id) WHERE split = 'train'),
grid AS (SELECT 'binary' AS task, 2 AS K, c AS class FROM range(2) t(c)
         UNION ALL SELECT 'multiclass', 4, c FROM range(4) t(c)),
cnt AS (
  SELECT g.task, g.K, CAST(g.class AS INT) AS class,
         CASE WHEN g.task = 'binary'
              THEN (SELECT count(*) FROM tr WHERE tr.is_cancerous = g.class)
              ELSE (SELECT count(*) FROM tr WHERE tr.cell_type = g.class) END AS count
  FROM grid g)
SELECT task, class, CAST(count AS BIGINT) AS count,
       sum(greatest(count, 1)) OVER (PARTITION BY task) / (K * greatest(count, 1)) AS weight
FROM cnt
""")

SPLIT_LEAKAGE_AUDIT_SQL = """
SELECT patient_id, list_sort(list(DISTINCT split)) AS splits,
       count(DISTINCT instance_id) AS cells
FROM model_scores GROUP BY patient_id HAVING count(DISTINCT split) > 1
"""


def patient_split(spark: SparkSession, root: str) -> DataFrame:
    """Train/val/test per patient, stratified by cohort; written, and checked for patients in two splits."""
    return write_patient_split(spark, root, run_folder(spark, "split"))


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Patients, cells and cancerous share of each split."""
    merged = merged_labels(spark, root)
    return S.split_summary(merged, S.patient_split(merged))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Inverse-frequency class weights per task from the training split."""
    merged = merged_labels(spark, root)
    return S.class_weights(merged, S.patient_split(merged))


def split_leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Patients recorded by scoring runs under more than one split."""
    return S.split_leakage_audit(read_table(spark, root, "model_scores"))


def write_patient_split(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the assignment table and fail if a patient holds two splits."""
    table = written(assignment(spark, root), f"{out}/patient_split")
    S.assert_single_split(table)
    return table


def split_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Class counts and shares per task and split, to check that the split keeps class proportions."""
    merged = merged_labels(spark, root)
    return S.split_class_balance(merged, assignment(spark, root, merged))

"""Jobs over the label files: ingest, quarantine, profile and audits.

Each job takes (spark, root), where root is a folder holding the tables as
``<name>.parquet``, and returns a DataFrame. The ``*_SQL`` constants state
the same result in plain SQL over views named like the tables; tests run
them in DuckDB to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import labels as L
from ..session import run_folder
from ..sources.tables import read_table
from .common import label_inputs, merged_labels, written

LABEL_INGEST_SQL = """
WITH raw AS (
  SELECT instance_id, patient_id, image_name, CAST(cell_type AS INT) AS cell_type,
         CAST(is_cancerous AS INT) AS is_cancerous, 'main' AS source FROM cell_labels
  UNION ALL
  SELECT instance_id, patient_id, image_name, CAST(NULL AS INT), CAST(is_cancerous AS INT),
         'extra' FROM extra_labels),
r AS (
  SELECT *, CASE WHEN is_cancerous IS NULL OR is_cancerous NOT IN (0, 1) THEN 'bad_flag'
                 WHEN source = 'main' AND (cell_type IS NULL OR cell_type NOT BETWEEN 0 AND 3)
                 THEN 'bad_type' END AS reason
  FROM raw),
d AS (SELECT DISTINCT instance_id, patient_id, image_name, cell_type, is_cancerous, source
      FROM r WHERE reason IS NULL),
ok AS (SELECT instance_id FROM d GROUP BY instance_id HAVING count(*) = 1)
SELECT d.instance_id, d.patient_id, d.image_name, d.source, d.cell_type, t.cell_type_name,
       d.is_cancerous
FROM d JOIN ok USING (instance_id) LEFT JOIN cell_types t ON t.cell_type = d.cell_type
"""


def with_merged(body: str) -> str:
    """SQL with the merged label table available as ``merged``."""
    return f"WITH merged AS ({LABEL_INGEST_SQL})\n{body}"


LABEL_QUARANTINE_SQL = """
WITH raw AS (
  SELECT instance_id, patient_id, image_name, CAST(cell_type AS INT) AS cell_type,
         CAST(is_cancerous AS INT) AS is_cancerous, 'main' AS source FROM cell_labels
  UNION ALL
  SELECT instance_id, patient_id, image_name, CAST(NULL AS INT), CAST(is_cancerous AS INT),
         'extra' FROM extra_labels),
r AS (
  SELECT *, CASE WHEN is_cancerous IS NULL OR is_cancerous NOT IN (0, 1) THEN 'bad_flag'
                 WHEN source = 'main' AND (cell_type IS NULL OR cell_type NOT BETWEEN 0 AND 3)
                 THEN 'bad_type' END AS reason
  FROM raw),
d AS (SELECT DISTINCT instance_id, patient_id, image_name, cell_type, is_cancerous, source
      FROM r WHERE reason IS NULL),
bad AS (SELECT instance_id FROM d GROUP BY instance_id HAVING count(*) > 1)
SELECT DISTINCT instance_id, patient_id, source, image_name, cell_type, is_cancerous, reason
FROM (
  SELECT instance_id, patient_id, source, image_name, cell_type, is_cancerous, reason
  FROM r WHERE reason IS NOT NULL
  UNION ALL
  SELECT instance_id, patient_id, source, image_name, cell_type, is_cancerous, 'conflict'
  FROM d WHERE instance_id IN (SELECT instance_id FROM bad)) q
"""

LABEL_PREVIEW_SQL = with_merged("""
SELECT CAST(row_number() OVER (ORDER BY instance_id) AS INT) AS rank, instance_id, patient_id,
       image_name, source, cell_type, cell_type_name, is_cancerous
FROM merged ORDER BY instance_id LIMIT 5
""")

DATASET_PROFILE_SQL = with_merged("""
SELECT COALESCE(source, 'all') AS scope, count(*) AS rows,
       count(DISTINCT patient_id) AS patients, count(cell_type) AS typed,
       count(*) - count(cell_type) AS untyped
FROM merged GROUP BY ROLLUP (source)
""")

CLASS_DISTRIBUTION_SQL = with_merged("""
, c AS (
  SELECT 'binary' AS task, is_cancerous AS class, count(*) AS count FROM merged
  WHERE is_cancerous IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'multiclass', cell_type, count(*) FROM merged WHERE cell_type IS NOT NULL GROUP BY ALL)
SELECT task, CAST(class AS INT) AS class,
       CASE WHEN task = 'binary' THEN CASE class WHEN 0 THEN 'non-cancerous' WHEN 1 THEN 'cancerous' END
            ELSE (SELECT cell_type_name FROM cell_types t WHERE t.cell_type = c.class) END AS class_name,
       count, round_even(count / sum(count) OVER (PARTITION BY task), 4) AS share
FROM c
""")

TYPE_CANCER_CROSSTAB_SQL = with_merged("""
, r AS (SELECT cell_type, is_cancerous FROM merged
        WHERE cell_type IS NOT NULL AND is_cancerous IS NOT NULL),
grid AS (SELECT t.cell_type, f.is_cancerous
         FROM (SELECT DISTINCT cell_type FROM r) t, (SELECT DISTINCT is_cancerous FROM r) f),
cells AS (SELECT g.cell_type, g.is_cancerous,
                 (SELECT count(*) FROM r WHERE r.cell_type = g.cell_type
                                          AND r.is_cancerous = g.is_cancerous) AS count
          FROM grid g)
SELECT CAST(cell_type AS VARCHAR) AS cell_type, CAST(is_cancerous AS VARCHAR) AS is_cancerous,
       CAST(count AS BIGINT) AS count FROM cells
UNION ALL
SELECT CAST(cell_type AS VARCHAR), 'All', count(*) FROM r GROUP BY cell_type
UNION ALL
SELECT 'All', CAST(is_cancerous AS VARCHAR), count(*) FROM r GROUP BY is_cancerous
UNION ALL
SELECT 'All', 'All', count(*) FROM r
""")

PER_CLASS_SAMPLE_SQL = with_merged("""
SELECT cell_type, cell_type_name, instance_id, image_name, CAST(rank AS INT) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY cell_type
                               ORDER BY md5('42:' || instance_id), instance_id) AS rank
  FROM merged WHERE cell_type IS NOT NULL) s
WHERE rank <= 6
""")

MISSING_IMAGE_AUDIT_SQL = with_merged("""
, names AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS image_name FROM image_files),
m AS (SELECT source, image_name IN (SELECT image_name FROM names) AS has FROM merged)
SELECT COALESCE(source, 'all') AS source, count(*) AS labels,
       count(*) FILTER (WHERE has) AS with_file, count(*) FILTER (WHERE NOT has) AS missing
FROM m GROUP BY ROLLUP (source)
""")

ORPHAN_IMAGE_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS image_name, modification_time, length
FROM image_files
WHERE regexp_extract(path, '[^/]*$') NOT IN (
  SELECT image_name FROM cell_labels UNION SELECT image_name FROM extra_labels)
"""


def label_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Merged, validated labels of both cohorts, one row per cell id; they and the rejected rows are written."""
    return write_label_tables(spark, root, run_folder(spark, "labels"))


def label_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Label rows that ingest rejects, with the reason."""
    main, extra, _ = label_inputs(spark, root)
    return L.quarantine_labels(main, extra)


def label_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five merged label rows by cell id."""
    return L.preview(merged_labels(spark, root))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, patients and typed/untyped cells per cohort and overall."""
    return L.profile(merged_labels(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Cells per class for both tasks, with class names and share."""
    types = read_table(spark, root, "cell_types")
    return L.class_distribution(merged_labels(spark, root), types)


def type_cancer_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Cell type x cancer flag counts with margins."""
    return L.type_cancer_crosstab(merged_labels(spark, root))


def per_class_sample(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable sample of up to six cells per cell type."""
    return L.per_class_sample(merged_labels(spark, root))


def missing_image_audit(spark: SparkSession, root: str) -> DataFrame:
    """Labelled cells with and without an image file, per cohort."""
    files = read_table(spark, root, "image_files")
    return L.missing_image_audit(merged_labels(spark, root), files)


def orphan_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Image files that no label row names."""
    main, extra, _ = label_inputs(spark, root)
    files = read_table(spark, root, "image_files")
    return L.orphan_image_files(files, main, extra)


def write_label_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the merged label table and its quarantine below ``out``; returns the labels."""
    main, extra, types = label_inputs(spark, root)
    written(L.quarantine_labels(main, extra), f"{out}/label_quarantine")
    return written(L.ingest_labels(main, extra, types), f"{out}/labels")


def labelled_image_paths(spark: SparkSession, root: str) -> DataFrame:
    """The merged label table with each cell's image path; cells dropped for a missing file are counted beside it."""
    out = run_folder(spark, "image-paths")
    written(missing_image_audit(spark, root), f"{out}/dropped")
    return written(L.labelled_image_paths(merged_labels(spark, root), read_table(spark, root, "image_files")),
                   f"{out}/paths")

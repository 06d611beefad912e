"""Readers for the study's tables, with declared schemas.

Tables live as ``<root>/<name>.parquet``. Label files may also be CSV, as
the raw exports are; CSV columns are matched by header name and cast to
the declared types, so column order in the file does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

CELL_LABELS = ("instance_id bigint, patient_id bigint, image_name string, "
               "cell_type_name string, cell_type int, is_cancerous int")
EXTRA_LABELS = "instance_id bigint, patient_id bigint, image_name string, is_cancerous int"
IMAGE_FILES = "path string, modification_time timestamp, length bigint, content binary"
MODEL_SCORES = ("instance_id bigint, patient_id bigint, source string, split string, "
                "task string, model string, label int, probability array<double>, "
                "scored_at timestamp")
EPOCH_LOG = ("run string, task string, arch string, learning_rate double, augment boolean, "
             "epoch int, train_loss double, val_loss double, train_acc double, "
             "val_acc double, val_f1 double, logged_at timestamp")
TUNING_TRIALS = ("session string, task string, model string, trial int, "
                 "params map<string,string>, val_f1 double, finished_at timestamp")
CELL_TYPES = "cell_type int, cell_type_name string"
TASK_TARGETS = "task string, target double"

SCHEMAS = {
    "cell_labels": CELL_LABELS,
    "extra_labels": EXTRA_LABELS,
    "image_files": IMAGE_FILES,
    "model_scores": MODEL_SCORES,
    "epoch_log": EPOCH_LOG,
    "tuning_trials": TUNING_TRIALS,
    "cell_types": CELL_TYPES,
    "task_targets": TASK_TARGETS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the study with its declared column types."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return _cast_by_name(df, schema)


def _cast_by_name(df: DataFrame, ddl: str) -> DataFrame:
    fields = [f.strip().split(" ", 1) for f in _split_ddl(ddl)]
    present = set(df.columns)
    cols = []
    for name, typ in fields:
        if name in present:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def _split_ddl(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return [s for s in (x.strip() for x in out) if s]


def read_label_file(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a label file (CSV with a header, or Parquet) by column name.

    CSV values are read as text and cast with ``try_cast`` semantics, so a
    malformed number becomes null and is rejected by validation rather
    than failing the whole job.
    """
    if path.lower().endswith(".csv"):
        raw = spark.read.option("header", True).csv(path)
        fields = [f.strip().split(" ", 1) for f in _split_ddl(ddl)]
        present = set(raw.columns)
        cols = []
        for name, typ in fields:
            if name in present:
                cols.append(F.expr(f"try_cast(`{name}` AS {typ})").alias(name))
            else:
                cols.append(F.lit(None).cast(typ).alias(name))
        return raw.select(*cols)
    return _cast_by_name(spark.read.parquet(path), ddl)


def read_optional_label_file(spark: SparkSession, path: str | None, ddl: str) -> DataFrame | None:
    """Like :func:`read_label_file`, but ``None`` when the file is absent."""
    if path is None:
        return None
    try:
        df = read_label_file(spark, path, ddl)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise

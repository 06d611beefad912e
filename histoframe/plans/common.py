"""Shared inputs of the jobs: tables read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import labels as L
from ..operators import splits as S
from ..sources.tables import (CELL_LABELS, EXTRA_LABELS, read_label_file,
                              read_optional_label_file, read_table, table_path)


def label_inputs(spark: SparkSession, root: str):
    """(main, extra or None, cell_types) of a table folder."""
    main = read_label_file(spark, table_path(root, "cell_labels"), CELL_LABELS)
    extra = read_optional_label_file(spark, table_path(root, "extra_labels"), EXTRA_LABELS)
    types = read_table(spark, root, "cell_types")
    return main, extra, types


def merged_labels(spark: SparkSession, root: str) -> DataFrame:
    main, extra, types = label_inputs(spark, root)
    return L.ingest_labels(main, extra, types)


def assignment(spark: SparkSession, root: str, merged: DataFrame | None = None) -> DataFrame:
    merged = merged if merged is not None else merged_labels(spark, root)
    return S.patient_split(merged)


def written(rows: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Write ``rows`` to the new folder ``path``, one subfolder per value of ``by``, and read them back."""
    (rows.write.partitionBy(by) if by else rows.write).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)

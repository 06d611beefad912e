"""Streaming jobs over the tables of a folder, run until the files present are processed.

Each call streams the table files of ``root`` into a fresh output folder
under the checkpoint root and returns the maintained table. Pointing the
same functions in :mod:`histoframe.streaming.jobs` at a landing folder
and a fixed output folder keeps a table current as files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder
from ..sources.tables import read_table
from ..streaming import jobs as J


def stream_label_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Merged label table maintained from both label streams."""
    return J.label_stream(spark, root, run_folder(spark, "stream-labels"),
                          read_table(spark, root, "cell_types"))


def stream_image_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Image table maintained as patch files land."""
    return J.image_stream(spark, root, run_folder(spark, "stream-images"))


def stream_history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compacted training history maintained from the epoch log stream."""
    return J.history_stream(spark, root, run_folder(spark, "stream-history"))


def stream_score_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per-model metrics maintained while scores stream in."""
    return J.score_stream(spark, root, run_folder(spark, "stream-scores"))


# Once every row has arrived, each stream equals its batch job, so the
# batch statements state the streamed results too.
def _batch_sql():
    from .evaluation import MACRO_METRICS_SQL
    from .history import HISTORY_COMPACTION_SQL
    from .labels import LABEL_INGEST_SQL
    return LABEL_INGEST_SQL, HISTORY_COMPACTION_SQL, MACRO_METRICS_SQL


STREAM_LABEL_INGEST_SQL, STREAM_HISTORY_COMPACTION_SQL, STREAM_SCORE_MONITOR_SQL = _batch_sql()

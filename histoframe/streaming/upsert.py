"""Streaming upserts: state in Spark's state store, changes in an idempotent log.

A stream of new rows feeds a streaming aggregation keyed like the target
table (for example the latest row per key). In update mode every
micro-batch emits only the keys it touched; ``foreachBatch`` writes them
to ``<out>/changes/batch=<id>``, overwriting that folder, so a batch
replayed after a failure replaces its own output instead of doubling it.
Progress and state live in the query's checkpoint folder, so a stop and
restart resumes where it left off. The current table is the last change
per key across batches.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_stream(spark: SparkSession, folder: str, schema: str, glob: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet landing in ``folder`` as a stream: files that match ``glob``, and all files in folders that match it."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}")


def read_landed(spark: SparkSession, folder: str, schema: str, glob: str) -> DataFrame:
    """The rows that :func:`read_stream` would stream, as they are now; none if nothing has landed."""
    try:
        return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{glob}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def batch_writer(out: str, extra: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function writing each batch's rows under its batch id."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id:010d}")
        if extra is not None:
            extra(df, batch_id)
    return write


def run(stream: DataFrame, out: str, checkpoint: str, mode: str = "update",
        extra: Callable[[DataFrame, int], None] | None = None, once: bool = True):
    """Start the stream into the change log; with ``once`` process what is there and stop."""
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(out, extra)))
    if once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def current(spark: SparkSession, out: str, key: list[str]) -> DataFrame:
    """The latest change per key over every written batch."""
    changes = spark.read.parquet(f"{out}/changes")
    rest = [c for c in changes.columns if c not in key and c != "batch"]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch").alias("r"))
    return latest.select(*key, "r.*")

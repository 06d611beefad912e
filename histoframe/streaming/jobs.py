"""Streaming versions of the label, image, history and score jobs.

Each function consumes the files of a folder as a stream, keeps its
target table current through :mod:`.upsert`, and returns the table as it
stands after the files present have been processed. Once every row has
arrived, each table equals its batch counterpart over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import argmax
from ..functions.lookup import literal_map, lookup
from ..operators import history as H
from ..operators import images as I
from ..operators import labels as L
from ..operators import metrics as M
from ..operators import scores as S
from ..operators.networks import path_exists
from ..sources import tables as T
from . import upsert as U


def history_stream(spark: SparkSession, folder: str, out: str, glob: str = "epoch_log*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Compacted training history (latest logged_at per run and epoch), kept by stream."""
    log = U.read_stream(spark, folder, T.EPOCH_LOG, glob, files_per_batch)
    U.run(H.compact_history(log), out, f"{out}/_progress")
    return U.current(spark, out, ["run", "epoch"]).select(*H.HISTORY_COLUMNS)


def score_stream(spark: SparkSession, folder: str, out: str, glob: str = "model_scores*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """Current scores kept by stream; per-model metrics rewritten after each batch.

    Invalid rows go to ``<out>/quarantine``. Returns the metrics table,
    equal to the batch macro metrics over the current scores.
    """
    raw = U.read_stream(spark, folder, T.MODEL_SCORES, glob, files_per_batch)

    def side(df: DataFrame, batch_id: int) -> None:
        cur = U.current(df.sparkSession, out, ["instance_id", "task", "model"])
        cur = cur.withColumn("prediction", argmax(F.col("probability")))
        M.macro_metrics(cur).write.mode("overwrite").parquet(
            f"{out}/metrics/batch={batch_id:010d}")

    U.run(S.current_scores(raw).drop("prediction"), out, f"{out}/_progress", extra=side)
    bad = U.read_stream(spark, folder, T.MODEL_SCORES, glob, files_per_batch)
    q = (bad.where(~S.is_valid(bad)).writeStream.format("parquet")
         .option("checkpointLocation", f"{out}/_quarantine_progress")
         .trigger(availableNow=True).start(f"{out}/quarantine"))
    q.awaitTermination()
    cur = U.current(spark, out, ["instance_id", "task", "model"])
    return M.macro_metrics(cur.withColumn("prediction", argmax(F.col("probability"))))


def label_stream(spark: SparkSession, folder: str, out: str, cell_types: DataFrame,
                 main_glob: str = "cell_labels*.parquet",
                 extra_glob: str = "extra_labels*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """Merged label table kept by stream from both label sources.

    Per cell id the state holds the smallest and largest valid row; an id
    whose two differ has conflicting rows and leaves the table. Rejected
    raw rows stream to ``<out>/quarantine``. Each call adds the rows of ids
    that became conflicting, read back from the landed files, to
    ``<out>/conflicts``; :func:`stream_quarantine` reads both.
    """
    main = U.read_stream(spark, folder, T.CELL_LABELS, main_glob, files_per_batch)
    extra = U.read_stream(spark, folder, T.EXTRA_LABELS, extra_glob, files_per_batch)
    rows = L.tag_cohorts(main, extra).withColumn(
        "reason", L.rejection_reason(F.col("cell_type"), F.col("is_cancerous"), F.col("source")))
    state = rows.where(F.col("reason").isNull()).groupBy("instance_id").agg(
        F.min(F.struct(*L.COMPARED)).alias("lo"), F.max(F.struct(*L.COMPARED)).alias("hi"))
    U.run(state, out, f"{out}/_progress")
    q = (rows.where(F.col("reason").isNotNull()).writeStream.format("parquet")
         .option("checkpointLocation", f"{out}/_quarantine_progress")
         .trigger(availableNow=True).start(f"{out}/quarantine"))
    q.awaitTermination()
    cur = U.current(spark, out, ["instance_id"])
    conflicting = (L.tag_cohorts(U.read_landed(spark, folder, T.CELL_LABELS, main_glob),
                                 U.read_landed(spark, folder, T.EXTRA_LABELS, extra_glob))
                   .withColumn("reason", L.rejection_reason(F.col("cell_type"), F.col("is_cancerous"), F.col("source")))
                   .where("reason is null").withColumn("reason", F.lit("conflict"))
                   .join(cur.where(~F.col("lo").eqNullSafe(F.col("hi"))).select("instance_id"), "instance_id", "left_semi")
                   .select(*L.QUARANTINE_COLUMNS).distinct())
    if path_exists(spark, f"{out}/conflicts"):
        conflicting = conflicting.exceptAll(spark.read.schema(conflicting.schema).parquet(f"{out}/conflicts"))
    conflicting.write.mode("append").parquet(f"{out}/conflicts")
    names = literal_map(cell_types, "cell_type", "cell_type_name")
    return (cur.where(F.col("lo").eqNullSafe(F.col("hi"))).select("instance_id", "lo.*")
            .withColumn("cell_type_name", lookup(names, F.col("cell_type")))
            .select(*L.MERGED_COLUMNS))


def stream_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Every raw label row that the stream below ``out`` rejected or took back, once each, with its reason."""
    rejected = spark.read.parquet(f"{out}/quarantine").select(*L.QUARANTINE_COLUMNS)
    return rejected.unionByName(spark.read.schema(rejected.schema).parquet(f"{out}/conflicts")).distinct()


def image_stream(spark: SparkSession, folder: str, out: str, glob: str = "image_files*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """Decode patch files as they land; decoded rows and undecodable files appended per batch.

    Each file is decoded in exactly one committed batch; a replayed batch
    overwrites its own folder.
    """
    files = U.read_stream(spark, folder, T.IMAGE_FILES, glob, files_per_batch)
    decoded = I.decode_files(files)

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        I.image_table(df).write.mode("overwrite").parquet(f"{out}/images/batch={batch_id:010d}")
        I.undecodable(df).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={batch_id:010d}")
        df.unpersist()

    q = (decoded.writeStream.outputMode("append").option("checkpointLocation", f"{out}/_progress")
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/images").drop("batch")

"""Feature-space operators: PCA, explained variance and k-means agreement.

The covariance is built by MLlib's distributed Gramian (a d x d matrix,
d = 2,187 here), so the driver holds a matrix sized by the features, never
by the rows. Projections run on Arrow batches with the component matrix
shipped once per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.batches import small
from ..session import run_folder, ship_package
from .metrics import ari_from_contingency


class PCAFit:
    """Centred PCA: column means, sign-fixed components and their variances."""

    def __init__(self, mean: np.ndarray, components: np.ndarray, variance: np.ndarray,
                 total_variance: float):
        self.mean = mean                  # (d,)
        self.components = components      # (d, k), unit columns
        self.variance = variance          # (k,), covariance eigenvalues (divisor N-1)
        self.total_variance = total_variance


def _gram_batches(batches, shift, width):
    """One partition's Gram matrix of (x - shift) as rows 0..d-1, its row count as
    row -1 (first entry) and its sum of (x - shift) as row -2."""
    gram = np.zeros((width, width))
    total = np.zeros(width)
    n = 0
    for batch in small(batches, 1024):
        pix = batch.column("features")
        m = len(pix)
        if m == 0:
            continue
        x = pix.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(m, -1) - shift
        gram += x.T @ x
        total += x.sum(0)
        n += m
    count = np.zeros(width)
    count[0] = n
    parts = [(np.arange(start, min(start + 256, width)), gram[start:start + 256]) for start in range(0, width, 256)]
    for ids, rows in [*parts, (np.array([-1, -2]), np.stack([count, total]))]:
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * width
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids.astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1)))],
            names=["i", "row"])


def covariance(rows: DataFrame, col: str = "features") -> tuple[np.ndarray, np.ndarray, int]:
    """(column means, covariance with divisor N-1, N) of an array column, in one pass.

    Each task adds up the Gram matrix and the sum of its rows shifted by
    one sample row (which keeps the sums small, so the centring below does
    not lose precision) and emits them row by row; Spark sums the rows by
    index. With s = sum(x - c) and G = sum (x - c)(x - c)^T, the centred
    scatter is G - s s^T / N. Memory and traffic scale with d x d per task,
    never with the number of rows; tasks are capped at the cluster's cores.
    """
    ship_package(rows.sparkSession)
    src = rows.select(F.col(col).alias("features"))
    first = src.first()
    if first is None:
        raise ValueError("covariance of an empty table")
    shift = np.asarray(first["features"], dtype=np.float64)
    width = len(shift)
    # each task emits one d x d partial sum, so use as many tasks as there
    # are cores (coalesce, no shuffle) rather than one per input split
    cores = max(1, rows.sparkSession.sparkContext.defaultParallelism)
    if src.rdd.getNumPartitions() > cores:
        src = src.coalesce(cores)
    parts = src.mapInArrow(lambda it: _gram_batches(it, shift, width), "i int, row array<double>")
    summed = parts.groupBy("i").agg(Summarizer.sum(array_to_vector("row")).alias("r")).collect()
    by = {r["i"]: r["r"].toArray() for r in summed}
    n = int(round(by[-1][0]))
    total = by[-2]
    gram = np.vstack([by[i] for i in range(width)])
    scatter = gram - np.outer(total, total) / max(n, 1)
    return shift + total / max(n, 1), scatter / max(n - 1, 1), n


def fit_pca(rows: DataFrame, k: int = 50, col: str = "features") -> PCAFit:
    """Fit a k-component PCA on centred (not scaled) features.

    Components are the unit eigenvectors of the covariance with the k
    largest eigenvalues; each is signed so that its largest-magnitude
    loading is positive, which makes the result independent of the solver.
    """
    mean, cov, _ = covariance(rows, col)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    pc = vecs[:, order]
    idx = np.argmax(np.abs(pc), axis=0)
    signs = np.sign(pc[idx, np.arange(pc.shape[1])])
    signs[signs == 0] = 1.0
    return PCAFit(mean, pc * signs, vals[order], float(np.trace(cov)))


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` to a fresh folder under the checkpoint root and read them back.

    Multi-pass operators start from this copy, so each pass reads stored
    columns instead of recomputing (and re-decoding) the lineage.
    """
    path = run_folder(rows.sparkSession, job)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _project_batches(batches, mean, comps, keep):
    for batch in small(batches):
        pix = batch.column("features")
        n = len(pix)
        x = pix.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)
        scores = (x - mean) @ comps
        offsets = np.arange(n + 1, dtype=np.int32) * comps.shape[1]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in keep]
            + [pa.ListArray.from_arrays(pa.array(offsets), pa.array(scores.reshape(-1)))],
            names=list(keep) + ["scores"])


def project(rows: DataFrame, fit: PCAFit, keep: list[str]) -> DataFrame:
    """scores[k] = (features - mean) . component k+1, per row."""
    ship_package(rows.sparkSession)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in rows.select(*keep).schema.fields) + ", scores array<double>"
    mean, comps = fit.mean, fit.components
    return rows.select(*keep, "features").mapInArrow(
        lambda it: _project_batches(it, mean, comps, keep), schema)


def typed_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("cell_type").isNotNull())


def pca_projection(features: DataFrame, k: int = 50) -> DataFrame:
    """First k principal-component scores of every typed cell (all splits)."""
    typed = stored(typed_rows(features).select("instance_id", "cell_type", "features"),
                   "pca-input")
    return project(typed, fit_pca(typed, k), ["instance_id", "cell_type"])


def explained_variance(fit: PCAFit, spark) -> DataFrame:
    """Per component: variance, ratio to the total, running total and the 90% line."""
    rows = [(i + 1, float(v)) for i, v in enumerate(fit.variance)]
    df = spark.createDataFrame(rows, "component int, variance double")
    ratio = F.col("variance") / F.lit(fit.total_variance)
    cum = F.sum(ratio).over(Window.orderBy("component").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return df.select("component", "variance", ratio.alias("ratio"), cum.alias("cumulative")) \
        .withColumn("reaches_90", F.col("cumulative") >= 0.9)


def kmeans_clusters(scores: DataFrame, k: int = 4, starts: int = 10, max_iter: int = 300,
                    seed: int = 0):
    """Best of ``starts`` seeded k-means fits (lowest within-cluster cost).

    Returns (model, assignments with ``cluster``). The scores are written
    to the shared checkpoint folder first, so the repeated passes of every
    fit read stored rows instead of recomputing their lineage.
    """
    spark = scores.sparkSession
    path = run_folder(spark, "kmeans-input")
    scores.select("instance_id", "cell_type", array_to_vector("scores").alias("v")) \
        .write.mode("overwrite").parquet(path)
    data = spark.read.parquet(path)
    best = None
    for s in range(starts):
        model = KMeans(k=k, seed=seed + s, maxIter=max_iter, tol=0.0, featuresCol="v",
                       predictionCol="cluster").fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    model = best[1]
    return model, model.transform(data).select("instance_id", "cell_type", "v", "cluster")


def kmeans_agreement(scores: DataFrame, k: int = 4, starts: int = 10) -> tuple[DataFrame, DataFrame]:
    """(summary row k, cells, cost, ari; each cell's cluster and distance to the cluster's mean)."""
    model, assigned = kmeans_clusters(scores, k, starts)
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    centre = F.element_at(centres, F.col("cluster") + 1)
    d2 = F.aggregate(F.zip_with(vector_to_array("v"), centre, lambda a, b: (a - b) * (a - b)),
                     F.lit(0.0), lambda acc, x: acc + x)
    cost = assigned.agg(F.sum(d2).alias("cost"), F.count(F.lit(1)).alias("cells"))
    cont = assigned.groupBy("cluster", "cell_type").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("g", F.lit(1))
    ari = ari_from_contingency(cont, ["g"], "cluster", "cell_type")
    summary = cost.withColumn("g", F.lit(1)).join(ari.select("g", "ari"), "g").select(
        F.lit(k).alias("k"), "cells", "cost", "ari")
    return summary, assigned.select("instance_id", "cell_type", "cluster", F.sqrt(d2).alias("distance"))

"""Image operators: decode, quarantine, upscale, the feature table and pixel statistics.

Pixel work runs in ``mapInArrow`` on Arrow batches (NumPy per batch, no
per-row Python UDF); everything else is DataFrame code. Images are
27x27 RGB, stored row-major with channel last at index (y*27 + x)*3 + c.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.batches import small
from ..session import ship_package
from ..sources.png import PNGError, decode_pngs, resize_bicubic

SIZE = 27
CHANNELS = 3
FEATURES = SIZE * SIZE * CHANNELS
UPSCALED = 64

DECODED_SCHEMA = ("path string, modification_time timestamp, length bigint, orig_height int, "
                  "orig_width int, resized boolean, pixels array<float>, error string")


def _float_lists(flat: np.ndarray, width: int, valid: np.ndarray) -> pa.Array:
    """Arrow list<float> of rows of ``width`` values; rows with valid False become null."""
    n = len(valid)
    lengths = np.where(valid, width, 0)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.float32()),
                                    mask=pa.array(~valid))


#: Files decoded at once.
DECODE_ROWS = 512


def _patches(images: list) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(valid, resized, flat pixels from 0 to 1) of decoded images; an error gives a null."""
    valid = np.array([not isinstance(i, PNGError) for i in images], bool)
    resized = np.array([ok and i.shape[:2] != (SIZE, SIZE) for ok, i in zip(valid, images)], bool)
    flat = [(resize_bicubic(i, SIZE, SIZE) if wide else i).reshape(-1)
            for ok, wide, i in zip(valid, resized, images) if ok]
    values = np.concatenate(flat or [np.empty(0, np.uint8)]).astype(np.float32) / np.float32(255.0)
    return valid, resized, _float_lists(values, FEATURES, valid)


def _decode_batches(batches):
    for whole in batches:
        for start in range(0, whole.num_rows, DECODE_ROWS):
            batch = whole.slice(start, DECODE_ROWS)
            images = decode_pngs(batch.column("content").to_pylist())
            valid, resized, pixels = _patches(images)
            side = lambda axis: pa.array([i.shape[axis] if ok else None for ok, i in zip(valid, images)], pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("path"), batch.column("modification_time"), batch.column("length"), side(0), side(1),
                pa.array(resized, mask=~valid), pixels,
                pa.array([None if ok else str(i) for ok, i in zip(valid, images)], pa.string())],
                names=["path", "modification_time", "length", "orig_height", "orig_width",
                       "resized", "pixels", "error"])


def decode_files(files: DataFrame) -> DataFrame:
    """Decode every file; rows that fail carry an ``error`` text and null pixels.

    A resized image is resampled to 27x27 by bicubic interpolation. Each
    file is decoded in the task that reads it; nothing is shuffled.
    """
    ship_package(files.sparkSession)
    src = files.select("path", "modification_time", "length", "content")
    return src.mapInArrow(_decode_batches, DECODED_SCHEMA).withColumn(
        "image_name", F.substring_index(F.col("path"), "/", -1))


def image_table(decoded: DataFrame) -> DataFrame:
    """Decodable files as (path, image_name, orig_height, orig_width, resized, pixels)."""
    return decoded.where(F.col("error").isNull()).select(
        "path", "image_name", "orig_height", "orig_width", "resized", "pixels")


def undecodable(decoded: DataFrame) -> DataFrame:
    """Files whose bytes are not a complete, valid PNG."""
    return decoded.where(F.col("error").isNotNull()).select(
        "path", "image_name", "length", "modification_time")


def _bilinear_matrix(n_in: int, n_out: int) -> np.ndarray:
    """Weights of the centre-aligned bilinear resample, source coordinates clamped."""
    w = np.zeros((n_out, n_in))
    for o in range(n_out):
        s = min(max((o + 0.5) * n_in / n_out - 0.5, 0.0), n_in - 1.0)
        lo = int(np.floor(s))
        hi = min(lo + 1, n_in - 1)
        frac = s - lo
        w[o, lo] += 1.0 - frac
        w[o, hi] += frac
    return w


def upscaled(pixels: np.ndarray, size: int = UPSCALED) -> np.ndarray:
    """Flat 27x27 images as (image, row, column, channel) of ``size`` x ``size``, bilinearly."""
    m = _bilinear_matrix(SIZE, size).astype(np.float32)
    images = pixels.reshape(-1, SIZE, SIZE, CHANNELS).astype(np.float32)
    rows = np.einsum("Yy,nyxc->nYxc", m, images)
    return np.einsum("Xx,nYxc->nYXc", m, rows)


#: Images upscaled at once.
UPSCALE_ROWS = 256


def _upscale_batches(batches, size=UPSCALED):
    for whole in batches:
        for start in range(0, max(1, whole.num_rows), UPSCALE_ROWS):
            batch = whole.slice(start, UPSCALE_ROWS)
            n = batch.num_rows
            up = upscaled(batch.column("pixels").flatten().to_numpy(zero_copy_only=False), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("image_name"),
                 _float_lists(up.reshape(-1), size * size * CHANNELS, np.ones(n, bool))],
                names=["path", "image_name", "pixels64"])


def upscale_bilinear(images: DataFrame, size: int = UPSCALED) -> DataFrame:
    """Every 27x27 image resampled to ``size`` x ``size`` with centre-aligned bilinear weights."""
    ship_package(images.sparkSession)
    return images.select("path", "image_name", "pixels").mapInArrow(
        lambda it: _upscale_batches(it, size), "path string, image_name string, pixels64 array<float>")


def feature_table(merged: DataFrame, images: DataFrame, assignment: DataFrame) -> DataFrame:
    """Each labelled cell with its decoded pixels, labels and split.

    Labels are matched to a file by exact image name; if two folders hold
    the same name, the smallest path wins. The narrow label side is joined
    to the decoded images once, so each file is decoded once; the window
    that picks one file per cell is keyed by (image_name, instance_id), which
    a sort-merge join on image_name already satisfies without a new shuffle.
    """
    cells = merged.join(assignment, "patient_id").select(
        "instance_id", "patient_id", "source", "split", "cell_type", "is_cancerous",
        "image_name")
    pix = images.select("image_name", "path", "resized", F.col("pixels").alias("features"))
    first = Window.partitionBy("image_name", "instance_id").orderBy("path")
    return (cells.join(pix, "image_name")
            .withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
            .select("instance_id", "patient_id", "source", "split", "cell_type",
                    "is_cancerous", "resized", "features"))


CELL = "instance_id long, patient_id long, source string, split string, cell_type int, is_cancerous int"


def _decode_cells(batches):
    for whole in batches:
        for start in range(0, whole.num_rows, DECODE_ROWS):
            batch = whole.slice(start, DECODE_ROWS)
            files = batch.column("files").to_pylist()
            images = decode_pngs([f[0] for f in files])
            for i, others in enumerate(f[1:] for f in files):
                while others and isinstance(images[i], PNGError):
                    (images[i],) = decode_pngs([others.pop(0)])
            valid, resized, pixels = _patches(images)
            cells = batch.select([c for c in batch.schema.names if c != "files"])
            yield pa.RecordBatch.from_arrays(
                [*cells.columns, pa.array(resized), pixels],
                names=[*cells.schema.names, "resized", "features"]).filter(pa.array(valid))


def cell_features(cells: DataFrame, files: DataFrame) -> DataFrame:
    """The feature table of ``cells`` (label rows with their split), straight from the image files.

    PNG bytes, a fifth of the size of pixels, are joined to the cells first, so only images that a cell
    needs are decoded, each once. If several folders hold a name, the first path that decodes counts.
    """
    ship_package(files.sparkSession)
    names = [c.split(" ")[0] for c in CELL.split(", ")]
    named = files.select(F.substring_index("path", "/", -1).alias("image_name"), F.struct("path", "content").alias("file"))
    joined = (cells.select(*names, "image_name").join(named, "image_name").groupBy("image_name", *names)
              .agg(F.array_sort(F.collect_list("file")).alias("files")))
    return joined.select(*names, F.col("files.content").alias("files")).mapInArrow(
        _decode_cells, f"{CELL}, resized boolean, features array<float>")


def stack_tasks(features: DataFrame) -> DataFrame:
    """Rows as (task, class): binary from is_cancerous, multiclass from typed cells."""
    t = F.explode(F.array(
        F.struct(F.lit("binary").alias("task"), F.col("is_cancerous").alias("class")),
        F.struct(F.lit("multiclass").alias("task"), F.col("cell_type").alias("class"))))
    return features.select("*", t.alias("_t")).select("*", "_t.task", "_t.class").drop("_t") \
        .where(F.col("class").isNotNull())


def class_mean_image(features: DataFrame) -> DataFrame:
    """Element-wise mean image per task and class, with the cells averaged.

    ``Summarizer`` keeps one running vector per group and merges partial
    results, so a class of any size costs one vector of memory.
    """
    stacked = stack_tasks(features.select("is_cancerous", "cell_type", "features"))
    vec = array_to_vector(F.col("features"))
    agg = stacked.groupBy("task", "class").agg(
        Summarizer.mean(vec).alias("m"), F.count(F.lit(1)).alias("cells"))
    return agg.select("task", F.col("class").cast("int").alias("class"), "cells",
                      vector_to_array("m").alias("mean_pixels"))


def _channel_sums(batches, keep):
    for batch in small(batches):
        pix = batch.column("features")
        n = len(pix)
        x = pix.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1, CHANNELS)
        s1 = x.sum(axis=1)
        s2 = (x * x).sum(axis=1)
        rows = []
        for c in range(CHANNELS):
            rows.append(pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in keep], pa.array(np.full(n, c, np.int32)),
                 pa.array(np.full(n, x.shape[1], np.int64)), pa.array(s1[:, c]), pa.array(s2[:, c])],
                names=[*keep, "channel", "n", "s1", "s2"]))
        yield from rows


def channel_sums(features: DataFrame, keep: list[str]) -> DataFrame:
    """Per image and channel: the columns ``keep``, values ``n``, their sum ``s1`` and sum of squares ``s2``."""
    ship_package(features.sparkSession)
    kept = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in features.select(*keep).schema.fields)
    return features.select(*keep, "features").mapInArrow(
        lambda it: _channel_sums(it, keep), f"{kept}channel int, n bigint, s1 double, s2 double")


def _channel_moments(sums: DataFrame, by: list[str]) -> DataFrame:
    agg = sums.groupBy(*by).agg(F.sum("n").alias("pixel_count"), F.sum("s1").alias("s1"),
                                F.sum("s2").alias("s2"), F.count(F.lit(1)).alias("cells"))
    mean = F.col("s1") / F.col("pixel_count")
    var = F.greatest(F.col("s2") / F.col("pixel_count") - mean * mean, F.lit(0.0))
    return agg.select(*by, mean.alias("mean"), F.sqrt(var).alias("std"), "pixel_count", "cells")


def norm_stats(features: DataFrame) -> DataFrame:
    """Per-channel mean and population std over every training pixel value.

    Tasks reduce each image to per-channel sums; Spark adds those up with
    a partial aggregation, so no pixel is exploded or shuffled.
    """
    return _channel_moments(channel_sums(features.where(F.col("split") == "train"), []), ["channel"]).drop("cells")


def patient_colour(sums: DataFrame) -> DataFrame:
    """Mean and std per source, patient and channel, and the mean's shift in training standard deviations.

    ``sums`` are the ``channel_sums`` of all cells with source, patient_id and split.
    """
    train = _channel_moments(sums.where(F.col("split") == "train"), ["channel"]).select(
        "channel", F.col("mean").alias("m"), F.col("std").alias("s"))
    own = _channel_moments(sums, ["source", "patient_id", "channel"])
    return own.join(F.broadcast(train), "channel", "left").select(  # three rows
        "source", "patient_id", "channel", "cells", "mean", "std",
        F.try_divide(F.col("mean") - F.col("m"), F.col("s")).alias("shift"))


def folder_health(decoded: DataFrame, labels: DataFrame, late_days: int = 49) -> DataFrame:
    """Files per upload day and cohort: decodable, undecodable, and late ones.

    ``labels`` names each image's ``cohort`` and ``patient_id``, once per image_name. A file is late if it came
    more than ``late_days`` times 24 hours after its patient's first one.
    """
    at = F.unix_micros("modification_time")
    files = decoded.select("image_name", at.alias("at"), F.col("error").isNull().alias("ok")).join(
        labels, "image_name", "left")
    first = files.where("patient_id is not null").groupBy("patient_id").agg(F.min("at").alias("first"))
    day = 24 * 3600 * 1_000_000
    return files.join(first, "patient_id", "left").groupBy(
        F.date_from_unix_date(F.floor(F.col("at") / day).cast("int")).alias("upload_day"),
        F.coalesce("cohort", F.lit("none")).alias("cohort")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if("ok").alias("decodable"), F.count_if(~F.col("ok")).alias("undecodable"),
        F.count_if(F.col("at") - F.col("first") > late_days * day).alias("late"))


def _collect_channel_stats(stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(stats.select("channel", "mean", "std").limit(CHANNELS + 1).collect())
    if [r[0] for r in rows] != list(range(CHANNELS)):
        raise ValueError("channel statistics must hold channels 0, 1 and 2")
    return np.array([r[1] for r in rows]), np.array([r[2] for r in rows])


def _tensor_batches(batches, mean, std):
    for batch in small(batches):
        pix = batch.column("features")
        n = len(pix)
        x = pix.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(
            n, SIZE, SIZE, CHANNELS)
        z = ((x - mean) / std).transpose(0, 3, 1, 2).reshape(-1).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("instance_id"), batch.column("split"), batch.column("is_cancerous"),
             batch.column("cell_type"), _float_lists(z, FEATURES, np.ones(n, bool))],
            names=["instance_id", "split", "label_binary", "label_multiclass", "tensor"])


def network_tensors(features: DataFrame, stats: DataFrame) -> DataFrame:
    """Normalised, channel-first tensors: (v - mean[c]) / std[c] at c*729 + y*27 + x.

    The three channel statistics are read on the driver (a fixed three
    rows) and shipped with the task closure.
    """
    ship_package(features.sparkSession)
    mean, std = _collect_channel_stats(stats)
    std = np.where(std == 0, 1.0, std)
    src = features.select("instance_id", "split", "is_cancerous", "cell_type", "features")
    return src.mapInArrow(
        lambda it: _tensor_batches(it, mean, std),
        "instance_id bigint, split string, label_binary int, label_multiclass int, "
        "tensor array<float>")


def position_stats(features: DataFrame, split: str = "train") -> tuple[np.ndarray, np.ndarray]:
    """Per-position mean and population std over one split, via ``Summarizer``.

    The result is one vector per statistic, sized by the feature count
    and independent of the row count.
    """
    vec = array_to_vector(F.col("features"))
    row = features.where(F.col("split") == split).select(
        Summarizer.metrics("mean", "variance", "count").summary(vec).alias("s")).collect()[0]["s"]
    n = float(row["count"])
    mean = row["mean"].toArray()
    var = row["variance"].toArray() * ((n - 1) / n if n > 1 else 0.0)
    return mean, np.sqrt(np.maximum(var, 0.0))


def _standardise_batches(batches, mean, scale, keep):
    for batch in small(batches):
        pix = batch.column("features")
        n = len(pix)
        x = pix.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)
        z = (x - mean) / scale
        offsets = np.arange(n + 1, dtype=np.int32) * x.shape[1]
        arrays = [batch.column(c) for c in keep]
        arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(z.reshape(-1))))
        yield pa.RecordBatch.from_arrays(arrays, names=list(keep) + ["z"])


def standardise(features: DataFrame, keep: list[str] | None = None,
                mean: np.ndarray | None = None, std: np.ndarray | None = None) -> DataFrame:
    """z = (v - mean) / std per position with training statistics (std 0 -> 1)."""
    ship_package(features.sparkSession)
    keep = keep or ["instance_id", "split"]
    if mean is None or std is None:
        mean, std = position_stats(features)
    scale = np.where(std == 0, 1.0, std)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in features.select(*keep).schema.fields) + ", z array<double>"
    cols = keep if "features" in keep else [*keep, "features"]
    return features.select(*cols).mapInArrow(
        lambda it: _standardise_batches(it, mean, scale, keep), schema)


def standardised(pixels: str, mean: np.ndarray, std: np.ndarray) -> Column:
    """The z-scores of :func:`standardise` as an expression, which Spark skips where nothing reads it."""
    listed = lambda values: F.split(F.lit(",".join(map(repr, values.tolist()))), ",").cast("array<double>")
    centred = F.zip_with(pixels, listed(mean), lambda v, m: v - m)
    return F.zip_with(centred, listed(np.where(std == 0, 1.0, std)), lambda v, s: v / s)

"""Jobs over the patch files: decoding, quarantine, upscaling, features and augmentation.

These jobs have no SQL statement of their result (PNG decoding is not
expressible in SQL); tests check them with round trips and properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import augment as A
from ..operators import images as I
from ..operators import labels as L
from ..operators.features import stored
from ..operators.splits import with_split
from ..session import run_folder
from ..sources.tables import read_table
from .common import assignment, label_inputs, merged_labels, written


def decoded(spark: SparkSession, root: str) -> DataFrame:
    return I.decode_files(read_table(spark, root, "image_files"))


def image_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable patch as a 27x27 RGB float image; the table and its quarantine are written."""
    return write_images(spark, root, run_folder(spark, "images"))


def undecodable_images(spark: SparkSession, root: str) -> DataFrame:
    """Patch files whose bytes do not decode as a PNG."""
    return I.undecodable(decoded(spark, root))


def image_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Decodable, undecodable and late files per upload day and cohort, to watch the image folder's health."""
    main, extra, _types = label_inputs(spark, root)
    files = stored(decoded(spark, root).select("image_name", "modification_time", "error"), "file-states")
    return I.folder_health(files, L.image_owners(main, extra))


def patient_colour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Colour of each patient's patches against the training data, to tell a staining or scanner shift from a model fault."""
    sums = I.channel_sums(features(spark, root), ["source", "patient_id", "split"])
    return I.patient_colour(stored(sums, "channel-sums"))


def upscale_bilinear_64(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded patch resampled to 64x64 by bilinear interpolation."""
    return I.upscale_bilinear(I.image_table(decoded(spark, root)))


def features(spark: SparkSession, root: str, only: str = "true") -> DataFrame:
    """Pixels, labels and split of the labelled cells for which ``only`` holds; no other image is decoded."""
    merged = merged_labels(spark, root)
    cells = with_split(merged, assignment(spark, root, merged)).where(only)
    return I.cell_features(cells, read_table(spark, root, "image_files"))


def stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table written once, for jobs that read it more than once."""
    return written(features(spark, root), run_folder(spark, "features"), by="split")


def feature_table_build(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled cell with decoded pixels, labels and split, written by split."""
    return stored_features(spark, root)


def class_mean_image(spark: SparkSession, root: str) -> DataFrame:
    """Mean image per task and class."""
    return I.class_mean_image(features(spark, root))


def norm_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-channel mean and std of training pixels."""
    return I.norm_stats(_train(spark, root))


def network_input_tensors(spark: SparkSession, root: str) -> DataFrame:
    """Normalised channel-first tensors from training statistics."""
    f = stored_features(spark, root)
    return I.network_tensors(f, I.norm_stats(f))


def feature_standardise(spark: SparkSession, root: str) -> DataFrame:
    """Per-position z-scores with training mean and population std."""
    return I.standardise(stored_features(spark, root))


def _train(spark: SparkSession, root: str) -> DataFrame:
    return features(spark, root, "split = 'train'")


def augment_flips(spark: SparkSession, root: str, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Random horizontal and vertical flips of training images."""
    return A.augment_flips(_train(spark, root), seed, epoch)


def augment_rotation(spark: SparkSession, root: str, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Random rotation within 20 degrees of training images."""
    return A.augment_rotation(_train(spark, root), seed, epoch)


def color_jitter(spark: SparkSession, root: str, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Random brightness, contrast and saturation of training images."""
    return A.color_jitter(_train(spark, root), seed, epoch)


def training_augmentation(spark: SparkSession, root: str, seed: int = 0,
                          epoch: int = 1) -> DataFrame:
    """One epoch of prepared network input, training rows augmented afresh."""
    f = stored_features(spark, root)
    return A.prepare_epoch(f, I.norm_stats(f), seed, epoch)


def write_images(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Decode once: write the image table and the undecodable quarantine below ``out``."""
    files = written(decoded(spark, root), f"{out}/decoded")
    written(I.undecodable(files), f"{out}/image_quarantine")
    return written(I.image_table(files), f"{out}/images")


def write_feature_table(spark: SparkSession, root: str, out: str, images: DataFrame) -> DataFrame:
    """Write the feature table of already decoded images, partitioned by split, below ``out``."""
    merged = merged_labels(spark, root)
    return written(I.feature_table(merged, images, assignment(spark, root, merged)), f"{out}/features", by="split")

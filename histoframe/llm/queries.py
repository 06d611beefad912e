"""Corpus jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import collocations, decontamination, hash_forest, jaccard_join, lexicon_review, licenses, mixing, pieces
from . import quality, sharding, toxicity
from .common import read


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names, to keep or drop it by its terms."""
    return licenses.scan_licenses(read(spark, root, "documents")).drop("detections")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The training mix: every placed copy of a document, sources evened out up to double repetition."""
    mixed = mixing.temperature_mix(read(spark, root, "documents"), max_repeats=2.0)
    return mixed.select("doc_id", "source", "block", "place", "tokens", "weight")


def equal_byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal size, equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))
    placed = sharding.equal_byte_shards(docs, group="group", tie="doc_id", size="size", shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near duplicates, to keep one of each group."""
    return jaccard_join.similar_groups(read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all of them."""
    vectors = read(spark, root, "embeddings")
    return hash_forest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, with a third of the labels held out."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = _remainder("doc_id", 3) == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(docs, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxic_lexicon_review(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity classifier's learned stems with the documents they occur in, to strike false ones before its use."""
    return lexicon_review.lexicon_review(read(spark, root, "documents"), read(spark, root, "labels"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, with a fifth of the labels held out."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = _remainder("doc_id", 5) == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(docs, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def _remainder(column: str, by: int):
    return F.crc32(F.col(column).cast("string").cast("binary")) % by


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as ids of a public SentencePiece model, decoded again as a check."""
    return pieces.encode_documents(read(spark, root, "documents"), pieces.read_model())


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat benchmark items, and which items, before a model is tested on them."""
    found = decontamination.contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language, to build a glossary or to notice boilerplate."""
    return collocations.collocations(read(spark, root, "documents"))

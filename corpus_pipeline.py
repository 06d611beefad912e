"""A raw corpus made into training data: clean documents, one of each group, mixed and encoded.

Every stage takes the documents that the one before it kept, and is written out before the next begins,
so a run survives lost executors. Each run starts from the beginning, in folders of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histoframe.llm import jaccard_join, mixing, pieces, quality, toxicity
from histoframe.llm.common import read, stored
from histoframe.llm.stage_report import stage_report

GOOD, TOXIC = 0.3, 0.7


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit_quality(docs, read(spark, root, "labels"))
    return docs.where(quality.quality_score(docs, model)("text") >= GOOD)


def decent_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not toxic."""
    model = toxicity.fit_toxicity(docs, read(spark, root, "labels"))
    return docs.where(toxicity.toxicity_score(docs, model)("text") < TOXIC)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id.

    Rows with the same doc_id and text count once. A row without a doc_id is a document like any other, but
    comes last in its group. Documents without words are in no group and all stay.
    """
    # An id may be missing, or stand for several texts, so rows are told apart by a hash of both.
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.similar_groups(keyed.select(F.col("__row").alias("doc_id"), "text"))
    named = groups.select(F.col("doc_id").alias("__row"), "component_id").distinct().join(
        keyed.select("__row", F.col("doc_id").alias("id")).distinct(), "__row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("id"), "id", "__row")).alias("first"))
    return (keyed.join(first.select("first.__row"), "__row", "left_semi").dropDuplicates(["__row"])
            .select(*docs.columns))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources evened out up to one and a half repetitions; repeated documents are repeated rows."""
    return mixing.temperature_mix(docs, max_repeats=1.5).select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces to train on."""
    return pieces.encode_documents(docs, pieces.read_model()).select("doc_id", "pieces", "n_pieces")


STAGES = [
    ("quality", good_documents),
    ("toxicity", decent_documents),
    ("near duplicates", distinct_documents),
    ("mixing", mixed_documents),
    ("encoding", encoded_documents),
]


def run_stages(spark: SparkSession, root: str) -> list[tuple[str, DataFrame]]:
    """What left each stage, by the stage's name."""
    docs, left = read(spark, root, "documents"), []
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
        left.append((name, docs))
    return left


def run(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents that pass every stage."""
    return run_stages(spark, root)[-1][1]


def dropped_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Documents and words that each stage drops per source and language, to notice a filter that turns against one."""
    return stage_report(read(spark, root, "documents"), run_stages(spark, root))

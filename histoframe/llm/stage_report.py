"""What each stage of a corpus pipeline drops, per source and language.

A filter that turns against one source or language shows up here before a model is trained on what is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_report(docs: DataFrame, stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per stage and pair of source and lang in ``docs`` (doc_id, source, lang, text), zeros included.

    ``stages`` names what left each stage, in order. A result without texts, such as one of token ids, counts with
    the texts that its documents had on entry. Words are runs without white space; a missing text has none.

    A document that a stage repeats counts once. An id that stands for several texts is one document with the
    words of them all; rows without an id are told apart by their texts. A missing source or lang is a value of its
    own. Pairs of source and lang that only a stage's result has get rows too, with nothing in ``docs``.
    """
    levels = [docs]
    for _, left in stages:
        levels.append(left if "text" in left.columns else _named_in(levels[-1], left))
    counted = reduce(DataFrame.union, [_documents(rows).withColumn("level", F.lit(i)) for i, rows in enumerate(levels)])
    at = lambda i: F.col("level") == i
    totals = counted.groupBy("source", "lang").agg(
        *[F.count_if(at(i)).alias(f"documents_{i}") for i in range(len(levels))],
        *[F.coalesce(F.sum(F.when(at(i), F.col("words"))), F.lit(0)).alias(f"words_{i}") for i in range(len(levels))])
    rows = [F.struct(F.lit(i + 1).alias("stage"), F.lit(name).alias("stage_name"),
                     F.col(f"documents_{i}").alias("documents_in"),
                     (F.col(f"documents_{i}") - F.col(f"documents_{i + 1}")).alias("documents_dropped"),
                     F.col(f"words_{i}").alias("words_in"),
                     (F.col(f"words_{i}") - F.col(f"words_{i + 1}")).alias("words_dropped"))
            for i, (name, _) in enumerate(stages)]
    share = F.when(F.col("documents_in") > 0, F.col("documents_dropped") / F.col("documents_in"))
    return (totals.select("source", "lang", F.explode(F.array(*rows)).alias("row"))
            .select("row.stage", "row.stage_name", "source", "lang", "row.documents_in", "row.documents_dropped",
                    "row.words_in", "row.words_dropped")
            .withColumn("dropped_share", share))


def _named_in(entered: DataFrame, left: DataFrame) -> DataFrame:
    """The rows that entered a stage and whose ids left it."""
    ids = left.select(F.col("doc_id").alias("__left")).distinct()
    return entered.join(ids, F.col("doc_id").eqNullSafe(F.col("__left")), "left_semi")


def _documents(rows: DataFrame) -> DataFrame:
    """``source, lang, words``, a row per document."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("words")
    texts = rows.select("source", "lang", "doc_id", F.xxhash64("text").alias("hash"), words).distinct()
    unnamed = F.when(F.isnull("doc_id"), F.col("hash"))
    return texts.groupBy("source", "lang", "doc_id", unnamed.alias("unnamed")).agg(F.sum("words").alias("words")).select(
        "source", "lang", "words")

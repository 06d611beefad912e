"""Bounded samples of labelled documents, on which the text classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``per_class`` documents of either class, the same ones every time.

    Repeated or conflicting labels of a document count once, as the larger one. A repeated document is one row;
    of several texts under one id, the first in order counts.
    """
    known = (labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
             .withColumn("order", F.xxhash64("doc_id")))
    chosen = [known.where(F.col("label") == c).orderBy("order", "doc_id").limit(per_class) for c in (0, 1)]
    picked = F.broadcast(chosen[0].union(chosen[1]).select("doc_id", "label"))  # 2 * per_class rows at most
    return docs.select("doc_id", "text").join(picked, "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def class_sizes(labels: DataFrame, label: str) -> tuple[int, int]:
    """How many documents are labelled 0 and 1, over all labels."""
    row = (labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
           .agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first())
    return row[0], row[1]

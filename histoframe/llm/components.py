"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (a, b) but the roots; a root is its component's smallest node.

    Each round hangs every node's larger neighbours on its smallest one, then its smaller ones, which
    halves the depth of what remains; long chains therefore take few rounds. Every round is written out.
    """
    found = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    state = None
    while True:
        now = found.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return found.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        found = stored(_hung(found), "edges")


def _hung(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
    smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.union(lowest).distinct()

"""Mixing sources to target weights by temperature.

A source that holds the share p of all tokens gets a weight in proportion to p ** exponent: 1 keeps the
corpus as it is, 0 gives every source the same weight. The exponent is bisected until the mix meets a
target entropy or a limit on repetition. Each source's budget is then filled with whole seeded
permutations of its documents and, for the rest, with the head of one more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import uniform
from .common import stored

BUCKETS = 1024
STEPS = 24
#: Characters of scripts written without blanks: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = (r"[\u0E00-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u312F\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF"
            r"\uFF66-\uFF9F\x{20000}-\x{3FFFF}]")


def token_count(text: Column) -> Column:
    """Pieces of a text between white space; an empty or null text counts as one.

    Each character of a script written without blanks is a piece of its own.
    """
    text = F.coalesce(text, F.lit(""))
    # Looking around every character is slow, so only texts that hold such scripts are cut that way.
    return (F.when(text.rlike(UNSPACED), F.size(F.split(text, rf"\s+|(?<={UNSPACED})(?=\S)|(?<=\S)(?={UNSPACED})")))
            .otherwise(F.size(F.split(text, r"\s+"))))


def bisected_exponent(sources: DataFrame, max_repeats: float, entropy: float | None = None) -> float:
    """The smallest exponent in [0, 1], so the most even mix, that keeps the limit.

    ``sources`` has one row per source with its ``share``. Without ``entropy`` (in nats), the limit is that
    no source is repeated more than ``max_repeats`` times as often as any other.
    """
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        exponent = (low + high) / 2
        power = F.pow("share", F.lit(exponent))
        total, logs, most, least = sources.agg(
            F.sum(power), F.sum(power * F.ln(power)), F.max(power / F.col("share")),
            F.min(power / F.col("share"))).first()
        if total is None:
            return 1.0
        kept = most / least <= max_repeats if entropy is None else math.log(total) - logs / total <= entropy
        low, high = (low, exponent) if kept else (exponent, high)
    return high


def temperature_mix(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None,
                    budget: float | None = None, seed: int = 0) -> DataFrame:
    """Place documents so that their sources hold the target weights.

    ``docs`` needs doc_id, text and source. Every placed copy is a row with all columns of ``docs`` plus
    ``block`` (which permutation of its source it belongs to), ``place`` (0 to 1; rows sorted by it form a
    stream that holds the weights throughout), ``tokens`` and ``weight`` (of the source). Columns of these
    names in ``docs`` are replaced.

    ``budget`` is the number of tokens to place. Without it, the mix is as large as it must be for every
    document to appear at least once. A null source is a source like any other, and an empty table
    gives an empty result. Documents repeated in ``docs`` are placed repeatedly.
    """
    docs = docs.drop("block", "place", "tokens", "weight")
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = docs.withColumn("tokens", token_count(F.col("text")))
    keys = stored(sized.select("doc_id", name.alias("__source"), F.col("tokens").cast("long").alias("tokens")),
                  "mix-sizes")
    totals = keys.groupBy("__source").agg(F.sum("tokens").alias("held"))
    everything = keys.agg(F.sum("tokens")).first()[0] or 0
    sources = stored(totals.withColumn("share", F.col("held") / everything), "mix-sources")

    exponent = bisected_exponent(sources, max_repeats, entropy)
    power = F.pow("share", F.lit(exponent))
    total, least = sources.agg(F.sum(power), F.min(power / F.col("share"))).first()
    repeats = power / F.col("share") / F.lit(least or 1.0)
    if budget is not None:
        repeats = power / F.lit(total or 1.0) * budget / F.col("held")
    # Rounding keeps a source that is due exactly n times from getting a stray head of one more block.
    sources = (sources.withColumn("weight", power / F.lit(total or 1.0))
               .withColumn("repeats", F.round(repeats, 9)).withColumn("whole", F.floor("repeats")))
    plan = stored(_with_heads(keys, sources, seed), "mix-plan")

    placed = (sized.withColumn("__source", name).join(plan, "__source")
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("whole"))))
              .withColumn("__draw", uniform(seed, "mix", F.col("doc_id"), F.col("block")))
              .where((F.col("block") < F.col("whole")) | (F.col("__draw") <= F.col("head"))))
    return (placed.withColumn("place", (F.col("block") + F.col("__draw")) / F.greatest("repeats", F.lit(1e-9)))
            .select(*docs.columns, "block", "place", "tokens", "weight"))


def _with_heads(keys: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Per source, the draw up to which its last, partial permutation is used (-1: not at all).

    Documents are counted in 1,024 slices of the permutation first; only the slice in which a budget
    ends is put in order, so a source of any size is never sorted as a whole.
    """
    drawn = (keys.join(sources.select("__source", "held", "repeats", "whole"), "__source")
             .withColumn("draw", uniform(seed, "mix", F.col("doc_id"), F.col("whole")))
             .withColumn("slice", F.floor(F.col("draw") * BUCKETS))
             .withColumn("quota", (F.col("repeats") - F.col("whole")) * F.col("held")))
    slices = drawn.groupBy("__source", "slice", "quota").agg(F.sum("tokens").alias("tokens"))
    up_to = F.sum("tokens").over(Window.partitionBy("__source").orderBy("slice"))
    ends = (slices.withColumn("before", up_to - F.col("tokens"))
            .where((F.col("before") <= F.col("quota")) & (F.col("before") + F.col("tokens") > F.col("quota")))
            .select("__source", "slice", "before"))
    within = Window.partitionBy("__source").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    heads = (drawn.join(ends, ["__source", "slice"])
             .withColumn("filled", F.col("before") + F.sum("tokens").over(within))
             .groupBy("__source", "slice")
             .agg(F.max(F.when(F.col("filled") <= F.col("quota"), F.col("draw"))).alias("last"))
             .select("__source", F.coalesce("last", F.col("slice") / BUCKETS).alias("head")))
    return (sources.join(heads, "__source", "left")
            .withColumn("head", F.when(F.col("repeats") > F.col("whole"), F.coalesce("head", F.lit(-1.0)))
                        .otherwise(-1.0))
            .select("__source", "weight", "repeats", "whole", "head"))

"""Shards of equal bytes by a histogram sort.

Rows are ordered by a 120-bit key: the hash of their group (equal texts stand together), then the hash
of a tie-breaker. The cuts between shards are found by counting, never by sampling: each pass sums
the exact bytes below a set of candidate key boundaries and narrows every cut to the interval that
holds it, until the cut meets its tolerance. Then the rows move once, straight to their place.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

KEY_BITS = 60
FIRST_BITS = 12
NEXT_BITS = 6


@dataclass
class Cut:
    """A boundary in key order: rows below (high, low) come before it."""

    target: float
    slack: float
    high: int = 0
    low: int = 0
    bytes_below: int = 0
    rows_below: int = 0
    done: bool = False


def _hash(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def find_cuts(keys: DataFrame, cuts: list[Cut]) -> None:
    """Refine ``cuts`` in place over ``keys`` (high, low, size).

    One pass looks at the next bits of the key inside the intervals that still hold an open cut, so
    what reaches the driver is bounded by the number of cuts, not by the rows.
    """
    known = 0
    while known < 2 * KEY_BITS and any(not c.done for c in cuts):
        step = FIRST_BITS if known == 0 else NEXT_BITS
        in_high = known < KEY_BITS
        shift = KEY_BITS - (known if in_high else known - KEY_BITS) - step
        part = F.col("high" if in_high else "low")
        digit = F.shiftright(part, shift)
        first = F.lit(0).cast("long") if in_high else F.col("high")
        inside = F.lit(True)
        if known:
            span = 1 << (shift + step)
            open_cuts = [c for c in cuts if not c.done]
            inside = F.shiftright(part, shift + step).isin(
                sorted({(c.high if in_high else c.low) // span for c in open_cuts}))
            if not in_high:
                inside &= F.col("high").isin(sorted({c.high for c in open_cuts}))
        counts: dict[int, list[tuple[int, int, int]]] = {}
        for row in (keys.where(inside).groupBy(first.alias("first"), digit.alias("digit"))
                    .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()):
            counts.setdefault((row["first"], row["digit"] >> step) if known else 0, []).append(
                (row["digit"], row["bytes"], row["rows"]))
        for cut in cuts:
            if not cut.done:
                here = 0
                if known:
                    here = (0 if in_high else cut.high,
                            (cut.high if in_high else cut.low) >> (shift + step))
                _narrow(cut, sorted(counts.get(here, [])), shift, in_high)
        known += step


def _narrow(cut: Cut, digits: list[tuple[int, int, int]], shift: int, in_high: bool) -> None:
    """Move the cut to the last probe below its target, or accept the nearest probe."""
    below, rows = cut.bytes_below, cut.rows_below
    for digit, size, count in digits:
        if below + size < cut.target - cut.slack:
            below, rows = below + size, rows + count
            continue
        after = abs(below + size - cut.target) < abs(below - cut.target)
        nearest = below + size if after else below
        last = not in_high and shift == 0
        if abs(nearest - cut.target) <= cut.slack or last:
            cut.done = True
            if after:
                digit, below, rows = digit + 1, below + size, rows + count
        if in_high:
            cut.high = digit << shift
        else:
            cut.low = digit << shift
        cut.bytes_below, cut.rows_below = below, rows
        return
    cut.done = True  # everything lies below the target
    cut.high = 1 << KEY_BITS
    cut.bytes_below, cut.rows_below = below, rows


def equal_byte_shards(rows: DataFrame, group: str, tie: str, size: str, shards: int = 16,
                      tolerance: float = 0.002) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shard sizes, summed over ``size``, differ from the mean by at most ``tolerance`` of it or by the one
    row that a cut cannot split. Rows of equal ``group`` share a shard unless a cut has to pass through
    them. Rows equal in both ``group`` and ``tie`` are never separated. A null group or tie is a value
    like any other, a null size counts as 0, and an empty table gives an empty result. Existing
    columns named shard or slot are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    high, low = _hash(F.col(group)), _hash(F.col(tie))
    keys = stored(rows.select(high.alias("high"), low.alias("low"),
                              F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    # Every shard is cut into parts of about equal bytes, so that one shard is sorted by many tasks.
    parts = max(1, math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / shards))
    width = total / (shards * parts)
    cuts = [Cut(i * width, width * parts * tolerance if i % parts == 0 else width / 10)
            for i in range(1, shards * parts)]
    find_cuts(keys, cuts)
    cuts.sort(key=lambda c: (c.high, c.low))
    begins = [0, *(c.rows_below for c in cuts)]
    offsets = [b - begins[i - i % parts] for i, b in enumerate(begins)]

    key = F.struct(high.alias("high"), low.alias("low"))
    bounds = F.from_json(F.lit("[" + ",".join(f'{{"high":{c.high},"low":{c.low}}}' for c in cuts) + "]"),
                         "array<struct<high:bigint,low:bigint>>")
    placed = rows.withColumn("__key", key)
    placed = placed.withColumn("__part", F.size(F.filter(bounds, lambda b: b <= F.col("__key"))))
    order = Window.partitionBy("__part").orderBy("__key")
    return (placed
            .withColumn("slot", (F.row_number().over(order) - 1
                                 + F.element_at(F.array(*map(F.lit, offsets)), F.col("__part") + 1)).cast("long"))
            .withColumn("shard", F.floor(F.col("__part") / parts).cast("int"))
            .drop("__key", "__part"))

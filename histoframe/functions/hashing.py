"""Seeded, order-free randomness.

Every draw is a pure function of (seed, key, ...), so retries, lost
executors and repartitioning never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_order_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by ':'."""
    cols = [F.lit(p) if isinstance(p, (str, int)) and not isinstance(p, Column) else p
            for p in parts]
    return F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))


def uniform(seed: int, stream: str, *keys: Column) -> Column:
    """A draw in [0, 1) from (seed, stream name, keys)."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *keys)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def coin(seed: int, stream: str, *keys: Column) -> Column:
    """A fair boolean draw from (seed, stream name, keys)."""
    return uniform(seed, stream, *keys) < 0.5

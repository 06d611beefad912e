"""Bounded lookups: small code lists turned into literal maps.

A code list (cell types, task targets) is read once on the driver, with a
hard row bound, and folded into the plan as a literal ``map``. That avoids
a join entirely and never broadcasts data of unchecked size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal_map(df: DataFrame, key: str, value: str, max_rows: int = 10_000) -> Column:
    """``map(key -> value)`` literal built from a small table.

    Raises if the table holds more than ``max_rows`` rows or repeats a key,
    so the literal can never grow with the data.
    """
    rows = df.select(key, value).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup table has more than {max_rows} rows")
    keys = [r[0] for r in rows]
    if len(set(keys)) != len(keys):
        raise ValueError(f"lookup key {key} repeats")
    if not rows:
        return F.create_map().cast(
            f"map<{df.schema[key].dataType.simpleString()},{df.schema[value].dataType.simpleString()}>")
    parts = []
    for k, v in rows:
        parts += [F.lit(k), F.lit(v)]
    return F.create_map(*parts)


def lookup(mapping: Column, key: Column) -> Column:
    """Null-safe map lookup (null key or absent key gives null)."""
    return F.when(key.isNull(), F.lit(None)).otherwise(F.try_element_at(mapping, key))

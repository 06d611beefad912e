"""Array expressions on probability vectors, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(p: Column) -> Column:
    """0-based index of the first maximum (an exact tie goes to the lower class)."""
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def valid_probability(p: Column, k: Column) -> Column:
    """True when ``p`` is non-null, has ``k`` entries and none is null or NaN."""
    return (p.isNotNull() & (F.size(p) == k)
            & ~F.exists(p, lambda x: x.isNull() | F.isnan(x)))


def classes_for_task(task: Column) -> Column:
    """Number of classes of a task: 2 for binary, 4 for multiclass."""
    return (F.when(task == "binary", F.lit(2))
            .when(task == "multiclass", F.lit(4)).otherwise(F.lit(None).cast("int")))


def smoothed_loss(p: Column, label: Column, k: Column, eps: float = 0.05,
                  floor: float = 1e-12) -> Column:
    """Label-smoothed cross entropy of one row, class weights 1.

    ``-(1-eps)*log p_y - (eps/K) * sum_c log p_c`` with every p clamped
    below at ``floor``.
    """
    logs = F.transform(p, lambda x: F.ln(F.greatest(x, F.lit(floor))))
    total = F.aggregate(logs, F.lit(0.0), lambda acc, x: acc + x)
    log_y = F.try_element_at(logs, (label + 1).cast("int"))
    return -(1 - eps) * log_y - (F.lit(eps) / k) * total

"""Exact values at given ranks of a column, such as medians, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that may be sorted at once.
FEW = 100_000
_ACCURACY = 10_000


def value_at_rank(values: DataFrame, column: str, rank: int, few: int = FEW) -> float | int:
    """The ``rank``-th smallest non-null value of ``column``, counted from 1, ties counted.

    Approximate percentiles on either side enclose the value. Counting what lies below,
    between and above them shows where the rank is, and the next pass looks only there, at
    a small share of the values, until few are left or one of the two is the value.
    """
    inside = values.where(F.col(column).isNotNull()).select(F.col(column).alias("v"))
    size = inside.count()
    if not 1 <= rank <= size:
        raise ValueError(f"there is no rank {rank} among {size} values")
    while size > few:
        spread = [min(1.0, max(0.0, rank / size + side * 3 / _ACCURACY)) for side in (-1, 1)]
        low, high = inside.agg(F.percentile_approx("v", spread, _ACCURACY)).first()[0]
        v = F.col("v")
        parts = [v < low, v == low, (v > low) & (v < high), (v == high) & (v > low), v > high]
        sizes = inside.agg(*[F.count_if(part) for part in parts]).first()
        at = 0
        while rank > sizes[at]:
            rank -= sizes[at]
            at += 1
        if at in (1, 3):
            return low if at == 1 else high
        inside, size = inside.where(parts[at]), sizes[at]
    for value, n in inside.groupBy("v").count().orderBy("v").toLocalIterator():
        rank -= n
        if rank <= 0:
            return value
    raise RuntimeError("the values changed between two passes")


def median(values: DataFrame, column: str) -> float | None:
    """The exact median of the non-null values, the middle of two for an even number; None without any."""
    n = values.where(F.col(column).isNotNull()).count()
    if not n:
        return None
    low = value_at_rank(values, column, (n + 1) // 2)
    return low if n % 2 else (low + value_at_rank(values, column, n // 2 + 1)) / 2

"""Element-wise array arithmetic as higher-order SQL functions (no Python per row).

Arrays are combined only when both are present and of equal length: ``zip_with`` would
silently pad the shorter one with nulls, so every function checks lengths first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def same_length(a: Column | str, b: Column | str) -> Column:
    """True when both arrays are non-null and equally long, else false (never null)."""
    a, b = _col(a), _col(b)
    return F.coalesce(a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)), F.lit(False))


def elementwise(a: Column | str, b: Column | str, op) -> Column:
    """``op(x, y)`` over paired elements as doubles; null when the arrays cannot be paired."""
    a, b = _col(a), _col(b)
    paired = F.zip_with(a, b, lambda x, y: op(x.cast("double"), y.cast("double")))
    return F.when(same_length(a, b), paired)


def array_sum(a: Column | str, b: Column | str) -> Column:
    return elementwise(a, b, lambda x, y: x + y)


def array_product(a: Column | str, b: Column | str) -> Column:
    return elementwise(a, b, lambda x, y: x * y)


def dot(a: Column | str, b: Column | str) -> Column:
    """Inner product summed left to right in double; null if unpaired or an element is null."""
    products = elementwise(a, b, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, p: acc + p)


def _usable(a: Column) -> Column:
    """Non-null, non-empty and without null elements."""
    return a.isNotNull() & (F.size(a) > 0) & ~F.exists(a, lambda x: x.isNull())


def array_mean(a: Column | str) -> Column:
    a = _col(a)
    total = F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    return F.when(_usable(a), total / F.size(a))


def array_std_pop(a: Column | str, mean: Column | None = None) -> Column:
    """Population standard deviation within the array, two-pass (mean, then squared deviations).
    Pass ``mean`` when the row's mean is already a column, so it is not computed again."""
    a = _col(a)
    if mean is None:
        mean = F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double")) / F.size(a)
    sq = F.aggregate(
        a, F.lit(0.0).cast("double"), lambda acc, x: acc + (x.cast("double") - mean) * (x.cast("double") - mean)
    )
    return F.when(_usable(a), F.sqrt(sq / F.size(a)))

"""Arithmetic on numeric array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Apply ``func`` to each element and return the sum as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x))


def alternate_signs(values: Column) -> Column:
    """Negate every second element."""
    return F.transform(values, lambda x, i: x * (1 - i % 2 * 2))


def array_median(values: Column) -> Column:
    """Return the median of a non-empty array, using the upper median if its length is even."""
    return F.get(F.sort_array(values), (F.size(values) / 2).cast("int"))

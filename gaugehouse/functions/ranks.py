"""Exact percentiles using the nearest-rank method and integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def nearest_rank(count: Column, percent: int) -> Column:
    """Return the 1-based rank of the percentile among `count` values in ascending order."""
    return integer_divide(count.cast("bigint") * percent + 99, 100)


def percentile_of_sorted(values: Column, percent: int) -> Column:
    """Return a percentile of an ascending array, or null if it is empty. The 50th is the lower median."""
    return F.get(values, (nearest_rank(F.array_size(values), percent) - 1).cast("int"))

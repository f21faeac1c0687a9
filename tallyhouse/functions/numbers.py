"""Safe arithmetic that returns null on invalid input instead of an error or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

_GUARD_DIGITS = 6


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return when(F.abs(value) < math.inf, as_column(value))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the weighted mean of the non-null values."""
    value = as_column(value)
    weight = as_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0.

    Multiplying first leaves only one inexact operation, so a ratio of counts rounds correctly.
    """
    return try_divide(as_column(numerator) * 100.0, denominator)


def round_measure(value: Column | str, scale: int) -> Column:
    """Round a floating-point aggregate to ``scale`` decimal places, half away from zero.

    The low-order bits of a floating-point sum depend on row order. They are rounded off first, so
    an exact tie such as 45.125 rounds the same way under any partitioning.
    """
    return F.round(F.round(value, scale + _GUARD_DIGITS), scale)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def null_outside(value: Column, low: float, high: float) -> Column:
    """Replace values outside ``[low, high]`` with null."""
    return when(value.between(low, high), value)

"""Numeric expressions that preserve nulls and use exact arithmetic where precision matters."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    call_function,
    coalesce,
    col,
    floor,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def total(terms: Iterable[Column]) -> Column:
    """Sum one or more columns from left to right."""
    return reduce(operator.add, terms)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero. Exact even beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def ceil_divide(dividend: Column, divisor: int) -> Column:
    """Compute ``ceil(dividend / divisor)`` exactly for a non-negative integer."""
    return integer_divide(dividend + (divisor - 1), divisor)


def has_multiple_values(value: Column) -> Column:
    """Return whether a group has multiple distinct non-null values, or null if it has none.

    Variance is unreliable here: merging partial aggregates can leave it just above 0 for a
    constant column.
    """
    return F.min(value) < F.max(value)


def mean_and_stddev(value: Column) -> tuple[Column, Column]:
    """Return mean and population stddev aggregates; a constant yields exactly its value and 0."""
    mean = when(has_multiple_values(value), avg(value)).otherwise(F.min(value))
    return mean, stddev_pop(value) * has_multiple_values(value).cast("int")


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def clip_to_non_negative(value: Column) -> Column:
    """Replace negative values with 0, preserving nulls."""
    return when(value < 0, 0).otherwise(value)


def whole_seconds(seconds: Column) -> Column:
    """Clip a predicted duration at 0 and truncate it to whole seconds for output."""
    return floor(clip_to_non_negative(seconds))


def minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounded half-to-even to one decimal place."""
    return bround(seconds / 60, 1)


def weighted_mean(weights: Mapping[str, float]) -> Column:
    """Return the row-wise weighted mean of the named columns, ignoring nulls."""
    numerator = total(coalesce(col(name) * w, lit(0.0)) for name, w in weights.items())
    denominator = total(
        col(name).isNotNull().cast("int") * w for name, w in weights.items()
    )
    return try_divide(numerator, denominator)

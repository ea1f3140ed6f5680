"""Aggregates and ratios with consistent handling of missing values and zero denominators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    count,
    lit,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from nextbuy.functions.levels import nan_to_null


def count_non_missing(value: Column) -> Column:
    """Count the values that are neither null nor NaN."""
    return count(nan_to_null(value))


def rounded_mean(value: Column) -> Column:
    """Return the mean of non-missing values, rounded half to even: 2.5 gives 2 and 3.5 gives 4."""
    return rint(avg(nan_to_null(value)))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def day_bitmasks(day: Column, first_day: int, last_day: int) -> list[Column]:
    """Aggregate the days present from ``first_day`` to ``last_day`` into 64-bit masks."""
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), ((day - first_day) % 64).cast("int")
    )
    return [
        bit_or(when(day.between(start, min(start + 63, last_day)), bit))
        for start in range(first_day, last_day + 1, 64)
    ]


def count_distinct_days(bitmasks: Iterable[Column]) -> Column:
    """Count the distinct days across rows of ``day_bitmasks`` output."""
    return sum(zeroifnull(bit_count(bit_or(mask))) for mask in bitmasks).cast("bigint")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))

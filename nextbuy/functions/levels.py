"""Expressions for binary flags, binning and recoding.

Comparisons with missing values are treated as false, so missing values fall through to each
rule's default branch. NaN counts as missing, although Spark sorts it above every number.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, when


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def presence_flag(value: Column) -> Column:
    """Return 1 for a positive value, otherwise 0."""
    return flag(nan_to_null(value) > 0)


def any_flag(*flags: Column) -> Column:
    """Return 1 if any flag is 1, otherwise 0."""
    return flag(reduce(operator.or_, [flag_col == 1 for flag_col in flags]))


def cap_level(value: Column, above: int = 3, level: int = 4) -> Column:
    """Replace values greater than ``above`` with ``level``; missing values remain missing."""
    value = nan_to_null(value)
    return when(value > above, level).otherwise(value)


def bucket_level(value: Column, edges: Sequence[float] = (1, 5, 10, 15, 20)) -> Column:
    """Return the value's 1-based bin index; bins include their upper edge."""
    value = nan_to_null(value)
    return sum((flag(value > edge) for edge in edges), start=lit(1))


def two_way_group(value: Column, upto: float = 3) -> Column:
    """Assign group 1 to values at or below ``upto`` and group 2 to greater or missing values."""
    return when(value <= upto, 1).otherwise(2)


def map_values(value: Column, mapping: Mapping) -> Column:
    """Recode values by exact match; unmapped values become null."""
    return coalesce(*[when(value == old, new) for old, new in mapping.items()])


def threshold_score(score: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the score is strictly above the threshold, 0 if not, or null if it is missing."""
    return (nan_to_null(score) > threshold).cast("int")

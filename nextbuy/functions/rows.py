"""Helpers for building rows and arrays from columns and literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal in the mapping with its key."""
    return [lit(column).alias(name) for name, column in columns.items()]


def stack_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that explodes each input row into one row per mapping.

    After a global aggregation it yields a report with a fixed set of rows, even on empty input.
    """
    return inline(array(*[struct(*alias_columns(row)) for row in rows]))


def array_literal(values: list, element_type: str) -> Column:
    """Build a constant array from a single JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan to avoid starting Python workers."""
    return spark.range(1, numPartitions=1).select(stack_rows(rows))

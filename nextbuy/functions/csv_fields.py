"""Expressions for parsing raw CSV text: quoting, fields, missing values and numeric validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, LongType, StringType

# Case-sensitive tokens that represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")

INFERRED_TYPES = (LongType(), DoubleType(), StringType())

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = r'\G"?+((?<=")[^"]*+|[^",]*+)"?+,'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed field values.

    Return null if any double quote is not part of a pair enclosing a whole field.
    """
    quoted = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN))
    unquoted = when(~line.contains('"'), split(line, ","))
    return unquoted.when(line.rlike(_VALID_LINE_PATTERN), quoted)


def strip_bom(line: Column) -> Column:
    return regexp_replace(line, "\\A\ufeff", "")


def is_missing(text: Column) -> Column:
    """Check whether ``text`` is a missing-value token."""
    # Unlike ``isin``, this emits a loop, so generated code for wide rows is small enough to compile.
    return array_contains(lit(list(MISSING_TOKENS)), text)


def parse_number_strict(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; return null unless it is a finite, in-range ASCII number."""
    number = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), number)
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def infer_type_index(text: Column) -> Column:
    """Return the index of the first matching ``INFERRED_TYPES`` entry; null for a missing value."""
    is_long, is_double = (
        parse_number_strict(text, t).isNotNull() for t in INFERRED_TYPES[:2]
    )
    return when(is_long, 0).when(is_double, 1).when(~is_missing(text), 2)


def column_type(widest_fit: Column) -> Column:
    """Return a column's type index from its maximum ``infer_type_index``, defaulting to double."""
    return coalesce(widest_fit, lit(1))

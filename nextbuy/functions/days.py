"""Arithmetic on day numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    pmod,
    rint,
    try_divide,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from nextbuy.config import DAYS_PER_YEAR
from nextbuy.functions.levels import nan_to_null

_SECONDS_PER_DAY = 86_400


def to_day_number(day: Column, data_type: DataType) -> Column:
    """Convert dates and timestamps to whole days since the Unix epoch; pass day numbers through.

    Timestamps with a time zone use their UTC date, regardless of the session time zone.
    """
    if isinstance(data_type, TimestampType):
        return floor(unix_seconds(day) / _SECONDS_PER_DAY).cast("int")
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return unix_date(day.cast("date"))
    return day


def days_between(end_day: Column | int, start_day: Column | int) -> Column:
    """Return ``end_day - start_day``, computed as bigint to avoid overflow on outliers."""
    return lit(end_day).try_cast("bigint") - lit(start_day).try_cast("bigint")


def years_since(day: Column, as_of: int) -> Column:
    """Return unrounded 365-day years from ``day`` to ``as_of``; negative if ``day`` is later."""
    return days_between(as_of, day) / DAYS_PER_YEAR


def years_since_or_sentinel(day: Column, as_of: int) -> Column:
    """Return elapsed years to two decimals; non-positive days are sentinels and pass through."""
    day = nan_to_null(day)
    return when(day > 0, rint(years_since(day, as_of) * 100) / 100 + 0.0).otherwise(day)


def average_gap(first_day: Column, last_day: Column, n_events: Column) -> Column:
    """Divide the active span by the event count (not the gap count), so a single event gives 0."""
    return try_divide(days_between(last_day, first_day), n_events)


def period_start(day: Column, origin: int, period_days: int) -> Column:
    """Round ``day`` down to the start of its period; periods extend both ways from ``origin``."""
    return days_between(day, pmod(days_between(day, origin), lit(period_days)))

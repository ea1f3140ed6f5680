"""Point-in-time features and labels from an event log.

Every feature derives from a few per-customer aggregates (*totals*): counts, sums, and the first
and last day. Totals are mergeable, so Spark partially aggregates hot keys before the shuffle, and
the same definitions serve batch snapshots, incremental loads and streams.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    rint,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from nextbuy.config import DEFAULTS, LONG_AGO, TRUST_LOG, WEB_LOG, EventLog, Windows
from nextbuy.functions.aggregates import count_distinct_days, day_bitmasks, total
from nextbuy.functions.days import average_gap, to_day_number, days_between
from nextbuy.functions.levels import flag, nan_to_null
from nextbuy.functions.rows import alias_columns, stack_rows
from nextbuy.operators.joins import union_all

# A day number, or a date for logs that store dates or timestamps.
Day = int | datetime.date

_EPOCH = datetime.date(1970, 1, 1)

# More cutoffs per scan would exceed Spark's 100-column limit for whole-stage code generation.
_CUTOFFS_PER_SCAN = 7


def filter_day_range(df: DataFrame, day_col: str, first: Day, last: Day) -> DataFrame:
    """Return the rows from day ``first`` through the end of day ``last``.

    The raw column is compared with literals, so the predicate is pushed down to the file scan.
    """
    first, last, data_type = (
        _to_day_number(first),
        _to_day_number(last),
        df.schema[day_col].dataType,
    )
    if isinstance(data_type, NumericType):
        return df.filter(col(day_col).between(first, last))
    start, end = (
        lit(f"{_EPOCH + datetime.timedelta(days)} 00:00:00Z").cast(data_type)
        for days in (first, last + 1)
    )
    return df.filter((col(day_col) >= start) & (col(day_col) < end))


def lookback_totals(
    events: DataFrame,
    cutoff: Day,
    log: EventLog = TRUST_LOG,
    windows: Windows = DEFAULTS.windows,
) -> DataFrame:
    """Compute totals per customer active in the lookback window. ``events`` may be a stream."""
    cutoff = _to_day_number(cutoff)
    recent_events = _with_day_number(
        filter_day_range(events, log.day, *windows.lookback(cutoff)), log
    )
    return recent_events.groupBy(log.key).agg(
        *alias_columns(_totals(cutoff, log, windows))
    )


def merge_totals_exprs(
    log: EventLog = TRUST_LOG, windows: Windows = DEFAULTS.windows
) -> list[Column]:
    """Return expressions that merge partial totals as if all events were aggregated at once."""
    merge_funcs = {"first_day": F.min, "last_day": F.max}
    return [
        merge_funcs.get(name, F.sum)(name).alias(name)
        for name in _totals(0, log, windows)
    ]


def features_from_totals(
    cutoff: Column | int, log: EventLog = TRUST_LOG, windows: Windows = DEFAULTS.windows
) -> dict[str, Column]:
    """Return expressions that derive model features from totals as of day number ``cutoff``."""
    n_events = col("n_events")
    codes = {
        name: rint(try_divide(f"{name}_sum", f"{name}_count")) for name in log.codes
    }
    return {
        **codes,
        windows.count_column: n_events,
        windows.active_column: flag(n_events > 0),
        **_recency_and_gap_features(
            cutoff, col("first_day"), col("last_day"), n_events
        ),
        **{name: col(name) for name in windows.lag_buckets},
    }


def inactive_values(windows: Windows = DEFAULTS.windows) -> dict[str, int]:
    """Return feature defaults for customers inactive in the lookback window; codes stay null."""
    count_cols = [windows.count_column, windows.active_column, *windows.lag_buckets]
    return {
        **dict.fromkeys(count_cols, 0),
        "recency_days": LONG_AGO,
        "avg_gap_days": LONG_AGO,
    }


def active_snapshot(
    events: DataFrame,
    cutoff: Day,
    log: EventLog = TRUST_LOG,
    windows: Windows = DEFAULTS.windows,
) -> DataFrame:
    """Compute all features for customers active in one lookback window, reading only its days."""
    features = features_from_totals(_to_day_number(cutoff), log, windows)
    return lookback_totals(events, cutoff, log, windows).select(
        log.key, *alias_columns(features)
    )


def lookback_features(
    events: DataFrame, cutoff: Day, days: int = 90, log: EventLog = TRUST_LOG
) -> DataFrame:
    """Compute rounded mean codes, frequency, recency and first/last day over the past ``days``."""
    windows = Windows(lookback_days=days)
    features = features_from_totals(_to_day_number(cutoff), log, windows)
    return (
        lookback_totals(events, cutoff, log, windows)
        .select(log.key, *alias_columns(features), "first_day", "last_day")
        .drop(*windows.lag_buckets)
    )


def lag_bucket_counts(
    events: DataFrame,
    cutoff: Day,
    log: EventLog = TRUST_LOG,
    windows: Windows = DEFAULTS.windows,
) -> DataFrame:
    """Count each active customer's events that have an amount, per lag bucket up to the cutoff."""
    return lookback_totals(events, cutoff, log, windows).select(
        log.key, *windows.lag_buckets
    )


def forward_label(
    events: DataFrame, cutoff: Day, horizon: int = 30, log: EventLog = TRUST_LOG
) -> DataFrame:
    """Return the customers with an event in the ``horizon`` days after the cutoff, labelled 1.

    ``events`` may be a stream; unlike streaming deduplication, ``groupBy`` partially aggregates
    hot keys before the shuffle.
    """
    label_window = Windows(horizon_days=horizon).horizon(_to_day_number(cutoff))
    return (
        _with_day_number(filter_day_range(events, log.day, *label_window), log)
        .groupBy(log.key)
        .agg(lit(cutoff).alias("cutoff"), F.max(lit(1)).alias("label"))
    )


def cutoff_batches(cutoffs: Sequence[Day]) -> list[list[Day]]:
    """Split the sorted, deduplicated cutoffs into batches that each need one scan of the log."""
    days = sorted(set(cutoffs))
    return [
        days[i : i + _CUTOFFS_PER_SCAN] for i in range(0, len(days), _CUTOFFS_PER_SCAN)
    ]


def snapshot_features(
    events: DataFrame,
    cutoffs: Sequence[Day] = DEFAULTS.cutoffs,
    labelled_through: Day | None = DEFAULTS.training_cutoff,
    log: EventLog = TRUST_LOG,
    windows: Windows = DEFAULTS.windows,
) -> DataFrame:
    """Compute features at each cutoff for every customer in the log, including inactive ones.

    Cutoffs up to ``labelled_through`` get a label; later ones get null. Each batch of cutoffs is
    aggregated in wide format, with one scan and one shuffle and without replicating events.
    """
    batches = cutoff_batches(cutoffs)
    if len(batches) > 1:
        return union_all(
            snapshot_features(events, batch, labelled_through, log, windows)
            for batch in batches
        )

    aggregates, rows = {}, []
    for index, cutoff in enumerate(dict.fromkeys(cutoffs)):
        day = _to_day_number(cutoff)
        totals = _totals(day, log, windows)
        if labelled_through is not None and cutoff <= labelled_through:
            totals["label"] = F.max(flag(col(log.day).between(*windows.horizon(day))))
        else:
            totals["label"] = lit(None).cast("int")
        aggregates |= {f"{name}_{index}": column for name, column in totals.items()}
        cutoff_totals = {name: col(f"{name}_{index}") for name in totals}
        rows.append({"cutoff": cutoff, "cutoff_day": day, **cutoff_totals})
    features = features_from_totals(col("cutoff_day"), log, windows)
    return (
        _with_day_number(events, log)
        .groupBy(log.key)
        .agg(*alias_columns(aggregates))
        .select(log.key, stack_rows(rows))
        .select(log.key, "cutoff", *alias_columns(features), "label")
    )


def browsing_features(
    visits: DataFrame,
    cutoffs: Sequence[int] = DEFAULTS.cutoffs,
    page_col: str = "page_url",
    log: EventLog = WEB_LOG,
    windows: Windows = DEFAULTS.windows,
) -> DataFrame:
    """Compute visits, distinct days and pages, recency and average gap per visitor and cutoff.

    Visits are pre-aggregated by customer and page for all cutoffs at once, with days encoded as
    bitmasks. This shuffles each URL once and spreads a high-volume visitor across many tasks.
    """
    day = col(log.day)
    page_aggs, customer_aggs = {}, []
    for cutoff in sorted(set(cutoffs)):
        first, last = windows.lookback(cutoff)
        visit_day = when(day.between(first, last), day)
        totals = [
            count(visit_day),
            F.min(visit_day),
            F.max(visit_day),
            *day_bitmasks(day, first, last),
        ]
        names = [f"total_{len(page_aggs) + i}" for i in range(len(totals))]
        page_aggs |= dict(zip(names, totals))

        n_visits, first_day, last_day, *masks = map(col, names)
        features = {
            "cutoff": cutoff,
            "n_visits": F.sum(n_visits),
            "n_visit_days": count_distinct_days(masks),
            "n_pages": count(when(n_visits > 0, col(page_col))),
            **_recency_and_gap_features(
                cutoff, F.min(first_day), F.max(last_day), F.sum(n_visits)
            ),
        }
        customer_aggs.append(struct(*alias_columns(features)))
    scan_start, _ = windows.lookback(min(cutoffs))
    return (
        _with_day_number(
            filter_day_range(visits, log.day, scan_start, max(cutoffs)), log
        )
        .groupBy(log.key, page_col)
        .agg(*alias_columns(page_aggs))
        .groupBy(log.key)
        .agg(array(*customer_aggs).alias("rows"))
        .select(log.key, inline("rows"))
        .filter(col("n_visits") > 0)
    )


def late_arrival_impact(
    events: DataFrame,
    cutoff: int,
    load_day_col: str,
    log: EventLog = TRUST_LOG,
    windows: Windows = DEFAULTS.windows,
) -> DataFrame:
    """Compare lookback features from all events with those from events loaded by the cutoff."""
    day = col(log.day)
    load_day = col(load_day_col)

    def summarize_activity(days: Column) -> dict[str, Column]:
        n_events = count(days)
        return {
            windows.count_column: n_events,
            **_recency_and_gap_features(cutoff, F.min(days), F.max(days), n_events),
        }

    known_at_cutoff = summarize_activity(when(load_day <= cutoff, day))
    features = {
        **summarize_activity(day),
        **{f"known_{name}": column for name, column in known_at_cutoff.items()},
        "max_delay_days": F.max(days_between(load_day, day)).try_cast("int"),
    }
    recent_events = _with_day_number(
        filter_day_range(events, log.day, *windows.lookback(cutoff)), log
    )
    return recent_events.groupBy(log.key).agg(*alias_columns(features))


def _to_day_number(day: Day) -> int:
    return (
        day.toordinal() - _EPOCH.toordinal() if isinstance(day, datetime.date) else day
    )


def _with_day_number(events: DataFrame, log: EventLog) -> DataFrame:
    """Drop events with a null customer key and convert the day column to a day number."""
    day = to_day_number(col(log.day), events.schema[log.day].dataType)
    return events.filter(col(log.key).isNotNull()).withColumn(log.day, day)


def _totals(cutoff: int, log: EventLog, windows: Windows) -> dict[str, Column]:
    day = col(log.day)
    in_lookback = day.between(*windows.lookback(cutoff))
    totals = {
        "n_events": count_if(in_lookback),
        "first_day": F.min(when(in_lookback, day)),
        "last_day": F.max(when(in_lookback, day)),
    }
    for name, column in log.codes.items():
        code = when(in_lookback, nan_to_null(col(column)))
        totals |= {f"{name}_sum": total(code), f"{name}_count": count(code)}
    has_amount = nan_to_null(col(log.amount)).isNotNull() if log.amount else lit(True)
    for name, (min_lag, max_lag) in windows.lag_buckets.items():
        totals[name] = count_if(
            day.between(cutoff - max_lag, cutoff - min_lag) & has_amount
        )
    return totals


def _recency_and_gap_features(
    cutoff: Column | int, first: Column, last: Column, n_events: Column
) -> dict[str, Column]:
    return {
        "recency_days": coalesce(days_between(cutoff, last).cast("int"), lit(LONG_AGO)),
        "avg_gap_days": coalesce(
            average_gap(first, last, n_events), lit(float(LONG_AGO))
        ),
    }

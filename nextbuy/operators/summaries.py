"""Summary statistics for the raw event logs. Logs are aggregated per customer before any join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from nextbuy.config import CHANNEL_LOGS, CUSTOMER_KEY, PRODUCTS, TRUST_LOG, EventLog
from nextbuy.functions.aggregates import count_non_missing, rounded_mean, total
from nextbuy.functions.levels import flag, nan_to_null, two_way_group
from nextbuy.functions.rows import create_literal_df, alias_columns
from nextbuy.operators.joins import full_join_all, left_join_all, union_all
from nextbuy.operators.snapshots import filter_day_range

# Sketches keep 2^16 hashes: exact up to that many customers, 0.4% relative standard error beyond.
_SKETCH_BITS = 16


def group_count(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Count the non-missing values of a column for each non-null key."""
    valid_df = df.filter(col(key).isNotNull())
    return valid_df.groupBy(key).agg(count_non_missing(col(column)).alias(name))


def frequency_table(df: DataFrame, column: str, name: str = "n_customers") -> DataFrame:
    """Count the rows for each distinct value of a column."""
    return df.groupBy(column).agg(count("*").alias(name))


def event_count_distribution(
    events: DataFrame, log: EventLog, name: str = "n_events"
) -> DataFrame:
    """Return a histogram of customers by their number of dated events, including zero."""
    return frequency_table(group_count(events, log.key, log.day, name), name)


def customer_history(events: DataFrame, log: EventLog = TRUST_LOG) -> DataFrame:
    """Summarize each customer's full history: counts, first/last day, mean and rounded codes."""
    aggregates = {
        "n_rows": count("*"),
        "n_dated": count(log.day),
        "n_amounts": count_non_missing(col(log.amount)) if log.amount else count("*"),
        "first_day": F.min(log.day),
        "last_day": F.max(log.day),
        **{
            f"mean_{name}": avg(nan_to_null(col(code)))
            for name, code in log.codes.items()
        },
        **{name: rounded_mean(col(code)) for name, code in log.codes.items()},
    }
    return (
        events.filter(col(log.key).isNotNull())
        .groupBy(log.key)
        .agg(*alias_columns(aggregates))
    )


def risk_group_activity(
    txns: DataFrame, threshold: int = 3, log: EventLog = TRUST_LOG
) -> DataFrame:
    """Compute mean transaction counts by risk group: 1 for codes up to ``threshold``, else 2."""
    return (
        customer_history(txns, log)
        .groupBy(two_way_group(col("risk_code"), threshold).alias("risk_group"))
        .agg(count("*").alias("n_customers"), avg("n_amounts").alias("mean_txns"))
    )


def customer_universe(
    targets: DataFrame, profiles: DataFrame, recent_activity: DataFrame, txns: DataFrame
) -> DataFrame:
    """Return every customer in any of the four model inputs, with a presence flag per source."""
    sources = {
        "in_targets": targets.select(CUSTOMER_KEY),
        "in_profiles": profiles.select(CUSTOMER_KEY, "cust_start_dt"),
        "in_recent": recent_activity.select(CUSTOMER_KEY, "wm_recent_dt"),
        "in_trust": txns.groupBy(CUSTOMER_KEY).agg(count("*").alias("n_txns")),
    }
    joined = full_join_all(
        [df.withColumn(name, lit(1)) for name, df in sources.items()]
    )
    return joined.fillna(0, [*sources, "n_txns"]).select(
        CUSTOMER_KEY, *sources, "cust_start_dt", "wm_recent_dt", "n_txns"
    )


def activity_counts(customers: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count each customer's dated events per channel and the number of products they used."""
    counts = [
        group_count(events, CUSTOMER_KEY, CHANNEL_LOGS[channel].day, f"n_{channel}")
        for channel, events in logs.items()
    ]
    usage_flags = [
        flag(col(f"n_{channel}") > 0) for channel in logs if channel in PRODUCTS
    ]
    joined = left_join_all(customers.select(CUSTOMER_KEY), counts).fillna(
        0, [f"n_{c}" for c in logs]
    )
    return joined.withColumn("n_products", sum(usage_flags, start=lit(0)))


def approx_active_customers(
    logs: Mapping[str, DataFrame], periods: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count events and estimate distinct customers by channel and period, with rollups over both.

    ``periods`` are disjoint day ranges. Each log is scanned once into one theta sketch per period;
    the rollups are unions of those sketches, so customer keys are never shuffled.
    """
    full_range = min(first for first, _ in periods), max(last for _, last in periods)

    def build_sketches(channel: str, events: DataFrame) -> DataFrame:
        day_col = CHANNEL_LOGS[channel].day
        period_ids = [
            when(col(day_col).between(*days), i) for i, days in enumerate(periods)
        ]
        return (
            filter_day_range(events, day_col, *full_range)
            .filter(col(CUSTOMER_KEY).isNotNull())
            .groupBy(coalesce(*period_ids).alias("period"))
            .agg(
                lit(channel).alias("channel"),
                count("*").alias("n_events"),
                theta_sketch_agg(CUSTOMER_KEY, _SKETCH_BITS).alias("sketch"),
            )
        )

    sketches_df = union_all(build_sketches(*log) for log in logs.items())
    channel_periods = (
        {"channel": name, "period": i} for name in logs for i in range(len(periods))
    )
    placeholder_df = create_literal_df(sketches_df.sparkSession, channel_periods)
    period_range = lit([list(days) for days in periods])[col("period")]
    rollup_ranges = array_distinct(
        array_compact(array(period_range, lit(list(full_range))))
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS))
    return (
        union_all([sketches_df, placeholder_df])
        .withColumn("channel", explode(array("channel", lit("any"))))
        .withColumn("days", explode(rollup_ranges))
        .groupBy(
            "channel",
            col("days")[0].alias("first_day"),
            col("days")[1].alias("last_day"),
        )
        .agg(total("n_events").alias("n_events"), estimate.alias("approx_customers"))
    )

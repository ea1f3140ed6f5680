"""Test point-in-time features on an event log small enough to verify by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql.functions import col

from nextbuy.config import TRUST_LOG, EventLog, Windows
from nextbuy.operators import snapshots, summaries
from nextbuy.sources.tables import get_table_schema
from tests.support import assert_rows_equal, rows

TXNS = [
    ("A", 9447, 4, 2, 10.0),
    ("A", 9448, 2, 1, 10.0),
    ("A", 9477, 3, 2, 10.0),
    ("A", 9478, 2, 1, 10.0),
    ("A", 9507, 3, 2, 10.0),
    ("A", 9508, 2, 1, 10.0),
    ("A", 9537, 3, 2, None),
    ("A", 9538, 4, 2, 10.0),
    ("B", 9520, None, 1, 10.0),
    ("B", 9568, 4, 1, 10.0),
    ("C", 9567, 1, 2, 10.0),
    ("D", 9500, 3, 1, 10.0),
    ("D", 9500, 4, 1, 10.0),
    (None, 9530, 1, 1, 10.0),
]


@pytest.fixture(scope="module")
def txns(spark):
    return spark.createDataFrame(
        TXNS, get_table_schema("trust_txns", text_keys=True)[:5]
    )


def test_snapshots_at_both_cutoffs(txns):
    assert_rows_equal(
        snapshots.snapshot_features(txns),
        [
            ("A", 9537, 2.0, 2.0, 6, 1, 0, 89 / 6, 1, 2, 2, 1),
            ("B", 9537, None, 1.0, 1, 1, 17, 0.0, 1, 0, 0, 0),
            ("C", 9537, None, None, 0, 0, 99, 99.0, 0, 0, 0, 1),
            ("D", 9537, 4.0, 1.0, 2, 1, 37, 0.0, 0, 2, 0, 0),
            ("A", 9568, 3.0, 2.0, 4, 1, 30, 7.75, 0, 1, 2, None),
            ("B", 9568, 4.0, 1.0, 2, 1, 0, 24.0, 1, 1, 0, None),
            ("C", 9568, 1.0, 2.0, 1, 1, 1, 0.0, 1, 0, 0, None),
            ("D", 9568, 4.0, 1.0, 2, 1, 68, 0.0, 0, 0, 2, None),
        ],
    )


def test_future_events_do_not_leak_into_features(txns):
    as_of_df = snapshots.snapshot_features(txns.filter("txn_dt <= 9537"), [9537], None)
    full_history_df = snapshots.snapshot_features(txns, [9537], None).filter(
        "cust_no <> 'C'"
    )
    assert rows(as_of_df) == rows(full_history_df)


def test_window_lengths_are_configurable(txns):
    counts_df = snapshots.lag_bucket_counts(txns, 9510, windows=Windows(10, 5))
    assert counts_df.columns == ["cust_no", "n_0_4", "n_5_9"]
    assert_rows_equal(counts_df, [("A", 2, 0)])
    assert (
        snapshots.lag_bucket_counts(txns, 9510, windows=Windows(100)).columns[-1]
        == "n_90_99"
    )
    assert_rows_equal(
        snapshots.lookback_features(txns, 9510, days=11).select(
            "cust_no", "n_11d", "first_day"
        ),
        [("A", 2, 9507), ("D", 2, 9500)],
    )
    assert_rows_equal(snapshots.forward_label(txns, 9537, horizon=29), [("A", 9537, 1)])


def test_last_lag_bucket_is_truncated_to_lookback():
    assert Windows(lookback_days=45).lag_buckets == {
        "n_0_29": (0, 29),
        "n_30_44": (30, 44),
    }
    with pytest.raises(ValueError, match="at least one day"):
        Windows(horizon_days=0)


@pytest.mark.parametrize("data_type", ["timestamp", "timestamp_ntz", "date"])
def test_date_and_timestamp_logs_compare_whole_days_in_any_time_zone(spark, data_type):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = [
        "01-01 23:59:59",
        "01-02 00:00:00",
        "03-31 23:59:59",
        "04-01 00:00:00",
    ]
    events_df = session.createDataFrame(
        [(1, f"2000-{ts}Z") for ts in timestamps], ["who", "at"]
    )
    events_df = events_df.withColumn("at", col("at").cast(data_type))
    log = EventLog("events", key="who", day="at")
    cutoff = datetime.date(2000, 3, 31)
    snapshot_df = snapshots.snapshot_features(events_df, [cutoff], cutoff, log)
    assert_rows_equal(snapshot_df, [(1, cutoff, 2, 1, 0, 44.5, 1, 0, 1, 1)])
    active_df = snapshots.active_snapshot(events_df, cutoff, log)
    assert rows(active_df) == rows(snapshot_df.drop("cutoff", "label"))


def test_full_log_summaries(txns):
    assert_rows_equal(
        summaries.event_count_distribution(txns, TRUST_LOG), [(1, 1), (2, 2), (8, 1)]
    )
    assert_rows_equal(summaries.risk_group_activity(txns), [(1, 2, 4.0), (2, 2, 2.0)])

"""Tests that sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

import bisect

import pytest

from nextbuy.operators import summaries
from nextbuy.plans import exploration, feature_reports
from tests.support import assert_matches_sql, connect_duckdb, rows

EXACT_ACTIVE_CUSTOMERS_SQL = f"""
SELECT wanted AS channel, first_day, last_day, count(cust_no) AS n_events,
    count(DISTINCT cust_no) AS approx_customers
FROM (VALUES ('cc'), ('fx'), ('ln'), ('wm'), ('web'), ('any')) AS channels(wanted)
CROSS JOIN (VALUES (9448, 9477), (9478, 9507), (9508, 9537), (9538, 9567), (9448, 9567))
    AS periods(first_day, last_day)
LEFT JOIN ({exploration.CHANNEL_EVENTS_SQL}) AS events
    ON wanted IN (events.channel, 'any') AND day BETWEEN first_day AND last_day
GROUP BY wanted, first_day, last_day
"""


def test_active_customer_counts_are_exact_at_low_cardinality(spark, bank):
    estimates_df = exploration.approx_active_customers(spark, bank)
    assert_matches_sql(estimates_df, EXACT_ACTIVE_CUSTOMERS_SQL, bank)


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    events_df = spark.range(600_000).selectExpr(
        "id AS cust_no", "int(id % 2) AS txn_dt"
    )
    periods = [(0, 0), (1, 1), (2, 2)]
    baseline_df = summaries.approx_active_customers(
        {"cc": events_df, "fx": events_df.limit(0)}, periods
    )
    for _, _, _, n_events, n_customers in rows(baseline_df):
        assert n_customers == pytest.approx(n_events, rel=0.02)
    duplicated_events = {
        "cc": events_df.union(events_df).repartition(3),
        "fx": events_df.limit(0),
    }
    result_df = summaries.approx_active_customers(duplicated_events, periods)
    assert len(rows(baseline_df)) == 12
    assert rows(result_df.drop("n_events")) == rows(baseline_df.drop("n_events"))


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT if(is_target, 'target', 'control'), feature, list(value ORDER BY value)
        FROM ({feature_reports.FEATURE_VALUES_SQL})
        WHERE cutoff = 9537 AND value IS NOT NULL GROUP BY ALL
    """)
    values_by_group = {
        (cohort, feature): values for cohort, feature, values in exact.fetchall()
    }
    estimates = rows(feature_reports.approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == 2 * 8 * 5
    for cohort, feature, pct, n_values, estimate in estimates:
        values, tolerance = values_by_group[cohort, feature], 0.005 * n_values + 1
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        assert n_values == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= pct * n_values / 100 <= max_rank + tolerance

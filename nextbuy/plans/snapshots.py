"""Jobs that aggregate event logs into point-in-time snapshots."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextbuy.config import DEFAULTS, PRODUCT_LOGS, WEB_LOG, EventLog, FlowConfig
from nextbuy.operators import snapshots
from nextbuy.operators.joins import union_all
from nextbuy.sources.schemas import LOAD_DAY_COLUMN
from nextbuy.sources.tables import (
    DataDir,
    read_log,
    read_log_with_load_days,
    read_logs,
    read_table,
)

ORDER_LOG = EventLog(
    "orders", key="o_custkey", day="o_orderdate", amount="o_totalprice"
)
ORDER_CUTOFFS = (datetime.date(2000, 3, 31), datetime.date(2000, 5, 1))


def snapshot_features(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Every customer's lookback features at both cutoffs, labelled at the first."""
    events = read_log(spark, data_dir, config)
    return snapshots.snapshot_features(
        events, config.cutoffs, config.training_cutoff, config.log, config.windows
    )


# Expects the columns age (days before the cutoff) and amount.
WINDOW_FEATURES_SQL = """
    count(*) FILTER (age BETWEEN 0 AND 89) AS n_90d,
    (n_90d > 0)::INT AS active_90d,
    coalesce(min(age) FILTER (age BETWEEN 0 AND 89), 99)::INT AS recency_days,
    coalesce((max(age) FILTER (age BETWEEN 0 AND 89) - recency_days) / n_90d, 99) AS avg_gap_days,
    count(*) FILTER (age BETWEEN 0 AND 29 AND NOT isnan(amount)) AS n_0_29,
    count(*) FILTER (age BETWEEN 30 AND 59 AND NOT isnan(amount)) AS n_30_59,
    count(*) FILTER (age BETWEEN 60 AND 89 AND NOT isnan(amount)) AS n_60_89
"""

# Expects a table named cutoffs.
TRUST_SNAPSHOTS_SQL = f"""
SELECT cust_no, cutoff,
    round_even(avg(cust_risk_code) FILTER (age BETWEEN 0 AND 89), 0) AS risk_code,
    round_even(avg(invest_type_code) FILTER (age BETWEEN 0 AND 89), 0) AS invest_type,
    {WINDOW_FEATURES_SQL},
    CASE WHEN cutoff <= 9537 THEN (count(*) FILTER (age BETWEEN -30 AND -1) > 0)::INT END AS label
FROM (SELECT *, cutoff::BIGINT - txn_dt AS age, wm_txn_amt AS amount FROM trust_txns, cutoffs)
WHERE cust_no IS NOT NULL
GROUP BY cust_no, cutoff
"""

SNAPSHOT_FEATURES_SQL = (
    f"WITH cutoffs(cutoff) AS (VALUES (9537), (9568)) {TRUST_SNAPSHOTS_SQL}"
)


def lookback_features(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Compute active customers' recency, frequency and average codes at the training cutoff."""
    events = read_log(spark, data_dir, config)
    lookback_days = config.windows.lookback_days
    return snapshots.lookback_features(
        events, config.training_cutoff, lookback_days, config.log
    )


LOOKBACK_FEATURES_SQL = """
SELECT cust_no,
    round_even(avg(cust_risk_code), 0) AS risk_code,
    round_even(avg(invest_type_code), 0) AS invest_type,
    count(*) AS n_90d, 1 AS active_90d, 9537 - max(txn_dt) AS recency_days,
    (max(txn_dt) - min(txn_dt)) / count(*) AS avg_gap_days,
    min(txn_dt) AS first_day, max(txn_dt) AS last_day
FROM trust_txns
WHERE cust_no IS NOT NULL AND txn_dt BETWEEN 9448 AND 9537
GROUP BY cust_no
"""


def lag_bucket_counts(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Count each active customer's transactions per lag bucket as of the training cutoff."""
    events = read_log(spark, data_dir, config)
    return snapshots.lag_bucket_counts(
        events, config.training_cutoff, config.log, config.windows
    )


LAG_BUCKET_COUNTS_SQL = f"""
SELECT cust_no, n_0_29, n_30_59, n_60_89
FROM ({SNAPSHOT_FEATURES_SQL})
WHERE cutoff = 9537 AND active_90d = 1
"""


def forward_label(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Return the customers who purchased within the label horizon after the training cutoff."""
    events = read_log(spark, data_dir, config)
    horizon_days = config.windows.horizon_days
    return snapshots.forward_label(
        events, config.training_cutoff, horizon_days, config.log
    )


FORWARD_LABEL_SQL = """
SELECT DISTINCT cust_no, 9537 AS cutoff, 1 AS label
FROM trust_txns
WHERE cust_no IS NOT NULL AND txn_dt BETWEEN 9538 AND 9567
"""


def all_product_snapshots(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Build and union the snapshots for cards, foreign exchange, loans and trusts."""

    def build_product_snapshots(product: str, events: DataFrame) -> DataFrame:
        log = replace(PRODUCT_LOGS[product], codes={})
        features = snapshots.snapshot_features(
            events, config.cutoffs, config.training_cutoff, log, config.windows
        )
        return features.select(lit(product).alias("product"), "*")

    logs = read_logs(spark, data_dir, PRODUCT_LOGS, config.text_keys)
    return union_all(build_product_snapshots(*entry) for entry in logs.items())


PRODUCT_EVENTS_SQL = """
SELECT 'cc' AS product, cust_no, txn_dt, 1::DOUBLE AS amount FROM card_approvals
UNION ALL SELECT 'fx', cust_no, txn_dt, fx_txn_amt FROM fx_trades
UNION ALL SELECT 'ln', cust_no, txn_dt, ln_amt FROM loan_applications
UNION ALL SELECT 'wm', cust_no, txn_dt, wm_txn_amt FROM trust_txns
"""

ALL_PRODUCT_SNAPSHOTS_SQL = f"""
WITH cutoffs(cutoff) AS (VALUES (9537), (9568))
SELECT product, cust_no, cutoff, {WINDOW_FEATURES_SQL},
    CASE WHEN cutoff = 9537 THEN (count(*) FILTER (age BETWEEN -30 AND -1) > 0)::INT END AS label
FROM (SELECT *, cutoff::BIGINT - txn_dt AS age FROM ({PRODUCT_EVENTS_SQL}), cutoffs)
WHERE cust_no IS NOT NULL
GROUP BY product, cust_no, cutoff
"""


def browsing_features(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Aggregate each visitor's web activity over the lookback window at both cutoffs."""
    visits = read_table(spark, data_dir, WEB_LOG.table, config.text_keys)
    return snapshots.browsing_features(visits, config.cutoffs, windows=config.windows)


BROWSING_FEATURES_SQL = """
SELECT cust_no, cutoff, count(*) AS n_visits, count(DISTINCT visit_dt) AS n_visit_days,
    count(DISTINCT page_url) AS n_pages, cutoff - max(visit_dt) AS recency_days,
    (max(visit_dt) - min(visit_dt)) / count(*) AS avg_gap_days
FROM web_visits
JOIN (VALUES (9537), (9568)) AS cutoffs(cutoff) ON visit_dt BETWEEN cutoff - 89 AND cutoff
WHERE cust_no IS NOT NULL
GROUP BY cust_no, cutoff
"""


def calendar_snapshot_features(
    spark: SparkSession,
    data_dir: DataDir,
    cutoffs: Sequence[datetime.date] = ORDER_CUTOFFS,
) -> DataFrame:
    """Build snapshots of timestamped orders at day granularity, labeling the earliest cutoff."""
    orders = read_table(spark, data_dir, ORDER_LOG.table)
    return snapshots.snapshot_features(orders, cutoffs, min(cutoffs), ORDER_LOG)


CALENDAR_SNAPSHOT_FEATURES_SQL = f"""
WITH cutoffs(cutoff) AS (VALUES (DATE '2000-03-31'), (DATE '2000-05-01'))
SELECT o_custkey, cutoff, {WINDOW_FEATURES_SQL},
    CASE WHEN cutoff = DATE '2000-03-31'
        THEN (count(*) FILTER (age BETWEEN -30 AND -1) > 0)::INT END AS label
FROM (SELECT *, cutoff - o_orderdate::DATE AS age, o_totalprice AS amount FROM orders, cutoffs)
WHERE o_custkey IS NOT NULL
GROUP BY o_custkey, cutoff
"""


def late_arrival_impact(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Compare features at the training cutoff with and without late-arriving rows."""
    events = read_log_with_load_days(spark, data_dir, config)
    return snapshots.late_arrival_impact(
        events, config.training_cutoff, LOAD_DAY_COLUMN, config.log, config.windows
    )


LATE_ARRIVAL_IMPACT_SQL = """
SELECT cust_no, count(*) AS n_90d, 9537 - max(txn_dt) AS recency_days,
    (max(txn_dt) - min(txn_dt)) / count(*) AS avg_gap_days,
    count(known_dt) AS known_n_90d, coalesce(9537 - max(known_dt), 99) AS known_recency_days,
    coalesce((max(known_dt) - min(known_dt)) / count(known_dt), 99) AS known_avg_gap_days,
    max(load_dt - txn_dt) AS max_delay_days
FROM (SELECT *, CASE WHEN load_dt <= 9537 THEN txn_dt END AS known_dt FROM trust_txns)
WHERE cust_no IS NOT NULL AND txn_dt BETWEEN 9448 AND 9537
GROUP BY cust_no
"""

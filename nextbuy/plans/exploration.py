"""Jobs that profile the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import CHANNEL_LOGS, DEFAULTS, PRODUCT_LOGS, FlowConfig
from nextbuy.operators import summaries
from nextbuy.operators.joins import anti_join, semi_join
from nextbuy.plans.features import KNOWN_CUSTOMERS_SQL
from nextbuy.plans.snapshots import PRODUCT_EVENTS_SQL
from nextbuy.sources.tables import DataDir, read_logs, read_table, read_tables


def event_count_distribution(
    spark: SparkSession, data_dir: DataDir, text_keys: bool = False
) -> DataFrame:
    """Count customers by their number of credit card approvals."""
    log = PRODUCT_LOGS["cc"]
    approvals = read_table(spark, data_dir, log.table, text_keys)
    return summaries.event_count_distribution(approvals, log, "n_approvals")


EVENT_COUNT_DISTRIBUTION_SQL = """
SELECT n_approvals, count(*) AS n_customers
FROM (
    SELECT count(txn_dt) AS n_approvals
    FROM card_approvals WHERE cust_no IS NOT NULL GROUP BY cust_no
)
GROUP BY n_approvals
"""


def customer_trust_summary(
    spark: SparkSession, data_dir: DataDir, text_keys: bool = False
) -> DataFrame:
    """Aggregate trust history per customer: counts, first and last day, mean and rounded codes."""
    history = summaries.customer_history(
        read_table(spark, data_dir, "trust_txns", text_keys)
    )
    return history.withColumnRenamed("mean_risk_code", "mean_risk")


CUSTOMER_TRUST_SUMMARY_SQL = """
SELECT cust_no, count(*) AS n_rows, count(txn_dt) AS n_dated,
    count(*) FILTER (NOT isnan(wm_txn_amt)) AS n_amounts,
    min(txn_dt) AS first_day, max(txn_dt) AS last_day,
    avg(cust_risk_code) AS mean_risk, avg(invest_type_code) AS mean_invest_type,
    round_even(mean_risk, 0) AS risk_code, round_even(mean_invest_type, 0) AS invest_type
FROM trust_txns
WHERE cust_no IS NOT NULL
GROUP BY cust_no
"""


def risk_group_activity(
    spark: SparkSession, data_dir: DataDir, text_keys: bool = False
) -> DataFrame:
    """Compare mean trust transaction counts for customers with risk code <= 3 and all others."""
    return summaries.risk_group_activity(
        read_table(spark, data_dir, "trust_txns", text_keys)
    )


RISK_GROUP_ACTIVITY_SQL = f"""
SELECT CASE WHEN risk_code <= 3 THEN 1 ELSE 2 END AS risk_group,
    count(*) AS n_customers, avg(n_amounts) AS mean_txns
FROM ({CUSTOMER_TRUST_SUMMARY_SQL})
GROUP BY risk_group
"""


def target_transactions(
    spark: SparkSession, data_dir: DataDir, text_keys: bool = False
) -> DataFrame:
    """Return the trust transactions of customers on the target list."""
    txns, targets = read_tables(
        spark, data_dir, ["trust_txns", "target_list"], text_keys
    ).values()
    return semi_join(txns, targets)


TARGET_TRANSACTIONS_SQL = (
    "SELECT * FROM trust_txns SEMI JOIN target_list USING (cust_no)"
)


def control_transactions(
    spark: SparkSession, data_dir: DataDir, text_keys: bool = False
) -> DataFrame:
    """Return the trust transactions with no matching customer on the target list."""
    txns, targets = read_tables(
        spark, data_dir, ["trust_txns", "target_list"], text_keys
    ).values()
    return anti_join(txns, targets)


CONTROL_TRANSACTIONS_SQL = (
    "SELECT * FROM trust_txns ANTI JOIN target_list USING (cust_no)"
)


def customer_universe(
    spark: SparkSession, data_dir: DataDir, text_keys: bool = False
) -> DataFrame:
    """Return every customer in the four model input tables, with a membership flag per table."""
    table_names = ("target_list", "cust_profiles", "recent_activity", "trust_txns")
    return summaries.customer_universe(
        *read_tables(spark, data_dir, table_names, text_keys).values()
    )


CUSTOMER_UNIVERSE_SQL = f"""
SELECT known.cust_no,
    (t.cust_no IS NOT NULL)::INT AS in_targets, (p.cust_no IS NOT NULL)::INT AS in_profiles,
    (r.cust_no IS NOT NULL)::INT AS in_recent, (h.cust_no IS NOT NULL)::INT AS in_trust,
    cust_start_dt, wm_recent_dt, coalesce(n_rows, 0) AS n_txns
FROM ({KNOWN_CUSTOMERS_SQL}) AS known
LEFT JOIN target_list AS t ON t.cust_no = known.cust_no
LEFT JOIN cust_profiles AS p ON p.cust_no = known.cust_no
LEFT JOIN recent_activity AS r ON r.cust_no = known.cust_no
LEFT JOIN ({CUSTOMER_TRUST_SUMMARY_SQL}) AS h ON h.cust_no = known.cust_no
"""


def customer_activity_counts(
    spark: SparkSession, data_dir: DataDir, text_keys: bool = False
) -> DataFrame:
    """Count events in all five logs for each customer with a profile, one column per log."""
    customers = read_table(spark, data_dir, "cust_profiles", text_keys)
    return summaries.activity_counts(
        customers, read_logs(spark, data_dir, CHANNEL_LOGS, text_keys)
    )


CHANNEL_EVENTS_SQL = f"""
SELECT product AS channel, cust_no, txn_dt AS day FROM ({PRODUCT_EVENTS_SQL})
UNION ALL SELECT 'web', cust_no, visit_dt FROM web_visits
"""

CUSTOMER_ACTIVITY_COUNTS_SQL = f"""
SELECT cust_no,
    count(day) FILTER (channel = 'cc') AS n_cc, count(day) FILTER (channel = 'fx') AS n_fx,
    count(day) FILTER (channel = 'ln') AS n_ln, count(day) FILTER (channel = 'wm') AS n_wm,
    count(day) FILTER (channel = 'web') AS n_web,
    (count(DISTINCT channel) FILTER (day IS NOT NULL AND channel <> 'web'))::INT AS n_products
FROM cust_profiles LEFT JOIN ({CHANNEL_EVENTS_SQL}) USING (cust_no)
GROUP BY cust_no
"""


def approx_active_customers(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Estimate distinct customer counts per log and complete observation period, with totals."""
    period_days = config.windows.bucket_days
    period_starts = range(
        config.observation_start, config.scoring_cutoff - period_days + 2, period_days
    )
    periods = [(start, start + period_days - 1) for start in period_starts]
    logs = read_logs(spark, data_dir, CHANNEL_LOGS, config.text_keys)
    return summaries.approx_active_customers(logs, periods)

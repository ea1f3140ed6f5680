"""Time-to-purchase analysis jobs, used to evaluate window lengths and find candidate features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import CHANNEL_LOGS, DEFAULTS, PRODUCT_LOGS, FlowConfig
from nextbuy.operators import waits
from nextbuy.sources.tables import DataDir, read_logs

_PURCHASE_DAYS_SQL = " UNION ".join(
    f"SELECT '{product}' AS product, cust_no, txn_dt FROM {log.table} WHERE cust_no IS NOT NULL"
    for product, log in PRODUCT_LOGS.items()
)
_PRODUCTS_SQL = f"SELECT unnest({list(PRODUCT_LOGS)}) AS product"


def repurchase_curve(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Estimate each product's Kaplan-Meier repurchase curve, right-censored at the cutoff."""
    logs = read_logs(spark, data_dir, PRODUCT_LOGS, config.text_keys)
    return waits.repurchase_curve(logs, config.observation_start, config.scoring_cutoff)


REPURCHASE_CURVE_SQL = f"""
WITH waits AS (
    SELECT product, lead(txn_dt) OVER (PARTITION BY product, cust_no ORDER BY txn_dt) AS next_day,
        coalesce(next_day, 9568) - txn_dt AS n_days
    FROM ({_PURCHASE_DAYS_SQL}) WHERE txn_dt BETWEEN 9448 AND 9568
),
counts AS (
    SELECT product, wait_days::INT AS wait_days,
        count(*) FILTER (n_days >= wait_days) AS n_at_risk,
        count(next_day) FILTER (n_days = wait_days) AS n_closed,
        count(*) FILTER (n_days = wait_days AND next_day IS NULL) AS n_open
    FROM (SELECT product, unnest(range(1, 121)) AS wait_days FROM ({_PRODUCTS_SQL}))
    LEFT JOIN waits USING (product)
    GROUP BY product, wait_days
)
SELECT *, 1 - product(1 - coalesce(n_closed / nullif(n_at_risk, 0), 0))
    OVER (PARTITION BY product ORDER BY wait_days) AS repurchase_share
FROM counts
"""


def visit_conversion(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Compute the visit conversion rate and mean time to purchase per web page and product."""
    logs = read_logs(spark, data_dir, CHANNEL_LOGS, config.text_keys)
    windows = config.windows
    visits_df = logs.pop("web")
    day_range = windows.lookback(config.training_cutoff)
    return waits.visit_conversion(visits_df, logs, *day_range, windows.horizon_days)


VISIT_CONVERSION_SQL = f"""
WITH visits AS (
    SELECT DISTINCT cust_no, regexp_extract(page_url, '^[^?#]*') AS page, visit_dt, product
    FROM web_visits, ({_PRODUCTS_SQL})
    WHERE cust_no IS NOT NULL AND page_url IS NOT NULL AND visit_dt BETWEEN 9448 AND 9537
),
outcomes AS (
    SELECT v.*, min(txn_dt - visit_dt) AS n_days
    FROM visits AS v LEFT JOIN ({_PURCHASE_DAYS_SQL}) AS p
        ON p.cust_no = v.cust_no AND p.product = v.product
        AND txn_dt BETWEEN visit_dt + 1 AND visit_dt + 30
    GROUP BY ALL
),
pages AS (
    SELECT page, product, count(*) AS n_visits, count(DISTINCT cust_no) AS n_visitors,
        count(n_days) AS n_converted,
        count(DISTINCT cust_no) FILTER (n_days IS NOT NULL) AS n_buyers,
        n_converted / n_visits AS conversion_rate, avg(n_days) AS mean_wait_days
    FROM outcomes GROUP BY page, product
)
SELECT * EXCLUDE (mean_wait_days),
    conversion_rate / nullif(sum(n_converted) OVER own / sum(n_visits) OVER own, 0) AS lift,
    mean_wait_days
FROM pages WINDOW own AS (PARTITION BY product)
"""

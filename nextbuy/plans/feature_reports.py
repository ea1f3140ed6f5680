"""Jobs that profile the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, PRODUCTS, FlowConfig
from nextbuy.flow import PropensityFlow
from nextbuy.operators import feature_reports
from nextbuy.operators.feature_tables import (
    IS_TARGET,
    fill_missing_values,
    join_all_customers,
    join_targets,
)
from nextbuy.operators.joins import union_all
from nextbuy.operators.profiles import prior_activity_features
from nextbuy.operators.snapshots import filter_day_range, snapshot_features
from nextbuy.plans.features import (
    CUSTOMER_FEATURES_BY_CUTOFF_SQL,
    PRIOR_ACTIVITY_FEATURES_SQL,
    TRAINING_TABLE_SQL,
)
from nextbuy.sources.tables import DataDir, read_tables
from nextbuy.workspace import materialize

CODED_PROFILE_FEATURES = (
    "age_band",
    "edu_code",
    "income_range_code",
    "gender",
    "children_level",
    "tenure_level",
)
QUANTILE_PERCENTS = (1, 25, 50, 75, 99)


def purchase_rate_by_level(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Compute the customer count and purchase rate for each level of each categorical feature."""
    categorical_features = [
        *CODED_PROFILE_FEATURES,
        *(f"had_{product}" for product in PRODUCTS),
        *config.log.codes,
        config.windows.active_column,
        f"ever_{config.product}",
    ]
    features_df = PropensityFlow.read(spark, data_dir, config).customers_at(
        config.training_cutoff
    )
    return feature_reports.purchase_rate_by_level(
        features_df, [f for f in categorical_features if f in features_df.columns]
    )


PURCHASE_RATE_BY_LEVEL_SQL = f"""
SELECT feature, coalesce(level::BIGINT::VARCHAR, 'missing') AS feature_value,
    count(*) AS n_customers, sum(label)::BIGINT AS n_buyers, avg(label) AS buy_rate
FROM ({TRAINING_TABLE_SQL}) UNPIVOT INCLUDE NULLS (level FOR feature IN (
    age_band, edu_code, income_range_code, gender, children_level, tenure_level,
    had_cc, had_fx, had_ln, had_wm, risk_code, invest_type, active_90d, ever_wm))
GROUP BY feature, feature_value
"""


def feature_gap_report(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Count imputed values and remaining nulls per feature in the training and scoring tables."""
    flow = PropensityFlow.read(spark, data_dir, config).with_one_log_scan()
    training_inputs, scoring_inputs = (
        (*flow.static_parts, flow.snapshot(cutoff)) for cutoff in config.cutoffs
    )
    unimputed_tables = {
        "training_table": join_all_customers(flow.targets, *training_inputs),
        "scoring_table": join_targets(flow.targets, *scoring_inputs),
    }
    return union_all(
        feature_reports.missing_value_report(table, config).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table in unimputed_tables.items()
    )


FEATURE_NAMES_SQL = """
    'age_band', 'edu_code', 'income_range_code', 'gender', 'children_level', 'tenure_years',
    'tenure_level', 'had_cc', 'had_fx', 'had_ln', 'had_wm', 'years_since_cc', 'years_since_fx',
    'years_since_ln', 'years_since_wm', 'risk_code', 'invest_type', 'n_90d', 'active_90d',
    'recency_days', 'avg_gap_days', 'n_0_29', 'n_30_59', 'n_60_89', 'ever_wm'
"""

FEATURE_VALUES_SQL = f"""
SELECT cutoff, is_target, cust_no, is_active, feature, value::DOUBLE AS value
FROM (SELECT *, active_90d = 1 AS is_active FROM ({CUSTOMER_FEATURES_BY_CUTOFF_SQL}))
UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_NAMES_SQL}))
"""

FEATURE_GAP_REPORT_SQL = f"""
WITH observed AS (
    SELECT cust_no, feature, seen
    FROM ({PRIOR_ACTIVITY_FEATURES_SQL})
    UNPIVOT (seen FOR feature IN (COLUMNS(* EXCLUDE (cust_no))))
), report_rows AS (
    SELECT *, unnest([{FEATURE_NAMES_SQL}]) AS feature
    FROM (VALUES ('training_table', 9537), ('scoring_table', 9568)) AS tables(table_name, cutoff)
)
SELECT table_name, feature, count(cust_no) AS n_rows,
    count(cust_no) FILTER (CASE
        WHEN regexp_matches(feature, '^had_|^years_since_') THEN seen IS NULL
        WHEN regexp_matches(feature, '^n_|_90d$|_days$') THEN NOT is_active END) AS n_filled,
    count(cust_no) - count(value) AS n_null
FROM report_rows
LEFT JOIN (FROM ({FEATURE_VALUES_SQL}) WHERE cutoff = 9537 OR is_target) USING (cutoff, feature)
LEFT JOIN observed USING (cust_no, feature)
GROUP BY table_name, feature
"""


def feature_shift_report(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Measure drift in the targets' transaction features from training to scoring cutoff."""
    table_names = "target_list", "recent_activity", config.log.table
    targets, recent_activity, events = read_tables(
        spark, data_dir, table_names, config.text_keys
    ).values()
    prior_features = prior_activity_features(
        recent_activity, [config.product], config.observation_start
    )
    first_day, _ = config.windows.lookback(min(config.cutoffs))
    events = filter_day_range(events, config.log.day, first_day, max(config.cutoffs))
    snapshots_df = snapshot_features(
        events, config.cutoffs, None, config.log, config.windows
    )
    snapshots_df = materialize(
        snapshots_df.drop("label").join(targets, CUSTOMER_KEY, "left_semi")
    )
    training_df, scoring_df = (
        fill_missing_values(
            join_targets(
                targets, prior_features, snapshots_df.filter(col("cutoff") == cutoff)
            ),
            config,
        )
        for cutoff in config.cutoffs
    )
    time_varying_features = [
        *snapshots_df.drop(CUSTOMER_KEY, "cutoff").columns,
        f"ever_{config.product}",
    ]
    return feature_reports.feature_shift(training_df, scoring_df, time_varying_features)


FEATURE_SHIFT_REPORT_SQL = f"""
SELECT feature, avg(earlier) AS mean_before, avg(later) AS mean_after,
    count(*) FILTER (earlier IS DISTINCT FROM later) AS n_changed,
    count(*) FILTER (later > earlier) AS n_up, count(*) FILTER (later < earlier) AS n_down
FROM (SELECT unnest([{FEATURE_NAMES_SQL}]) AS feature) LEFT JOIN (
    SELECT feature,
        max(value) FILTER (cutoff = 9537) AS earlier, max(value) FILTER (cutoff = 9568) AS later
    FROM ({FEATURE_VALUES_SQL})
    WHERE is_target
    GROUP BY feature, cust_no
) USING (feature)
WHERE regexp_matches(feature, '^(risk_code|invest_type|n_|ever_)|_90d$|_days$')
GROUP BY feature
"""


def approx_feature_quantiles(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of the continuous features, separately for targets and controls."""
    continuous_features = [
        "tenure_years",
        *(f"years_since_{product}" for product in PRODUCTS),
        config.windows.count_column,
        "recency_days",
        "avg_gap_days",
    ]
    features_df = PropensityFlow.read(spark, data_dir, config).customers_at(
        config.training_cutoff
    )
    cohorts_df = features_df.withColumn(
        "cohort", when(col(IS_TARGET) == 1, "target").otherwise("control")
    )
    return feature_reports.approx_quantiles(
        cohorts_df, "cohort", continuous_features, QUANTILE_PERCENTS
    )

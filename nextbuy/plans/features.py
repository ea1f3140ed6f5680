"""Jobs that build the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, FlowConfig
from nextbuy.flow import PropensityFlow
from nextbuy.operators import feature_tables, profiles, ranking
from nextbuy.operators.feature_tables import IS_TARGET, FeatureLayout
from nextbuy.plans.snapshots import SNAPSHOT_FEATURES_SQL
from nextbuy.sources.tables import DataDir, read_table


def profile_features(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Encode customer attributes as model features: gender code, children level and tenure."""
    attributes = read_table(spark, data_dir, "cust_profiles", config.text_keys)
    return profiles.profile_features(attributes, config.tenure_day)


PROFILE_FEATURES_SQL = """
SELECT cust_no, age_band, edu_code, income_range_code,
    CASE gender_code WHEN 'F' THEN 0 WHEN 'M' THEN 1 END AS gender,
    CASE WHEN children_cnt > 3 THEN 4 ELSE children_cnt END AS children_level,
    (9537 - cust_start_dt::BIGINT) / 365 AS tenure_years,
    CASE WHEN tenure_years > 20 THEN 6 WHEN tenure_years > 15 THEN 5 WHEN tenure_years > 10 THEN 4
        WHEN tenure_years > 5 THEN 3 WHEN tenure_years > 1 THEN 2 ELSE 1 END AS tenure_level
FROM cust_profiles
"""


def prior_activity_features(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Build each customer's prior-use flag and recency per product, as of the observation start."""
    recent_activity = read_table(spark, data_dir, "recent_activity", config.text_keys)
    return profiles.prior_activity_features(
        recent_activity, as_of=config.observation_start
    )


PRIOR_ACTIVITY_FEATURES_SQL = """
SELECT cust_no, had[1] AS had_cc, had[2] AS had_fx, had[3] AS had_ln, had[4] AS had_wm,
    years[1] AS years_since_cc, years[2] AS years_since_fx,
    years[3] AS years_since_ln, years[4] AS years_since_wm
FROM (
    SELECT cust_no,
        [CASE WHEN d > 0 THEN 1 ELSE 0 END FOR d IN days] AS had,
        [CASE WHEN d > 0 THEN round((9448 - d) / 365, 2) ELSE d END FOR d IN days] AS years
    FROM (
        SELECT cust_no, [cc_recent_dt, fx_recent_dt, ln_recent_dt, wm_recent_dt] AS days
        FROM recent_activity
    )
)
"""


def training_table(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Build features and labels at the training cutoff for every customer in any input table."""
    flow = PropensityFlow.read(spark, data_dir, config)
    return flow.customers_at(config.training_cutoff).drop(IS_TARGET)


KNOWN_CUSTOMERS_SQL = """
SELECT cust_no FROM target_list UNION SELECT cust_no FROM cust_profiles
UNION SELECT cust_no FROM recent_activity
UNION SELECT cust_no FROM trust_txns WHERE cust_no IS NOT NULL
"""

CUSTOMER_FEATURES_BY_CUTOFF_SQL = f"""
SELECT cutoff, cust_no IN (SELECT cust_no FROM target_list) AS is_target,
    cust_no, profile.* EXCLUDE (cust_no),
    coalesce(COLUMNS('^had_'), 0), coalesce(COLUMNS('^years_since_'), 99),
    risk_code, invest_type, coalesce(COLUMNS('_90d$'), 0),
    coalesce(COLUMNS('_days$'), 99), coalesce(COLUMNS('^n_[0-9]+_[0-9]+$'), 0),
    coalesce(earlier.had_wm = 1 OR recent.active_90d = 1, false)::INT AS ever_wm,
    coalesce(label, 0) AS label
FROM (SELECT * FROM ({KNOWN_CUSTOMERS_SQL}), (VALUES (9537), (9568)) AS cutoffs(cutoff))
LEFT JOIN ({PROFILE_FEATURES_SQL}) AS profile USING (cust_no)
LEFT JOIN ({PRIOR_ACTIVITY_FEATURES_SQL}) AS earlier USING (cust_no)
LEFT JOIN ({SNAPSHOT_FEATURES_SQL}) AS recent USING (cust_no, cutoff)
"""

TRAINING_TABLE_SQL = f"""
SELECT * EXCLUDE (cutoff, is_target) FROM ({CUSTOMER_FEATURES_BY_CUTOFF_SQL}) WHERE cutoff = 9537
"""


def scoring_table(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Build features at the scoring cutoff for exactly the customers on the target list."""
    return PropensityFlow.read(spark, data_dir, config).scoring_table


SCORING_TABLE_SQL = f"""
SELECT * EXCLUDE (cutoff, is_target, label)
FROM ({CUSTOMER_FEATURES_BY_CUTOFF_SQL})
WHERE cutoff = 9568 AND is_target
"""


def assemble_features(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Return the training table as key, label and a feature array with missing-value indicators."""
    training_df = training_table(spark, data_dir, config)
    return feature_tables.assemble_features(
        training_df, FeatureLayout.of(training_df, config)
    )


ASSEMBLED_FEATURES_SQL = f"""
SELECT cust_no, label,
    [coalesce(x, 0) FOR x IN all_values] || [(x IS NULL)::DOUBLE FOR x IN may_be_null] AS features
FROM (
    SELECT cust_no, label,
        list_value(*COLUMNS(* EXCLUDE (cust_no, label)))::DOUBLE[] AS all_values,
        [age_band, edu_code, income_range_code, gender, children_level, tenure_years,
            tenure_level, risk_code, invest_type] AS may_be_null
    FROM ({TRAINING_TABLE_SQL})
)
"""


def stratified_folds(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    n_folds: int = 5,
) -> DataFrame:
    """Assign the labelled customers to folds stratified by label."""
    labels = training_table(spark, data_dir, config).select(CUSTOMER_KEY, "label")
    return ranking.stratified_folds(labels, n_folds=n_folds)

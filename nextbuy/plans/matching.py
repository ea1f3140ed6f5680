"""Jobs that match target customers with look-alike controls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, FlowConfig
from nextbuy.flow import PropensityFlow
from nextbuy.matching import cohorts, neighbors, scaling
from nextbuy.matching.cohorts import split_targets_and_controls
from nextbuy.operators.feature_tables import IS_TARGET
from nextbuy.plans.feature_reports import FEATURE_VALUES_SQL
from nextbuy.plans.features import TRAINING_TABLE_SQL
from nextbuy.sources.tables import DataDir, read_tables

RAW_PROFILE_COLUMNS = (
    "age_band",
    "children_cnt",
    "cust_start_dt",
    "edu_code",
    "income_range_code",
    "work_mths",
)


def nearest_neighbor_join(
    spark: SparkSession,
    data_dir: DataDir,
    columns: Sequence[str] = RAW_PROFILE_COLUMNS,
    text_keys: bool = False,
) -> DataFrame:
    """Match each target that has a profile to its nearest control on the raw profile columns."""
    table_names = "cust_profiles", "target_list"
    profiles, target_list = read_tables(
        spark, data_dir, table_names, text_keys
    ).values()
    targets, controls = (
        profiles.join(target_list, CUSTOMER_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    return neighbors.nearest_neighbor_join(targets, controls, columns)


# Reference distance ranking that the partitioned join must reproduce. Expects a table named points.
RANKED_PAIRS_SQL = """
SELECT target_no,
    row_number() OVER (PARTITION BY target_no ORDER BY round(squared, 9), control_no)::INT
        AS match_rank,
    control_no, sqrt(squared) AS distance
FROM (
    SELECT t.cust_no AS target_no, c.cust_no AS control_no,
        pow(list_distance(t.vector, c.vector), 2) AS squared
    FROM points AS t JOIN points AS c ON t.is_target AND NOT c.is_target
)
"""

NEAREST_PAIRS_SQL = (
    f"SELECT * EXCLUDE (match_rank) FROM ({RANKED_PAIRS_SQL}) WHERE match_rank = 1"
)

NEAREST_PROFILES_SQL = f"""
WITH points AS (
    SELECT cust_no, cust_no IN (SELECT cust_no FROM target_list) AS is_target,
        [coalesce(x, 0)::DOUBLE FOR x IN
            [age_band, children_cnt, cust_start_dt, edu_code, income_range_code, work_mths]
        ] AS vector
    FROM cust_profiles
)
{NEAREST_PAIRS_SQL}
"""


def scaler_statistics(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Compute the mean and scale of each matching feature, fitted on the targets only."""
    targets, _, feature_cols = _matching_input(spark, data_dir, config)
    return scaling.scaler_statistics(targets, feature_cols)


MATCHING_VALUES_SQL = f"""
SELECT cust_no, is_target, feature, coalesce(value, 0) AS value
FROM ({FEATURE_VALUES_SQL})
WHERE cutoff = 9537 AND feature <> 'tenure_years'
"""

SCALER_STATISTICS_SQL = f"""
SELECT feature, count(*) AS n_targets, avg(value) AS target_mean,
    CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS target_std,
    CASE WHEN target_std = 0 THEN 1 ELSE target_std END AS divisor
FROM ({MATCHING_VALUES_SQL})
WHERE is_target
GROUP BY feature
"""


def standardize_features(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Standardize target and control features using the targets' mean and standard deviation."""
    flow = PropensityFlow.read(spark, data_dir, config)
    features = flow.training_table.select(
        CUSTOMER_KEY, IS_TARGET, *flow.matching_features
    )
    targets, _ = split_targets_and_controls(features)
    return scaling.standardize(features, targets, flow.matching_features)


STANDARD_SCORES_SQL = f"""
SELECT cust_no, is_target, feature, (value - target_mean) / divisor AS value
FROM ({MATCHING_VALUES_SQL}) JOIN ({SCALER_STATISTICS_SQL}) USING (feature)
"""

STANDARDIZED_FEATURES_SQL = f"""
SELECT * REPLACE (is_target::INT AS is_target)
FROM ({STANDARD_SCORES_SQL}) PIVOT (max(value) FOR feature IN (
    age_band, edu_code, income_range_code, gender, children_level, tenure_level,
    had_cc, had_fx, had_ln, had_wm, years_since_cc, years_since_fx, years_since_ln, years_since_wm,
    risk_code, invest_type, n_90d, active_90d, recency_days, avg_gap_days,
    n_0_29, n_30_59, n_60_89, ever_wm))
"""

_WITH_POINTS_SQL = """
WITH points AS (
    SELECT cust_no, is_target, list(value ORDER BY feature) AS vector
    FROM ({values}) GROUP BY cust_no, is_target
)
"""


def match_pairs(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Match each target to its nearest control on standardized features."""
    return PropensityFlow.read(spark, data_dir, config).pairs


MATCH_PAIRS_SQL = (
    _WITH_POINTS_SQL.format(values=STANDARD_SCORES_SQL) + NEAREST_PAIRS_SQL
)


def match_pairs_unscaled(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Match each target to its nearest control on unscaled features."""
    return cohorts.match_pairs(*_matching_input(spark, data_dir, config), scaler=None)


UNSCALED_PAIRS_SQL = (
    _WITH_POINTS_SQL.format(values=MATCHING_VALUES_SQL) + NEAREST_PAIRS_SQL
)


def match_pairs_custom_scaler(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    scaler: scaling.Scaler = scaling.range_scaler,
) -> DataFrame:
    """Match each target to its nearest control using ``scaler`` (min-max scaling by default)."""
    return cohorts.match_pairs(*_matching_input(spark, data_dir, config), scaler=scaler)


RANGE_SCORES_SQL = f"""
SELECT cust_no, is_target, feature, (value - low) / coalesce(nullif(high - low, 0), 1) AS value
FROM ({MATCHING_VALUES_SQL}) JOIN (
    SELECT feature, min(value) AS low, max(value) AS high
    FROM ({MATCHING_VALUES_SQL}) WHERE is_target GROUP BY feature
) USING (feature)
"""

RANGE_SCALED_PAIRS_SQL = (
    _WITH_POINTS_SQL.format(values=RANGE_SCORES_SQL) + NEAREST_PAIRS_SQL
)


def match_top_k(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS, k: int = 5
) -> DataFrame:
    """Match each target to its ``k`` nearest controls to build a larger look-alike cohort."""
    return cohorts.match_top_k(*_matching_input(spark, data_dir, config), k=k)


FIVE_NEAREST_CONTROLS_SQL = f"""
{_WITH_POINTS_SQL.format(values=STANDARD_SCORES_SQL)}
SELECT * FROM ({RANKED_PAIRS_SQL}) WHERE match_rank <= 5
"""


def match_without_replacement(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Greedily match each target to a distinct control, closest pairs first."""
    return cohorts.match_without_replacement(*_matching_input(spark, data_dir, config))


def approx_match_pairs(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    tolerance: float = cohorts.TOLERANCE,
    sure_share: float = cohorts.SURE_SHARE,
) -> DataFrame:
    """Match each target to an approximate nearest control, stopping once the error bound is met."""
    matching_input = _matching_input(spark, data_dir, config)
    return cohorts.approx_match_pairs(*matching_input, tolerance, sure_share)


def matched_cohorts(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Return the training cohort (matched controls) and the validation cohort (targets)."""
    return PropensityFlow.read(spark, data_dir, config).cohorts


MATCHED_COHORTS_SQL = f"""
SELECT cust_no, cohort, features.* EXCLUDE (cust_no)
FROM ({TRAINING_TABLE_SQL}) AS features JOIN (
    SELECT cust_no, 'validation' AS cohort FROM target_list
    UNION SELECT control_no, 'training' FROM ({MATCH_PAIRS_SQL})
) USING (cust_no)
"""


def match_balance_report(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Report the standardized mean difference of each feature before and after matching."""
    flow = PropensityFlow.read(spark, data_dir, config)
    return cohorts.match_balance_report(
        flow.training_table, flow.pairs, flow.matching_features
    )


MATCH_BALANCE_REPORT_SQL = f"""
SELECT feature, target_mean, control_mean, matched_mean,
    (target_mean - control_mean) / divisor AS gap_before,
    (target_mean - matched_mean) / divisor AS gap_after
FROM ({SCALER_STATISTICS_SQL}) JOIN (
    SELECT feature, avg(value) FILTER (NOT is_target) AS control_mean,
        avg(value) FILTER (control_no IS NOT NULL) AS matched_mean
    FROM ({MATCHING_VALUES_SQL})
    LEFT JOIN (SELECT DISTINCT control_no FROM ({MATCH_PAIRS_SQL})) ON control_no = cust_no
    GROUP BY feature
) USING (feature)
"""


def control_reuse_distribution(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Count controls by how often they are matched, which explains the training cohort size."""
    flow = PropensityFlow.read(spark, data_dir, config)
    _, controls = split_targets_and_controls(flow.training_table)
    return cohorts.control_reuse_distribution(controls, flow.pairs)


CONTROL_REUSE_DISTRIBUTION_SQL = f"""
SELECT times_matched, count(*) AS n_controls, sum(label)::BIGINT AS n_buyers
FROM (
    SELECT label, count(target_no) AS times_matched
    FROM ({TRAINING_TABLE_SQL}) LEFT JOIN ({MATCH_PAIRS_SQL}) ON control_no = cust_no
    WHERE cust_no NOT IN (SELECT cust_no FROM target_list)
    GROUP BY cust_no, label
)
GROUP BY times_matched
"""


def _matching_input(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig
) -> tuple[DataFrame, DataFrame, list[str]]:
    flow = PropensityFlow.read(spark, data_dir, config)
    return *split_targets_and_controls(flow.training_table), flow.matching_features

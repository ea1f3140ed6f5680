"""Matching of targets to look-alike controls, with cohort assignment and match diagnostics.

*Targets* are the customers to be scored; *controls* are all the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from nextbuy.config import CUSTOMER_KEY
from nextbuy.functions.rows import alias_columns, stack_rows
from nextbuy.matching.neighbors import as_pairs, nearest, approx_nearest
from nextbuy.matching.one_to_one import match_one_to_one
from nextbuy.matching.scaling import (
    Scaler,
    scaled_points,
    scaler_statistics,
    standard_scaler,
)
from nextbuy.operators.feature_tables import IS_TARGET, zero_filled

TRAINING, VALIDATION = "training", "validation"

# At least SURE_SHARE of approximate matches are within TOLERANCE times the exact match distance.
SURE_SHARE, TOLERANCE = 0.95, 1.2


def split_targets_and_controls(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a training table into targets and controls."""
    return table.filter(col(IS_TARGET) == 1), table.filter(col(IS_TARGET) == 0)


def match_pairs(
    targets: DataFrame,
    controls: DataFrame,
    features: Sequence[str],
    scaler: Scaler | None = standard_scaler,
    tolerance: float = 1.0,
    key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Return each target's nearest control and their distance, matching with replacement.

    A ``tolerance`` above 1 saves work and accepts a control up to that factor farther away.
    """
    left, right = scaled_points(targets, controls, features, scaler, key)
    pairs = as_pairs(nearest(left, right, tolerance=tolerance))
    return pairs.select("target_no", "control_no", "distance")


def approx_match_pairs(
    targets: DataFrame,
    controls: DataFrame,
    features: Sequence[str],
    tolerance: float = TOLERANCE,
    guaranteed_fraction: float = SURE_SHARE,
    scaler: Scaler | None = standard_scaler,
    key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Match each target to an approximate nearest control.

    At least ``guaranteed_fraction`` of matches are within ``tolerance`` times the nearest distance.
    """
    left, right = scaled_points(targets, controls, features, scaler, key)
    pairs = approx_nearest(left, right, tolerance, guaranteed_fraction)
    return as_pairs(pairs).select("target_no", "control_no", "distance")


def match_top_k(
    targets: DataFrame,
    controls: DataFrame,
    features: Sequence[str],
    k: int = 5,
    scaler: Scaler | None = standard_scaler,
    key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Return each target's ``k`` nearest controls, ranked from 1."""
    left, right = scaled_points(targets, controls, features, scaler, key)
    pairs = as_pairs(nearest(left, right, k))
    return pairs.select("target_no", "match_rank", "control_no", "distance")


def match_without_replacement(
    targets: DataFrame,
    controls: DataFrame,
    features: Sequence[str],
    scaler: Scaler | None = standard_scaler,
    key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Match each target to a distinct control, closest pairs first, or to null if none remain."""
    return as_pairs(
        match_one_to_one(*scaled_points(targets, controls, features, scaler, key))
    )


def matched_cohorts(
    table: DataFrame, pairs: DataFrame, key: str = CUSTOMER_KEY
) -> DataFrame:
    """Assign targets to the validation cohort and distinct matched controls to the training cohort.

    Rows keep their original values, without the scaling or zero-filling used for matching.
    """
    cohort = when(col(IS_TARGET) == 1, VALIDATION).when(
        col("times_matched") > 0, TRAINING
    )
    other_columns = [name for name in table.columns if name not in (key, IS_TARGET)]
    with_counts = _with_times_matched(table, pairs, key)
    return with_counts.select(key, cohort.alias("cohort"), *other_columns).filter(
        col("cohort").isNotNull()
    )


def match_balance_report(
    table: DataFrame, pairs: DataFrame, features: Sequence[str], key: str = CUSTOMER_KEY
) -> DataFrame:
    """Report each feature's standardized mean difference before and after matching.

    Targets are compared with all controls and with matched controls, in target standard deviations.
    """
    value = col("value")
    is_target = col(IS_TARGET) == 1
    values = _with_times_matched(table, pairs, key).select(
        IS_TARGET,
        "times_matched",
        stack_rows({"feature": name, "value": zero_filled(name)} for name in features),
    )
    means = values.groupBy("feature").agg(
        avg(when(~is_target, value)).alias("control_mean"),
        avg(when(col("times_matched") > 0, value)).alias("matched_mean"),
    )
    mean_diffs = {
        "gap_before": (col("target_mean") - col("control_mean")) / col("divisor"),
        "gap_after": (col("target_mean") - col("matched_mean")) / col("divisor"),
    }
    return (
        scaler_statistics(table.filter(is_target), features)
        .join(means, "feature")
        .select(
            "feature",
            "target_mean",
            "control_mean",
            "matched_mean",
            *alias_columns(mean_diffs),
        )
    )


def control_reuse_distribution(
    controls: DataFrame, pairs: DataFrame, key: str = CUSTOMER_KEY
) -> DataFrame:
    """Count controls, and the buyers among them, by number of times matched (including zero)."""
    return (
        _with_times_matched(controls, pairs, key)
        .groupBy("times_matched")
        .agg(
            count("*").alias("n_controls"),
            count_if(col("label") == 1).alias("n_buyers"),
        )
    )


def _with_times_matched(table: DataFrame, pairs: DataFrame, key: str) -> DataFrame:
    match_counts = pairs.groupBy(col("control_no").alias(key)).agg(
        count("*").alias("times_matched")
    )
    return table.join(match_counts, key, "left").fillna(0, ["times_matched"])

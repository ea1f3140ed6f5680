"""Profiling reports for checking feature tables before model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
)

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, FlowConfig
from nextbuy.functions.levels import nan_to_null
from nextbuy.functions.rows import create_literal_df, alias_columns, stack_rows
from nextbuy.operators.feature_tables import (
    FeatureLayout,
    fill_missing_values,
    fill_values,
)
from nextbuy.operators.joins import union_all
from nextbuy.operators.snapshots import inactive_values

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def purchase_rate_by_level(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return customer count, buyer count and purchase rate per level of each encoded feature."""
    levels = stack_rows(
        {"feature": name, "level": col(name).cast("bigint")} for name in features
    )
    return (
        df.select("label", levels)
        .groupBy("feature", "level")
        .agg(
            count("*").alias("n_customers"),
            count_if(col("label") == 1).alias("n_buyers"),
        )
        .select(
            "feature",
            coalesce(col("level").cast("string"), lit("missing")).alias(
                "feature_value"
            ),
            "n_customers",
            "n_buyers",
            (col("n_buyers") / col("n_customers")).alias("buy_rate"),
        )
    )


def missing_value_report(
    joined_df: DataFrame, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Count values per feature that will be imputed or stay null, given a pre-imputation table."""
    layout = FeatureLayout.of(fill_missing_values(joined_df, config), config)
    is_inactive = ~col(config.windows.active_column).eqNullSafe(1)

    def is_filled(name: str) -> Column:
        if name in inactive_values(config.windows):
            return is_inactive
        return col(name).isNull() if name in fill_values(config) else lit(False)

    def count_missing(name: str) -> Column:
        stays_null = col(name).isNull() if name in layout.nullable else lit(False)
        row = {
            "feature": name,
            "n_rows": count("*"),
            "n_filled": count_if(is_filled(name)),
            "n_null": count_if(stays_null),
        }
        return struct(*alias_columns(row))

    return joined_df.agg(
        array(*map(count_missing, layout.features)).alias("rows")
    ).select(inline("rows"))


def feature_shift(
    before_df: DataFrame,
    after_df: DataFrame,
    features: Sequence[str],
    key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Compare feature means and count changed values across two snapshots of the same customers."""
    old, new = col("old"), col("new")
    values = stack_rows(
        {
            "feature": name,
            "old": col(f"before.{name}").cast("double"),
            "new": col(f"after.{name}").cast("double"),
        }
        for name in features
    )
    aggs = {
        "mean_before": avg(old),
        "mean_after": avg(new),
        "n_changed": count_if(~old.eqNullSafe(new)),
        "n_up": count_if(new > old),
        "n_down": count_if(new < old),
    }
    joined_df = before_df.alias("before").join(after_df.alias("after"), key)
    placeholder_df = create_literal_df(
        before_df.sparkSession, ({"feature": name} for name in features)
    )
    return (
        union_all([joined_df.select(values), placeholder_df])
        .groupBy("feature")
        .agg(*alias_columns(aggs))
    )


def approx_quantiles(
    df: DataFrame, group_col: str, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return an observed value near each percentile per group and feature, using mergeable sketches."""
    values = stack_rows(
        {"feature": name, "value": nan_to_null(col(name).cast("double"))}
        for name in features
    )
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    rows = stack_rows(
        {"pct": pct, "n_values": col("n"), "approx_value": col("quantiles")[position]}
        for position, pct in enumerate(percentiles)
    )
    return (
        df.select(group_col, values)
        .filter(col("value").isNotNull())
        .groupBy(group_col, "feature")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
        .select(group_col, "feature", rows)
    )

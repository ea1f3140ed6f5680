"""Build the training and scoring feature tables, with one row per customer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit
from pyspark.sql.types import NumericType

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, LONG_AGO, PRODUCTS, FlowConfig
from nextbuy.functions.levels import any_flag, nan_to_null
from nextbuy.operators.joins import (
    full_join_all,
    full_join_copartitioned,
    left_join_all,
)
from nextbuy.operators.snapshots import inactive_values

IS_TARGET = "is_target"

# Columns stored alongside the features but excluded from model inputs and distance calculations.
_NON_FEATURE_COLUMNS = (CUSTOMER_KEY, "cohort", "fold", IS_TARGET, "label")


def fill_values(config: FlowConfig = DEFAULTS) -> dict[str, int]:
    """Return the fill value for each feature. Features not listed keep their nulls."""
    return {
        **{f"had_{product}": 0 for product in PRODUCTS},
        **{f"years_since_{product}": LONG_AGO for product in PRODUCTS},
        **inactive_values(config.windows),
    }


def join_all_customers(
    targets: DataFrame,
    profile: DataFrame,
    prior: DataFrame,
    snapshot: DataFrame,
    copartitioned: bool = False,
) -> DataFrame:
    """Full outer join the targets and feature tables, leaving missing features null.

    Set ``copartitioned`` to avoid a shuffle when all inputs are bucketed identically by customer.
    """
    dfs = [targets.select(CUSTOMER_KEY, lit(1).alias(IS_TARGET)), profile, prior]
    if copartitioned:
        return full_join_copartitioned([*dfs, snapshot]).fillna(0, [IS_TARGET])
    # The snapshot is already partitioned by customer after aggregation, so it is not reshuffled.
    return (
        full_join_all(dfs).join(snapshot, CUSTOMER_KEY, "full").fillna(0, [IS_TARGET])
    )


def join_targets(targets: DataFrame, *feature_dfs: DataFrame) -> DataFrame:
    """Left join the feature tables onto the target customers, leaving missing features null."""
    return left_join_all(targets.select(CUSTOMER_KEY), feature_dfs)


def fill_missing_values(df: DataFrame, config: FlowConfig = DEFAULTS) -> DataFrame:
    """Fill missing values, add the ever-purchased flag and move the label, if any, to the end."""
    fills = {
        name: value for name, value in fill_values(config).items() if name in df.columns
    }
    ever_purchased = any_flag(
        col(f"had_{config.product}"), col(config.windows.active_column)
    )
    label = [coalesce("label", lit(0)).alias("label")] if "label" in df.columns else []
    return df.fillna(fills).select(
        *[name for name in df.columns if name != "label"],
        ever_purchased.alias(f"ever_{config.product}"),
        *label,
    )


def training_table(
    targets: DataFrame,
    profile: DataFrame,
    prior: DataFrame,
    snapshot: DataFrame,
    config: FlowConfig = DEFAULTS,
    copartitioned: bool = False,
) -> DataFrame:
    """Return features, ``is_target`` and the snapshot label for every customer in any input."""
    return fill_missing_values(
        join_all_customers(targets, profile, prior, snapshot, copartitioned), config
    )


def scoring_table(
    targets: DataFrame,
    profile: DataFrame,
    prior: DataFrame,
    snapshot: DataFrame,
    config: FlowConfig = DEFAULTS,
) -> DataFrame:
    """Return unlabelled features for the targets only, including those in no other input."""
    return fill_missing_values(
        join_targets(targets, profile, prior, snapshot.drop("label")), config
    )


def zero_filled(feature: str) -> Column:
    """Cast a feature to double, replacing null and NaN with 0."""
    return coalesce(nan_to_null(col(feature).cast("double")), lit(0.0))


@dataclass(frozen=True)
class FeatureLayout:
    """Model input order: all features, then a missing-value indicator for each nullable one.

    The layout depends only on column names, never on which values are null in the data.
    """

    features: tuple[str, ...]
    nullable: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, config: FlowConfig = DEFAULTS) -> FeatureLayout:
        """Infer the layout from a training or scoring table."""
        features = tuple(
            name for name in df.columns if name not in _NON_FEATURE_COLUMNS
        )
        non_numeric = [
            f for f in features if not isinstance(df.schema[f].dataType, NumericType)
        ]
        if non_numeric:
            raise ValueError(
                f"features must be numeric; encode or drop {', '.join(non_numeric)}"
            )
        non_nullable = {*fill_values(config), f"ever_{config.product}"}
        return cls(
            features, tuple(name for name in features if name not in non_nullable)
        )

    @property
    def slots(self) -> tuple[str, ...]:
        """The source feature name for each position in the input vector."""
        return self.features + self.nullable

    def values_with_gaps(self) -> Column:
        """Return the features as an array of doubles, with null for missing values."""
        return expr(
            f"array({', '.join(f'nanvl(double(`{name}`), NULL)' for name in self.features)})"
        )

    def values(self) -> Column:
        """Return the zero-filled features and missing-value indicators as an array of doubles."""
        indicators = [
            nan_to_null(col(name)).isNull().cast("double") for name in self.nullable
        ]
        return array(*map(zero_filled, self.features), *indicators)


def assemble_features(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Replace the feature columns with a single ``features`` array, keeping all other columns."""
    return df.withColumn("features", layout.values()).drop(*layout.features)

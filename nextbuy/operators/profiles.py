"""Features from customer-level tables. Both transforms are projections and need no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, PRODUCTS
from nextbuy.functions.days import years_since_or_sentinel, years_since
from nextbuy.functions.levels import bucket_level, cap_level, map_values, presence_flag

# Numeric encoding of the two gender values in the source data.
GENDER_CODES = {"F": 0, "M": 1}


def last_day_column(product: str) -> str:
    """Return the ``recent_activity`` column name for a product's last transaction day."""
    return f"{product}_recent_dt"


def profile_features(
    profiles: DataFrame, as_of: int = DEFAULTS.tenure_day
) -> DataFrame:
    """Encode gender, cap the number of children and compute tenure as of day ``as_of``.

    Months in the current job are dropped. Every other column passes through as a feature.
    """
    tenure = years_since(col("cust_start_dt"), as_of)
    derived_cols = {
        "gender": map_values(col("gender_code"), GENDER_CODES),
        "children_level": cap_level(col("children_cnt")),
        "tenure_years": tenure,
        "tenure_level": bucket_level(tenure),
    }
    raw_cols = ("gender_code", "children_cnt", "cust_start_dt", "work_mths")
    return profiles.withColumns(derived_cols).drop(*raw_cols)


def prior_activity_features(
    recent_activity: DataFrame,
    products: Sequence[str] = PRODUCTS,
    as_of: int = DEFAULTS.observation_start,
    key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Return a usage flag and the years since last use for each product, as of day ``as_of``."""
    last_days = {product: col(last_day_column(product)) for product in products}
    return recent_activity.select(
        key,
        *[
            presence_flag(day).alias(f"had_{product}")
            for product, day in last_days.items()
        ],
        *[
            years_since_or_sentinel(day, as_of).alias(f"years_since_{product}")
            for product, day in last_days.items()
        ],
    )

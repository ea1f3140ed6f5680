"""Feature scaling for distance computation. Scalers are fitted on the targets only."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from nextbuy.config import CUSTOMER_KEY
from nextbuy.functions.rows import alias_columns, stack_rows
from nextbuy.matching.neighbors import as_points
from nextbuy.operators.feature_tables import zero_filled


class Scale(NamedTuple):
    """Maps a value to ``(value - centre) / divisor``."""

    centre: float = 0.0
    divisor: float = 1.0


# A function fitting one scale per feature, or an MLlib estimator with ``inputCol``/``outputCol``.
Scaler = Callable[[DataFrame, Sequence[str]], Mapping[str, Scale]] | Estimator


def scaler_statistics(targets: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean, population standard deviation and divisor of each feature.

    A constant feature gets a divisor of 1, so a control with a different value stays at a nonzero
    distance. Returns no rows if ``targets`` is empty.
    """
    summary = _summarise_features(targets, features)
    is_constant = col("least") == col("greatest")
    return summary.select(
        "feature",
        "n_targets",
        when(is_constant, col("least")).otherwise(col("mean")).alias("target_mean"),
        when(is_constant, 0.0).otherwise(col("deviation")).alias("target_std"),
        when(is_constant, 1.0).otherwise(col("deviation")).alias("divisor"),
    )


def standard_scaler(targets: DataFrame, features: Sequence[str]) -> dict[str, Scale]:
    """Fit scales that give the targets mean 0 and population standard deviation 1."""
    rows = scaler_statistics(targets, features).collect()
    return {row.feature: Scale(row.target_mean, row.divisor) for row in rows}


def range_scaler(targets: DataFrame, features: Sequence[str]) -> dict[str, Scale]:
    """Fit min-max scales that map the targets to [0, 1], without clipping out-of-range values."""
    rows = _summarise_features(targets, features).collect()
    return {
        row.feature: Scale(row.least, row.greatest - row.least or 1.0) for row in rows
    }


def standardize(
    df: DataFrame, reference_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Z-score ``df`` using the statistics of ``reference_df``; return no rows if that is empty."""
    scales = standard_scaler(reference_df, features)
    scaled = df.withColumns({name: _scale_feature(name, scales) for name in features})
    return scaled if scales else scaled.filter(lit(False))


def scaled_points(
    targets: DataFrame,
    controls: DataFrame,
    features: Sequence[str],
    scaler: Scaler | None,
    key: str = CUSTOMER_KEY,
) -> tuple[DataFrame, DataFrame]:
    """Convert both sides to points using a scaler fitted on the targets; ``None`` skips scaling."""
    dfs = targets, controls
    if scaler is None:
        return tuple(as_points(df, features, key) for df in dfs)
    if isinstance(scaler, Estimator):
        unscaled_dfs = [
            as_points(df, features, key).withColumn("vector", array_to_vector("vector"))
            for df in dfs
        ]
        params = {scaler.inputCol: "vector", scaler.outputCol: "scaled"}
        model = scaler.fit(unscaled_dfs[0], params)
        vector = vector_to_array("scaled").alias("vector")
        return tuple(model.transform(df).select("id", vector) for df in unscaled_dfs)
    scales = scaler(targets, features)
    point_cols = alias_columns(
        {
            "id": col(key),
            "vector": array(*[_scale_feature(f, scales) for f in features]),
        }
    )
    return tuple(df.filter(col(key).isNotNull()).select(*point_cols) for df in dfs)


def _scale_feature(feature: str, scales: Mapping[str, Scale]) -> Column:
    centre, divisor = scales.get(feature, Scale())
    return (zero_filled(feature) - centre) / divisor


def _summarise_features(targets: DataFrame, features: Sequence[str]) -> DataFrame:
    unpivoted = targets.select(
        stack_rows({"feature": f, "value": zero_filled(f)} for f in features)
    )
    return unpivoted.groupBy("feature").agg(
        count("*").alias("n_targets"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("deviation"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )

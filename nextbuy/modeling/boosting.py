"""The purchase model: class-weighted stochastic gradient boosting with logistic loss."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
    xxhash64,
)

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, BoostingSettings
from nextbuy.functions.levels import threshold_score
from nextbuy.functions.rows import array_literal, create_literal_df
from nextbuy.modeling import expressions
from nextbuy.modeling.growing import FinishCallback, Fit, grow
from nextbuy.modeling.trees import NODE
from nextbuy.operators.feature_tables import FeatureLayout
from nextbuy.sources import folders
from nextbuy.workspace import materialize

logger = logging.getLogger(__name__)

_MODEL_FILE = "model.json"

# Present in versions that were compared against an earlier one; records which version is active.
COMPARISON_FILE = "contest.json"


class MissingClassError(ValueError):
    """A class has too few training rows. ``only_label`` is a label that is present, if any."""

    def __init__(self, n_negative: int, n_positive: int, min_rows: int = 1) -> None:
        super().__init__(
            f"at least {min_rows} training row(s) of each class needed, but {n_negative} have "
            f"label 0 and {n_positive} have label 1"
        )
        self.only_label = 1 if n_positive else 0 if n_negative else None


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, validated and materialized once in the schema used for tree training."""

    rows: DataFrame
    layout: FeatureLayout
    n_negative: int
    n_positive: int

    @classmethod
    def of(
        cls, table: DataFrame, layout: FeatureLayout, key: str = CUSTOMER_KEY
    ) -> TrainingSet:
        label = col("label")
        training_df = materialize(
            table.select(
                xxhash64(key).alias("key_hash"),
                when(label.isin(0, 1), label.cast("int")).alias("label"),
                (col("fold") if "fold" in table.columns else lit(0)).alias("fold"),
                layout.values_with_gaps().alias("values"),
            )
        )
        n_rows, n_negative, n_positive = training_df.agg(
            count("*"), count_if(label == 0), count_if(label == 1)
        ).first()
        if n_rows != n_negative + n_positive:
            raise ValueError("every training label must be 0 or 1")
        return cls(training_df, layout, n_negative, n_positive)

    def require_of_each_class(self, min_rows: int) -> None:
        if min(self.n_negative, self.n_positive) < min_rows:
            raise MissingClassError(self.n_negative, self.n_positive, min_rows)

    def fit(self, fits: Sequence[Fit]) -> list[PurchaseModel]:
        """Train one model per fit, sharing passes over the data."""

        def build_models(trees_by_fit: Mapping[Fit, np.ndarray]) -> list[PurchaseModel]:
            return [
                PurchaseModel(trees, self.layout, fit.settings)
                for fit, trees in trees_by_fit.items()
            ]

        return self.grow(fits, build_models)

    def grow(self, fits: Sequence[Fit], on_finish: FinishCallback) -> list:
        """Train each fit's trees and return the ``on_finish`` results, not retaining the trees."""
        n_rows = self.n_negative + self.n_positive
        return grow(self.rows, n_rows, len(self.layout.features), fits, on_finish)


@dataclass(frozen=True, eq=False)
class PurchaseModel:
    """Fitted trees with their feature order, hyperparameters and training-time flow parameters."""

    trees: np.ndarray
    layout: FeatureLayout
    settings: BoostingSettings
    fitted_with: Mapping[str, object] = field(default_factory=dict)

    def predict_probability(self, table: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, as a native column expression."""
        log_odds = expressions.leaf_sum(
            self.trees, self.layout.features, self.trees["value"]
        )
        return table.withColumn("score", expressions.probability(log_odds))

    def predict_class(
        self, table: DataFrame, threshold: float = DEFAULTS.threshold
    ) -> DataFrame:
        """Add ``score`` and ``prediction``, which is 1 for scores strictly above the threshold."""
        scored = self.predict_probability(table)
        return scored.withColumn("prediction", threshold_score(col("score"), threshold))

    def predict_by_stage(self, table: DataFrame, stages: list[int]) -> DataFrame:
        """Score each row with the first ``n_trees`` trees, once per tree count in ``stages``."""
        leaf_values = expressions.leaf_array(
            self.trees, self.layout.features, self.trees["value"]
        )
        log_odds = aggregate(
            F.slice("_steps", 1, "n_trees"), lit(0.0), lambda acc, x: acc + x
        )
        return (
            table.withColumn("_steps", leaf_values)
            .withColumn("n_trees", explode(array_literal(stages, "int")))
            .withColumn("score", expressions.probability(log_odds))
            .drop("_steps")
        )

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's split count, share of total gain and rank by split count."""
        names = self.layout.features
        splits = self.trees[self.trees["feature"] >= 0]
        n_splits = np.bincount(splits["feature"], minlength=len(names)).tolist()
        gains = np.bincount(splits["feature"], splits["gain"], len(names)).tolist()
        ranked = sorted(range(len(names)), key=lambda i: (-n_splits[i], names[i]))
        rows = (
            {
                "feature": names[i],
                "n_splits": lit(n_splits[i]).cast("bigint"),
                "gain_share": gains[i] / (sum(gains) or 1),
                "importance_rank": rank,
            }
            for rank, i in enumerate(ranked, start=1)
        )
        return create_literal_df(spark, rows)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this model to ``folder`` as the new active version, keeping earlier versions."""
        path = f"{folder}/{folders.next_version_name(spark, folder)}"
        self.write(spark, path)
        folders.mark_complete(spark, path)

    def write(self, spark: SparkSession, version_path: str) -> None:
        """Write the model to a version folder, which is uncommitted until marked complete."""
        content = asdict(self) | {"trees": self.trees.tolist()}
        folders.write_json(spark, f"{version_path}/{_MODEL_FILE}", content)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: str | None = None
    ) -> PurchaseModel:
        """Load the given model version from ``folder``, defaulting to the active version."""
        version = version or get_active_version(spark, folder)
        saved = version and folders.read_json(
            spark, f"{folder}/{version}/{_MODEL_FILE}"
        )
        if not saved:
            raise FileNotFoundError(f"{folder} holds no saved model")
        trees = np.array([list(map(tuple, tree)) for tree in saved["trees"]], NODE)
        layout = FeatureLayout(
            **{attr: tuple(names) for attr, names in saved["layout"].items()}
        )
        return cls(
            trees, layout, BoostingSettings(**saved["settings"]), saved["fitted_with"]
        )


def get_active_version(spark: SparkSession, folder: str) -> str | None:
    """Return the name of the latest complete version, or the earlier one it failed to replace."""
    latest_path = folders.get_latest_complete_version(spark, folder)
    if latest_path is None:
        return None
    comparison = folders.read_json(spark, f"{latest_path}/{COMPARISON_FILE}")
    return comparison["in_use"] if comparison else latest_path.rpartition("/")[2]


def train_boosted_trees(
    table: DataFrame,
    layout: FeatureLayout,
    settings: BoostingSettings = DEFAULTS.boosting,
    key: str = CUSTOMER_KEY,
) -> PurchaseModel:
    """Train a model to predict ``label``; raise if the table is empty or has only one class."""
    training = TrainingSet.of(table.drop("fold"), layout, key)
    training.require_of_each_class(1)
    logger.info(
        "fitting on %d buyers and %d others", training.n_positive, training.n_negative
    )
    [model] = training.fit([Fit(settings)])
    return model

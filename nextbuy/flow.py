"""The propensity flow: raw tables, feature tables, matched cohorts, model, predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, FlowConfig
from nextbuy.matching.cohorts import (
    TRAINING,
    match_pairs,
    matched_cohorts,
    split_targets_and_controls,
)
from nextbuy.modeling.boosting import PurchaseModel, train_boosted_trees
from nextbuy.operators import feature_tables, snapshots
from nextbuy.operators.feature_tables import FeatureLayout
from nextbuy.operators.joins import fill_template
from nextbuy.operators.profiles import prior_activity_features, profile_features
from nextbuy.operators.quality import require_unique_keys
from nextbuy.sources import folders
from nextbuy.sources.schemas import CUSTOMER_TABLES
from nextbuy.sources.tables import DataDir, read_tables, get_common_bucket_count
from nextbuy.workspace import materialize, stored_by

# Parameters that define a model's features and label. They must match on reuse; cutoffs may differ.
_MODEL_COMPATIBILITY_FIELDS = (
    "product",
    "observation_start",
    "tenure_day",
    "lookback_days",
    "bucket_days",
    "horizon_days",
)


@dataclass(frozen=True)
class PropensityFlow:
    """A single run of the propensity flow. Steps are computed lazily and cached.

    If ``model_dir`` is set, the flow loads that model instead of training one. If all three
    customer tables are bucketed into ``n_buckets``, joins shuffle only the aggregated event log.
    """

    profiles: DataFrame
    recent: DataFrame
    targets: DataFrame
    events: DataFrame
    config: FlowConfig = DEFAULTS
    model_dir: str | None = None
    stored_snapshots: DataFrame | None = None
    n_buckets: int | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: DataDir,
        config: FlowConfig = DEFAULTS,
        model_dir: str | None = None,
    ) -> PropensityFlow:
        """Create a flow from ``data_dir``; raise on null or duplicate keys in a customer table."""
        table_names = [
            "cust_profiles",
            "recent_activity",
            "target_list",
            config.log.table,
        ]
        tables = read_tables(spark, data_dir, table_names, config.text_keys)
        n_buckets = get_common_bucket_count(spark, data_dir, CUSTOMER_TABLES)
        # Validate bucketed tables one at a time to avoid a shuffle.
        for batch in zip(CUSTOMER_TABLES) if n_buckets else [CUSTOMER_TABLES]:
            require_unique_keys({name: tables[name] for name in batch})
        return cls(*tables.values(), config, model_dir, n_buckets=n_buckets)

    def with_one_log_scan(self) -> PropensityFlow:
        """Aggregate the event log at both cutoffs in one scan, for runs that train and score."""
        if self.model_dir:
            return self
        return replace(
            self, stored_snapshots=materialize(self._snapshots(self.config.cutoffs))
        )

    @cached_property
    def static_parts(self) -> tuple[DataFrame, DataFrame]:
        """The profile and prior-activity features, which are the same at every cutoff."""
        return (
            profile_features(self.profiles, self.config.tenure_day),
            prior_activity_features(self.recent, as_of=self.config.observation_start),
        )

    def snapshot(self, cutoff: int) -> DataFrame:
        """Return the event log features and label at a cutoff."""
        df = (
            self.stored_snapshots
            if self._is_stored(cutoff)
            else self._snapshots([cutoff])
        )
        return self._beside_customers(df.filter(col("cutoff") == cutoff).drop("cutoff"))

    def customers_at(self, cutoff: int) -> DataFrame:
        """Return ``is_target``, features and label for every known customer at a cutoff."""
        feature_dfs = *self.static_parts, self.snapshot(cutoff)
        is_bucketed = self.n_buckets is not None
        return feature_tables.training_table(
            self.targets, *feature_dfs, self.config, is_bucketed
        )

    def targets_at(self, cutoff: int) -> DataFrame:
        """Return target customers' features at a cutoff; only the lookback window is needed."""
        config = self.config
        if self._is_stored(cutoff):
            snapshot_df = self.snapshot(cutoff)
        else:
            snapshot_df = snapshots.active_snapshot(
                self.events, cutoff, config.log, config.windows
            )
            snapshot_df = self._beside_customers(snapshot_df)
        return feature_tables.scoring_table(
            self.targets, *self.static_parts, snapshot_df, config
        )

    @cached_property
    def training_table(self) -> DataFrame:
        """Training data, partitioned by ``is_target`` as most steps read only targets or controls."""
        df = self.customers_at(self.config.training_cutoff)
        return stored_by(df, feature_tables.IS_TARGET).select(df.columns)

    @cached_property
    def scoring_table(self) -> DataFrame:
        return self.targets_at(self.config.scoring_cutoff)

    @cached_property
    def layout(self) -> FeatureLayout:
        return FeatureLayout.of(self.training_table, self.config)

    @property
    def matching_features(self) -> list[str]:
        """All features except exact tenure, since matching uses binned tenure instead."""
        return [name for name in self.layout.features if name != "tenure_years"]

    @cached_property
    def pairs(self) -> DataFrame:
        return match_pairs(
            *split_targets_and_controls(self.training_table), self.matching_features
        )

    @cached_property
    def cohorts(self) -> DataFrame:
        return materialize(matched_cohorts(self.training_table, self.pairs))

    def cohort(self, name: str) -> DataFrame:
        return self.cohorts.filter(col("cohort") == name)

    @cached_property
    def model(self) -> PurchaseModel:
        """Load or train the model; raise if a saved model has incompatible features or labels."""
        if self.model_dir:
            model = PurchaseModel.load(self.targets.sparkSession, self.model_dir)
            self.require_same_meaning(model, self.model_dir)
            return model
        model = train_boosted_trees(
            self.cohort(TRAINING), self.layout, self.config.boosting
        )
        training_params = self.config.parameters(
            *_MODEL_COMPATIBILITY_FIELDS, "training_cutoff"
        )
        return replace(model, fitted_with=training_params)

    def require_same_meaning(self, model: PurchaseModel, folder: str) -> None:
        """Raise if the model's feature or label definitions differ from this flow's."""
        expected = self.config.parameters(*_MODEL_COMPATIBILITY_FIELDS)
        folders.require_matching_parameters(
            f"the model in {folder}", model.fitted_with, expected
        )

    def one_horizon_earlier(self) -> PropensityFlow:
        """Return a backtest flow that scores at the training cutoff, using no later purchases."""
        cutoff = self.config.training_cutoff
        horizon = self.config.windows.horizon_days
        config = replace(
            self.config, training_cutoff=cutoff - horizon, scoring_cutoff=cutoff
        )
        return replace(self, config=config, stored_snapshots=None)

    def with_saved_model(self, folder: str) -> PropensityFlow:
        """Return a flow that uses the saved model in ``model_dir``, falling back to ``folder``.

        If ``model_dir`` is unset and ``folder`` has no model, one is trained and saved there.
        """
        spark = self.targets.sparkSession
        if not self.model_dir and not folders.get_latest_complete_version(
            spark, folder
        ):
            self.model.save(spark, folder)
        return replace(self, model_dir=self.model_dir or folder)

    def predictions(self) -> DataFrame:
        """Return each target customer's score and prediction at the scoring cutoff."""
        scored_df = self.model.predict_class(self.scoring_table, self.config.threshold)
        return scored_df.select(CUSTOMER_KEY, "score", "prediction")

    def submission(self) -> DataFrame:
        """Return the target list with this product's column set to the predictions."""
        column = template_column(self.config.product)
        return fill_template(
            self.targets, self.predictions(), column, self.config.threshold
        )

    def _beside_customers(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the customer tables if they are bucketed.

        Without this, Spark might shuffle the bucketed tables to match the partitioning of ``df``.
        """
        return df.repartition(self.n_buckets, CUSTOMER_KEY) if self.n_buckets else df

    def _is_stored(self, cutoff: int) -> bool:
        return self.stored_snapshots is not None and cutoff in self.config.cutoffs

    def _snapshots(self, cutoffs: Sequence[int]) -> DataFrame:
        log = self.config.log
        windows = self.config.windows
        return snapshots.snapshot_features(
            self.events, cutoffs, max(cutoffs), log, windows
        )


def template_column(product: str) -> str:
    """Return the name of the product's purchase indicator column in the target list."""
    return f"{product}_ind"

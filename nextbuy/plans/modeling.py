"""Jobs that fit, compare and tune purchase models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, FlowConfig
from nextbuy.flow import PropensityFlow
from nextbuy.matching.cohorts import TRAINING, split_targets_and_controls
from nextbuy.modeling import boosting
from nextbuy.modeling.tuning import SEARCH_SPACE, CrossValidation, SearchResult
from nextbuy.operators import metrics
from nextbuy.operators.joins import union_all
from nextbuy.session import run_concurrently
from nextbuy.sources.tables import DataDir
from nextbuy.workspace import materialize, resolve_output_folder

# Eight hyperparameter combinations around the defaults.
SMALL_GRID = {"n_trees": (30, 50), "max_depth": (2, 3), "positive_weight": (2, 3)}


def train_boosted_trees(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit the purchase model on the matched controls, save it and score both cohorts."""
    flow = PropensityFlow.read(spark, data_dir, config)
    flow.model.save(spark, resolve_output_folder(spark, model_dir, "model"))
    return flow.model.predict_probability(flow.cohorts).select(
        CUSTOMER_KEY, "cohort", "label", "score"
    )


def matched_vs_all_controls(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Compare models fitted on matched controls and on all controls by scoring the targets."""
    flow = PropensityFlow.read(spark, data_dir, config)
    targets, controls = split_targets_and_controls(flow.training_table)

    def fit_and_score(fitted_on: str) -> DataFrame:
        training_data = flow.cohort(TRAINING) if fitted_on == "matched" else controls
        model = boosting.train_boosted_trees(
            training_data, flow.layout, config.boosting
        )
        columns = (
            lit(fitted_on).alias("fitted_on"),
            CUSTOMER_KEY,
            "label",
            "score",
            "prediction",
        )
        return model.predict_class(targets, config.threshold).select(
            *columns, _size(training_data)
        )

    predictions = union_all(
        run_concurrently(spark, fit_and_score, ["matched", "all_controls"])
    )
    return metrics.with_f1(materialize(predictions), "fitted_on").drop("prediction")


def out_of_time_backtest(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Run the pipeline one horizon earlier and return its predictions with out-of-time labels."""
    flow = (
        PropensityFlow.read(spark, data_dir, config)
        .one_horizon_earlier()
        .with_one_log_scan()
    )
    targets, _ = split_targets_and_controls(flow.customers_at(config.training_cutoff))
    predictions = flow.model.predict_class(targets, config.threshold)
    return predictions.select(
        CUSTOMER_KEY, "label", "score", "prediction", _size(flow.cohort(TRAINING))
    )


def cross_validate_model(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    n_folds: int = 5,
) -> DataFrame:
    """Return each training customer's out-of-fold score from stratified cross-validation."""
    return _build_cross_validation(spark, data_dir, config, n_folds).held_out_scores(
        config.boosting
    )


def random_search(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
    space: Mapping[str, Sequence] = SEARCH_SPACE,
    n_settings: int = 30,
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate randomly sampled hyperparameters, then refit and save the best model."""
    cv = _build_cross_validation(spark, data_dir, config, n_folds)
    return _save_best_model(
        spark, cv.random_search(space, n_settings, config.boosting), model_dir
    )


def grid_search(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
    space: Mapping[str, Sequence] = SEARCH_SPACE,
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate the full hyperparameter grid, then refit and save the best model."""
    cv = _build_cross_validation(spark, data_dir, config, n_folds)
    return _save_best_model(spark, cv.grid_search(space, config.boosting), model_dir)


def short_grid_search(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Run a quick grid search over eight hyperparameter combinations around the defaults."""
    return grid_search(spark, data_dir, config, model_dir, SMALL_GRID)


def _size(training_data: DataFrame) -> Column:
    return lit(training_data.count()).cast("bigint").alias("n_train")


def _build_cross_validation(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig, n_folds: int
) -> CrossValidation:
    flow = PropensityFlow.read(spark, data_dir, config)
    return CrossValidation.of(
        flow.cohort(TRAINING), flow.layout, n_folds, config.threshold
    )


def _save_best_model(
    spark: SparkSession, result: SearchResult, model_dir: str | None
) -> DataFrame:
    result.best_model.save(spark, resolve_output_folder(spark, model_dir, "model"))
    return result.report

"""Jobs that evaluate a model on the matched cohorts at the training cutoff.

If ``model_dir`` is set, they evaluate the saved model; otherwise they first fit the configured one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import DEFAULTS, FlowConfig
from nextbuy.flow import PropensityFlow
from nextbuy.matching.cohorts import split_targets_and_controls
from nextbuy.operators import metrics
from nextbuy.sources.tables import DataDir


def model_evaluation_report(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the model's confusion matrix and metrics on the training cohort and the targets."""
    flow = PropensityFlow.read(spark, data_dir, config, model_dir)
    scored = flow.model.predict_probability(flow.cohorts)
    return metrics.evaluation_report(scored, threshold=config.threshold)


def model_classification_report(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Report precision, recall, F1 and support for each cohort, by class and as three averages."""
    flow = PropensityFlow.read(spark, data_dir, config, model_dir)
    predictions = flow.model.predict_class(flow.cohorts, config.threshold)
    return metrics.classification_report(predictions, by=["cohort"])


def model_threshold_sweep(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the model on the targets at each threshold, to tune the decision threshold."""
    flow = PropensityFlow.read(spark, data_dir, config, model_dir)
    return metrics.threshold_sweep(_scored_targets(flow))


def model_score_lift(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Report the buyers captured in each score decile of the targets, highest scores first."""
    flow = PropensityFlow.read(spark, data_dir, config, model_dir)
    return metrics.score_band_lift(_scored_targets(flow))


def feature_importance(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank features by split count and report their share of the total gain."""
    return PropensityFlow.read(
        spark, data_dir, config, model_dir
    ).model.feature_importance(spark)


def boosting_curve(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute loss and F1 on both cohorts per boosting iteration, to show where they plateau."""
    flow = PropensityFlow.read(spark, data_dir, config, model_dir)
    settings = flow.model.settings
    staged_predictions = flow.model.predict_by_stage(
        flow.cohorts, list(range(1, settings.n_trees + 1))
    )
    group_columns = ["cohort", "n_trees"]
    return metrics.loss_curve(
        staged_predictions, group_columns, settings.positive_weight, config.threshold
    )


def _scored_targets(flow: PropensityFlow) -> DataFrame:
    targets, _ = split_targets_and_controls(flow.training_table)
    return flow.model.predict_probability(targets)

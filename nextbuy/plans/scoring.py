"""Jobs that score purchase propensity. Pass ``model_dir`` to use a saved model without training."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, PRODUCTS, FlowConfig
from nextbuy.flow import PropensityFlow, template_column
from nextbuy.functions.levels import threshold_score
from nextbuy.matching.cohorts import TRAINING, VALIDATION, split_targets_and_controls
from nextbuy.modeling.boosting import MissingClassError
from nextbuy.modeling.calibration import Calibration
from nextbuy.modeling.explaining import explain_scores
from nextbuy.operators.feature_tables import IS_TARGET
from nextbuy.operators.joins import attach_predictions, union_all
from nextbuy.operators.metrics import count_while_writing
from nextbuy.operators.ranking import with_rank
from nextbuy.session import run_concurrently
from nextbuy.sources.csv_files import publish_csv, sink_csv
from nextbuy.sources.tables import DataDir, read_log
from nextbuy.workspace import (
    materialize,
    resolve_output_folder,
    new_scratch_folder,
    stored_by,
)

logger = logging.getLogger(__name__)


def propensity_submission(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end and write the target list with its predictions as CSV."""
    flow = PropensityFlow.read(spark, data_dir, config, model_dir).with_one_log_scan()
    publish = partial(
        publish_csv, folder=resolve_output_folder(spark, output, "submission")
    )
    prediction_col = template_column(config.product)
    submission, n_buyers = count_while_writing(
        flow.submission(), publish, prediction_col
    )
    logger.info("%d customers are predicted to buy", n_buyers)
    return submission


def score_targets(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each target's purchase probability and predicted class using a saved model."""
    flow = PropensityFlow.read(spark, data_dir, config, model_dir).with_one_log_scan()
    flow = flow.with_saved_model(new_scratch_folder(spark, "model"))
    predictions, n_buyers = count_while_writing(flow.predictions(), stored_by)
    return predictions.withColumn("n_predicted_buyers", lit(n_buyers).cast("bigint"))


def score_customer_base(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all known customers at the scoring cutoff and rank them by descending score."""
    flow = PropensityFlow.read(spark, data_dir, config, model_dir).with_one_log_scan()
    predictions = flow.model.predict_class(
        flow.customers_at(config.scoring_cutoff), config.threshold
    )
    scores = materialize(
        predictions.select(CUSTOMER_KEY, IS_TARGET, "score", "prediction")
    )
    return with_rank(scores, [desc("score"), CUSTOMER_KEY], "score_rank")


def calibrated_buyer_forecast(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each target's calibrated purchase probability and the expected number of buyers.

    The positive class is upweighted in training, so raw scores overestimate the probability.
    They are calibrated against the targets' observed purchase rates after the training cutoff.
    """
    flow = PropensityFlow.read(spark, data_dir, config, model_dir).with_one_log_scan()
    targets, _ = split_targets_and_controls(flow.training_table)
    validation_scores = flow.model.predict_probability(targets)
    validation_scores = validation_scores.select(
        CUSTOMER_KEY, "label", col("score").alias("validation_score")
    )
    scores = materialize(
        validation_scores.join(flow.predictions().drop("prediction"), CUSTOMER_KEY)
    )
    calibration = Calibration.fit(scores, "validation_score")
    forecast = scores.select(
        *validation_scores.columns,
        calibration.rate("validation_score").alias("fitted_rate"),
        "score",
        calibration.rate("score").alias("buy_probability"),
    )
    # Decimal addition is exact, so the total does not depend on row order.
    [expected_buyers] = forecast.agg(
        F.sum(col("buy_probability").cast("decimal(19, 18)"))
    ).first()
    return forecast.withColumn("expected_buyers", lit(float(expected_buyers or 0)))


def explain_target_scores(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute feature contributions to target scores, with the training cohort as the baseline."""
    flow = PropensityFlow.read(spark, data_dir, config, model_dir).with_one_log_scan()
    return explain_scores(flow.model, flow.scoring_table, flow.cohort(TRAINING))


def all_product_submission(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run the pipeline per product and write the target list with all four predictions as CSV."""
    base_flow = PropensityFlow.read(spark, data_dir, config)

    def score_product(product: str) -> DataFrame:
        product_config = replace(config, product=product)
        flow = replace(
            base_flow,
            events=read_log(spark, data_dir, product_config),
            config=product_config,
        )
        return materialize(_scores_at_both_cutoffs(flow.with_one_log_scan()))

    scores = union_all(run_concurrently(spark, score_product, PRODUCTS))
    predictions = (
        scores.groupBy(CUSTOMER_KEY).pivot("product", PRODUCTS).max("prediction")
    )
    column_mapping = {product: template_column(product) for product in PRODUCTS}
    submission = attach_predictions(
        base_flow.targets, predictions.withColumnsRenamed(column_mapping)
    )
    sink_csv(submission, resolve_output_folder(spark, output, "submission"))
    return scores


def _scores_at_both_cutoffs(flow: PropensityFlow) -> DataFrame:
    """Score the targets at the training and scoring cutoffs.

    Training data for a rarely bought product may contain only one class, or be empty. All scores
    then fall back to that class's label, or to 0 if there is none.
    """
    try:
        predict_scores = flow.model.predict_probability
    except MissingClassError as error:
        logger.warning("no model for %s: %s", flow.config.product, error)
        fallback_score = lit(float(error.only_label or 0))

        def predict_scores(df: DataFrame) -> DataFrame:
            return df.withColumn("score", fallback_score)

    validation_scores = predict_scores(flow.cohort(VALIDATION)).withColumnRenamed(
        "score", "validation_score"
    )
    return validation_scores.join(
        predict_scores(flow.scoring_table).select(CUSTOMER_KEY, "score"), CUSTOMER_KEY
    ).select(
        lit(flow.config.product).alias("product"),
        CUSTOMER_KEY,
        "label",
        "validation_score",
        "score",
        threshold_score(col("score"), flow.config.threshold).alias("prediction"),
    )

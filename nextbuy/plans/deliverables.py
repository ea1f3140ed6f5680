"""Jobs that write a submission and its accompanying reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, PRODUCTS, TRUST_LOG, FlowConfig
from nextbuy.flow import PropensityFlow, template_column
from nextbuy.functions.rows import create_literal_df, alias_columns, stack_rows
from nextbuy.matching.cohorts import split_targets_and_controls
from nextbuy.modeling.boosting import PurchaseModel
from nextbuy.modeling.contests import ROLES, ModelComparison, with_scores
from nextbuy.operators import metrics, snapshots
from nextbuy.operators.joins import (
    attach_predictions,
    fill_template,
    left_join_all,
    union_all,
)
from nextbuy.operators.profiles import last_day_column
from nextbuy.operators.quality import require_unique_keys
from nextbuy.sources.csv_files import publish_csv, sink_csv
from nextbuy.sources.csv_lines import LineStore
from nextbuy.sources.score_files import REJECTION_REASON_COLUMN, read_scores
from nextbuy.sources.tables import DataDir, Inputs, locate_table, read_table
from nextbuy.sources.upload_file import Template
from nextbuy.workspace import materialize, resolve_output_folder


def submission_with_reports(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the submission, model and reports, matching cohorts and fitting only once.

    Writes the CSV folders ``submission``, ``summary``, ``importance`` and ``evaluation`` under
    ``output``, then saves a new model version in ``model``. A rerun replaces them all. Returns
    every numeric value in the CSV files in long format, keyed by report, item and measure.
    """
    output_dir = resolve_output_folder(spark, output, "submission")
    prediction_column = template_column(config.product)
    flow = PropensityFlow.read(spark, data_dir, config).with_one_log_scan()
    scored_df = flow.model.predict_probability(flow.cohorts)
    report_df = metrics.evaluation_report(scored_df, threshold=config.threshold)

    publish = partial(publish_csv, folder=f"{output_dir}/submission")
    submission_df, n_buyers = metrics.count_while_writing(
        flow.submission(), publish, prediction_column
    )
    totals = {"n_predicted_buyers": n_buyers}
    summary_df = publish_csv(
        create_literal_df(spark, [totals]), f"{output_dir}/summary"
    )
    importance_df = publish_csv(
        flow.model.feature_importance(spark), f"{output_dir}/importance"
    )
    evaluation_df = publish_csv(report_df, f"{output_dir}/evaluation")
    flow.model.save(spark, f"{output_dir}/model")
    return union_all(
        [
            _unpivot_measures(
                "submission", submission_df, col(CUSTOMER_KEY), [prediction_column]
            ),
            _unpivot_measures("summary", summary_df, lit("all"), summary_df.columns),
            _unpivot_measures(
                "importance", importance_df, col("feature"), importance_df.columns[1:]
            ),
            _unpivot_measures(
                "evaluation", evaluation_df, col("cohort"), evaluation_df.columns[1:]
            ),
        ]
    )


def upload_file(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    file: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the full flow on extracts with custom column names and write one CSV file for upload.

    The four last-day columns of ``recent_activity`` are mapped by position: cards, foreign
    exchange, loans and trusts. Any existing output file is overwritten. The output preserves the
    target list's header, text and row order, filling in only the product's column. Returns the
    lines of the written file.
    """
    last_day_columns = {"recent_activity": list(map(last_day_column, PRODUCTS))}
    inputs = replace(Inputs.of(data_dir), in_order=last_day_columns)
    flow = PropensityFlow.read(spark, inputs, config, model_dir).with_one_log_scan()
    prediction_expr = col("prediction").alias(template_column(config.product))
    predictions_df = flow.predictions().select(CUSTOMER_KEY, prediction_expr)
    template = Template.read(spark, locate_table(spark, inputs, "target_list"))
    file = file or f"{resolve_output_folder(spark, None, 'submission')}/submission.csv"
    template.write_filled(predictions_df, file)
    return template.lines_of(file, predictions_df.schema)


def model_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain at the training cutoff, select the better model, and write its submission.

    The incumbent in ``model_dir`` and the challenger are compared by F1 on the target customers,
    who are held out from both fits. Both models remain in the folder, and other jobs load the
    winner from it. A rerun for the same cutoff skips training and reuses the decision. Without
    ``model_dir``, the incumbent is first fitted one horizon earlier.
    """
    flow = PropensityFlow.read(spark, data_dir, config).with_one_log_scan()
    model_path = resolve_output_folder(spark, model_dir, "model")
    prediction_column = template_column(config.product)
    if not model_dir:
        flow.one_horizon_earlier().model.save(spark, model_path)
    flow.require_same_meaning(PurchaseModel.load(spark, model_path), model_path)
    targets_df, _ = split_targets_and_controls(flow.training_table)
    comparison = ModelComparison.held_at(spark, model_path, config.training_cutoff)
    comparison = comparison or ModelComparison.hold(
        model_path, flow.model, targets_df, config.threshold
    )

    models = comparison.models(spark, model_path)
    f1_scores = {f"{role}_f1": comparison.entrants[role].f1 for role in ROLES}
    evaluation_df = with_scores(targets_df, models).select(
        CUSTOMER_KEY,
        "label",
        *[f"{role}_score" for role in ROLES],
        *alias_columns(f1_scores),
    )
    scored_df = models[comparison.winner].predict_class(
        flow.scoring_table, config.threshold
    )
    predictions_df = scored_df.select(
        CUSTOMER_KEY,
        lit(comparison.winner).alias("chosen"),
        "score",
        col("prediction").alias(prediction_column),
    )
    refreshed_df = materialize(evaluation_df.join(predictions_df, CUSTOMER_KEY))
    submission_df = attach_predictions(
        flow.targets, refreshed_df.select(CUSTOMER_KEY, prediction_column)
    )
    sink_csv(submission_df, resolve_output_folder(spark, output, "submission"))
    return refreshed_df


def submit_scores(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    key_column: str = CUSTOMER_KEY,
    score_column: str = "score",
    label_column: str = "label",
) -> DataFrame:
    """Fill the target list from a user-supplied ``scores`` table and evaluate any labelled scores.

    Rows without a customer key or a score from 0 to 1 are quarantined; duplicate keys among the
    accepted rows fail the job. Writes the CSV folders ``submission``, ``quarantine``, ``summary``
    and ``evaluation`` under ``output``. Returns the numeric values in long format, keyed by
    report, item and measure.
    """
    output_dir = resolve_output_folder(spark, output, "submission")
    prediction_column = template_column(config.product)
    template_df = read_table(spark, data_dir, "target_list", config.text_keys)
    column_names = (key_column, score_column, label_column)
    key_type = template_df.schema[CUSTOMER_KEY].dataType
    scores_df = materialize(
        read_scores(
            spark, locate_table(spark, data_dir, "scores"), *column_names, key_type
        )
    )
    is_accepted = col(REJECTION_REASON_COLUMN).isNull()
    accepted_df = scores_df.filter(is_accepted).select(CUSTOMER_KEY, "score", "label")
    require_unique_keys({"scores": accepted_df, "target_list": template_df})

    targets_df = template_df.select(CUSTOMER_KEY, lit("target").alias("cohort"))
    labelled_df = (
        accepted_df.dropna()
        .join(targets_df, CUSTOMER_KEY, "left")
        .fillna({"cohort": "control"})
    )
    report_df = metrics.evaluation_report(labelled_df, threshold=config.threshold)
    counts_df = scores_df.agg(
        count_if(is_accepted), count(REJECTION_REASON_COLUMN)
    ).toDF("n_accepted", "n_rejected")
    filled_df = fill_template(
        template_df, accepted_df, prediction_column, config.threshold
    )

    sink_csv(
        scores_df.filter(~is_accepted).select("given.*", REJECTION_REASON_COLUMN),
        f"{output_dir}/quarantine",
    )
    submission_df = publish_csv(filled_df, f"{output_dir}/submission")
    summary_df = publish_csv(counts_df, f"{output_dir}/summary")
    evaluation_df = publish_csv(report_df, f"{output_dir}/evaluation")
    return union_all(
        [
            _unpivot_measures(
                "submission", submission_df, col(CUSTOMER_KEY), [prediction_column]
            ),
            _unpivot_measures("summary", summary_df, lit("all"), summary_df.columns),
            _unpivot_measures(
                "evaluation", evaluation_df, col("cohort"), evaluation_df.columns[1:]
            ),
        ]
    )


def rescore_after_delivery(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Append raw branch CSV lines to the trust log and rebuild the submission with a saved model.

    Returns each target's updated features and score, and whether the prediction changed. The
    lines are persisted in ``output``, so later runs there ingest only unseen lines. Without
    ``model_dir``, the first run fits a model without the lines and also saves it in ``output``.
    """
    if config.log != TRUST_LOG:
        raise ValueError(
            f"branch lines hold trust purchases, not those of {config.product!r}"
        )
    output_dir = resolve_output_folder(spark, output, "rescoring")
    prediction_column = template_column(config.product)
    baseline_flow = PropensityFlow.read(
        spark, data_dir, config, model_dir
    ).with_one_log_scan()
    baseline_flow = baseline_flow.with_saved_model(f"{output_dir}/model")
    line_store = LineStore.extend(
        read_table(spark, data_dir, "trust_csv_lines"), f"{output_dir}/lines"
    )
    key_expr = col(CUSTOMER_KEY).cast(
        baseline_flow.events.schema[CUSTOMER_KEY].dataType
    )
    added_events_df = line_store.typed_table().withColumn(CUSTOMER_KEY, key_expr)
    updated_flow = replace(
        baseline_flow,
        events=union_all([baseline_flow.events, added_events_df]),
        stored_snapshots=None,
    )

    lookback_args = config.scoring_cutoff, config.log, config.windows
    added_counts_df = snapshots.lookback_totals(added_events_df, *lookback_args).select(
        CUSTOMER_KEY, "n_events"
    )
    baseline_df = baseline_flow.predictions().toDF(
        CUSTOMER_KEY, "score_before", "prediction_before"
    )
    scored_df = updated_flow.model.predict_class(
        updated_flow.scoring_table, config.threshold
    )
    rescored_df = materialize(
        left_join_all(scored_df, [baseline_df, added_counts_df]).select(
            CUSTOMER_KEY,
            coalesce("n_events", lit(0)).alias("n_added"),
            *snapshots.features_from_totals(*lookback_args),
            f"ever_{config.product}",
            "score_before",
            "score",
            col("prediction").alias(prediction_column),
            (col("prediction") != col("prediction_before")).alias("is_changed"),
        )
    )
    submission_df = attach_predictions(
        baseline_flow.targets, rescored_df.select(CUSTOMER_KEY, prediction_column)
    )
    sink_csv(submission_df, f"{output_dir}/submission")
    return rescored_df


def _unpivot_measures(
    report_name: str, table: DataFrame, item: Column, measures: Sequence[str]
) -> DataFrame:
    measure_rows = (
        {"measure": name, "measure_value": col(name).cast("double")}
        for name in measures
    )
    id_columns = lit(report_name).alias("report_name"), item.cast("string").alias(
        "item"
    )
    return table.select(*id_columns, stack_rows(measure_rows))

"""Jobs that read their log as a stream of Parquet or CSV files.

Each run processes the files that have arrived since the last run with the same ``output``, then
stops. Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep the job running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import DEFAULTS, FlowConfig
from nextbuy.flow import PropensityFlow
from nextbuy.operators.feature_tables import join_targets
from nextbuy.plans.loading import CLASSIFIED_LINES_SQL
from nextbuy.plans.snapshots import SNAPSHOT_FEATURES_SQL
from nextbuy.sources.tables import DataDir, read_table, stream_table
from nextbuy.streaming.features import LastPurchaseDay, LookbackFeatures, PeriodCounts
from nextbuy.streaming.ingest import LineIngest
from nextbuy.streaming.predictions import PredictionOutcomes, TargetScores
from nextbuy.workspace import resolve_output_folder


def stream_ingest_trust_csv(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest branch CSV lines as they arrive and return reconciliation counts per file."""
    job = LineIngest(spark, resolve_output_folder(spark, output, "branch-lines"))
    return job.run(stream_table(spark, data_dir, "trust_csv_lines"), every)


FILE_LINE_COUNTS_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) - count(body.line_text) AS n_skipped,
    count(body.line_text) - count(reason) AS n_accepted, count(reason) AS n_rejected,
    count(body.line_text) FILTER (reason IS NULL AND cust_no IS NULL) AS n_null_keys
FROM trust_csv_lines LEFT JOIN ({CLASSIFIED_LINES_SQL}) AS body USING (file_name, line_no)
GROUP BY file_name
"""


def stream_lookback_features(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each active customer's lookback features for the scoring cutoff."""
    job = LookbackFeatures(
        spark, resolve_output_folder(spark, output, "lookback"), config
    )
    return job.run(_stream_log(spark, data_dir, config), every)


ACTIVE_FEATURES_SQL = f"""
SELECT * EXCLUDE (cutoff, label) FROM ({SNAPSHOT_FEATURES_SQL}) WHERE cutoff = 9568 AND n_90d > 0
"""


def stream_period_counts(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count transactions and distinct buyers per period, separately for targets and controls."""
    targets = read_table(spark, data_dir, "target_list", config.text_keys)
    job = PeriodCounts(
        spark, resolve_output_folder(spark, output, "periods"), targets, config
    )
    return job.run(_stream_log(spark, data_dir, config), every)


PERIOD_COUNTS_SQL = """
SELECT period_start, cohort, count(*) AS n_txns,
    count(*) FILTER (NOT isnan(wm_txn_amt)) AS n_amounts, count(DISTINCT cust_no) AS n_customers,
    count(*) FILTER (load_dt > period_start::BIGINT + 29) AS n_late
FROM (
    SELECT *, (9448 + floor((txn_dt::BIGINT - 9448) / 30) * 30)::INT AS period_start,
        if(cust_no IN (SELECT cust_no FROM target_list), 'target', 'control') AS cohort
    FROM trust_txns
    WHERE cust_no IS NOT NULL AND txn_dt IS NOT NULL
)
GROUP BY period_start, cohort
"""


def stream_last_trust_day(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's last purchase day, seeded from ``recent_activity``."""
    recent_activity = read_table(spark, data_dir, "recent_activity", config.text_keys)
    job = LastPurchaseDay(
        spark, resolve_output_folder(spark, output, "last-day"), recent_activity, config
    )
    return job.run(_stream_log(spark, data_dir, config), every)


LAST_TRUST_DAY_SQL = """
SELECT cust_no, max(day) AS wm_recent_dt, coalesce(max(day) > 0, false)::INT AS had_wm,
    count(*) FILTER (is_new) AS n_new_txns
FROM (
    SELECT cust_no, wm_recent_dt AS day, false AS is_new FROM recent_activity
    UNION ALL
    SELECT cust_no, txn_dt, true FROM trust_txns
    WHERE cust_no IS NOT NULL AND txn_dt BETWEEN 1 AND 9568
)
GROUP BY cust_no
"""


def stream_score_targets(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rescore targets with a saved model whenever transactions change their features.

    Without ``model_dir``, the first run fits a model and saves it in ``output`` for later runs.
    """
    output = resolve_output_folder(spark, output, "scores")
    flow = PropensityFlow.read(spark, data_dir, config, model_dir)
    model = flow.with_saved_model(f"{output}/model").model
    static_features = join_targets(flow.targets, *flow.static_parts)
    job = TargetScores(spark, output, static_features, model, config)
    return job.run(_stream_log(spark, data_dir, config), every)


def stream_model_outcomes(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Evaluate a saved model's predictions at the training cutoff against incoming purchases.

    The predictions are frozen on the first run. Without ``model_dir``, that run fits a model one
    horizon earlier, using only labels available by the training cutoff, and saves it in ``output``.
    """
    output = resolve_output_folder(spark, output, "outcomes")
    flow = PropensityFlow.read(spark, data_dir, config, model_dir).one_horizon_earlier()
    predictions = flow.with_saved_model(f"{output}/model").predictions()
    job = PredictionOutcomes(spark, output, predictions, config)
    return job.run(_stream_log(spark, data_dir, config), every)


def _stream_log(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig
) -> DataFrame:
    return stream_table(spark, data_dir, config.log.table, config.text_keys)

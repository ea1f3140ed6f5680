"""Compare every job that can be expressed in SQL with its reference query in DuckDB."""

from __future__ import annotations

import pytest

from nextbuy.plans import (
    exploration,
    feature_reports,
    features,
    loading,
    matching,
    snapshots,
    streams,
    upkeep,
    waits,
)
from tests import small_bank
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    loading.validate_source_tables: loading.SOURCE_TABLE_CHECKS_SQL,
    loading.ingest_trust_csv: loading.ACCEPTED_LINES_SQL,
    loading.quarantine_trust_csv: loading.REJECTED_LINES_SQL,
    loading.infer_csv_schema: loading.INFERRED_CSV_SCHEMA_SQL,
    loading.export_lookback_window: loading.LOOKBACK_WINDOW_SQL,
    exploration.event_count_distribution: exploration.EVENT_COUNT_DISTRIBUTION_SQL,
    exploration.risk_group_activity: exploration.RISK_GROUP_ACTIVITY_SQL,
    exploration.customer_trust_summary: exploration.CUSTOMER_TRUST_SUMMARY_SQL,
    exploration.target_transactions: exploration.TARGET_TRANSACTIONS_SQL,
    exploration.control_transactions: exploration.CONTROL_TRANSACTIONS_SQL,
    exploration.customer_universe: exploration.CUSTOMER_UNIVERSE_SQL,
    exploration.customer_activity_counts: exploration.CUSTOMER_ACTIVITY_COUNTS_SQL,
    snapshots.snapshot_features: snapshots.SNAPSHOT_FEATURES_SQL,
    snapshots.lookback_features: snapshots.LOOKBACK_FEATURES_SQL,
    snapshots.lag_bucket_counts: snapshots.LAG_BUCKET_COUNTS_SQL,
    snapshots.forward_label: snapshots.FORWARD_LABEL_SQL,
    snapshots.all_product_snapshots: snapshots.ALL_PRODUCT_SNAPSHOTS_SQL,
    snapshots.browsing_features: snapshots.BROWSING_FEATURES_SQL,
    snapshots.calendar_snapshot_features: snapshots.CALENDAR_SNAPSHOT_FEATURES_SQL,
    snapshots.late_arrival_impact: snapshots.LATE_ARRIVAL_IMPACT_SQL,
    features.profile_features: features.PROFILE_FEATURES_SQL,
    features.prior_activity_features: features.PRIOR_ACTIVITY_FEATURES_SQL,
    features.training_table: features.TRAINING_TABLE_SQL,
    features.scoring_table: features.SCORING_TABLE_SQL,
    features.assemble_features: features.ASSEMBLED_FEATURES_SQL,
    feature_reports.purchase_rate_by_level: feature_reports.PURCHASE_RATE_BY_LEVEL_SQL,
    feature_reports.feature_gap_report: feature_reports.FEATURE_GAP_REPORT_SQL,
    feature_reports.feature_shift_report: feature_reports.FEATURE_SHIFT_REPORT_SQL,
    matching.scaler_statistics: matching.SCALER_STATISTICS_SQL,
    matching.standardize_features: matching.STANDARDIZED_FEATURES_SQL,
    matching.nearest_neighbor_join: matching.NEAREST_PROFILES_SQL,
    matching.match_pairs: matching.MATCH_PAIRS_SQL,
    matching.match_pairs_unscaled: matching.UNSCALED_PAIRS_SQL,
    matching.match_pairs_custom_scaler: matching.RANGE_SCALED_PAIRS_SQL,
    matching.match_top_k: matching.FIVE_NEAREST_CONTROLS_SQL,
    matching.matched_cohorts: matching.MATCHED_COHORTS_SQL,
    matching.match_balance_report: matching.MATCH_BALANCE_REPORT_SQL,
    matching.control_reuse_distribution: matching.CONTROL_REUSE_DISTRIBUTION_SQL,
    waits.repurchase_curve: waits.REPURCHASE_CURVE_SQL,
    waits.visit_conversion: waits.VISIT_CONVERSION_SQL,
    upkeep.snapshot_backfill: upkeep.WEEKLY_SNAPSHOTS_SQL,
    upkeep.incremental_snapshot_merge: upkeep.MERGED_DELIVERIES_SQL,
    upkeep.recent_activity_upsert: upkeep.UPSERTED_RECENT_ACTIVITY_SQL,
    streams.stream_ingest_trust_csv: streams.FILE_LINE_COUNTS_SQL,
    streams.stream_lookback_features: streams.ACTIVE_FEATURES_SQL,
    streams.stream_period_counts: streams.PERIOD_COUNTS_SQL,
    streams.stream_last_trust_day: streams.LAST_TRUST_DAY_SQL,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_edge_cases(spark, bank, job):
    assert_matches_sql(job(spark, bank), SQL_BY_JOB[job], bank)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, data_root, job):
    data_dir = f"{data_root}/sf0.001"
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (feature_reports.feature_gap_report, 50),
        (feature_reports.feature_shift_report, 10),
        (loading.export_lookback_window, 0),
        (loading.ingest_trust_csv, 0),
        (matching.matched_cohorts, 0),
        (upkeep.snapshot_backfill, 0),
        (waits.repurchase_curve, 480),
        (waits.visit_conversion, 0),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_matches_sql_on_empty_tables(spark, tmp_path, job, n_rows):
    data_dir = small_bank.write(tmp_path, {table: [] for table in small_bank.tables()})
    result = job(spark, data_dir)
    assert result.count() == n_rows
    assert_matches_sql(result, SQL_BY_JOB[job], data_dir)

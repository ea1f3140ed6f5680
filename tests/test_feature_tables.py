"""Tests for training and scoring table behaviour not covered by the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from nextbuy.config import FlowConfig, Windows
from nextbuy.flow import PropensityFlow
from nextbuy.operators.feature_tables import FeatureLayout
from nextbuy.operators.quality import BadKeyError
from nextbuy.plans import features, loading
from tests import small_bank
from tests.support import assert_matches_sql, rows


@pytest.mark.parametrize(
    ("table", "key", "complaint"),
    [
        ("cust_profiles", 1, "cust_profiles .* 2 row.* cust_no 1"),
        ("recent_activity", None, "recent_activity .* a null cust_no"),
        ("target_list", 3, "target_list .* 2 row.* cust_no 3"),
    ],
)
def test_duplicate_or_null_keys_raise(spark, tmp_path, table, key, complaint):
    rows_by_table = small_bank.tables()
    rows_by_table[table].append((key, *rows_by_table[table][0][1:]))
    data_dir = small_bank.write(tmp_path, rows_by_table)
    for job in (features.training_table, features.scoring_table):
        with pytest.raises(BadKeyError, match=complaint):
            job(spark, data_dir)


def test_validation_reports_bad_keys_and_empty_tables(spark, tmp_path):
    rows_by_table = small_bank.tables() | {"fx_trades": [], "recent_activity": []}
    rows_by_table["target_list"].append((None, 0, 0, 0, 0))
    rows_by_table["cust_profiles"].append(rows_by_table["cust_profiles"][0])
    data_dir = small_bank.write(tmp_path, rows_by_table)
    report_df = loading.validate_source_tables(spark, data_dir)
    assert_matches_sql(report_df, loading.SOURCE_TABLE_CHECKS_SQL, data_dir)
    invalid_tables_df = report_df.filter("NOT keys_ok").select("table_name")
    assert rows(invalid_tables_df) == [("cust_profiles",), ("target_list",)]


def test_unmatched_target_gets_defaults_and_nulls(spark, bank):
    df = features.scoring_table(spark, bank).filter(
        col("cust_no") == small_bank.UNKNOWN_TARGET
    )
    profile, prior = [None] * 7, [0] * 4 + [99.0] * 4
    activity = [None, None, 0, 0, 99, 99.0, 0, 0, 0]
    assert rows(df) == [(small_bank.UNKNOWN_TARGET, *profile, *prior, *activity, 0)]


def test_single_event_log_scan_produces_identical_tables(spark, bank):
    flow = PropensityFlow.read(spark, bank)
    single_scan_flow = flow.with_one_log_scan()
    assert rows(single_scan_flow.training_table) == rows(flow.training_table)
    assert rows(single_scan_flow.scoring_table) == rows(flow.scoring_table)


def test_extra_profile_columns_become_features(spark, bank):
    base_flow = PropensityFlow.read(spark, bank)
    profiles_df = base_flow.profiles.withColumn("balance", col("cust_no") / 2)
    flow = PropensityFlow(
        profiles_df, base_flow.recent, base_flow.targets, base_flow.events
    )
    assert "balance" in flow.matching_features
    assert "balance" in flow.layout.nullable
    assert flow.layout == FeatureLayout.of(flow.scoring_table)
    with pytest.raises(ValueError, match="encode or drop branch"):
        FeatureLayout.of(flow.scoring_table.withColumn("branch", lit("north")))


def test_feature_names_reflect_configured_product_and_windows(spark, bank):
    config = FlowConfig(product="fx", windows=Windows(lookback_days=60))
    columns = features.training_table(spark, bank, config).columns
    activity_columns = [
        "n_60d",
        "active_60d",
        "recency_days",
        "avg_gap_days",
        "n_0_29",
        "n_30_59",
    ]
    assert columns[-8:] == [*activity_columns, "ever_fx", "label"]
    assert "risk_code" not in columns

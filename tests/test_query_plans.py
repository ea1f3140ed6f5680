"""Test the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import datetime
import re

import pytest

from nextbuy.matching.neighbors import first_copies
from nextbuy.operators.snapshots import filter_day_range
from nextbuy.plans import exploration, features, loading, snapshots
from nextbuy.sources.tables import read_table


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "n_scans", "n_shuffles"),
    [
        (features.profile_features, 1, 0),
        (features.prior_activity_features, 1, 0),
        (snapshots.snapshot_features, 1, 1),
        (snapshots.all_product_snapshots, 4, 4),
        (snapshots.late_arrival_impact, 1, 1),
        (features.training_table, 4, 2),
        (features.scoring_table, 4, 4),
        (exploration.customer_universe, 4, 2),
        (exploration.target_transactions, 2, 0),
        (loading.infer_csv_schema, 2, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_jobs_avoid_unnecessary_scans_and_shuffles(
    large, bank, plan_of, job, n_scans, n_shuffles
):
    plan = plan_of(job(large, bank))
    assert plan.count("FileScan") == n_scans
    assert plan.count("Exchange hashpartitioning") == n_shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_day_filters_are_pushed_down_and_columns_are_pruned(large, bank, plan_of):
    plan = plan_of(snapshots.forward_label(large, bank))
    assert "GreaterThanOrEqual(txn_dt,9538), LessThanOrEqual(txn_dt,9567)" in plan
    assert "ReadSchema: struct<cust_no:bigint,txn_dt:int>" in plan
    assert "GreaterThanOrEqual(txn_dt,9479)" in plan_of(
        features.scoring_table(large, bank)
    )


def test_timestamp_filters_are_pushed_down(large, bank, plan_of):
    day = datetime.date(2000, 3, 31)
    plan = plan_of(
        filter_day_range(read_table(large, bank, "orders"), "o_orderdate", day, day)
    )
    assert "LessThan(o_orderdate,2000-04-01T00:00)" in plan


def test_duplicate_vectors_are_limited_before_shuffle(large, plan_of):
    points_df = large.range(100).selectExpr("id", "array(double(id % 2)) AS vector")
    pre_shuffle_plan = plan_of(first_copies(points_df, 5)).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan

"""Test that bucketed and date-partitioned tables give the same results with cheaper plans."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from nextbuy.flow import PropensityFlow
from nextbuy.operators.quality import BadKeyError
from nextbuy.plans import features, loading, snapshots, streams
from nextbuy.sources.schemas import CUSTOMER_TABLES
from nextbuy.sources.tables import Inputs, read_table, write_source_table
from tests import small_bank
from tests.support import assert_matches_sql, assert_rows_equal, get_final_plan, rows


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="module")
def laid_out(spark, bank, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("laid") / "bank's tables")
    loading.write_partitioned_tables(spark, bank, output=output_dir, n_buckets=3)
    return output_dir


def find_shuffled_tables(plan: str) -> set[str]:
    """Return the names of tables scanned anywhere below an Exchange node in the plan."""
    shuffled_tables, shuffle_depth = set(), None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if shuffle_depth is None or depth <= shuffle_depth:
            shuffle_depth = depth if "Exchange" in line else None
        else:
            shuffled_tables.update(re.findall(r"FileScan.*/(\w+)\.parquet\]", line))
    return shuffled_tables


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.training_table, features.TRAINING_TABLE_SQL),
        (features.scoring_table, features.SCORING_TABLE_SQL),
    ],
    ids=["training", "scoring"],
)
def test_feature_jobs_do_not_shuffle_bucketed_customer_tables(
    large, bank, laid_out, job, sql
):
    assert find_shuffled_tables(get_final_plan(job(large, bank))) == {
        *CUSTOMER_TABLES,
        "trust_txns",
    }
    result = job(large, laid_out)
    assert find_shuffled_tables(get_final_plan(result)) == {"trust_txns"}
    assert_matches_sql(result, sql, bank)
    assert len(re.findall("FileScan.*trust_txns", get_final_plan(result))) == 1
    assert not large.catalog.listTables()


def test_lookback_prunes_partitions_outside_window(large, bank, laid_out):
    lookback = snapshots.lookback_features(large, laid_out)
    filter_pattern = (
        r"PartitionFilters: \[[^]]*txn_dt#\d+ >= 9448\), \(txn_dt#\d+ <= 9537\)\]"
    )
    assert re.search(filter_pattern, get_final_plan(lookback))
    assert_matches_sql(lookback, snapshots.LOOKBACK_FEATURES_SQL, bank)


def test_partitioned_event_table_preserves_rows_and_supports_streaming(
    spark, bank, laid_out
):
    assert_rows_equal(
        read_table(spark, laid_out, "trust_txns"), small_bank.tables()["trust_txns"]
    )
    streamed = streams.stream_lookback_features(spark, laid_out)
    assert_matches_sql(streamed, streams.ACTIVE_FEATURES_SQL, bank)


def test_bucket_mismatch_disables_bucketing_and_duplicate_keys_raise(
    spark, bank, laid_out, tmp_path
):
    targets = read_table(spark, bank, "target_list")
    inputs = Inputs(laid_out, {"target_list": f"{tmp_path}/target_list.parquet"})
    assert rows(write_source_table(targets, str(tmp_path), "target_list", 2)) == rows(
        targets
    )
    assert PropensityFlow.read(spark, inputs).n_buckets is None
    write_source_table(targets.union(targets), str(tmp_path), "target_list", 3)
    with pytest.raises(BadKeyError, match="target_list"):
        PropensityFlow.read(spark, inputs)


def test_write_overwrites_all_partitions_and_read_rejects_unpartitioned_files(
    spark, bank, tmp_path
):
    loans = read_table(spark, bank, "loan_applications")
    data_dir = str(tmp_path)
    write_source_table(loans.limit(5), data_dir, "loan_applications")
    overwritten = write_source_table(loans.limit(0), data_dir, "loan_applications")
    assert (overwritten.dtypes, overwritten.count()) == (loans.dtypes, 0)
    small_bank.add_parquet_file(Path(data_dir), "loan_applications", [])
    with pytest.raises(ValueError, match="laid out by txn_dt"):
        read_table(spark, data_dir, "loan_applications")

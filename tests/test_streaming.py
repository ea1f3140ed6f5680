"""Test that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import os
import random
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from nextbuy.config import FlowConfig
from nextbuy.plans import loading, streams
from nextbuy.sources.folders import ParameterMismatchError
from nextbuy.sources.tables import stream_table
from nextbuy.streaming.features import LookbackFeatures, PeriodCounts
from nextbuy.streaming.ingest import LineIngest
from nextbuy.streaming.predictions import PredictionOutcomes
from tests import small_bank
from tests.support import assert_matches_sql, assert_rows_equal, crash_before_commit


def split_into_batches(table: str, n_batches: int) -> list[list[tuple]]:
    records = small_bank.tables()[table]
    random.Random(0).shuffle(records)
    return [records[offset::n_batches] for offset in range(n_batches)]


def make_purchase(cust_no: int | None, day: int) -> tuple:
    return cust_no, day, 1, 1, 10.0, day


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_lookback_features, streams.ACTIVE_FEATURES_SQL),
        (streams.stream_period_counts, streams.PERIOD_COUNTS_SQL),
        (streams.stream_last_trust_day, streams.LAST_TRUST_DAY_SQL),
    ],
    ids=["lookback features", "period counts", "last day"],
)
def test_stream_resumes_after_crash(spark, tmp_path, job, sql):
    first_batch, second_batch, third_batch = split_into_batches("trust_txns", 3)
    data_dir = small_bank.write(
        tmp_path / "data", small_bank.tables() | {"trust_txns": first_batch}
    )
    output = str(tmp_path / "store")
    job(spark, data_dir, output=output)

    small_bank.add_parquet_file(data_dir, "trust_txns", second_batch)
    with crash_before_commit("batch-1"), pytest.raises(StreamingQueryException):
        job(spark, data_dir, output=output)

    small_bank.add_parquet_file(data_dir, "trust_txns", third_batch)
    assert_matches_sql(job(spark, data_dir, output=output), sql, data_dir)


@pytest.mark.parametrize(
    "job", [streams.stream_lookback_features, streams.stream_period_counts]
)
@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_batch_writes_one_file_per_bucket(spark, bank, tmp_path, job, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    job(session, bank, output=str(tmp_path))
    buckets = list(tmp_path.glob("table/*.batch-0/_bucket=*"))
    assert [len(list(bucket.glob("*.parquet"))) for bucket in buckets] == [1] * 8


def test_lookback_features_handle_null_duplicate_and_empty_rows(spark, tmp_path):
    txns = [
        make_purchase(1, 9568),
        make_purchase(1, 9568),
        (2, 9479, None, None, None, None),
    ]
    txns += [make_purchase(None, 9568), make_purchase(1, None), (None,) * 6]
    data_dir = small_bank.write(tmp_path / "data", {"trust_txns": txns})
    assert_rows_equal(
        streams.stream_lookback_features(
            spark, data_dir, output=str(tmp_path / "store")
        ),
        [(1, 1.0, 1.0, 2, 1, 0, 0.0, 2, 0, 0), (2, None, None, 1, 1, 89, 0.0, 0, 0, 0)],
    )


def test_lookback_features_backlog_is_written_without_cache_or_sort(
    spark, bank, tmp_path
):
    streams.stream_lookback_features(spark, bank, output=str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription().partition("\n\n")[0]
    assert "WriteFiles" in plan and "InMemory" not in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    "n_partitions", ["8", "3"], ids=["same partitions", "other partitions"]
)
def test_lookback_features_compute_each_batch_once_without_caching(
    spark, tmp_path, n_partitions
):
    ignored_txns = [
        make_purchase(None, 9568),
        make_purchase(1, None),
        make_purchase(1, 9569),
        (None,) * 6,
    ]
    valid_txns = [make_purchase(cust_no, 9568) for cust_no in range(40)] * 2
    data_dir = small_bank.write(tmp_path / "data", {"trust_txns": []})
    session, n_updated = spark.newSession(), []
    job = LookbackFeatures(session, str(tmp_path / "store"))
    with mock.patch.object(type(session.range(0)), "persist") as mock_persist:
        for new_txns in (ignored_txns, valid_txns, ignored_txns, valid_txns):
            small_bank.add_parquet_file(data_dir, "trust_txns", new_txns)
            query = job.start(stream_table(session, data_dir, "trust_txns"))
            query.awaitTermination()
            n_updated += [
                progress.stateOperators[0].numRowsUpdated
                for progress in query.recentProgress
            ]
            session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    assert_rows_equal(
        job.read(),
        [(cust_no, 1.0, 1.0, 4, 1, 0, 0.0, 4, 0, 0) for cust_no in range(40)],
    )
    assert n_updated == [0, 40, 0, 40]
    assert not list(tmp_path.glob("store/table/*.batch-2"))
    mock_persist.assert_not_called()


def test_csv_stream_matches_parquet_result(spark, bank, tmp_path):
    (tmp_path / "trust_txns.csv").mkdir()
    for index, batch in enumerate(split_into_batches("trust_txns", 2)):
        extract_pdf = (
            small_bank.make_arrow_table("trust_txns", batch)
            .to_pandas()
            .drop(columns="load_dt")
        )
        extract_pdf = (
            extract_pdf[extract_pdf.columns[::-1]]
            .rename(columns=str.upper)
            .assign(note="a\nb")
        )
        extract_pdf.to_csv(
            tmp_path / "trust_txns.csv" / f"{index}.csv", index=False, na_rep="NA"
        )
        result_df = streams.stream_lookback_features(
            spark, str(tmp_path), output=str(tmp_path / "out")
        )
    assert_matches_sql(result_df, streams.ACTIVE_FEATURES_SQL, bank)


def test_missing_event_log_raises(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="neither trust_txns.parquet nor trust_txns.csv"
    ):
        streams.stream_lookback_features(spark, str(tmp_path))


def test_period_counts_support_other_products_but_reject_shared_output_dir(
    spark, bank, tmp_path
):
    counts_df = streams.stream_period_counts(
        spark, bank, FlowConfig(product="cc"), str(tmp_path)
    )
    n_rows = sum(None not in row for row in small_bank.tables()["card_approvals"])
    assert_rows_equal(
        counts_df.groupBy().sum("n_txns", "n_amounts", "n_late"), [(n_rows, n_rows, 0)]
    )
    with pytest.raises(ParameterMismatchError, match="product 'cc', not 'fx'"):
        streams.stream_period_counts(
            spark, bank, FlowConfig(product="fx"), str(tmp_path)
        )


def test_period_counts_update_each_state_row_once_per_batch(spark, tmp_path):
    txns = [
        make_purchase(cust_no, day)
        for cust_no in range(20)
        for day in (9448, 9449, 9478)
    ]
    data_dir = small_bank.write(tmp_path / "data", {"trust_txns": txns})
    job = PeriodCounts(spark, str(tmp_path / "store"), spark.range(5).toDF("cust_no"))
    query = job.start(stream_table(spark, data_dir, "trust_txns"))
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [40]


def test_period_counts_backlog_is_written_in_one_spark_job(spark, bank, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = PeriodCounts(session, str(tmp_path), session.range(5).toDF("cust_no"))
    query = job.start(stream_table(session, bank, "trust_txns"))
    query.awaitTermination()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 1


def test_period_counts_continue_after_batches_with_no_valid_rows(spark, tmp_path):
    ignored_txns = [make_purchase(None, 9448), make_purchase(1, None), (None,) * 6]
    valid_txns = [
        make_purchase(1, 9448),
        make_purchase(1, 9448),
        (2, 9477, None, None, None, 9478),
    ]
    data_dir = small_bank.write(tmp_path / "data", {"trust_txns": []})
    job = PeriodCounts(spark, str(tmp_path / "store"), spark.range(2).toDF("cust_no"))
    n_updated = []
    for new_txns in (ignored_txns, valid_txns, ignored_txns, valid_txns):
        small_bank.add_parquet_file(data_dir, "trust_txns", new_txns)
        query = job.start(stream_table(spark, data_dir, "trust_txns"))
        query.awaitTermination()
        n_updated += [
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        ]
    assert n_updated == [0, 2, 0, 2]
    assert_rows_equal(
        job.read(), [(9448, "control", 2, 0, 1, 2), (9448, "target", 4, 4, 1, 0)]
    )


@pytest.mark.parametrize(
    ("listed", "expected"),
    [
        ([], [(9448, "control", 3, 2, 2, 1)]),
        ([1, None, 9], [(9448, "control", 1, 0, 1, 1), (9448, "target", 2, 2, 1, 0)]),
        ([1, 1], [(9448, "control", 1, 0, 1, 1), (9448, "target", 4, 4, 2, 0)]),
    ],
    ids=[
        "no targets",
        "a null and an idle target",
        "a target counts as often as it is listed",
    ],
)
def test_period_counts_handle_edge_case_rows_and_target_lists(
    spark, tmp_path, listed, expected
):
    txns = [
        make_purchase(1, 9448),
        make_purchase(1, 9448),
        (2, 9477, None, None, None, 9478),
    ]
    txns += [make_purchase(None, 9448), make_purchase(1, None), (None,) * 6]
    data_dir = small_bank.write(tmp_path / "data", {"trust_txns": txns})
    targets_df = spark.createDataFrame(
        [(cust_no,) for cust_no in listed], "cust_no int"
    )
    job = PeriodCounts(spark, str(tmp_path / "store"), targets_df)
    assert_rows_equal(job.run(stream_table(spark, data_dir, "trust_txns")), expected)


def test_late_arriving_files_are_ingested_exactly_once(spark, tmp_path):
    first_batch, *late_batches = split_into_batches("trust_csv_lines", 3)
    data_dir = small_bank.write(tmp_path / "data", {"trust_csv_lines": first_batch})
    job = LineIngest(spark, str(tmp_path / "store"))
    lines_df = stream_table(spark, data_dir, "trust_csv_lines", files_per_batch=1)
    job.run(lines_df)
    for batch in late_batches:
        epoch_times = (0, 0)
        os.utime(
            small_bank.add_parquet_file(data_dir, "trust_csv_lines", batch), epoch_times
        )
    job.run(lines_df)

    assert_matches_sql(job.run(lines_df), streams.FILE_LINE_COUNTS_SQL, data_dir)
    assert_matches_sql(job.store.typed_table(), loading.ACCEPTED_LINES_SQL, data_dir)
    assert_matches_sql(job.store.quarantine(), loading.REJECTED_LINES_SQL, data_dir)


def test_confusion_matrix_is_published_per_batch_and_replay_is_idempotent(
    spark, tmp_path
):
    data_dir = small_bank.write(
        tmp_path / "data", {"trust_txns": [make_purchase(1, 9537)]}
    )
    predictions_df = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 0)], "cust_no long, prediction int"
    )
    job = PredictionOutcomes(spark, str(tmp_path / "store"), predictions_df)
    txns_df = stream_table(spark, data_dir, "trust_txns")
    assert_rows_equal(job.run(txns_df), [(0, 0, 1), (0, 1, 2), (1, 0, 0), (1, 1, 0)])

    new_txns = [
        make_purchase(1, 9538),
        make_purchase(1, 9540),
        make_purchase(9, 9540),
        make_purchase(None, 9540),
    ]
    small_bank.add_parquet_file(data_dir, "trust_txns", new_txns)
    with crash_before_commit("matrix/.*batch-1"), pytest.raises(
        StreamingQueryException
    ):
        job.run(txns_df)
    assert_rows_equal(job.run(txns_df), [(0, 0, 1), (0, 1, 1), (1, 0, 0), (1, 1, 1)])

    new_txns = [make_purchase(1, 9550), make_purchase(3, 9567), make_purchase(2, 9568)]
    small_bank.add_parquet_file(data_dir, "trust_txns", new_txns)
    assert_rows_equal(job.run(txns_df), [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 1)])


def test_running_stream_processes_new_files(spark, tmp_path):
    data_dir = small_bank.write(tmp_path / "data", {"trust_txns": []})
    job = LookbackFeatures(spark, str(tmp_path / "store"))
    query = job.start(
        stream_table(spark, data_dir, "trust_txns"), every="100 milliseconds"
    )
    try:
        assert job.read().isEmpty()
        small_bank.add_parquet_file(data_dir, "trust_txns", [make_purchase(1, 9568)])
        query.processAllAvailable()
        assert_rows_equal(job.read(), [(1, 1.0, 1.0, 1, 1, 0, 0.0, 1, 0, 0)])
    finally:
        query.stop()

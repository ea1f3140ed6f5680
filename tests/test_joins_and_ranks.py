"""Tests for joins and ranking, including code paths used only for large or skewed data."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    spark_partition_id,
)

from nextbuy.operators import bloom, joins
from nextbuy.operators.ranking import stratified_folds, with_rank
from nextbuy.plans import features
from tests.support import assert_matches_sql, assert_rows_equal, get_final_plan, rows


@pytest.mark.parametrize("broadcast_limit", [100, 0], ids=["small list", "large list"])
def test_semi_and_anti_join_are_complementary(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    events = [("x", key) for key in [1] * 50 + [2] * 40 + [None] * 60 + [3, 3, 4, 5]]
    df = spark.createDataFrame(events, "what string, cust_no int")
    keys_df = spark.createDataFrame([(1,), (1,), (3,), (None,), (9,)], "cust_no int")
    assert_rows_equal(
        joins.semi_join(df, keys_df), [row for row in events if row[1] in (1, 3)]
    )
    assert_rows_equal(
        joins.anti_join(df, keys_df), [row for row in events if row[1] not in (1, 3)]
    )
    assert_rows_equal(joins.anti_join(df, keys_df.limit(0)), events)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    keys_df = spark.range(0, 300_000, 3)
    key_col = col("id")
    bloom_filter = bloom.BloomFilter.of(keys_df, key_col, 100_000)
    assert bloom_filter.impossible(keys_df, key_col).isEmpty()
    assert bloom_filter.possible(spark.range(1, 300_000, 3), key_col).count() < 1000

    monkeypatch.setattr(bloom, "MAX_PAGES", 1)
    undersized_filter = bloom.BloomFilter.of(keys_df, key_col, 100_000)
    assert undersized_filter.pages.count() == 1
    assert undersized_filter.impossible(keys_df, key_col).isEmpty()


def test_large_semi_join_scans_once_and_splits_skewed_partition(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    events = session.range(90_000, numPartitions=8).selectExpr(
        "int(if(id % 3 = 0, 0, id)) AS k", "id"
    )
    events.write.parquet(str(tmp_path / "log"))
    keys_df = session.range(0, 90_000, 100).toDF("k")

    matched = joins.semi_join(session.read.parquet(str(tmp_path / "log")), keys_df, "k")
    assert len(matched.collect()) == 30_000 + 600
    plan = get_final_plan(matched)
    assert plan.count("FileScan") == 1
    assert "SortMergeJoin(skew=true)" in plan
    assert "BroadcastHashJoin" in plan.partition("Exchange hashpartitioning")[2]


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_distributes_hot_key_across_all_partitions(spark):
    events = (
        spark.range(3000).selectExpr("id", "if(id < 2997, 0, id) AS k").hint("merge")
    )
    lookup = spark.createDataFrame(
        [(0, "busy"), (2998, "rare"), (7, "idle")], "k long, v string"
    )
    joined = joins.salted_join(events, lookup, "k", "id", "left")
    grouped = joined.withColumn("task", spark_partition_id()).groupBy("v")
    counts = {
        v: rest
        for v, *rest in grouped.agg(count("*"), count_distinct("task")).collect()
    }
    assert (counts["busy"], counts["rare"], counts[None][0], len(counts)) == (
        [2997, 8],
        [1, 1],
        2,
        3,
    )


def test_chained_outer_joins(spark):
    first = spark.createDataFrame(
        [(1, "a"), (2, None), (None, "z")], "cust_no int, x string"
    )
    second = spark.createDataFrame([(2, 20), (3, 30), (None, 0)], "cust_no int, y int")
    third = spark.createDataFrame([(4,)], "cust_no int")
    assert_rows_equal(
        joins.full_join_all([first, second, third]),
        [(1, "a", None), (2, None, 20), (3, None, 30), (4, None, None)],
    )
    assert_rows_equal(
        joins.left_join_all(first, [second, third]),
        [(1, "a", None), (2, None, 20), (None, "z", None)],
    )
    with pytest.raises(ValueError, match="more than one table: x"):
        joins.full_join_all([first, first])


def test_fill_template_joins_by_key_and_preserves_rows_and_schema(spark):
    template = spark.createDataFrame(
        [(1, 1, None), (0, 2, 1), (1, 3, 0)], "wm_ind int, cust_no int, cc_ind int"
    )
    scores = spark.createDataFrame(
        [(2, 0.51), (1, 0.5), (8, 0.9)], "cust_no int, score double"
    )
    filled = joins.fill_template(template, scores, "wm_ind")
    assert filled.dtypes == template.dtypes
    assert_rows_equal(filled, [(0, 1, None), (1, 2, 1), (None, 3, 0)])
    with pytest.raises(ValueError, match="no column ln_ind"):
        joins.fill_template(template, scores, "ln_ind")


@pytest.mark.usefixtures("many_partitions")
def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(1000).select("id", greatest(col("id") % 7, lit(4)).alias("score"))
    sorted_rows = sorted(rows(df), key=lambda row: (-row[1], row[0]))
    assert_rows_equal(
        with_rank(df, [desc("score"), "id"], "rank"),
        [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)],
    )
    score_counts, expected = Counter(), []
    for key, score in sorted_rows:
        score_counts[score] += 1
        expected.append((key, score, score_counts[score]))
    assert_rows_equal(with_rank(df, ["id"], "rank", within=["score"]), expected)
    assert with_rank(df.limit(0), ["id"], "rank").isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_folds_are_balanced_and_independent_of_partitioning(spark):
    df = spark.range(503).selectExpr(
        "string(id) AS cust_no", "int(id % 170 = 0) AS label"
    )
    folds = rows(stratified_folds(df))
    assert folds == rows(stratified_folds(df.orderBy(desc("cust_no")).repartition(3)))
    sizes = Counter((label, fold) for _, label, fold in folds)
    for label in (0, 1):
        fold_sizes = [sizes[label, fold] for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert sum(sizes[label, fold] for label in (0, 1) for fold in range(5)) == 503


def test_stratified_folds_job_assigns_every_training_row(spark, bank):
    labels_sql = f"SELECT cust_no, label FROM ({features.TRAINING_TABLE_SQL})"
    folds = features.stratified_folds(spark, bank, n_folds=3)
    assert_matches_sql(folds.drop("fold"), labels_sql, bank)
    assert rows(folds.select("fold").distinct()) == [(0,), (1,), (2,)]

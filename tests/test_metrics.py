"""Tests for classification metrics on a ten-customer sample, single-class and empty inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, lit

from nextbuy.functions.levels import threshold_score
from nextbuy.operators import metrics
from tests.support import assert_rows_equal

BUYER_SCORES = [0.9, 0.51, 0.5, 0.1]
NON_BUYER_SCORES = [0.8, 0.5, 0.4, 0.3, 0.2, 0.0]
SCHEMA = "cust_no int, label int, score double"


@pytest.fixture(scope="module")
def scored(spark):
    labeled_scores = [(1, score) for score in BUYER_SCORES] + [
        (0, score) for score in NON_BUYER_SCORES
    ]
    df = spark.createDataFrame(
        [(key, *row) for key, row in enumerate(labeled_scores)], SCHEMA
    )
    return df.withColumns(
        {"prediction": threshold_score(col("score")), "cohort": lit("all")}
    )


def test_confusion_matrix_always_has_four_cells(scored):
    assert_rows_equal(
        metrics.confusion_matrix(scored), [(0, 0, 5), (0, 1, 1), (1, 0, 2), (1, 1, 2)]
    )
    empty_matrix = metrics.confusion_matrix(scored.limit(0))
    assert_rows_equal(empty_matrix, [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 0)])
    assert metrics.count_positives(scored) == 3


def test_classification_report(scored):
    assert_rows_equal(
        metrics.classification_report(scored),
        [
            ("0", 5 / 7, 5 / 6, 10 / 13, 6),
            ("1", 2 / 3, 1 / 2, 4 / 7, 4),
            ("micro", 0.7, 0.7, 0.7, 10),
            ("macro", 29 / 42, 2 / 3, 61 / 91, 10),
            ("weighted", 73 / 105, 0.7, 314 / 455, 10),
        ],
    )


def test_precision_without_predicted_positives_is_null_but_reported_as_zero(scored):
    all_negative = scored.withColumn("prediction", threshold_score(col("score"), 0.9))
    assert_rows_equal(metrics.precision_recall(all_negative), [(None, 0.0)])
    report = metrics.classification_report(all_negative).filter("report_row = '1'")
    assert_rows_equal(report, [("1", 0.0, 0.0, 0.0, 4)])


def test_cohort_reports(scored):
    buyer_metrics = 2 / 3, 1 / 2, 4 / 7
    assert_rows_equal(
        metrics.evaluate_cohorts(scored),
        [("all", 10, 3, 5, 1, 2, 2, *buyer_metrics, 0.7)],
    )
    assert_rows_equal(
        metrics.evaluation_report(scored),
        [
            (
                "all",
                10,
                4,
                5,
                1,
                2,
                2,
                *buyer_metrics,
                5 / 7,
                5 / 6,
                10 / 13,
                0.7,
                61 / 91,
                314 / 455,
            )
        ],
    )


def test_loss_is_weighted_and_finite(spark):
    df = spark.createDataFrame([(1, 1, 0.0), (1, 0, 0.25)], SCHEMA)
    loss = (-3 * math.log(1e-15) - math.log(0.75)) / 4
    assert_rows_equal(
        metrics.loss_curve(df, ["cust_no"], positive_weight=3), [(1, 2, loss, 0.0)]
    )


def test_threshold_sweep_uses_strict_inequality_at_every_threshold(spark):
    scores = [
        math.nextafter(pct / 100, toward)
        for pct in range(101)
        for toward in (0, pct / 100, 1)
    ]
    customers = [(key, int(key % 5 > 2), score) for key, score in enumerate(scores)]
    n_buyers = sum(label for _, label, _ in customers)
    expected = []
    for pct in range(101):
        labels_above_threshold = [
            label for _, label, score in customers if score > pct / 100
        ]
        n = len(labels_above_threshold)
        tp = sum(labels_above_threshold)
        precision_recall_f1 = (
            tp / n if n else None,
            tp / n_buyers,
            2 * tp / (n + n_buyers),
        )
        expected.append((pct, n, tp, n - tp, n_buyers - tp, *precision_recall_f1))
    best_row = max(expected, key=lambda row: row[-1])
    sweep = metrics.threshold_sweep(spark.createDataFrame(customers, SCHEMA))
    assert_rows_equal(sweep, [(*row, row is best_row) for row in expected])


def test_threshold_sweep_on_empty_input(scored):
    expected = [(pct, 0, 0, 0, 0, None, None, 0.0, pct == 0) for pct in range(101)]
    assert_rows_equal(metrics.threshold_sweep(scored.limit(0)), expected)


@pytest.mark.usefixtures("many_partitions")
def test_score_band_lift_breaks_ties_by_key(scored):
    assert_rows_equal(
        metrics.score_band_lift(scored, n_bands=3),
        [
            (1, 4, 3, 0.5, 0.9, 0.75, 0.75 / 0.4, 0.75),
            (2, 3, 0, 0.3, 0.5, 0.0, 0.0, 0.75),
            (3, 3, 1, 0.0, 0.2, 1 / 3, 1 / 1.2, 1.0),
        ],
    )
    lift_without_buyers = metrics.score_band_lift(scored.filter("label = 0"), n_bands=1)
    assert_rows_equal(lift_without_buyers, [(1, 6, 0, 0.0, 0.8, 0.0, None, None)])


@pytest.mark.parametrize("n_rows", [0, 10])
def test_count_while_writing_counts_positives_without_extra_job(
    spark, tmp_path, n_rows
):
    def write_csv(observed_df):
        observed_df.write.csv(str(tmp_path / "out"))
        return observed_df

    predictions = spark.range(n_rows).selectExpr("nullif(id % 3, 2) AS prediction")
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    _, n_buyers = metrics.count_while_writing(predictions, write_csv)
    assert n_buyers == n_rows // 3
    assert len(set(tracker.getJobIdsForGroup()) - job_ids_before) <= 1

"""Tests for feature scaling, cohorts and matching jobs that cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import MaxAbsScaler
from pyspark.sql.functions import lit

from nextbuy.matching import cohorts, scaling
from nextbuy.matching.neighbors import SearchSizes, approx_nearest
from nextbuy.plans import matching
from tests.support import (
    assert_rows_equal,
    brute_force_nearest,
    brute_force_one_to_one,
    connect_duckdb,
    rows,
)

FEATURES = ["x", "y", "z"]

# The targets have means (1, 100, 5) and standard deviations (1, 100, 0).
CUSTOMERS = [
    ("t1", 1, None, 0, 5, 0),
    ("t2", 1, 0, 0, 5, 0),
    ("t3", 1, 2, 200, 5, 1),
    ("t4", 1, 2, 200, 5, 0),
    ("k1", 0, None, 50, 5, 1),
    ("k2", 0, 1, 0, 5, 0),
    ("k3", 0, 2, 200, 8, 0),
    ("k4", 0, 3, 200, 5, 0),
    ("k5", 0, 2, 300, 5, 1),
]


@pytest.fixture(scope="module")
def table(spark):
    schema = "cust_no string, is_target int, x int, y int, z int, label int"
    return spark.createDataFrame(CUSTOMERS, schema)


@pytest.fixture(scope="module")
def pairs(table):
    return cohorts.match_pairs(*cohorts.split_targets_and_controls(table), FEATURES)


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(table):
    targets, controls = cohorts.split_targets_and_controls(table)
    assert_rows_equal(
        scaling.scaler_statistics(targets, FEATURES),
        [
            ("x", 4, 1.0, 1.0, 1.0),
            ("y", 4, 100.0, 100.0, 100.0),
            ("z", 4, 5.0, 0.0, 1.0),
        ],
    )
    scaled = scaling.standardize(controls.where("cust_no = 'k3'"), targets, FEATURES)
    assert_rows_equal(scaled.select(FEATURES), [(1.0, 1.0, 3.0)])


def test_constant_feature_has_zero_stddev_despite_float_rounding(spark):
    constant_df = spark.range(7).select(lit(0.1).alias("x"))
    assert rows(scaling.scaler_statistics(constant_df, ["x"])) == [
        ("x", 7, 0.1, 0.0, 1.0)
    ]


def test_breaks_ties_by_smallest_key(pairs):
    assert_rows_equal(
        pairs,
        [("t1", "k1", 0.5), ("t2", "k1", 0.5), ("t3", "k4", 1.0), ("t4", "k4", 1.0)],
    )


def test_match_pairs_accepts_no_scaler_or_mllib_scaler(table):
    groups = cohorts.split_targets_and_controls(table)
    unscaled_pairs = cohorts.match_pairs(*groups, FEATURES, scaler=None)
    assert_rows_equal(unscaled_pairs.where("target_no = 't1'"), [("t1", "k2", 1.0)])
    max_abs_pairs = cohorts.match_pairs(*groups, FEATURES, scaler=MaxAbsScaler())
    assert_rows_equal(max_abs_pairs.where("target_no = 't1'"), [("t1", "k1", 0.25)])


def test_training_cohort_deduplicates_controls_and_keeps_original_values(table, pairs):
    cohorts_df = cohorts.matched_cohorts(table, pairs)
    assert_rows_equal(
        cohorts_df.where("cohort = 'training'"),
        [("k1", "training", None, 50, 5, 1), ("k4", "training", 3, 200, 5, 0)],
    )
    assert cohorts_df.where("cohort = 'validation' AND cust_no LIKE 't%'").count() == 4
    _, controls = cohorts.split_targets_and_controls(table)
    assert_rows_equal(
        cohorts.control_reuse_distribution(controls, pairs), [(0, 3, 1), (2, 2, 1)]
    )


def test_reports_handle_empty_controls_or_targets(table):
    targets, controls = cohorts.split_targets_and_controls(table)
    empty_pairs = cohorts.match_pairs(targets, controls.limit(0), FEATURES)
    assert_rows_equal(
        cohorts.match_balance_report(targets, empty_pairs, ["x"]),
        [("x", 1.0, None, None, None, None)],
    )
    assert cohorts.matched_cohorts(targets, empty_pairs).count() == 4
    assert cohorts.match_balance_report(controls, empty_pairs, ["x"]).isEmpty()
    assert scaling.standardize(table, targets.limit(0), FEATURES).isEmpty()


@pytest.fixture(scope="module")
def sample(data_root):
    """Return the data directory and standardized target and control vectors computed in DuckDB."""
    data_dir = f"{data_root}/sf0.01"
    scaled = connect_duckdb(data_dir).sql(matching.STANDARDIZED_FEATURES_SQL).fetchall()
    targets, controls = (
        {row[0]: row[2:] for row in scaled if row[1] == is_target}
        for is_target in (1, 0)
    )
    return data_dir, targets, controls


def test_matching_without_replacement_equals_brute_force(spark, sample):
    data_dir, targets, controls = sample
    actual = matching.match_without_replacement(spark, data_dir)
    assert_rows_equal(actual, brute_force_one_to_one(targets, controls))


def test_approx_match_distances_are_within_tolerance(spark, sample):
    data_dir, targets, controls = sample
    distances = dict(
        matching.approx_match_pairs(spark, data_dir).drop("control_no").collect()
    )
    assert distances.keys() == targets.keys()
    for target, _, _, min_distance in brute_force_nearest(targets, controls, 1):
        assert (
            min_distance - 1e-9 <= distances[target] <= 1.2 * min_distance * (1 + 1e-9)
        )


def test_approx_nearest_over_many_cells_meets_tolerance_and_finds_exact_matches(
    spark, data_root
):
    scaled = (
        connect_duckdb(f"{data_root}/sf0.1")
        .sql(matching.STANDARDIZED_FEATURES_SQL)
        .df()
        .to_numpy()
    )
    controls = scaled[scaled[:, 1] == 0, 2:]
    targets = np.vstack([controls[::100], scaled[scaled[:, 1] == 1, 2:][:1500]])
    left, right = (
        spark.createDataFrame(
            pa.table({"id": range(len(vectors)), "vector": list(vectors)})
        )
        for vectors in (targets, controls)
    )
    pairs = approx_nearest(left, right, 1.2, 0.95, SearchSizes(cell_rows=128))
    actual = pairs.orderBy("left").toPandas()
    min_distances = np.array(
        [np.linalg.norm(controls - target, axis=1).min() for target in targets]
    )
    assert (
        list(actual.left) == list(range(len(targets))) and actual.cell.nunique() > 100
    )
    assert (actual.distance[min_distances == 0] == 0).all()
    assert (actual.distance <= 1.2 * min_distances)[min_distances > 0].mean() >= 0.95

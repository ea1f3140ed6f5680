"""Tests for model training and tuning on synthetic data where most positives have ``a > 7``."""

from __future__ import annotations

from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, rand

from nextbuy.config import BoostingSettings
from nextbuy.modeling import binning, growing
from nextbuy.modeling.boosting import (
    PurchaseModel,
    MissingClassError,
    train_boosted_trees,
)
from nextbuy.modeling.trees import descend, probability, staged_log_odds
from nextbuy.modeling.tuning import SEARCH_SPACE, CrossValidation, combinations
from nextbuy.operators.feature_tables import FeatureLayout
from tests.support import area_under_roc, assert_rows_equal, rows

LAYOUT = FeatureLayout(("a", "b", "constant"), nullable=("a",))
FAST_SETTINGS = BoostingSettings(n_trees=4, max_depth=2, feature_share=0.8)


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(400).selectExpr(
        "id AS cust_no",
        "nullif(id % 10, 3) AS a",
        "id % 7 AS b",
        "5 AS constant",
        "int(id % 10 > 7 OR id % 31 = 0) AS label",
    )


@pytest.fixture(scope="module")
def model(table):
    return train_boosted_trees(table, LAYOUT, FAST_SETTINGS)


@pytest.fixture(scope="module")
def folds(table):
    return CrossValidation.of(table, LAYOUT, n_folds=2)


def test_model_learns_synthetic_signal(model, table):
    scored = model.predict_class(table).toPandas()
    assert len(scored) == 400
    assert scored.score.between(0, 1).all()
    assert (scored.prediction == (scored.score > 0.5)).all()
    assert area_under_roc(scored.label, scored.score) > 0.9


def test_model_is_invariant_to_row_order_and_partitioning(model, table):
    shuffled = table.repartition(7).sortWithinPartitions(rand(1))
    retrained = train_boosted_trees(shuffled, LAYOUT, FAST_SETTINGS)
    assert rows(retrained.predict_probability(table)) == rows(
        model.predict_probability(table)
    )


def test_model_distinguishes_null_from_zero(spark):
    columns = "id AS cust_no", "nullif(id % 2, 1) AS a", "id % 2 AS label"
    table = spark.range(100).selectExpr(*columns)
    model = train_boosted_trees(
        table, FeatureLayout(("a",), ("a",)), replace(FAST_SETTINGS, n_trees=1)
    )
    assert model.predict_class(table).where("prediction <> label").isEmpty()
    assert rows(model.feature_importance(spark)) == [("a", 1, 1.0, 1)]


def test_splits_on_rare_value_in_large_dataset(spark):
    # These few rows sort last by key hash, so hash-based sampling would miss them.
    rare = "int(pmod(xxhash64(id), 1050000) >= 1049900)"
    table = spark.range(1_050_000).selectExpr(
        "id AS cust_no", f"{rare} AS a", f"{rare} AS label"
    )
    model = train_boosted_trees(
        table, FeatureLayout(("a",)), replace(FAST_SETTINGS, n_trees=1)
    )
    assert rows(model.feature_importance(spark)) == [("a", 1, 1.0, 1)]


@pytest.mark.usefixtures("many_partitions")
def test_binning_uses_exact_weights_across_partitions(spark):
    table = spark.range(5000).selectExpr(
        "0 AS fold", "array(double(floor(sqrt(id)))) AS values"
    )
    thresholds = binning.bin_thresholds(table, 1, [(growing.NO_FOLD, 8)])
    values, counts = np.unique(np.floor(np.sqrt(np.arange(5000))), return_counts=True)
    weights = np.ceil(np.sqrt(counts))
    bins = np.floor((np.cumsum(weights) - weights / 2) / weights.sum() * 8)
    lower_bounds = values[np.unique(bins, return_index=True)[1]]
    assert thresholds[growing.NO_FOLD, 8].tolist() == [[-np.inf, *lower_bounds[1:]]]


def test_positive_class_weight_shifts_predictions(spark):
    table = spark.range(100).selectExpr(
        "id AS cust_no", "0 AS a", "int(id < 40) AS label"
    )
    for weight, prediction in ((1, 0), (3, 1)):
        settings = BoostingSettings(n_trees=1, row_share=1.0, positive_weight=weight)
        model = train_boosted_trees(table, FeatureLayout(("a",)), settings)
        assert rows(model.predict_class(table).select("prediction").distinct()) == [
            (prediction,)
        ]


def test_importance_identifies_informative_feature(spark, model):
    importance = {row.feature: row for row in model.feature_importance(spark).collect()}
    assert importance["a"].gain_share > 0.8
    assert (importance["constant"].n_splits, importance["constant"].gain_share) == (
        0,
        0.0,
    )
    assert sum(row.gain_share for row in importance.values()) == pytest.approx(1)
    n_internal_nodes = (model.trees["gain"] > 0).sum()
    assert sum(row.n_splits for row in importance.values()) == n_internal_nodes
    assert sorted(row.importance_rank for row in importance.values()) == [1, 2, 3]


def test_staged_predictions_match_model_with_same_tree_count(model, table):
    staged = model.predict_by_stage(table, [2, 4])
    two_tree_model = train_boosted_trees(
        table, LAYOUT, replace(FAST_SETTINGS, n_trees=2)
    )
    for n_trees, reference_model in ((2, two_tree_model), (4, model)):
        stage = staged.where(col("n_trees") == n_trees).drop("n_trees")
        assert_rows_equal(stage, rows(reference_model.predict_probability(table)))


def test_load_returns_latest_committed_model(spark, model, table, tmp_path):
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no saved model"):
        PurchaseModel.load(spark, model_dir)
    replace(model, settings=BoostingSettings()).save(spark, model_dir)
    model.save(spark, model_dir)
    (tmp_path / "0000000003" / "trees").mkdir(parents=True)
    loaded = PurchaseModel.load(spark, model_dir)
    assert (loaded.layout, loaded.settings) == (LAYOUT, FAST_SETTINGS)
    reordered = table.select(table.columns[::-1])
    assert rows(loaded.predict_probability(reordered)) == rows(
        model.predict_probability(reordered)
    )


@pytest.mark.parametrize(
    ("keep", "only_label"), [("label = 1", 1), ("label = 0", 0), ("false", None)]
)
def test_training_requires_both_classes(table, keep, only_label):
    with pytest.raises(MissingClassError, match="of each class") as exc_info:
        train_boosted_trees(table.where(keep), LAYOUT, FAST_SETTINGS)
    assert exc_info.value.only_label == only_label


def test_stump_leaf_values_are_regularised_newton_steps(spark):
    table = spark.range(100).selectExpr(
        "id AS cust_no", "id div 10 AS a", "int(id >= 70) AS label"
    )
    settings = BoostingSettings(n_trees=1, max_depth=1, row_share=1.0)
    [[root, left, right]] = train_boosted_trees(
        table, FeatureLayout(("a",)), settings
    ).trees
    assert (root["feature"], root["threshold"]) == (0, 7)
    assert left["value"] == pytest.approx(-0.05 * (70 / 2 - 1) / (70 / 4 + 4))
    assert right["value"] == pytest.approx(0.05 * (3 * 30 / 2 - 1) / (3 * 30 / 4 + 4))


def test_leaf_values_fit_prior_stage_gradients_regardless_of_partitioning(
    table, monkeypatch
):
    monkeypatch.setattr(growing, "_MOST_ROW_FITS_PER_TASK", 150)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 60)
    monkeypatch.setattr(growing, "_REPEATED_WALKS_PER_TASK", 1)
    monkeypatch.setattr(growing, "_TREES_PER_CHECKPOINT", 3)
    settings = BoostingSettings(
        n_trees=8, learning_rate=0.3, row_share=1.0, l1_penalty=0
    )
    trees = train_boosted_trees(
        table, LAYOUT, replace(settings, feature_share=1.0)
    ).trees
    pdf = table.toPandas()
    values = pdf[list(LAYOUT.features)].to_numpy(float)
    labels = pdf.label.to_numpy()
    probs = probability(staged_log_odds(trees, values))
    leaves = descend(trees, values, 3)[-1]
    for tree, prob, leaf in zip(trees, probs.T, leaves.T):
        gradient = np.bincount(leaf, (1 + 2 * labels) * (prob - labels), 15)
        hessian = np.bincount(leaf, (1 + 2 * labels) * prob * (1 - prob), 15)
        assert tree["value"] == pytest.approx(-0.3 * gradient / (hessian + 4), abs=1e-5)


def test_validation_errors_name_invalid_hyperparameter():
    with pytest.raises(ValueError, match="l2_penalty must be"):
        BoostingSettings(l2_penalty=-1)
    with pytest.raises(ValueError, match="cannot search over gamma"):
        combinations({"gamma": [0]}, FAST_SETTINGS)


def test_cross_validation_requires_two_rows_per_class(table):
    with pytest.raises(MissingClassError, match="at least 2"):
        CrossValidation.of(table.where("label = 0 OR cust_no = 8"), LAYOUT)


def test_held_out_scores_use_model_trained_on_other_folds(folds, table):
    held_out = folds.held_out_scores(FAST_SETTINGS)
    assert held_out.count() == 400
    first_fold = held_out.where("fold = 0")
    model = train_boosted_trees(
        table.join(first_fold, "cust_no", "left_anti"), LAYOUT, FAST_SETTINGS
    )
    expected = model.predict_probability(table.join(first_fold, "cust_no", "left_semi"))
    assert rows(first_fold.select("cust_no", "score")) == rows(
        expected.select("cust_no", "score")
    )
    scored = first_fold.toPandas()
    tp = (scored.label * scored.prediction).sum()
    assert set(scored.fold_f1) == {
        2 * tp / (scored.label.sum() + scored.prediction.sum())
    }


def test_grid_search_refits_with_best_hyperparameters(folds, table):
    result = folds.grid_search(
        {"min_leaf_weight": [90, 3], "n_trees": [4, 2, 4]}, FAST_SETTINGS
    )
    report = result.report.orderBy("setting_no").collect()
    evaluated_params = [(row.n_trees, row.min_leaf_weight) for row in report]
    assert evaluated_params == [(2, 3), (2, 90), (4, 3), (4, 90)]
    assert all(row.mean_f1 == fmean(row.fold_f1) for row in report)
    best = max(report, key=lambda row: row.mean_f1)
    assert [row.is_best for row in report] == [row is best for row in report]
    assert best.min_leaf_weight == 3
    assert best.mean_f1 > 0.8

    cv_scores = folds.held_out_scores(replace(FAST_SETTINGS, n_trees=2)).select(
        "fold", "fold_f1"
    )
    assert list(enumerate(report[0].fold_f1)) == rows(cv_scores.distinct())
    refitted = train_boosted_trees(
        table, LAYOUT, replace(FAST_SETTINGS, n_trees=best.n_trees)
    )
    assert result.best_model.settings == refitted.settings
    expected = rows(refitted.predict_probability(table))
    assert rows(result.best_model.predict_probability(table)) == expected


def test_random_search_samples_distinct_settings_deterministically(folds):
    search_space = {"n_trees": [1, 2], "max_depth": [1, 2], "row_share": [0.7, 1]}
    report = folds.random_search(search_space, 3, FAST_SETTINGS).report
    assert report.select(*search_space).distinct().count() == 3
    assert rows(report) == rows(
        folds.random_search(search_space, 3, FAST_SETTINGS).report
    )


def test_full_grid_contains_all_distinct_combinations():
    assert len(set(combinations(SEARCH_SPACE, BoostingSettings()))) == 3840

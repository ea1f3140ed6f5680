"""Test distributed gradient boosting and compiled trees against a single-machine reference."""

from __future__ import annotations

import math
import re
from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark import Broadcast
from pyspark.sql import functions as F

from nextbuy.config import BoostingSettings
from nextbuy.modeling import binning, growing, histograms, tuning
from nextbuy.modeling.boosting import PurchaseModel, TrainingSet, train_boosted_trees
from nextbuy.modeling.calibration import Calibration
from nextbuy.modeling.explaining import explain_scores
from nextbuy.modeling.growing import Fit
from nextbuy.modeling.trees import descend, probability, staged_log_odds, unsplit_trees
from nextbuy.operators.feature_tables import FeatureLayout

LAYOUT = FeatureLayout(tuple("abcdef"))
NO_SUBSAMPLING = BoostingSettings(row_share=1.0, feature_share=1.0)


@pytest.fixture(scope="module")
def local() -> pd.DataFrame:
    """Return synthetic customers whose labels depend on feature interactions and missing values."""
    rng = np.random.default_rng(0)
    values = rng.integers(0, 12, (3000, 6)).astype(float)
    values[rng.random(values.shape) < 0.1] = np.nan
    a, b, c, d, *_ = np.nan_to_num(values, nan=5).T
    log_odds = (
        0.4 * (a - 8) + 1.5 * ((b > 6) ^ (c > 3)) + np.sin(d) - np.isnan(values[:, 4])
    )
    labels = (rng.logistic(size=len(values)) < log_odds).astype(int)
    return pd.DataFrame(values, columns=list(LAYOUT.features)).assign(label=labels)


@pytest.fixture(scope="module")
def table(spark, local):
    return spark.createDataFrame(local.rename_axis("cust_no").reset_index())


def reference_log_odds(local: pd.DataFrame, settings: BoostingSettings) -> np.ndarray:
    """Return log-odds from sequential gradient boosting with exact greedy split finding."""
    values = local[list(LAYOUT.features)].to_numpy()
    labels = local.label.to_numpy()
    weights = np.where(labels, settings.positive_weight, 1)
    log_odds = np.zeros(len(local))

    def compute_regularized_sums(rows: np.ndarray) -> tuple[float, float]:
        gradient = gradients[rows].sum()
        soft_thresholded = math.copysign(
            max(abs(gradient) - settings.l1_penalty, 0), gradient
        )
        return soft_thresholded, hessians[rows].sum() + settings.l2_penalty

    def score_split(children: list[np.ndarray]) -> float:
        return sum(
            gradient**2 / hessian
            for gradient, hessian in map(compute_regularized_sums, children)
        )

    def iter_splits(rows: np.ndarray):
        yield [rows]
        for column in values[rows].T:
            for threshold in np.unique(column):
                for right_mask in (column >= threshold, ~(column < threshold)):
                    children = [rows[~right_mask], rows[right_mask]]
                    if (
                        min(hessians[child].sum() for child in children)
                        >= settings.min_leaf_weight
                    ):
                        yield children

    for _ in range(settings.n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        gradients, hessians = weights * (probs - labels), weights * probs * (1 - probs)
        nodes = [np.arange(len(local))]
        for _ in range(settings.max_depth):
            nodes = [
                child
                for rows in nodes
                for child in max(iter_splits(rows), key=score_split)
            ]
        for rows in nodes:
            gradient, hessian = compute_regularized_sums(rows)
            log_odds[rows] -= settings.learning_rate * gradient / hessian
    return log_odds


def fitted_log_odds(table, settings: BoostingSettings) -> np.ndarray:
    scored = train_boosted_trees(table, LAYOUT, settings).predict_probability(table)
    scores = scored.toPandas().sort_values("cust_no").score.to_numpy()
    return np.log(scores / (1 - scores))


def test_level_by_level_training_matches_reference(table, local):
    settings = replace(
        NO_SUBSAMPLING, n_trees=6, learning_rate=0.3, level_by_level=True
    )
    expected = reference_log_odds(local, settings)
    assert fitted_log_odds(table, settings) == pytest.approx(expected, abs=1e-4)


def test_pipelined_training_increases_loss_by_at_most_two_percent(table, local):
    def compute_log_loss(log_odds: np.ndarray) -> float:
        row_losses = np.logaddexp(0, np.where(local.label, -log_odds, log_odds))
        return np.average(row_losses, weights=np.where(local.label, 3, 1))

    reference_loss = compute_log_loss(reference_log_odds(local, NO_SUBSAMPLING))
    assert reference_loss < 0.75 * math.log(2)
    assert (
        compute_log_loss(fitted_log_odds(table, NO_SUBSAMPLING))
        <= 1.02 * reference_loss
    )


def test_builds_histogram_only_for_lower_weight_sibling(table, monkeypatch):
    hessian_by_level = {}
    original_take = growing._FitBatch.take

    def spy_take(batch, stage, sums):
        hessian_by_level[stage.level] = sums[1].sum()
        original_take(batch, stage, sums)

    monkeypatch.setattr(growing._FitBatch, "take", spy_take)
    train_boosted_trees(table, LAYOUT, replace(NO_SUBSAMPLING, n_trees=1))
    assert 0 < hessian_by_level[1] <= hessian_by_level[0] / 2
    assert 0 < hessian_by_level[2] <= hessian_by_level[0] / 2


def test_binned_rows_are_packed_into_blocks_across_partitions(table):
    binning_key = growing.NO_FOLD, 32
    binned = binning.BinnedRows.of(
        TrainingSet.of(table, LAYOUT).rows, 6, [binning_key], n_tasks=3
    )
    assert binned.table.count() == 3
    blocks = binned.blocks([binning_key], n_fits=2)
    assert blocks.getNumPartitions() == 3
    assert blocks.map(lambda block: block.bins[binning_key].size).sum() == 3000 * 6


def test_block_size_is_not_limited_by_spark_batch_size(spark):
    columns = (
        "id key_hash",
        "int(id % 2) label",
        "0 fold",
        "array(double(id % 7)) values",
    )
    df = spark.range(binning.BLOCK_ROWS + 15_000).selectExpr(*columns)
    binning_key = (-1, 32)
    blocks = binning.BinnedRows.of(df, 1, [binning_key], n_tasks=1).blocks(
        [binning_key], n_fits=1
    )
    assert blocks.map(lambda block: len(block.labels)).collect() == [
        binning.BLOCK_ROWS,
        15_000,
    ]


def test_low_cardinality_feature_histograms_are_built_in_one_pass(monkeypatch):
    rng = np.random.default_rng(0)
    n_rows = 20_000
    binning_key = (growing.NO_FOLD, 32)
    bins = rng.integers(0, 3, (6, n_rows), np.uint8)
    labels = rng.integers(0, 2, n_rows, np.int8)
    zeros = np.zeros(n_rows, np.uint64)
    block = binning.Block(
        zeros, labels, zeros.astype(int), {binning_key: bins}, np.zeros((1, n_rows))
    )
    root = histograms.Stage(0, 0, 0, np.arange(6), np.uint64(1), np.ones((1, 1), bool))
    grad_hess = np.array([0.5 - labels, np.full(n_rows, 0.25)]) * histograms.FIXED_POINT
    expected = [
        [np.bincount(column, weights, 33) for column in bins] for weights in grad_hess
    ]

    bincount_spy = mock.Mock(wraps=np.bincount)
    monkeypatch.setattr(np, "bincount", bincount_spy)
    sampling = histograms.Sampling(binning_key, 1.0, 1.0)
    [sums] = histograms.stage_sums(block, [sampling], unsplit_trees(1, 2)[None], [root])
    assert (sums[:, 0, 0] == expected).all()
    assert sum(len(call.args[0]) for call in bincount_spy.mock_calls) == grad_hess.size


@pytest.mark.parametrize("depth", [1, 3, 7, 8])
def test_binned_and_raw_values_reach_same_leaves(depth):
    rng = np.random.default_rng(depth)
    trees = unsplit_trees(20, depth)
    internal_nodes = trees[:, : 2**depth - 1]
    bins = rng.integers(0, 256, (3, 2000), np.uint8)
    internal_nodes["feature"] = rng.choice([-1, *[0, 1, 2] * 4], internal_nodes.shape)
    internal_nodes["threshold"] = rng.choice(
        [0, 1, 100, 180, 254], internal_nodes.shape
    )
    internal_nodes["gap_right"] = rng.random(internal_nodes.shape) < 0.5
    leaf_ids = descend(trees, np.where(bins.T == 0, np.nan, bins.T - 1.0), depth)[-1]
    assert (
        histograms._leaves(trees, bins) == leaf_ids.T - internal_nodes.shape[1]
    ).all()


def test_batched_training_matches_standalone_training(table):
    settings = BoostingSettings(
        n_trees=5, min_leaf_weight=40, l2_penalty=9, learning_rate=0.2
    )
    other_settings = [
        BoostingSettings(n_trees=n, positive_weight=2, row_share=0.9) for n in (3, 7)
    ]
    fits = [
        Fit(settings),
        *map(Fit, other_settings),
        Fit(replace(settings, max_depth=1)),
    ]
    models = TrainingSet.of(table, LAYOUT).fit(fits)
    assert [len(model.trees) for model in models] == [5, 3, 7, 5]
    assert (models[0].trees == train_boosted_trees(table, LAYOUT, settings).trees).all()


def test_grid_search_bins_once_and_broadcasts_each_model_batch_separately(
    spark, table, monkeypatch
):
    cv = tuning.CrossValidation.of(table, LAYOUT, n_folds=2)
    search_space = {"n_trees": [1, 2, 4], "positive_weight": [1, 2, 3]}
    single_batch_report = cv.grid_search(search_space).report.collect()

    monkeypatch.setattr(growing, "MAX_TURN_NODES", 2 * 4 * 16)
    binning_spy = mock.Mock(wraps=binning.bin_thresholds)
    broadcast_spy = mock.Mock(wraps=spark.sparkContext.broadcast)
    monkeypatch.setattr(binning, "bin_thresholds", binning_spy)
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    with mock.patch.object(Broadcast, "destroy") as mock_destroy:
        assert cv.grid_search(search_space).report.collect() == single_batch_report
    batches = [call.args[0] for call in broadcast_spy.mock_calls]
    batch_tree_counts = [
        [(len(trees), counts) for _, trees, counts in batch] for batch in batches
    ]
    assert batch_tree_counts == [[(4, [1, 2, 4])] * 2] * 3
    assert mock_destroy.call_count == 3
    assert [call.args[2] for call in binning_spy.mock_calls] == [
        [(0, 32), (1, 32)],
        [(-1, 32)],
    ]


def test_batch_memory_is_bounded_for_full_grid():
    grid = tuning.combinations(
        {**tuning.SEARCH_SPACE, "n_trees": [150]}, BoostingSettings()
    )
    fits = [Fit(settings, fold) for settings in grid for fold in range(5)]
    batches = growing._batch_fits(fits, n_features=25)
    assert (
        sum(map(len, batches))
        == len({fit for batch in batches for fit in batch})
        == 4800
    )
    assert (
        max(
            len(b) * unsplit_trees(150, b[0].settings.max_depth).nbytes for b in batches
        )
        < 10**7
    )


@pytest.mark.parametrize(("n_trees", "depth"), [(1, 1), (150, 3), (3, 7)])
def test_compiled_tree_scores_match_tree_traversal(spark, n_trees, depth):
    rng = np.random.default_rng(depth)
    trees = unsplit_trees(n_trees, depth)
    thresholds = [-math.inf, -1e300, -0.0, 1e-7, 0.1 + 0.2, 3.0, math.inf]
    internal_nodes = trees[:, : 2**depth - 1]
    internal_nodes["feature"] = rng.choice([-1, *[0, 1, 2] * 4], internal_nodes.shape)
    internal_nodes["threshold"] = rng.choice(thresholds, internal_nodes.shape)
    internal_nodes["gap_right"] = rng.random(internal_nodes.shape) < 0.5
    trees["value"] = rng.normal(0, 0.2, trees.shape)
    inputs = [
        (x, y, n)
        for x in (*thresholds, math.nan, None)
        for y in thresholds
        for n in (0, 3, None)
    ]
    df = spark.createDataFrame(inputs, "`x.y` double, `a``b` double, n int")

    model = PurchaseModel(trees, FeatureLayout(tuple(df.columns)), BoostingSettings())
    expected = probability(staged_log_odds(trees, np.array(inputs, float)))
    scores = [row.score for row in model.predict_probability(df).collect()]
    assert scores == pytest.approx(expected[:, -1], abs=1e-12, rel=0)
    staged_scores = [
        row.score for row in model.predict_by_stage(df, [1, n_trees]).collect()
    ]
    assert staged_scores == pytest.approx(
        expected[:, [1, n_trees]].ravel(), abs=1e-12, rel=0
    )


def test_inference_plans_contain_no_python_udfs(table):
    model = train_boosted_trees(table, LAYOUT, BoostingSettings(n_trees=2))
    scored = model.predict_class(table)
    calibrated = scored.select(Calibration.fit(scored).rate("score"))
    explained = explain_scores(model, table, table).agg(F.sum("contribution"))
    for df in (scored, model.predict_by_stage(table, [1, 2]), calibrated, explained):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas", plan)

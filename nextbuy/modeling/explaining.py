"""Decompose model scores into per-feature contributions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, inline, lit, posexplode

from nextbuy.config import CUSTOMER_KEY
from nextbuy.functions.rows import array_literal
from nextbuy.modeling.boosting import PurchaseModel
from nextbuy.modeling.expressions import leaf_array, leaf_sum
from nextbuy.modeling.trees import depth_of, level_nodes


def explain_scores(
    model: PurchaseModel,
    df: DataFrame,
    background_df: DataFrame,
    key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Return the value and log-odds ``contribution`` of each feature for each input row.

    A node's expected value is its tree's mean output over the ``background_df`` rows that reach it.
    Each split on a row's decision path attributes the change in expected value to its feature, so
    ``base_log_odds`` (the background mean) plus the contributions equals the log-odds of ``score``.
    """
    trees = model.trees
    features = model.layout.features
    expected = _node_expected_values(model, background_df)

    def build_contribution(feature: int) -> Column:
        contributions = np.zeros(trees.shape)
        for node in range(1, trees.shape[1]):
            parent = (node - 1) // 2
            delta = (expected[:, node] - expected[:, parent]) * (
                trees["feature"][:, parent] == feature
            )
            contributions[:, node] = contributions[:, parent] + delta
        return leaf_sum(trees, features, contributions)

    array_cols = {
        "feature": array_literal(list(features), "string"),
        "feature_value": model.layout.values_with_gaps(),
        "contribution": array(*map(build_contribution, range(len(features)))),
    }
    base_log_odds = lit(float(expected[:, 0].sum())).alias("base_log_odds")
    explained_df = model.predict_probability(df).withColumns(array_cols)
    return explained_df.select(
        key, inline(arrays_zip(*array_cols)), base_log_odds, "score"
    )


def _node_expected_values(model: PurchaseModel, background_df: DataFrame) -> np.ndarray:
    trees, depth = model.trees, depth_of(model.trees)
    leaves = leaf_array(trees, model.layout.features, np.indices(trees.shape)[1])
    leaves_df = background_df.select(leaves.alias("leaves")).select(
        posexplode("leaves")
    )
    n_rows = np.zeros(trees.shape)
    for tree, leaf, count in leaves_df.groupBy(leaves_df.columns).count().collect():
        n_rows[tree, int(leaf)] = count

    expected = trees["value"].copy()
    for level in reversed(range(depth)):
        parents = level_nodes(level)
        children = level_nodes(level + 1)
        left = expected[:, children][:, ::2]
        right = expected[:, children][:, 1::2]
        n_right = n_rows[:, children][:, 1::2]
        n_rows[:, parents] = n_rows[:, children][:, ::2] + n_right
        expected[:, parents] = left + (right - left) * n_right / np.maximum(
            n_rows[:, parents], 1
        )
    return expected

"""Per-task aggregation of gradients and Hessians over blocks of rows in one training pass.

Sums are fixed-point integers, so they are independent of row and block order. Features with few
bins are bundled into one joint histogram, whose marginals are the per-feature histograms.
"""

from __future__ import annotations

import math
from functools import cache
from typing import NamedTuple

import numpy as np

from nextbuy.modeling.binning import Binning, Block
from nextbuy.modeling.trees import depth_of, level_nodes, probability

FIXED_POINT = 1 << 20

# A joint histogram is only worthwhile if it has far fewer cells than the block has rows.
_ROWS_PER_JOINT_CELL = 24

# Deeper trees have too many nodes to evaluate every split on every row.
_MAX_COLUMNWISE_DEPTH = 7


class Sampling(NamedTuple):
    """A fit's row sampling parameters and positive class weight."""

    binning: Binning
    row_share: float
    positive_weight: float


class Stage(NamedTuple):
    """One tree level to aggregate in a pass, with its feature and row samples.

    Derivatives are computed after the pass's first ``n_known`` trees. ``is_summed`` marks the nodes
    to aggregate for each fit that includes this tree; those fits are ordered first.
    """

    tree: int
    level: int
    n_known: int
    features: np.ndarray
    row_multiplier: np.uint64
    is_summed: np.ndarray


class _FeatureBundle(NamedTuple):
    """Bin counts of consecutive features, and each row's cell index in their joint histogram."""

    n_bins: list[int]
    cells: np.ndarray


def with_trees(block: Block, samplings: list[Sampling], trees: np.ndarray) -> Block:
    """Return the block with the output of each fit's ``trees`` added to its log-odds."""
    log_odds = [
        _accumulate_log_odds(
            initial, fit_trees, _leaves(fit_trees, block.bins[sampling.binning])
        )[-1]
        for initial, sampling, fit_trees in zip(block.log_odds, samplings, trees)
    ]
    return block._replace(log_odds=np.array(log_odds))


def stage_sums(
    block: Block, samplings: list[Sampling], trees: np.ndarray, stages: list[Stage]
) -> list[np.ndarray]:
    """Sum gradients and Hessians per stage, by (fit, leaf) or by (fit, parent, feature, bin).

    ``trees`` holds each fit's trees, finished or not, that are not yet in the block's log-odds.
    """
    depth = depth_of(trees[0])
    results = [[] for _ in stages]
    draws = [
        (block.key_hashes * stage.row_multiplier >> 32).astype(np.uint32)
        for stage in stages
    ]
    n_known = max(stage.n_known for stage in stages)
    labels = block.labels.astype(float)

    @cache
    def get_bundles(binning: Binning, stage_idx: int) -> list[_FeatureBundle]:
        return _bundle_features(block.bins[binning][stages[stage_idx].features])

    @cache
    def get_weights(positive_weight: float) -> np.ndarray:
        return (np.array([1.0, positive_weight]) * FIXED_POINT).take(block.labels)

    for fit, (binning, row_share, positive_weight) in enumerate(samplings):
        (held_out_fold, max_bins), weights = binning, get_weights(positive_weight)
        leaves = _leaves(trees[fit], block.bins[binning])
        log_odds = _accumulate_log_odds(
            block.log_odds[fit], trees[fit, :n_known], leaves
        )
        is_train = block.folds != held_out_fold
        derivs_cache = {}
        for stage_idx, (stage, draw, sums) in enumerate(zip(stages, draws, results)):
            if fit >= len(stage.is_summed):
                continue
            node, margin = (
                leaves[stage.tree] >> (depth - stage.level),
                log_odds[stage.n_known],
            )
            is_sampled = (draw < int(row_share * 2**32)) & is_train
            if 0 < stage.level < depth:
                rows = np.flatnonzero(
                    is_sampled & _take_unchecked(stage.is_summed[fit], node)
                )
                derivs = _derivatives(
                    *[_take_unchecked(arr, rows) for arr in (margin, labels, weights)]
                )
            else:
                # Roots and leaves use most rows, so masking with zeros is faster than filtering.
                if stage.n_known not in derivs_cache:
                    derivs_cache[stage.n_known] = _derivatives(margin, labels, weights)
                rows, derivs = slice(None), derivs_cache[
                    stage.n_known
                ] * is_sampled.astype(float)
            if stage.level == depth:
                sums.append(_sums(node.astype(np.intp), derivs, 2**depth))
            else:
                shape = max(2**stage.level // 2, 1), len(stage.features), max_bins + 1
                sums.append(
                    _build_histograms(
                        get_bundles(binning, stage_idx), rows, node, derivs, shape
                    )
                )
    return [np.array(sums, np.int64).swapaxes(0, 1) for sums in results]


def add_sums(first: list[np.ndarray], second: list[np.ndarray]) -> list[np.ndarray]:
    return [a + b for a, b in zip(first, second, strict=True)]


def _leaves(trees: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's zero-based leaf index in each tree. Thresholds must be bin indices."""
    if depth_of(trees) > _MAX_COLUMNWISE_DEPTH:
        return _leaves_by_row(trees, bins)
    leaves = np.empty((len(trees), bins.shape[1]), np.uint8)
    for tree, nodes in enumerate(trees[["feature", "threshold", "gap_right"]].tolist()):
        leaves[tree] = _leaves_by_column(nodes, 0, bins)
    return leaves


def _leaves_by_column(
    nodes: list[tuple], node: int, bins: np.ndarray
) -> np.ndarray | int:
    """Return the leaf each row would reach from ``node``, using vectorized byte comparisons."""
    if node >= len(nodes) // 2:
        return node - len(nodes) // 2
    feature, threshold, missing_goes_right = nodes[node]
    left = _leaves_by_column(nodes, 2 * node + 1, bins)
    if feature < 0:
        return left
    goes_right = bins[feature] > int(threshold)
    if missing_goes_right:
        goes_right |= bins[feature] == 0
    return left + goes_right.view(np.uint8) * (
        _leaves_by_column(nodes, 2 * node + 2, bins) - left
    )


def _leaves_by_row(trees: np.ndarray, bins: np.ndarray) -> np.ndarray:
    n_features, n_rows = bins.shape
    # In the second copy, uint8 underflow moves the missing-value bin from 0 to 255.
    stacked_bins = np.concatenate([bins, bins - np.uint8(1)])
    offsets = (
        np.maximum(trees["feature"], 0) + n_features * trees["gap_right"]
    ) * n_rows
    max_left_bin = np.where(
        trees["feature"] < 0, 255, trees["threshold"] - trees["gap_right"]
    )
    max_left_bin = max_left_bin.astype(np.int16)
    row = np.arange(n_rows)
    tree = node = np.arange(len(trees))[:, None]
    for level in map(level_nodes, range(depth_of(trees))):
        row_bins = stacked_bins.take(offsets[:, level].take(node) + row)
        node = 2 * node + (row_bins > max_left_bin[:, level].take(node))
    return node - (tree << depth_of(trees))


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]``, skipping validation for speed. Indices must be in range."""
    return values.take(indices, mode="clip")


def _accumulate_log_odds(
    initial: np.ndarray, trees: np.ndarray, leaves: np.ndarray
) -> list[np.ndarray]:
    staged = [initial]
    for values, leaf_indices in zip(
        trees["value"][:, level_nodes(depth_of(trees))], leaves
    ):
        staged.append(staged[-1] + _take_unchecked(values, leaf_indices))
    return staged


def _derivatives(
    log_odds: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    probs = probability(log_odds)
    derivs = np.empty((2, len(labels)))
    np.multiply(weights, probs - labels, out=derivs[0])
    np.multiply(weights * probs, 1 - probs, out=derivs[1])
    return np.rint(derivs, out=derivs)


def _bundle_features(bins: np.ndarray) -> list[_FeatureBundle]:
    max_cells = min(bins.shape[1] // _ROWS_PER_JOINT_CELL, 1 << 16)
    bundles = []
    for column in bins:
        n_bins = int(column.max()) + 1
        if bundles and math.prod(bundles[-1].n_bins) * n_bins <= max_cells:
            bundles[-1] = _FeatureBundle(
                [*bundles[-1].n_bins, n_bins], bundles[-1].cells * n_bins + column
            )
        else:
            bundles.append(_FeatureBundle([n_bins], column.astype(np.uint16)))
    return bundles


def _sums(indices: np.ndarray, derivs: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(indices, deriv, size) for deriv in derivs])


def _build_histograms(
    bundles: list[_FeatureBundle],
    rows: np.ndarray | slice,
    nodes: np.ndarray,
    derivs: np.ndarray,
    shape: tuple[int, int, int],
) -> np.ndarray:
    """Sum the derivatives of the selected ``rows`` by parent node, feature and bin."""
    histograms = np.zeros((2, *shape))
    n_parents = shape[0]
    feature = 0
    parents = nodes[rows].astype(np.intp) >> 1 if n_parents > 1 else np.intp(0)
    for bundle in bundles:
        size = math.prod(bundle.n_bins)
        joint = _sums(bundle.cells[rows] + parents * size, derivs, n_parents * size)
        for n_bins in bundle.n_bins:
            joint = joint.reshape(2, n_parents, n_bins, -1)
            histograms[:, :, feature, :n_bins] = joint.sum(axis=3)
            joint, feature = joint.sum(axis=2), feature + 1
    return histograms

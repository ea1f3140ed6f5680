"""Train multiple boosted ensembles in shared passes over one distributed training table.

Trees are built from sums of logistic loss gradients and Hessians per node, feature and bin (Chen
and Guestrin, 2016). Rows are binned once and stay in their partitions; only these bounded-size
histograms are reduced. Only the sibling with the smaller Hessian sum is aggregated; the other comes
from histogram subtraction. Fits with the same shape are trained as a *batch* that shares each pass.

A tree takes one pass per level and one for its leaf values. Successive trees are pipelined so that
every pass completes one: a tree's splits then ignore the preceding ``max_depth`` trees, but its
leaf values correct for all of them. Rows are sampled by key, so a model is independent of row
order, partitioning and the other fits trained alongside it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from nextbuy.config import BoostingSettings
from nextbuy.modeling.binning import BinnedRows, Binning
from nextbuy.modeling.histograms import (
    FIXED_POINT,
    Sampling,
    Stage,
    add_sums,
    stage_sums,
    with_trees,
)
from nextbuy.modeling.trees import level_nodes, unsplit_trees
from nextbuy.session import run_concurrently

# Sentinel for an ensemble that is trained on all rows, with no held-out fold.
NO_FOLD = -1

# Limits on the histograms and models held in memory or sent to executors at any time.
MAX_BATCH_CELLS = 1 << 19
MAX_TURN_NODES = 300_000
MAX_CONCURRENT_BATCHES = 8

_MIN_ROWS_PER_TASK = 1024
_TARGET_ROW_FITS_PER_TASK = 1 << 21
_MOST_ROW_FITS_PER_TASK = 1 << 24

# Each pass re-evaluates the latest trees until caching their summed output becomes cheaper.
# Caching has a per-task overhead, plus a per-row cost equal to several tree traversals.
_REPEATED_WALKS_PER_TASK = 1 << 20
_MIN_TREES_TO_CACHE = 4
_TREES_PER_CHECKPOINT = 32


class Fit(NamedTuple):
    settings: BoostingSettings
    left_out: int = NO_FOLD

    @property
    def binning(self) -> Binning:
        return self.left_out, self.settings.max_bins


# Receives the trained trees of each fit in a batch and returns one result per fit.
FinishCallback = Callable[[Mapping[Fit, np.ndarray]], Sequence]


def grow(
    df: DataFrame,
    n_rows: int,
    n_features: int,
    fits: Sequence[Fit],
    on_finish: FinishCallback,
) -> list:
    """Train each fit and return its result.

    ``df`` must have the columns ``key_hash``, ``label``, ``fold`` and ``values``.
    """
    spark = df.sparkSession
    batches = _batch_fits(fits, n_features)
    # Every task emits a full set of histograms, so prefer concurrent batches to more tasks each.
    n_slots = spark.sparkContext.defaultParallelism
    concurrency = min(len(batches), n_slots, MAX_CONCURRENT_BATCHES)
    n_shared_tasks = min(
        math.ceil(n_slots / concurrency), math.ceil(n_rows / _MIN_ROWS_PER_TASK)
    )
    # Batch runtimes vary. Given enough rows, the last running batch can still use every slot.
    n_row_fits = n_rows * max(map(len, batches))
    n_solo_tasks = min(math.ceil(n_row_fits / _TARGET_ROW_FITS_PER_TASK), n_slots)
    n_tasks = max(
        n_shared_tasks, n_solo_tasks, math.ceil(n_row_fits / _MOST_ROW_FITS_PER_TASK)
    )
    binned = BinnedRows.of(df, n_features, {fit.binning for fit in fits}, n_tasks)

    def train_batch(batch_fits: list[Fit]) -> dict:
        batch = _FitBatch(batch_fits, n_features)
        _run_passes(batch, binned, math.ceil(n_rows / n_tasks))
        return dict(
            zip(
                batch_fits,
                on_finish(batch.finished_trees(binned.thresholds)),
                strict=True,
            )
        )

    results = {}
    for batch_results in run_concurrently(spark, train_batch, batches, concurrency):
        results |= batch_results
    return [results[fit] for fit in fits]


class _BatchShape(NamedTuple):
    """Parameters that fits must share to be batched. A new tree starts every ``stride`` passes."""

    depth: int
    n_drawn: int
    max_bins: int
    stride: int
    seed: int

    @classmethod
    def of(cls, settings: BoostingSettings, n_features: int) -> _BatchShape:
        n_sampled = max(round(settings.feature_share * n_features), 1)
        stride = settings.max_depth + 1 if settings.level_by_level else 1
        return cls(
            settings.max_depth, n_sampled, settings.max_bins, stride, settings.seed
        )

    def n_finished(self, before_pass: int) -> int:
        return max(math.ceil((before_pass - self.depth) / self.stride), 0)


def _batch_fits(fits: Sequence[Fit], n_features: int) -> list[list[Fit]]:
    """Deduplicate fits and group them by shape into evenly sized batches, most trees first."""
    by_shape, batches = defaultdict(list), []
    for fit in sorted(
        dict.fromkeys(fits), key=lambda fit: (-fit.settings.n_trees, fit.left_out)
    ):
        by_shape[_BatchShape.of(fit.settings, n_features)].append(fit)
    for shape, group in sorted(by_shape.items(), reverse=True):
        n_cells = shape.n_drawn * (shape.max_bins + 1) << (shape.depth - 1)
        n_nodes = group[0].settings.n_trees << (shape.depth + 1)
        max_size = max(min(MAX_BATCH_CELLS // n_cells, MAX_TURN_NODES // n_nodes), 1)
        size = math.ceil(len(group) / math.ceil(len(group) / max_size))
        batches += [group[start : start + size] for start in range(0, len(group), size)]
    return batches


class _FitBatch:
    """Training state for a batch of fits. Thresholds are bin indices until training finishes."""

    def __init__(self, fits: list[Fit], n_features: int) -> None:
        self._fits, self._n_features = fits, n_features
        self.shape = _BatchShape.of(fits[0].settings, n_features)
        n_trees = fits[0].settings.n_trees
        self.n_passes = (n_trees - 1) * self.shape.stride + self.shape.depth + 1
        self.samplings = [
            Sampling(fit.binning, fit.settings.row_share, fit.settings.positive_weight)
            for fit in fits
        ]
        self.trees = np.stack([unsplit_trees(n_trees, self.shape.depth)] * len(fits))
        self._is_summed = np.ones(self.trees.shape, bool)
        self._parents = {}

    def n_fits_with(self, tree: int) -> int:
        return sum(fit.settings.n_trees > tree for fit in self._fits)

    def stages(self, pass_idx: int) -> list[Stage]:
        """Return the stages to aggregate in the given pass, oldest tree first."""
        shape, stages = self.shape, []
        n_started = min(pass_idx // shape.stride + 1, self.trees.shape[1])
        for tree in range(shape.n_finished(pass_idx), n_started):
            level = pass_idx - tree * shape.stride
            # All non-leaf levels use the same derivatives, which allows histogram subtraction.
            n_known = (
                tree if level == shape.depth else shape.n_finished(tree * shape.stride)
            )
            rng = np.random.default_rng([shape.seed, tree])
            features = np.sort(rng.permutation(self._n_features)[: shape.n_drawn])
            multiplier = rng.integers(2**64, dtype=np.uint64) | 1
            is_summed = self._is_summed[
                : self.n_fits_with(tree), tree, level_nodes(level)
            ]
            stages.append(Stage(tree, level, n_known, features, multiplier, is_summed))
        return stages

    def take(self, stage: Stage, sums: np.ndarray) -> None:
        """Set the splits of a stage's nodes, or their leaf values on the last level."""
        nodes = self.trees[: sums.shape[1], stage.tree, level_nodes(stage.level)]
        parent_sums = self._parents.pop(stage.tree, None)
        if stage.level == self.shape.depth:
            gradient, hessian = self._penalised(sums / FIXED_POINT)
            nodes["value"] = (
                -self._setting("learning_rate", gradient) * gradient / hessian
            )
            return
        if stage.level:
            smaller = sums.repeat(2, axis=2)
            larger = (parent_sums - sums).repeat(2, axis=2)
            sums = np.where(stage.is_summed[..., None, None], smaller, larger)
        self._parents[stage.tree] = sums
        left_is_smaller = self._split(nodes, sums, stage.features)
        if stage.level + 1 < self.shape.depth:
            children = self._is_summed[
                : len(nodes), stage.tree, level_nodes(stage.level + 1)
            ]
            children[:, ::2], children[:, 1::2] = left_is_smaller, ~left_is_smaller

    def finished_trees(
        self, thresholds: Mapping[Binning, np.ndarray]
    ) -> dict[Fit, np.ndarray]:
        """Return each fit's trees with thresholds converted from bin indices to feature values."""
        trees_by_fit = {}
        for fit, fit_trees in zip(self._fits, self.trees):
            trees = trees_by_fit[fit] = fit_trees[: fit.settings.n_trees].copy()
            values = thresholds[fit.binning][
                trees["feature"], trees["threshold"].astype(int)
            ]
            trees["threshold"] = np.where(trees["feature"] >= 0, values, 0)
        return trees_by_fit

    def _split(
        self, nodes: np.ndarray, histograms: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Set each node's best split; return whether its left child has the smaller Hessian sum."""
        # Bin 0 holds missing values, which are tried on the left and then on the right.
        cum_sums = np.cumsum(histograms, axis=-1) / FIXED_POINT
        total = cum_sums[..., :1, -1]
        candidates = np.stack(
            [cum_sums[..., :-1], cum_sums[..., :-1] - cum_sums[..., :1]], axis=-2
        )
        left = candidates.reshape(2, *nodes.shape, -1)
        right = total - left
        min_weight = np.maximum(
            self._setting("min_leaf_weight", left[1]), 1 / FIXED_POINT
        )
        gains = self._quality(left) + self._quality(right) - self._quality(total)
        gains *= np.minimum(left[1], right[1]) >= min_weight
        best = gains.argmax(axis=-1)
        gain = gains.max(axis=-1)

        is_split = gain > 1e-6
        feature_idx, nodes["gap_right"], nodes["threshold"] = np.unravel_index(
            best, candidates.shape[3:]
        )
        nodes["feature"] = np.where(is_split, features[feature_idx], -1)
        nodes["gain"] = np.where(is_split, gain, 0)
        return (
            is_split
            & (2 * np.take_along_axis(left[1], best[..., None], -1) <= total[1])[..., 0]
        )

    def _penalised(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        l1, l2 = (self._setting(name, sums[0]) for name in ("l1_penalty", "l2_penalty"))
        return sums[0] - np.clip(sums[0], -l1, l1), sums[1] + np.maximum(
            l2, 1 / FIXED_POINT
        )

    def _quality(self, sums: np.ndarray) -> np.ndarray:
        gradient, hessian = self._penalised(sums)
        return gradient * gradient / hessian

    def _setting(self, name: str, by_fit: np.ndarray) -> np.ndarray:
        """Return a setting for each fit, broadcastable to ``by_fit`` (fits on the first axis)."""
        values = [getattr(fit.settings, name) for fit in self._fits[: len(by_fit)]]
        return np.array(values, float).reshape(-1, *[1] * (by_fit.ndim - 1))


def _run_passes(batch: _FitBatch, binned: BinnedRows, rows_per_task: int) -> None:
    """Run all training passes for a batch.

    Blocks cache the log-odds of the first ``n_cached`` trees; later trees are sent with each task.
    """
    blocks = binned.blocks(
        {sampling.binning for sampling in batch.samplings}, len(batch.samplings)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    n_cached = n_checkpointed = 0
    for pass_idx in range(batch.n_passes):
        stages, prev_blocks = batch.stages(pass_idx), blocks
        n_fits = batch.n_fits_with(stages[0].tree)
        n_final = min(s.n_known for s in stages)
        samplings = batch.samplings[:n_fits]
        trees = batch.trees[:n_fits]
        n_repeated = (n_final - n_cached - 1) * n_fits * rows_per_task
        should_checkpoint = n_final - n_checkpointed >= _TREES_PER_CHECKPOINT
        has_enough_trees = n_final - n_cached >= _MIN_TREES_TO_CACHE
        if should_checkpoint or (
            has_enough_trees and n_repeated >= _REPEATED_WALKS_PER_TASK
        ):
            update = partial(
                with_trees, samplings=samplings, trees=trees[:, n_cached:n_final]
            )
            blocks, n_cached = (
                blocks.map(update).persist(StorageLevel.MEMORY_AND_DISK),
                n_final,
            )
        if should_checkpoint:
            blocks.checkpoint()
            n_checkpointed = n_final

        shifted = [
            s._replace(tree=s.tree - n_cached, n_known=s.n_known - n_cached)
            for s in stages
        ]
        uncached = trees[:, n_cached : stages[-1].tree + 1]
        sums_rdd = blocks.map(
            partial(stage_sums, samplings=samplings, trees=uncached, stages=shifted)
        )
        for stage, sums in zip(
            stages, sums_rdd.treeReduce(add_sums, _reduction_depth(blocks))
        ):
            batch.take(stage, sums)
        if prev_blocks is not blocks:
            prev_blocks.unpersist()
    blocks.unpersist()


def _reduction_depth(blocks: RDD) -> int:
    """Return a ``treeReduce`` depth that limits fan-in to about 16 sets of histograms."""
    return max(math.ceil(math.log(blocks.getNumPartitions(), 16)), 1)

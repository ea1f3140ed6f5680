"""Array-based tree representation (one row of nodes per tree) and vectorized traversal.

Node ``n`` has the children ``2n + 1`` and ``2n + 2``, and all leaves are on the last level. A node
that does not split has ``feature`` -1 and sends every row to the left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("gap_right", "?"),
        ("gain", "f8"),
        ("value", "f8"),
    ]
)


def unsplit_trees(n_trees: int, depth: int) -> np.ndarray:
    trees = np.zeros((n_trees, 2 ** (depth + 1) - 1), NODE)
    trees["feature"] = -1
    return trees


def depth_of(trees: np.ndarray) -> int:
    return trees.shape[1].bit_length() - 1


def level_nodes(level: int) -> slice:
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def as_rows(values: pa.Array, n_features: int) -> np.ndarray:
    """Convert Arrow arrays of feature values to a matrix, with NaN for missing values."""
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)


def descend(trees: np.ndarray, values: np.ndarray, n_levels: int) -> list[np.ndarray]:
    """Return each row's node index in each tree, at the root and the next ``n_levels`` levels."""
    feature = trees["feature"].astype(np.int64)
    threshold = np.where(feature >= 0, trees["threshold"], np.nan)
    missing_goes_right = trees["gap_right"] & (feature >= 0)
    tree_offsets = np.arange(len(trees)) * trees.shape[1]
    row_offsets = np.arange(len(values))[:, None] * values.shape[1]
    path = [np.zeros((len(values), len(trees)), np.int64)]
    for _ in range(n_levels):
        node = tree_offsets + path[-1]
        value = values.take(row_offsets + feature.take(node))
        goes_right = (value >= threshold.take(node)) | (
            np.isnan(value) & missing_goes_right.take(node)
        )
        path.append(2 * path[-1] + 1 + goes_right)
    return path


def staged_log_odds(
    trees: np.ndarray, values: np.ndarray, initial: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return each row's cumulative log-odds after 0, 1, 2... trees, always summed in tree order."""
    increments = np.empty((len(values), len(trees) + 1))
    increments[:, 0] = initial
    leaves = descend(trees, values, depth_of(trees))[-1]
    increments[:, 1:] = trees["value"][np.arange(len(trees)), leaves]
    return np.cumsum(increments, axis=1)


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

"""Task-local distance computations. Vector batches are NumPy matrices with one row per point."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Squared distances are compared at this many decimals, so floating-point error never breaks a tie.
DECIMALS = 9

_MATRIX_ENTRIES = 1 << 18
_COLUMN_SETS_PER_RANK = 32


class Hits(NamedTuple):
    """Pairs of row indices with their squared distance, sorted by query and then by distance."""

    query: np.ndarray
    point: np.ndarray
    squared: np.ndarray


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), width)
    )
    if not np.isfinite(matrix).all():
        raise ValueError("features must be finite to be compared by distance")
    return matrix


def squared_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute row-wise squared Euclidean distances, symmetric and exactly 0 for equal rows."""
    return np.square(first - second).sum(axis=1)


def rounded_squared_distance(squared: np.ndarray) -> np.ndarray:
    """Round squared distances to produce the sort key for pairs."""
    return np.round(squared, DECIMALS)


def tie_upper_bound(
    squared: np.ndarray, magnitude: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return an upper bound on the values that may tie with ``squared``.

    The bound allows for floating-point error in sums of the given ``magnitude``.
    """
    return squared + 2 * 10.0**-DECIMALS + 1e-12 * (np.abs(squared) + magnitude)


def top_k_hits(hit_batches: list[Hits], k_per_query: np.ndarray) -> Hits:
    """Merge the batches and keep each query's k nearest hits, breaking ties by lowest point index."""
    query, point, squared = map(np.concatenate, zip(*hit_batches))
    order = np.lexsort((point, rounded_squared_distance(squared), query))
    sorted_query = query[order]
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
        < k_per_query[sorted_query]
    ]
    return Hits(query[top_idx], point[top_idx], squared[top_idx])


def squared_search_radius(hits: Hits, k_per_query: np.ndarray) -> np.ndarray:
    """Return, per query, the squared distance beyond which no point can displace one of its hits."""
    farthest = np.zeros(len(k_per_query))
    np.maximum.at(farthest, hits.query, hits.squared)
    has_k_hits = np.bincount(hits.query, minlength=len(k_per_query)) == k_per_query
    return np.where(has_k_hits, tie_upper_bound(farthest), np.inf)


def nearest_points(
    queries: np.ndarray,
    k_per_query: np.ndarray,
    squared_radius: np.ndarray,
    points: np.ndarray,
) -> Hits:
    """Find up to k nearest points within each query's search radius.

    A fast but inexact matrix product selects candidates, which are re-ranked by exact distance.
    """
    if not len(queries) or not len(points):
        return Hits(np.arange(0), np.arange(0), np.zeros(0))
    centre = np.median(points[:: len(points) // 64 + 1], axis=0)
    cross_weights = (-2 * (points - centre)).T
    point_norms = squared_distances(points, centre)
    batch_size = _MATRIX_ENTRIES // len(points) + 1
    hit_batches = []
    for k in np.unique(k_per_query):
        kth = min(k, len(points)) - 1
        query_idx = np.flatnonzero(k_per_query == k)
        for rows in np.split(query_idx, range(batch_size, len(query_idx), batch_size)):
            query_norms = squared_distances(queries[rows], centre)
            scores = (queries[rows] - centre) @ cross_weights
            scores += point_norms
            kth_bound = _kth_value_upper_bound(scores, kth)
            limit = (
                tie_upper_bound(
                    np.minimum(kth_bound + query_norms, squared_radius[rows]),
                    query_norms,
                )
                - query_norms
            )
            row, point = np.divmod(
                np.flatnonzero(scores <= limit[:, None]), len(points)
            )
            exact = squared_distances(queries[rows[row]], points[point])
            hit_batches.append(top_k_hits([Hits(rows[row], point, exact)], k_per_query))
    return top_k_hits(hit_batches, k_per_query)


def _kth_value_upper_bound(values: np.ndarray, kth: int) -> np.ndarray:
    """Return a close upper bound on each row's ``kth`` smallest value (zero-based).

    Ranking only the minimum of each set of columns avoids most of the comparisons.
    """
    if not kth:
        return values.min(axis=1)
    set_size = max(values.shape[1] // (_COLUMN_SETS_PER_RANK * (kth + 1)), 1)
    full_sets = values[:, : values.shape[1] - values.shape[1] % set_size]
    set_minima = full_sets.reshape(len(values), set_size, -1).min(axis=1)
    return np.partition(set_minima, kth, axis=1)[:, kth]

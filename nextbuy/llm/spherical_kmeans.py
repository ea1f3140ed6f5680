"""Distributed spherical k-means: cluster vectors into cells by direction, using a bounded sample."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, size, xxhash64

from nextbuy.llm.batches import expand_indices
from nextbuy.workspace import stored

# Centres are held on the driver and sent to every task, so they are capped at 64 MB.
MAX_CELLS = 16_384
MAX_CENTRE_VALUES = 1 << 23

_PRODUCTS_PER_BATCH = 1 << 21
_SAMPLING_RANGE = 1 << 40

# Coordinates are summed as integers so that centres do not depend on row order.
_FIXED_POINT_SCALE = 1 << 24


def to_unit_vectors(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Convert finite vectors to float64 unit rows, truncated or zero-padded to ``n_dims``."""
    rows, columns = expand_indices(vectors.value_lengths().to_numpy())
    in_bounds = columns < n_dims
    matrix = np.zeros((len(vectors), n_dims))
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return _normalize_rows(matrix)


def find_nearest_cells(
    points: np.ndarray, centres: np.ndarray, n_nearest: int
) -> np.ndarray:
    """Return the indices of each point's nearest centres, by descending cosine similarity."""
    indices = np.empty((len(points), min(n_nearest, len(centres))), np.int32)
    batch_size = max(_PRODUCTS_PER_BATCH // len(centres), 1)
    for start in range(0, len(points), batch_size):
        cosines = points[start : start + batch_size] @ centres.T
        for nearest in indices[start : start + batch_size].T:
            nearest[:] = cosines.argmax(axis=1)
            cosines[np.arange(len(cosines)), nearest] = -np.inf
    return indices


def find_probe_cells(
    points: np.ndarray, centres: np.ndarray, n_nearest: int, min_cosine: float
) -> tuple:
    """Return each point's nearest cells, its cosines with their centres, and a mask of cells to probe.

    Probing an excluded cell finds no new matches: every neighbour with a similarity of at least
    ``min_cosine`` is closer to the point's own centre than to that cell's.
    """
    nearest = find_nearest_cells(points, centres, n_nearest)
    cosines = np.column_stack(
        [np.einsum("ij,ij->i", points, centres[n]) for n in nearest.T]
    )
    assigned = centres[nearest[:, 0]]
    distances = np.column_stack(
        [np.linalg.norm(assigned - centres[n], axis=1) for n in nearest.T]
    )
    return (
        nearest,
        cosines,
        _is_near_boundary(cosines[:, :1] - cosines, distances, min_cosine),
    )


def candidate_cell_mask(
    points: np.ndarray, centres: np.ndarray, cell_ids: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Flag the cells, up to each point's own in ``cell_ids``, that may contain a neighbour.

    A neighbour has a similarity of at least ``min_cosine``. One in another cell lies beyond the
    hyperplane bisecting the two centres, so that hyperplane must be within the threshold angle.
    For each pair, only the point in the higher-numbered cell needs to probe the other's cell.
    """
    cosines = points @ centres.T
    margins = np.take_along_axis(cosines, cell_ids[:, None], axis=1) - cosines
    distances = np.sqrt(np.maximum(2 - 2 * centres[cell_ids] @ centres.T, 0))
    return _is_near_boundary(margins, distances, min_cosine) & (
        np.arange(len(centres)) <= cell_ids[:, None]
    )


def fit_centres(
    vectors: DataFrame,
    cell_size: int,
    max_cosine: float,
    max_cells: int,
    n_iterations: int = 4,
) -> np.ndarray:
    """Fit unit centres for cells of about ``cell_size`` rows of ``vectors`` (vec_id, vector).

    Samples about ``cell_size`` rows per cell from the vectors with the most common dimension.
    Centres with a similarity above ``max_cosine`` are merged, so that a large group of
    near-duplicates gets one cell instead of being split across many.
    """
    dim_counts = vectors.groupBy(size("vector").alias("width")).agg(
        count("*").alias("n")
    )
    most_common = dim_counts.orderBy(desc("n"), "width").first()
    if most_common is None:
        return np.ones((1, 1))
    n_dims, n_rows = most_common
    n_cells = min(
        math.ceil(n_rows / cell_size), max_cells, max(MAX_CENTRE_VALUES // n_dims, 1)
    )
    sample_hash = pmod(xxhash64("vec_id", "vector"), lit(_SAMPLING_RANGE))
    sample = stored(
        vectors.filter(size("vector") == n_dims)
        .select("vector", sample_hash.alias("draw"))
        .filter(col("draw") < _SAMPLING_RANGE * min(n_cells * cell_size / n_rows, 1.0))
    )
    seeds = sample.orderBy("draw").limit(n_cells).toArrow()["vector"].combine_chunks()
    centres = _deduplicate_centres(to_unit_vectors(seeds, n_dims), max_cosine)
    for _ in range(n_iterations):
        sums = (
            sample.mapInArrow(
                partial(_sum_vectors_by_cell, centres=centres),
                "place bigint, total bigint",
            )
            .groupBy("place")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        # The previous centre has negligible weight here, but leaves empty cells unchanged.
        centres.reshape(-1)[sums["place"].to_numpy()] += sums["total"].to_numpy()
        centres = _deduplicate_centres(_normalize_rows(centres), max_cosine)
    return centres


def fit_centres_on_sample(
    points: np.ndarray, n_cells: int, max_cosine: float, n_iterations: int = 4
) -> np.ndarray:
    """Fit centres like ``fit_centres``, but within one task, on randomly ordered unit vectors."""
    centres = _deduplicate_centres(points[:n_cells], max_cosine)
    for _ in range(n_iterations):
        np.add.at(centres, find_nearest_cells(points, centres, 1)[:, 0], points)
        centres = _deduplicate_centres(_normalize_rows(centres), max_cosine)
    return centres


def _is_near_boundary(
    margin: np.ndarray, distance: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Check whether the hyperplane bisecting two centres is within the threshold angle of a point.

    ``margin`` is the difference between the point's cosine similarities to the two centres, and
    ``distance`` is the Euclidean distance between the centres.
    """
    return margin <= distance * math.sqrt(1 - min_cosine**2) + 1e-6


def _sum_vectors_by_cell(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(centres.shape, np.int64)
    for batch in batches:
        points = to_unit_vectors(batch["vector"], centres.shape[1])
        cell_ids = find_nearest_cells(points, centres, 1)[:, 0]
        np.add.at(
            totals, cell_ids, np.rint(points * _FIXED_POINT_SCALE).astype(np.int64)
        )
    flat_indices = np.flatnonzero(totals)
    yield pa.record_batch(
        {"place": flat_indices, "total": totals.reshape(-1)[flat_indices]}
    )


def _deduplicate_centres(centres: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop centres whose cosine similarity to any earlier centre is at least ``max_cosine``."""
    keep_mask = np.empty(len(centres), bool)
    batch_size = max(_PRODUCTS_PER_BATCH // len(centres), 1)
    for start in range(0, len(centres), batch_size):
        is_close = (
            centres[start : start + batch_size] @ centres[: start + batch_size].T
            >= max_cosine
        )
        keep_mask[start : start + batch_size] = ~np.tril(is_close, start - 1).any(
            axis=1
        )
    return centres[keep_mask]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)

"""Find near-duplicate embeddings using spherical k-means cells and blockwise cosine similarity.

Each vector probes its nearest cells and is assigned to those whose boundary is within the threshold
angle, so pairs that straddle a boundary are still compared. Each pair is counted once: in its home
cell if both vectors have the same one, otherwise in the first shared cell. By the triangle
inequality, vectors within half the threshold angle of their centroid form a clique. Its links are
counted without pairwise comparison, so the cost stays linear for large groups of duplicates. Looser
clusters need pairwise comparison to count their links, but only in their home cell.

Exact search instead assigns a vector to every cell whose boundary is within the threshold angle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from nextbuy.llm.components import (
    connected_components,
    merge_component_labels,
    with_component_ids,
)
from nextbuy.llm.spherical_kmeans import MAX_CELLS, to_unit_vectors
from nextbuy.llm.tiles import NO_CLIQUE, assign_group_tiles
from nextbuy.llm.vector_cells import CellSearch, vector_weight
from nextbuy.workspace import stored

# Floating-point error can put the cosine similarity of identical vectors this far below 1.
_ROUNDING_TOLERANCE = 1e-14

_STRIP_ROWS = 256
_CELLS_PER_BATCH = 512


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    cell_size: int = 256,
    n_probes: int | None = 4,
    block_vectors: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two vectors are linked if they share one of their ``n_probes`` nearest cells and their
    double-precision cosine similarity is at least ``threshold``. ``n_links`` counts a row's direct
    links. ``component_id`` is the smallest id in the connected component, and that row is kept.
    With ``n_probes=None`` the search is exact, which is cheap for clustered vectors but degrades to
    an all-pairs comparison for uniformly distributed, high-dimensional ones.

    Cells left oversized by the ``max_cells`` limit are reclustered, unless the search is exact.
    Each task compares two blocks of about ``block_vectors`` vectors, or fewer in high dimensions.

    Null, empty and zero vectors have no links, nor do those with null or non-finite elements.
    Vectors of different dimensions are never linked. Each row is a separate vector, so duplicate
    rows link to each other. Null ids are ignored when choosing ``component_id``, and their rows are
    kept only if the component has no non-null id. Other columns are dropped, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    vectors = stored(
        embeddings.select(
            monotonically_increasing_id().alias("node"),
            col(id_column).alias("vec_id"),
            when(_is_finite_nonzero(col(vector_column)), col(vector_column)).alias(
                "vector"
            ),
        )
    )
    valid_vectors = vectors.filter(col("vector").isNotNull())
    assignments = CellSearch(threshold, cell_size, n_probes, max_cells).place(
        valid_vectors
    )
    links = stored(
        _compute_tile_links(assignments, threshold, block_vectors).union(
            _build_clique_links(assignments)
        )
    )

    components = connected_components(
        links.filter("node != root").select("node", "root")
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    with_counts = (
        vectors.drop("vector").join(link_counts, "node", "left").fillna({"n_links": 0})
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    with_components = with_component_ids(with_counts, components, "vec_id")
    return with_components.select(
        "vec_id", "n_links", "component_id", is_representative.alias("kept")
    )


def assign_cell_tiles(assignments: DataFrame, block_vectors: int) -> DataFrame:
    """Assign each ``node`` to tiles for comparison with same-dimension vectors in each ``cell``.

    Vectors with the same home cell are compared there. If they fill at least half a block in another
    cell, they get dedicated blocks, keyed by ``party``, which are not compared with each other again.
    """
    members = assignments.withColumn("cell", explode("cells")).select(
        xxhash64("cell", size("vector")).alias("group"),
        *["node", "cell", "home", "clique"],
        vector_weight().alias("weight"),
    )
    join_keys = ["group", "home", "clique"]
    same_home_groups = stored(
        members.filter((col("cell") != col("home")) & (col("clique") == NO_CLIQUE))
        .groupBy(*join_keys)
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") >= block_vectors / 2)
        .select(*join_keys, xxhash64("home").alias("party"))
    )
    members = members.join(same_home_groups, join_keys, "left").select(
        "group", "node", "cell", "weight", coalesce("party", "clique").alias("clique")
    )
    return assign_group_tiles(members, block_vectors).drop("weight", "clique")


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _build_clique_links(assignments: DataFrame) -> DataFrame:
    members = assignments.filter(col("clique") != NO_CLIQUE).select("node", "clique")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), (count("*") - 1).alias("n_links")
    )
    # Safe to broadcast: there is at most one clique per cell, and the number of cells is bounded.
    return members.join(broadcast(cliques), "clique").select("node", "root", "n_links")


def _compute_tile_links(
    assignments: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return each linked vector's link count and smallest reachable node within each tile."""

    def process_tile(tile: pa.Table) -> pa.Table:
        batch = tile.sort_by("node").combine_chunks().to_batches()[0]
        return _compare_tile(batch, min(threshold, 1 - _ROUNDING_TOLERANCE))

    return (
        assign_cell_tiles(assignments, block_vectors)
        .join(assignments.drop("clique"), "node")
        .groupBy("group", "tile")
        .applyInArrow(process_tile, "node bigint, root bigint, n_links bigint")
    )


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> pa.Table:
    """Compare a tile's two sides in row strips, counting links without building a full edge list."""
    nodes = tile["node"].to_numpy()
    side = tile["side"].to_numpy()
    vectors = to_unit_vectors(tile["vector"], len(tile["vector"][0]))
    left_indices = np.flatnonzero(side <= 0)
    right_indices = np.flatnonzero(side >= 0)
    right_vectors = vectors[right_indices]
    is_diagonal = not side.any()
    n_links = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for start in range(0, len(left_indices), _STRIP_ROWS):
        left = left_indices[start : start + _STRIP_ROWS]
        right_start = start * is_diagonal
        adjacency = vectors[left] @ right_vectors[right_start:].T >= threshold
        adjacency = np.triu(adjacency, 1) if is_diagonal else adjacency
        row_has_link = adjacency.any(axis=1)
        column_has_link = adjacency.any(axis=0)
        if row_has_link.any():
            left = left[row_has_link]
            right = right_indices[right_start:][column_has_link]
            adjacency = adjacency[row_has_link].compress(
                column_has_link, axis=1
            ) & _is_canonical_cell(tile, left, right)
            n_links[left] += adjacency.sum(axis=1)
            n_links[right] += adjacency.sum(axis=0)
            labels = _merge_linked_components(labels, left, right, adjacency)
    return pa.table({"node": nodes, "root": nodes[labels], "n_links": n_links}).filter(
        n_links > 0
    )


def _is_canonical_cell(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the (left, right) pairs that are counted in this cell and no other."""
    current_cell = tile["cell"][0].as_py()
    home_cells = tile["home"].to_numpy()
    cells_by_side = [tile["cells"].take(rows) for rows in (left, right)]
    shared_cells = np.intersect1d(
        *[cells.flatten().to_numpy() for cells in cells_by_side]
    )
    earlier_cells = shared_cells[shared_cells < current_cell]
    is_first_shared = np.ones((len(left), len(right)), bool)
    for start in range(0, len(earlier_cells), _CELLS_PER_BATCH):
        cell_batch = earlier_cells[start : start + _CELLS_PER_BATCH]
        is_first_shared &= (
            _build_membership_matrix(cells_by_side[0], cell_batch)
            @ _build_membership_matrix(cells_by_side[1], cell_batch).T
            == 0
        )
    return np.where(
        home_cells[left, None] == home_cells[right],
        home_cells[right] == current_cell,
        is_first_shared,
    )


def _build_membership_matrix(cells: pa.Array, target_cells: np.ndarray) -> np.ndarray:
    """Build a 0/1 matrix of each row's membership in ``target_cells``, which must be sorted."""
    rows = cells.value_parent_indices().to_numpy()
    cell_ids = cells.flatten().to_numpy()
    is_target = np.isin(cell_ids, target_cells)
    matrix = np.zeros((len(cells), len(target_cells)), np.float32)
    matrix[rows[is_target], np.searchsorted(target_cells, cell_ids[is_target])] = 1
    return matrix


def _merge_linked_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Merge components, starting with one link per right row to avoid enumerating dense clusters."""
    has_link = adjacency.any(axis=0)
    labels = merge_component_labels(
        labels, left[adjacency.argmax(axis=0)[has_link]], right[has_link]
    )
    rows, columns = np.nonzero(adjacency & (labels[left, None] != labels[right]))
    return merge_component_labels(labels, left[rows], right[columns])

"""Assign vectors to cells for near-duplicate search using hierarchical clustering.

Top-level centres are sent to every task, so their number is capped. Each oversized cell is then
reclustered by a single task on a bounded sample, one level at a time. The child centres are joined
to the members of their parent cell and are never collected to the driver. After each level, a
vector keeps the nearest few of its candidate cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from nextbuy.llm.batches import (
    sizes_to_bounds,
    disable_broadcast,
    slice_batches,
    to_struct_list_array,
)
from nextbuy.llm.spherical_kmeans import (
    MAX_CELLS,
    find_probe_cells,
    candidate_cell_mask,
    fit_centres,
    fit_centres_on_sample,
    find_nearest_cells,
    to_unit_vectors,
)
from nextbuy.llm.tiles import NO_CLIQUE
from nextbuy.workspace import stored

# A cell is oversized when it is the home cell of more than this multiple of cell_size vectors.
CELL_SKEW_FACTOR = 8

# Vector dimensions per unit of weight when sizing a block or shard.
_WIDTH_PER_WEIGHT = 128

_PROBES_SCHEMA = "probes array<struct<cosine: double, cell: bigint>>"
_EXACT_SLICE_BYTES = 1 << 16
_INNER_CENTRE_WEIGHT = 1024
_SAMPLE_PER_INNER_CELL = 32
_SHARD_WEIGHT = 1 << 14
_MAX_INNER_LEVELS = 8

# Skip a split if its largest child keeps more than this fraction of the cell: it saves too little.
_MAX_SHARE_TOGETHER = 0.75


@dataclass(frozen=True)
class CellSearch:
    """Assigns each vector to up to ``n_probes`` cells of about ``cell_size`` vectors.

    Without ``n_probes``, the search is exact: there is one level, and every pair with similarity of
    at least ``threshold`` shares a cell. ``max_cells`` caps both the number of top-level cells and
    the number of children per split.
    """

    threshold: float
    cell_size: int
    n_probes: int | None
    max_cells: int = MAX_CELLS

    def place(self, vectors: DataFrame) -> DataFrame:
        """Assign ``cells``, ``home`` and ``clique`` to each (node, vec_id, vector) row.

        ``home`` is the nearest assigned cell. Vectors within half the threshold angle of a
        top-level centre form that centre's clique; all others get ``NO_CLIQUE``.
        """
        centres = fit_centres(vectors, self.cell_size, self.threshold, self.max_cells)
        assignments = stored(self._in_first_level(vectors, centres))
        dim = centres.shape[1]
        for _ in range(_MAX_INNER_LEVELS if self.n_probes else 0):
            oversized = self._crowded(assignments, dim)
            if oversized.isEmpty():
                break
            splits = stored(self._inner_centres(assignments, oversized, dim))
            if splits.isEmpty():
                break
            assignments = stored(self._one_level_down(assignments, splits, dim))
        cells = col("probes.cell").alias("cells")
        return assignments.select(
            "node", "vector", "clique", cells, _home_cell().alias("home")
        )

    def _in_first_level(self, vectors: DataFrame, centres: np.ndarray) -> DataFrame:
        n_probes = self.n_probes
        threshold = self.threshold
        half_angle_cosine = math.sqrt((1 + threshold) / 2)

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (
                batches
                if n_probes
                else slice_batches(batches, ["vector"], _EXACT_SLICE_BYTES)
            ):
                probes, home, similarity = _assign_probes(
                    batch["vector"], centres, n_probes, threshold
                )
                clique = pa.array(
                    np.where(similarity > half_angle_cosine, home, NO_CLIQUE)
                )
                yield batch.append_column("probes", probes).append_column(
                    "clique", clique
                )

        vectors = vectors.select("node", "vector")
        new_fields = StructType.fromDDL(f"{_PROBES_SCHEMA}, clique int")
        return vectors.mapInArrow(
            assign_cells, StructType([*vectors.schema, *new_fields])
        )

    def _crowded(self, assignments: DataFrame, dim: int) -> DataFrame:
        """Find oversized cells. Cliques are excluded because they are never expanded into pairs."""
        is_home_member = _is_non_clique_vector(dim) & (col("cell") == _home_cell())
        return (
            assignments.withColumn("cell", explode("probes.cell"))
            .groupBy("cell")
            .agg(
                count_if(is_home_member).alias("n_own"),
                ceil(F.sum(vector_weight()) / _SHARD_WEIGHT).alias("n_shards"),
            )
            .filter(col("n_own") > CELL_SKEW_FACTOR * self.cell_size)
        )

    def _inner_centres(
        self, assignments: DataFrame, oversized: DataFrame, dim: int
    ) -> DataFrame:
        """Fit child ``centres`` per oversized cell, skipping poor splits (e.g. near duplicates)."""
        threshold = self.threshold

        def fit_child_centres(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by("draw")
            points = to_unit_vectors(sample["vector"].combine_chunks(), dim)
            centres = fit_centres_on_sample(
                points, sample["n_parts"][0].as_py(), threshold
            )
            max_child_size = np.bincount(
                find_nearest_cells(points, centres, 1)[:, 0]
            ).max()
            split = sample.select(["cell", "n_shards"]).slice(0, 1)
            split = split.append_column("centres", pa.array([centres.tobytes()]))
            return split.filter(
                [bool(max_child_size <= _MAX_SHARE_TOGETHER * len(points))]
            )

        max_children = _INNER_CENTRE_WEIGHT // math.ceil(dim / _WIDTH_PER_WEIGHT)
        max_children = max(min(max_children, self.max_cells), 2)
        n_children = least(ceil(col("n_own") / self.cell_size), lit(max_children))
        return (
            assignments.filter(_is_non_clique_vector(dim))
            .select(_home_cell().alias("cell"), "vector")
            .join(oversized.withColumn("n_parts", n_children), "cell")
            .withColumn("draw", xxhash64("cell", "vector"))
            .filter(pmod("draw", "n_own") < col("n_parts") * _SAMPLE_PER_INNER_CELL)
            .distinct()
            .groupBy("cell")
            .applyInArrow(
                fit_child_centres, "cell bigint, n_shards bigint, centres binary"
            )
        )

    def _one_level_down(
        self, assignments: DataFrame, splits: DataFrame, dim: int
    ) -> DataFrame:
        """Replace each split cell with its children, cogrouping members and centres by shard."""
        n_probes = self.n_probes
        threshold = self.threshold

        def assign_child_cells(members: pa.Table, split: pa.Table) -> pa.Table:
            centres = np.frombuffer(split["centres"][0].as_py()).reshape(-1, dim)
            probes, _, _ = _assign_probes(
                members["vector"].combine_chunks(), centres, n_probes, threshold
            )
            return pa.table(
                {"node": members["node"], "outer": members["cell"], "probes": probes}
            )

        probes_df = assignments.select("node", "vector", inline("probes"))
        members = probes_df.join(splits.drop("centres"), "cell").select(
            "cell", pmod(xxhash64("node"), "n_shards").alias("shard"), "node", "vector"
        )
        shards = splits.withColumn(
            "shard", explode(sequence(lit(0), col("n_shards") - 1))
        )
        children = (
            members.groupBy("cell", "shard")
            .cogroup(shards.groupBy("cell", "shard"))
            .applyInArrow(
                assign_child_cells, f"node bigint, outer bigint, {_PROBES_SCHEMA}"
            )
            .select("node", "outer", inline("probes"))
            .select("node", "cosine", xxhash64("outer", "cell").alias("cell"))
        )
        candidates = (
            probes_df.drop("vector")
            .join(splits, "cell", "left_anti")
            .unionByName(children)
        )
        ranked = sort_array(collect_list(struct("cosine", "cell")), asc=False)
        nearest = candidates.groupBy("node").agg(
            F.slice(ranked, 1, self.n_probes).alias("probes")
        )
        return assignments.drop("probes").join(disable_broadcast(nearest), "node")


def vector_weight() -> Column:
    """Return the dimension-based weight of a row's ``vector``, used to bound task size."""
    return ceil(size("vector") / _WIDTH_PER_WEIGHT)


def _assign_probes(
    vectors: pa.Array, centres: np.ndarray, n_probes: int | None, threshold: float
) -> tuple:
    """Return each vector's probe cells, nearest centre and cosine similarity to that centre.

    Angle-based pruning is not valid for a vector whose dimension differs from the centres'.
    """
    points = to_unit_vectors(vectors, centres.shape[1])
    dim_matches = vectors.value_lengths().to_numpy() == centres.shape[1]
    nearest, cosines, is_candidate = find_probe_cells(
        points, centres, n_probes or 1, threshold
    )
    home = nearest[:, 0]
    similarity = np.where(dim_matches, cosines[:, 0], 0)
    if n_probes:
        probe_mask = is_candidate | ~dim_matches[:, None]
        cells = nearest[probe_mask]
    else:
        probe_mask = candidate_cell_mask(points, centres, home, threshold)
        probe_mask[~dim_matches] = np.arange(len(centres)) == 0
        cells = np.nonzero(probe_mask)[1]
        cosines = points @ centres.T
    bounds = sizes_to_bounds(probe_mask.sum(axis=1))
    return (
        to_struct_list_array(bounds, cosine=cosines[probe_mask], cell=np.int64(cells)),
        home,
        similarity,
    )


def _home_cell() -> Column:
    return array_max("probes")["cell"]


def _is_non_clique_vector(dim: int) -> Column:
    return (col("clique") == NO_CLIQUE) & (size("vector") == dim)

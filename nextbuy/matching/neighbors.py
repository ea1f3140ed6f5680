"""Nearest-neighbour join, either exact or approximate with a guaranteed error bound.

The feature space is partitioned into cells of a few thousand points, and both sides are shuffled
by cell.

1. Each left row searches its own cell, which gives an upper bound on its search radius.
2. It then probes only the other cells whose bounding box intersects that radius.

On customer features a row probes little more than one cell, so compute and shuffle scale linearly.
Vectors are deduplicated on both sides. Neither side is broadcast: only the splits and bounding
boxes are, and their size is bounded by the sample cap. Cells left oversized by that cap are split
again on the executors. Sampling affects performance but never changes an exact result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from nextbuy.config import CUSTOMER_KEY
from nextbuy.functions.rows import alias_columns
from nextbuy.matching.allowance import ErrorBudget
from nextbuy.matching.cells import SAMPLE_PER_CELL, CellTree
from nextbuy.matching.distances import as_matrix
from nextbuy.matching.inner_cells import InnerCells
from nextbuy.matching.tile import TileSearch
from nextbuy.operators.feature_tables import zero_filled
from nextbuy.operators.joins import salt_of, union_all
from nextbuy.workspace import materialize


@dataclass(frozen=True)
class SearchSizes:
    """Partition and sample sizes for the search. None of these changes an exact result.

    A cell that exceeds ``tile_rows`` on either side is hash-partitioned into tiles of that size,
    which bounds task size regardless of skew. ``sample_values`` caps the number of values
    collected to compute the splits.
    """

    cell_rows: int = 4096
    tile_rows: int = 1 << 18
    sample_values: int = 1 << 24


DEFAULT_SIZES = SearchSizes()

_MIN_ROWS_PER_TASK = 4096
_MAX_ROWS_PER_TASK = 500_000
_RESULT_COLUMNS = ("left", "right", "remoteness", "distance", "cell")

# A cell is split again when it exceeds its target size by this factor.
_CELL_SKEW_FACTOR = 4

# A distinct vector's id is an array of this many hashes, followed by its point count and salts.
_N_HASHES = 2


def as_points(
    df: DataFrame, features: Sequence[str], key: str = CUSTOMER_KEY
) -> DataFrame:
    """Convert rows to an ``id`` and a feature ``vector``, filling missing values with 0."""
    vector = array(*map(zero_filled, features))
    return df.filter(col(key).isNotNull()).select(
        col(key).alias("id"), vector.alias("vector")
    )


def nearest_neighbor_join(
    targets: DataFrame,
    controls: DataFrame,
    features: Sequence[str],
    key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Match each target to its nearest control on raw features, breaking ties by smallest key."""
    pairs = nearest(
        as_points(targets, features, key), as_points(controls, features, key)
    )
    return as_pairs(pairs).select("target_no", "control_no", "distance")


def as_pairs(neighbors: DataFrame) -> DataFrame:
    """Rename the columns of a neighbour table to the target/control matching schema."""
    column_mapping = {"left": "target_no", "right": "control_no", "rank": "match_rank"}
    return neighbors.withColumnsRenamed(column_mapping)


def nearest(
    left: DataFrame,
    right: DataFrame,
    k: int = 1,
    tolerance: float = 1.0,
    sizes: SearchSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Return the ``k`` nearest right points per left point, ranked by ``remoteness``, then id.

    ``remoteness`` is the rounded squared distance. With a ``tolerance`` above 1, cells that cannot
    improve a distance by that factor are pruned, so every returned distance is at most
    ``tolerance`` times the exact one.
    """
    if k < 1 or tolerance < 1:
        raise ValueError(f"k and tolerance must be at least 1, not {k} and {tolerance}")
    options = {"most_wanted": k, "tolerance": tolerance, "sizes": sizes}
    return _search_distinct_vectors(
        left, k, partial(search, right=first_copies(right, k), **options)
    )


def approx_nearest(
    left: DataFrame,
    right: DataFrame,
    tolerance: float,
    min_coverage: float,
    sizes: SearchSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Return an approximate nearest neighbour per left point, with a data-independent error bound.

    For at least a ``min_coverage`` fraction of the left points, the distance is at most
    ``tolerance`` times the minimum. The rest get the nearest point in their own cell, so an exact
    match is always found. If searching their own cells resolves enough points, the second shuffle
    of the right side is skipped.
    """
    if tolerance < 1 or not 0 <= min_coverage <= 1:
        raise ValueError(
            f"no search has a tolerance of {tolerance} for a share of {min_coverage}"
        )
    error_budget = ErrorBudget(min_coverage, col("left")[_N_HASHES])
    options = {"tolerance": tolerance, "sizes": sizes, "allowance": error_budget}
    return _search_distinct_vectors(
        left, 1, partial(search, right=first_copies(right, 1), **options)
    )


def first_copies(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids per vector, since no other duplicate can win a tie-break.

    Duplicates are first reduced within salted partitions, so a hot vector cannot overload a task.
    """
    if k == 1:
        return points.groupBy("vector").agg(F.min("id").alias("id"))
    for salt in (salt_of("id"), lit(0)):
        # Sorting by a hash first avoids most full-vector comparisons.
        window = Window.partitionBy(xxhash64("vector", salt), "vector").orderBy("id")
        points = points.withColumn("_place", row_number().over(window)).filter(
            f"_place <= {k}"
        )
    return points.drop("_place")


def search(
    left: DataFrame,
    right: DataFrame,
    most_wanted: int = 1,
    tolerance: float = 1.0,
    sizes: SearchSizes = DEFAULT_SIZES,
    allowance: ErrorBudget | None = None,
) -> DataFrame:
    """Find the k nearest right points per left point, with k taken from its ``wanted`` column.

    Returns ``left``, ``right``, their ``remoteness`` and ``distance``, the right point's ``cell``
    and its 1-based ``rank``. Cells are sized well above ``most_wanted``, because a point with too
    few neighbours in its own cell has an unbounded radius and must probe every other cell.
    ``allowance`` is an error budget that lets some points skip the other cells entirely.
    """
    right = right.select(col("id").alias("right"), "vector").persist()
    limits = {"wanted": col("wanted").cast("int"), "reach": math.inf}
    combined = union_all(
        [left.select(col("id").alias("left"), "vector", *alias_columns(limits)), right]
    )
    cell_rows = max(sizes.cell_rows, SAMPLE_PER_CELL * most_wanted)
    try:
        n_points, n_dims = right.agg(count("*"), F.max(size("vector"))).first()
        if n_points == 0:
            placeholders = {"remoteness": 0.0, "distance": 0.0, "cell": 0, "rank": 0}
            return combined.select(
                "left", "right", *alias_columns(placeholders)
            ).filter("false")
        cells = _build_cells(
            right, n_points, n_dims, n_points / cell_rows, sizes.sample_values
        )
        with_cells = combined.withColumn("cell", _assign_cell(cells, n_dims))
        assigned = materialize(with_cells.withColumn("part", lit(0)))
    finally:
        right.unpersist()

    cell_stats = _compute_cell_stats(assigned, n_dims).toArrow()
    inner_cells = None
    counts = assigned.sparkSession.createDataFrame(
        cell_stats.drop_columns(["low", "high"])
    )
    if pc.max(cell_stats["n_points"]).as_py() > _CELL_SKEW_FACTOR * cell_rows:
        skewed_cells = counts.filter(
            col("n_points") > _CELL_SKEW_FACTOR * cell_rows
        ).drop("part")
        points = assigned.filter(col("right").isNotNull())
        inner_cells = InnerCells.cut(
            points, skewed_cells, n_dims, cell_rows, sizes.tile_rows
        )
        assigned = materialize(inner_cells.place(assigned))
        counts = materialize(_compute_cell_stats(assigned, n_dims))
        inner_cells = inner_cells.with_boxes(counts)
    tiles = _Tiles(
        assigned, counts, inner_cells, _n_tasks(assigned, cell_stats), sizes.tile_rows
    )

    low = as_matrix(cell_stats["low"], n_dims)
    high = as_matrix(cell_stats["high"], n_dims)
    bounded_cells = cells.with_boxes(cell_stats["cell"].to_numpy(), low, high)
    hits = tiles.search_home_and_onward(
        TileSearch(n_dims, bounded_cells, tolerance), allowance
    )
    rank = row_number().over(Window.partitionBy("left").orderBy("remoteness", "right"))
    return (
        hits.withColumn("rank", rank)
        .filter("rank <= wanted")
        .select(*_RESULT_COLUMNS, "rank")
    )


def _search_distinct_vectors(
    left: DataFrame, n_neighbors: int, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Search once per distinct vector, then join the hits back to all left points that share it.

    A vector is identified by its 128-bit hash. Its point count and salts are appended to that id,
    so that a salted join can spread a hot vector across many tasks.
    """
    vector_hash = array(*[xxhash64(lit(seed), "vector") for seed in range(_N_HASHES)])
    salted = left.withColumn("salt", salt_of("id"))
    count_and_salts = concat(array(count("*")), sort_array(collect_set("salt")))
    vectors = salted.groupBy("vector").agg(count_and_salts.alias("members"))
    hits = search_fn(
        vectors.withColumns(
            {"id": concat(vector_hash, "members"), "wanted": lit(n_neighbors)}
        )
    )
    salts = explode(F.slice("left", _N_HASHES + 2, size("left")))
    salted_hits = hits.withColumn("salt", salts).withColumn(
        "name", F.slice("left", 1, _N_HASHES)
    )
    points = salted.select(col("id").alias("left"), vector_hash.alias("name"), "salt")
    return points.join(salted_hits.drop("left"), ["name", "salt"]).select(hits.columns)


def _assign_cell(cells: CellTree, n_dims: int) -> Column:
    def lookup_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(cells.home(as_matrix(vectors, n_dims)))

    return arrow_udf(lookup_cells, "int")("vector")


def _build_cells(
    points: DataFrame, n_points: int, n_dims: int, n_cells: float, sample_values: int
) -> CellTree:
    """Build the cell tree from a sample of hashed ids, independent of order and partitioning."""
    max_rows = max(sample_values // n_dims, 1)
    target_rows = min(math.ceil(n_cells * SAMPLE_PER_CELL), math.ceil(0.9 * max_rows))
    sample_df = points.filter(
        pmod(xxhash64("right"), lit(n_points)) < target_rows
    ).limit(max_rows)
    sample = as_matrix(sample_df.select("vector").toArrow()["vector"], n_dims)
    return CellTree.from_sample(np.unique(sample, axis=0))


def _compute_cell_stats(assigned: DataFrame, n_dims: int) -> DataFrame:
    """Compute each side's row count and the right points' bounding box per cell and part."""
    has_right = col("right").isNotNull()
    vector = col("vector")
    values = [when(has_right, get(vector, axis)) for axis in range(n_dims)]
    low = array(*map(F.min, values))
    high = array(*map(F.max, values))
    counts = count("left").alias("n_visits"), count("right").alias("n_points")
    return assigned.groupBy("cell", "part").agg(
        *counts, low.alias("low"), high.alias("high")
    )


def _n_tasks(assigned: DataFrame, cell_stats: pa.Table) -> int:
    """Size tasks by row count; vectors compress so well that sizing by bytes gives too few."""
    n_rows = (
        pc.sum(cell_stats["n_visits"]).as_py() + pc.sum(cell_stats["n_points"]).as_py()
    )
    n_slots = assigned.sparkSession.sparkContext.defaultParallelism
    min_tasks = min(math.ceil(n_rows / _MIN_ROWS_PER_TASK), 4 * n_slots)
    return max(min_tasks, math.ceil(n_rows / _MAX_ROWS_PER_TASK))


@dataclass(frozen=True)
class _Tiles:
    """Both join sides assigned to cells, with the row ``counts`` of each part.

    In an oversized part, probes are hash-partitioned into shards and points into blocks; each
    (shard, block) pair is a tile. Without ``inner`` cells the counts are broadcast, because the
    sample cap then bounds their number.
    """

    placed: DataFrame
    counts: DataFrame
    inner: InnerCells | None
    n_tasks: int
    tile_rows: int

    def search_at_home(self, tile_search: TileSearch) -> DataFrame:
        return self._search(self.placed, self.counts.drop("low", "high"), tile_search)

    def search_home_and_onward(
        self, tile_search: TileSearch, allowance: ErrorBudget | None
    ) -> DataFrame:
        results = materialize(self.search_at_home(tile_search))
        has_right = col("right").isNotNull()
        hits = results.filter(has_right)
        probes = results.filter(~has_right).select(self.placed.columns)
        if allowance and (probes := allowance.needed(results, probes)) is None:
            return hits
        if self.inner:
            probes = materialize(self.inner.spread(probes, tile_search.tolerance))
        else:
            probes = probes.withColumn("part", lit(0))
        probe_counts = probes.groupBy("cell", "part").agg(count("*").alias("n_visits"))
        counts = probe_counts.join(
            self.counts.select("cell", "part", "n_points"), ["cell", "part"]
        )
        df = probes.union(self.placed.filter(has_right))
        return hits.union(self._search(df, counts, replace(tile_search, cells=None)))

    def _search(
        self, df: DataFrame, counts: DataFrame, tile_search: TileSearch
    ) -> DataFrame:
        def assign_buckets(id_col: str, count_col: str) -> Column:
            """Hash each ``id_col`` row to one bucket; replicate the other side to all buckets."""
            n_buckets = greatest(ceil(col(count_col) / self.tile_rows), lit(1))
            hashed_bucket = array(pmod(F.hash(id_col), n_buckets))
            all_buckets = sequence(lit(0), n_buckets - 1)
            return explode(
                when(col(id_col).isNull(), all_buckets).otherwise(hashed_bucket)
            )

        def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return tile_search.run(batches)

        probed_parts = counts.filter("n_visits > 0")
        tile_keys = ["cell", "part", "shard", "block"]
        probed_parts = (
            materialize(probed_parts) if self.inner else broadcast(probed_parts)
        )
        schema = StructType(
            [StructField(field.name, field.dataType) for field in df.schema]
        )
        schema.add("remoteness", "double").add("distance", "double")
        return (
            df.join(probed_parts, ["cell", "part"])
            .withColumn("shard", assign_buckets("left", "n_visits"))
            .withColumn("block", assign_buckets("right", "n_points"))
            .drop("n_visits", "n_points")
            .repartition(self.n_tasks, *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(search_tile, schema)
        )

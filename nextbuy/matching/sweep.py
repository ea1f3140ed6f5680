"""Exact nearest neighbours for a small query set, in one scan of the unshuffled right side.

Partitioning and shuffling millions of points by cell is not worth it for a handful of queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import StructType

from nextbuy.matching import distances
from nextbuy.matching.distances import Hits, as_matrix
from nextbuy.matching.neighbors import SearchSizes, search

# Limits on the queries shipped to every task and on the hits each task emits.
MAX_POINTS = 4096
MAX_NEIGHBORS = 1 << 18


def search_for_few(
    left: DataFrame, right: DataFrame, most_wanted: int, sizes: SearchSizes
) -> DataFrame:
    """Return the same result as ``search`` minus ``cell``; fall back to it for large query sets."""
    queries = (
        left.select("id", "vector", col("wanted").cast("int"))
        .limit(MAX_POINTS + 1)
        .toArrow()
    )
    if (
        not 0 < len(queries) <= MAX_POINTS
        or queries["wanted"].to_numpy().sum() > MAX_NEIGHBORS
    ):
        return search(left, right, most_wanted, sizes=sizes).drop("cell")
    schema = StructType().add("left", left.schema["id"].dataType)
    schema.add("right", right.schema["id"].dataType)
    schema.add("remoteness", "double").add("distance", "double").add(
        "wanted", "integer"
    )
    hits = right.select("id", "vector").mapInArrow(partial(_sweep, queries), schema)
    rank = row_number().over(Window.partitionBy("left").orderBy("remoteness", "right"))
    return hits.withColumn("rank", rank).filter("rank <= wanted").drop("wanted")


def _sweep(
    few: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k hits in one partition; earlier batches narrow the radius for later ones."""
    n_dims = len(few["vector"][0])
    n_neighbors = few["wanted"].to_numpy()
    queries = as_matrix(few["vector"], n_dims)
    radius_sq = np.full(len(few), np.inf)
    best_hits, best_ids = [], []
    for batch in batches:
        points = batch.sort_by("id")
        hits = distances.nearest_points(
            queries, n_neighbors, radius_sq, as_matrix(points["vector"], n_dims)
        )
        # Reindex previous and new hits together in id order, since id is the tie-breaker.
        query_indices, _, distances_sq = map(np.concatenate, zip(*best_hits, hits))
        candidate_ids = pa.concat_arrays([*best_ids, points["id"].take(hits.point)])
        id_order = pc.sort_indices(candidate_ids).to_numpy()
        hits = distances.top_k_hits(
            [Hits(query_indices, id_order.argsort(), distances_sq)], n_neighbors
        )
        best_hits = [hits]
        best_ids = [candidate_ids.take(id_order[hits.point])]
        radius_sq = distances.squared_search_radius(hits, n_neighbors)
    for hits, right_ids in zip(best_hits, best_ids):
        columns = {
            "left": few["id"].take(hits.query),
            "right": right_ids,
            "remoteness": distances.rounded_squared_distance(hits.squared),
            "distance": np.sqrt(hits.squared),
            "wanted": n_neighbors[hits.query],
        }
        yield from pa.table(columns).to_batches()

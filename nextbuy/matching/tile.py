"""Per-tile search, run within a single task of the nearest-neighbour join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextbuy.matching import distances
from nextbuy.matching.cells import CellTree
from nextbuy.matching.distances import as_matrix

_MEASURES = [("remoteness", pa.float64()), ("distance", pa.float64())]
_NO_PART = -1
_VISITS_PER_BATCH = 8192


@dataclass(frozen=True)
class TileSearch:
    """Joins probes (rows with a ``left``) to points (rows with a ``right``); hits have both.

    If ``cells`` is set, it also emits each query's follow-up probes. Only one block per cell emits
    them, since the search radius found in any block is a valid bound. A probe into the rest of the
    query's own cell records the ``part`` that was already searched.
    """

    width: int
    cells: CellTree | None = None
    tolerance: float = 1.0

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        cell, part, block = (
            tile[name][0].as_py() for name in ("cell", "part", "block")
        )
        probes = tile.filter(pc.is_valid(tile["left"])).combine_chunks()
        points = tile.filter(pc.is_valid(tile["right"])).sort_by("right")
        queries = as_matrix(probes["vector"], self.width)
        n_neighbors = probes["wanted"].to_numpy()
        vectors = as_matrix(points["vector"], self.width)
        hits = distances.nearest_points(
            queries, n_neighbors, probes["reach"].to_numpy(), vectors
        )
        schema = pa.schema([*tile.drop_columns(["shard", "block"]).schema, *_MEASURES])

        def build_batches(
            indices: np.ndarray, cell_ids: np.ndarray, **columns: object
        ) -> list[pa.RecordBatch]:
            query_cols = {
                "left": probes["left"].take(indices),
                "wanted": n_neighbors[indices],
            }
            parts = np.where(cell_ids == cell, part, _NO_PART)
            columns |= query_cols | {
                "cell": cell_ids.astype(np.int32),
                "part": parts.astype(np.int32),
            }
            null_cols = {
                field.name: pa.nulls(len(indices), field.type) for field in schema
            }
            return pa.table(null_cols | columns).to_batches()

        yield from build_batches(
            hits.query,
            np.full(len(hits.query), cell),
            right=points["right"].take(hits.point),
            remoteness=distances.rounded_squared_distance(hits.squared),
            distance=np.sqrt(hits.squared),
        )
        if self.cells is not None and block == 0:
            radius_sq = distances.squared_search_radius(hits, n_neighbors)
            candidate_cells = self.cells.within(queries, radius_sq / self.tolerance**2)
            next_probes = (
                (cell_id, indices)
                for cell_id, indices in candidate_cells
                if cell_id != cell or part > 0
            )
            for cell_ids, indices in _batch_visits(next_probes):
                yield from build_batches(
                    indices,
                    cell_ids,
                    vector=probes["vector"].take(indices),
                    reach=radius_sq[indices],
                )


def _batch_visits(probes: Iterable[tuple[int, np.ndarray]]) -> Iterator[np.ndarray]:
    """Batch the probes' cell ids and row indices; one batch per cell pair would be quadratic."""
    buffer, n_buffered = [], 0
    for cell, indices in probes:
        buffer.append([np.full(len(indices), cell), indices])
        n_buffered += len(indices)
        if n_buffered >= _VISITS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)

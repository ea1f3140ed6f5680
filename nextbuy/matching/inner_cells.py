"""Second-level partitioning, for data so large that the capped sample leaves cells oversized.

One task splits each oversized cell into subcells (*parts*) using a sample of that cell. The splits
and the parts' bounding boxes stay on the executors, where they are cogrouped with the cell's rows.
The number of parts therefore scales with the data, while the amount collected and broadcast does not.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from nextbuy.matching.cells import SAMPLE_PER_CELL, CellTree
from nextbuy.matching.distances import as_matrix
from nextbuy.workspace import materialize

_SPLIT_FIELDS = ("axis", "cut", "lower")

# Takes a cell's tree, a batch of its rows and their vectors. Returns row indices and their parts.
Router = Callable[[CellTree, pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class InnerCells:
    """The k-d trees of oversized cells.

    ``regions`` has one row per ``cell`` and ``part``; ``shards`` has one per oversized cell.
    """

    regions: DataFrame
    shards: DataFrame
    width: int

    @classmethod
    def cut(
        cls,
        points: DataFrame,
        oversized_cells: DataFrame,
        width: int,
        cell_rows: int,
        tile_rows: int,
    ) -> InnerCells:
        """Split ``oversized_cells``, given with their counts, into parts of about ``cell_rows`` rows.

        Each task holds roughly ``tile_rows`` rows at most, during both splitting and routing.
        """

        def split_cell(sample: pa.Table) -> pa.Table:
            tree = CellTree.from_sample(
                np.unique(as_matrix(sample["vector"], width), axis=0)
            )
            parts = np.arange(len(tree.axis), dtype=np.int32)
            key_columns = {
                "cell": pa.repeat(sample["cell"][0], len(parts)),
                "part": parts,
            }
            return pa.table(
                key_columns | {name: getattr(tree, name) for name in _SPLIT_FIELDS}
            )

        sample_size = least(
            col("n_points") * SAMPLE_PER_CELL / cell_rows, lit(tile_rows)
        )
        regions = (
            points.join(broadcast(oversized_cells), "cell")
            .filter(pmod(xxhash64("right", "cell"), "n_points") < sample_size)
            .select("cell", "vector")
            .groupBy("cell")
            .applyInArrow(
                split_cell, "cell int, part int, axis bigint, cut double, lower bigint"
            )
        )
        n_shards = ceil((col("n_points") + col("n_visits")) / tile_rows).cast("int")
        return cls(
            materialize(regions),
            oversized_cells.select("cell", n_shards.alias("n_shards")),
            width,
        )

    def with_boxes(self, cell_stats: DataFrame) -> InnerCells:
        boxes = cell_stats.filter("n_points > 0").select("cell", "part", "low", "high")
        return replace(self, regions=self.regions.join(boxes, ["cell", "part"], "left"))

    def place(self, df: DataFrame) -> DataFrame:
        """Assign each left or right point to the ``part`` that contains it."""

        def find_containing_parts(
            tree: CellTree, batch: pa.Table, vectors: np.ndarray
        ) -> tuple:
            return np.arange(len(batch)), tree.home(vectors)

        return self._routed(df, find_containing_parts)

    def spread(self, probes: DataFrame, tolerance: float) -> DataFrame:
        """Replicate each probe to all parts within its search radius, except its source ``part``."""

        def find_parts_in_radius(
            tree: CellTree, batch: pa.Table, vectors: np.ndarray
        ) -> tuple:
            rows_by_part = dict(
                tree.within(vectors, batch["reach"].to_numpy() / tolerance**2)
            )
            rows = np.concatenate([np.arange(0), *rows_by_part.values()])
            parts = np.repeat(
                np.array(list(rows_by_part), int), list(map(len, rows_by_part.values()))
            )
            is_new = parts != batch["part"].to_numpy()[rows]
            return rows[is_new], parts[is_new]

        return self._routed(probes, find_parts_in_radius)

    def _routed(self, df: DataFrame, router: Router) -> DataFrame:
        """Assign rows to parts with ``router``. Rows in unsplit cells get part 0 without a shuffle."""
        width, columns = self.width, df.columns

        def route(batch: pa.Table, regions: pa.Table) -> pa.Table:
            batch, regions = batch.select(columns), regions.sort_by("part")
            row_idx = np.arange(len(batch))
            parts = np.zeros(len(batch))
            if len(batch) and len(regions):
                tree = CellTree(*[regions[name].to_numpy() for name in _SPLIT_FIELDS])
                if "low" in regions.column_names:
                    boxes = regions.filter(pc.is_valid(regions["low"]))
                    corners = (
                        as_matrix(boxes[name], width) for name in ("low", "high")
                    )
                    tree = tree.with_boxes(boxes["part"].to_numpy(), *corners)
                row_idx, parts = router(tree, batch, as_matrix(batch["vector"], width))
            return batch.take(row_idx).set_column(
                columns.index("part"), "part", [np.int32(parts)]
            )

        shards = broadcast(self.shards)
        sharded = df.join(shards, "cell").withColumn(
            "shard", pmod(F.hash("left", "right"), "n_shards")
        )
        replicated_regions = self.regions.join(shards, "cell").withColumn(
            "shard", explode(sequence(lit(0), col("n_shards") - 1))
        )
        schema = StructType(
            [StructField(field.name, field.dataType) for field in df.schema]
        )
        # Re-alias the columns so the two sides' cell columns are not ambiguous to Spark.
        grouped_rows, grouped_regions = (
            side.toDF(*side.columns).groupBy("cell", "shard")
            for side in (sharded, replicated_regions)
        )
        routed = grouped_rows.cogroup(grouped_regions).applyInArrow(route, schema)
        unsplit = df.join(shards, "cell", "left_anti").withColumn("part", lit(0))
        return routed.unionByName(unsplit)

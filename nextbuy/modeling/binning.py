"""Feature binning: training rows are encoded once as columnar blocks and reused across fits."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from nextbuy.modeling.trees import as_rows
from nextbuy.workspace import materialize

# The fold held out when computing bin thresholds, and the maximum number of bins per feature.
Binning = tuple[int, int]

BLOCK_ROWS = 30_000

_ROW_TYPES = {"key_hash": np.uint64, "label": np.int8, "fold": np.int32}


class Block(NamedTuple):
    """A batch of rows as arrays. ``bins`` has one row per feature, and ``log_odds`` one per fit.

    Bin 0 holds missing values; the remaining bins are in ascending value order.
    """

    key_hashes: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    bins: dict[Binning, np.ndarray]
    log_odds: np.ndarray


@dataclass(frozen=True)
class BinnedRows:
    """A materialized table with one row per block, plus the lower bin edges of each feature."""

    table: DataFrame
    thresholds: dict[Binning, np.ndarray]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        n_features: int,
        binnings: Collection[Binning],
        n_tasks: int,
    ) -> BinnedRows:
        """Bin a DataFrame with ``key_hash``, ``label``, ``fold`` and ``values`` columns."""
        thresholds = bin_thresholds(rows, n_features, sorted(binnings))
        names = [*_ROW_TYPES, *map(_binning_column_name, thresholds)]
        schema = ", ".join(f"`{name}` binary" for name in names)
        encode_blocks = partial(
            _as_blocks, thresholds=list(thresholds.values()), names=names
        )
        return cls(
            materialize(rows.repartition(n_tasks).mapInArrow(encode_blocks, schema)),
            thresholds,
        )

    def blocks(self, binnings: Collection[Binning], n_fits: int) -> RDD[Block]:
        """Return the blocks for ``binnings`` as an RDD, which can keep arrays between passes."""
        binnings = sorted(binnings)

        def decode_block(row: Row) -> Block:
            row_metadata = list(map(np.frombuffer, row, _ROW_TYPES.values()))
            n_rows = len(row_metadata[0])
            bin_buffers = row[len(row_metadata) :]
            bins = (
                np.frombuffer(buffer, np.uint8).reshape(-1, n_rows)
                for buffer in bin_buffers
            )
            return Block(
                *row_metadata, dict(zip(binnings, bins)), np.zeros((n_fits, n_rows))
            )

        return self.table.select(
            *_ROW_TYPES, *map(_binning_column_name, binnings)
        ).rdd.map(decode_block)


def bin_thresholds(
    rows: DataFrame, n_features: int, binnings: list[Binning]
) -> dict[Binning, np.ndarray]:
    """Compute the lower bin edges of each feature for each binning.

    Edges are derived from value counts without sampling. Each value is weighted by the square root
    of its count, so that a very frequent value leaves bins for the others. Cumulative weights are
    computed per range partition, so that no task has to sort all values of a feature.
    """
    binning_configs = F.array(
        *[struct(lit(fold), lit(n_bins)) for fold, n_bins in binnings]
    )
    group_keys = ["left_out", "max_bins", "feature"]
    weights = materialize(
        rows.select("fold", posexplode("values").alias("feature", "value"))
        .select("*", inline(binning_configs).alias("left_out", "max_bins"))
        .filter((col("fold") != col("left_out")) & col("value").isNotNull())
        .groupBy(*group_keys, "value")
        .agg(ceil(sqrt(count("*"))).alias("weight"))
        .repartitionByRange(*group_keys, "value")
        .withColumn("slice", spark_partition_id())
    )
    feature_window = Window.partitionBy(*group_keys)
    partition_stats = (
        weights.groupBy(*group_keys, "slice")
        .agg(count("*").alias("n_values"), F.sum("weight").alias("weight"))
        .select(
            *group_keys,
            "slice",
            (
                F.sum("weight").over(feature_window.orderBy("slice")) - col("weight")
            ).alias("before"),
            F.sum("weight").over(feature_window).alias("total"),
            (F.sum("n_values").over(feature_window) <= col("max_bins")).alias(
                "has_room"
            ),
        )
    )
    value_window = Window.partitionBy(*group_keys, "slice").orderBy("value")
    midpoint_cdf = (
        col("before") + F.sum("weight").over(value_window) - col("weight") / 2
    ) / col("total")
    quantile_bin = floor(midpoint_cdf * col("max_bins"))
    bin_edges = (
        weights.join(partition_stats, [*group_keys, "slice"])
        .withColumn("bin", when(col("has_room"), col("value")).otherwise(quantile_bin))
        .groupBy(*group_keys, "bin")
        .agg(F.min("value").alias("value"))
        .groupBy(*group_keys)
        .agg(sort_array(collect_list("value")))
    )
    thresholds = {
        binning: np.full((n_features, binning[1]), np.inf) for binning in binnings
    }
    for holdout_fold, max_bins, feature_index, edges in bin_edges.collect():
        thresholds[holdout_fold, max_bins][feature_index, : len(edges)] = [
            -np.inf,
            *edges[1:],
        ]
    return thresholds


def _binning_column_name(binning: Binning) -> str:
    return "without_{}_in_{}".format(*binning)


def _as_blocks(
    batches: Iterable[pa.RecordBatch], thresholds: list[np.ndarray], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch(batches, BLOCK_ROWS):
        arrays = [
            batch[name].to_numpy().astype(dtype) for name, dtype in _ROW_TYPES.items()
        ]
        feature_values = as_rows(batch["values"], len(thresholds[0])).T
        for edges in thresholds:
            bins = [
                np.searchsorted(*pair, side="right")
                for pair in zip(edges, feature_values)
            ]
            arrays.append(np.where(np.isnan(feature_values), 0, bins).astype(np.uint8))
        yield pa.record_batch([[array.tobytes()] for array in arrays], names)


def _rebatch(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to ``n_rows``, regardless of Spark's Arrow batch size."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        n_full = len(combined) - len(combined) % n_rows
        yield from (combined.slice(start, n_rows) for start in range(0, n_full, n_rows))
        remainder = [combined.slice(n_full)] if n_full < len(combined) else []
    yield from remainder

"""Pairwise comparison within arbitrarily large groups, without materializing the pairs.

To bound task size, each group is hash-partitioned into blocks. A tile is one block or a pair of
blocks that a task compares in memory. Tasks emit only the resulting connectivity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from nextbuy.llm.batches import disable_broadcast, find_run_bounds, rebatch_by_group
from nextbuy.llm.components import connected_components
from nextbuy.operators.joins import anti_join, semi_join
from nextbuy.workspace import stored

# Sentinel clique ID for members that are not in any clique.
NO_CLIQUE = -1

# Takes a batch of tiles, the tile bounds, and a component label per row (the smallest row index it
# is known to be connected to). Returns updated labels after linking similar rows within each tile.
TileLinker = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

# A group is regrouped if the members not connected to its pivot fill more than this many blocks.
MAX_NON_CLIQUE_BLOCKS = 8


def assign_group_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate members across tiles so that each pair within a group is compared once.

    ``members`` has columns ``group``, ``node``, ``weight`` and ``clique``. Members of the same
    clique are already connected and are never compared, so a group dominated by one clique takes
    linear time. Adds ``tile`` and ``side``, which is 0 in a single-block tile and otherwise -1 or 1.
    """
    n_blocks = ceil(F.sum("weight") / block_weight).alias("n_blocks")
    block_counts = stored(
        members.groupBy("group", "clique")
        .agg(n_blocks)
        .groupBy("group")
        .agg(
            map_from_entries(collect_list(struct("clique", "n_blocks"))).alias("parts")
        )
    )
    block_idx = pmod(xxhash64("node", "group"), col("parts")[col("clique")])
    key = xxhash64("clique", "number")
    other_key = xxhash64("other_clique", "other_number")
    return (
        members.join(block_counts, "group")
        .withColumn("number", block_idx)
        .select(
            *members.columns,
            "number",
            explode("parts").alias("other_clique", "n_other"),
        )
        .filter((col("clique") != col("other_clique")) | (col("clique") == NO_CLIQUE))
        .withColumn("other_number", explode(sequence(lit(0), col("n_other") - 1)))
        .select(
            *members.columns,
            xxhash64("group", least(key, other_key), greatest(key, other_key)).alias(
                "tile"
            ),
            when(key < other_key, -1)
            .when(key > other_key, 1)
            .otherwise(0)
            .alias("side"),
        )
    )


def find_components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    linker: TileLinker,
    block_weight: int,
    regroup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the connected components formed by all within-group pairs that ``linker`` accepts.

    ``members`` has columns ``group``, ``node`` and ``weight``; ``payloads`` holds the linker's
    input for each ``node``. Groups with identical membership are deduplicated. A group exceeding
    ``block_weight`` is hash-partitioned into blocks, and its smallest node is replicated to every
    block as a pivot, which connects large duplicate clusters in linear time. Members not connected
    to the pivot are then compared with the whole group, so no link is missed. If there are many
    such members, ``regroup`` first reassigns ``group``, ``root`` or ``clique`` to avoid most of
    these comparisons.
    """
    groups = (
        members.groupBy("group")
        .agg(
            count("*").alias("n_members"),
            bit_xor(xxhash64("node")).alias("roster"),
            F.min("node").alias("pivot"),
            ceil(F.sum("weight") / block_weight).alias("n_blocks"),
        )
        .filter(col("n_members") > 1)
        .groupBy("roster", "pivot", "n_blocks")
        .agg(F.min("group").alias("group"))
    )
    is_pivot = col("node") == col("pivot")
    node_block = array(pmod(xxhash64("node", "group"), "n_blocks"))
    blocks = when(is_pivot, sequence(lit(0), col("n_blocks") - 1)).otherwise(node_block)
    tiled = (
        members.join(disable_broadcast(groups), "group")
        .withColumn("block", explode(blocks))
        .select(
            *members.columns,
            xxhash64("group", "block").alias("tile"),
            col("node").alias("root"),
            ((col("n_blocks") > 1) & ~is_pivot).alias("has_more_to_meet"),
        )
    )
    first_pass = stored(_link_tiles(tiled, payloads, linker, block_weight))

    edges = first_pass.select("node", "root")
    pending = first_pass.filter("has_more_to_meet")
    unlinked_weights = (
        pending.filter("NOT reaches_pivot")
        .groupBy("group")
        .agg(F.sum("weight").alias("n"))
    )
    [max_unlinked_weight] = unlinked_weights.agg(F.max("n")).first()
    if max_unlinked_weight:
        clique = when(col("reaches_pivot"), 0).otherwise(NO_CLIQUE).alias("clique")
        candidates = pending.select(*members.columns, "root", clique)
        if max_unlinked_weight > MAX_NON_CLIQUE_BLOCKS * block_weight:
            oversized = stored(
                unlinked_weights.filter(col("n") > MAX_NON_CLIQUE_BLOCKS * block_weight)
            )
            regrouped = stored(
                regroup(stored(semi_join(candidates, oversized, "group")))
            )
            candidates = anti_join(candidates, oversized, "group").unionByName(
                regrouped
            )
            edges = edges.union(regrouped.select("node", "root"))
        second_pass = _link_tiles(
            assign_group_tiles(candidates, block_weight), payloads, linker, block_weight
        )
        edges = edges.union(second_pass.select("node", "root"))
    return connected_components(edges.filter("node != root"))


def _link_tiles(
    tiled: DataFrame, payloads: DataFrame, linker: TileLinker, block_weight: int
) -> DataFrame:
    """Set each member's ``root`` to the smallest in its component and add ``reaches_pivot``."""
    passthrough = tiled.drop("root").schema
    schema = StructType(
        [*passthrough, *StructType.fromDDL("root bigint, reaches_pivot boolean")]
    )

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile", "weight", 2 * block_weight):
            roots = batch["root"].to_numpy()
            tile_bounds = find_run_bounds(batch["tile"].to_numpy())
            _, first_idx, inverse = np.unique(
                roots, return_index=True, return_inverse=True
            )
            labels = linker(batch, tile_bounds, first_idx[inverse])
            min_roots = roots.copy()
            np.minimum.at(min_roots, labels, roots)
            reaches_pivot = labels == np.repeat(
                labels[tile_bounds[:-1]], np.diff(tile_bounds)
            )
            columns = [
                *batch.select(passthrough.names).columns,
                min_roots[labels],
                reaches_pivot,
            ]
            yield pa.record_batch(columns, schema.names)

    return (
        tiled.join(disable_broadcast(payloads), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(link_partition, schema)
    )

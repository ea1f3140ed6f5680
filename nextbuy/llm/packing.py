"""Pack document pieces into training sequences using best-two-fit bin packing."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from nextbuy.llm.batches import (
    sizes_to_bounds,
    expand_indices,
    disable_broadcast,
    find_run_bounds,
)
from nextbuy.operators.ranking import with_rank
from nextbuy.sources.csv_files import column_named
from nextbuy.workspace import stored

PIECES_PER_SHARD = 65_536


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    pieces_per_shard: int = PIECES_PER_SHARD,
    position_column: str | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    A piece whose ``length`` equals the capacity forms its own sequence and is not shuffled. The
    rest are distributed by row hash into shards of about ``pieces_per_shard``, so each shard has a
    representative length distribution. One task packs each shard without reading the tokens. Input
    partitioning affects the sequence ids, but not which pieces share a sequence.

    To preserve reading order, pass a ``position_column`` of unique numbers. Shards are then
    contiguous ranges of that order, and a sequence's id is the position of its first piece.

    Every row is a piece, including duplicates, and empty input produces no sequences. Two rows that
    differ only in position go into separate sequences; with more copies, at most half share a
    sequence. Other columns pass through, except the two added ones, which are overwritten. Raises
    ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id = col(position_column) if position_column else monotonically_increasing_id()
    content_columns = [
        to_json(column_named(name)) if "map<" in dtype else column_named(name)
        for name, dtype in pieces.dtypes
        if name != position_column
    ]
    indexed_pieces = stored(
        pieces.select(
            row_id.cast("bigint").alias("row"),
            col("length").cast("bigint"),
            xxhash64(*content_columns).alias("content"),
            struct("*").alias("piece"),
        )
    )
    is_full = col("length") == capacity
    is_short = col("length").between(1, capacity - 1)
    n_pieces, n_full, n_short = indexed_pieces.agg(
        count("*"), count_if(is_full), count_if(is_short)
    ).first()
    if n_pieces != n_full + n_short:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("content", "ascending"), ("rank", "ascending")])
        _, copy_index = expand_indices(
            np.diff(find_run_bounds(shard["content"].to_numpy()))
        )
        sequences = [
            subset[members]
            for subset in (
                np.flatnonzero(copy_index % 2 == parity) for parity in (0, 1)
            )
            for members in best_two_fit(
                shard["length"].to_numpy()[subset].tolist(), capacity
            )
        ]
        packed = shard.take(np.concatenate(sequences))
        row_ids = packed["row"].to_numpy()
        starts = sizes_to_bounds(packed["length"].to_numpy())[:-1]
        _, index_in_sequence = expand_indices(
            np.array([len(sequence) for sequence in sequences])
        )
        first_index = np.arange(len(row_ids)) - index_in_sequence
        return pa.table(
            {
                "row": row_ids,
                "sequence_id": row_ids[first_index],
                "offset": starts - starts[first_index],
            }
        )

    short_pieces = indexed_pieces.filter(is_short)
    n_shards = max(math.ceil(n_short / pieces_per_shard), 1)
    rank = col("rank") - 1
    if position_column:
        sort_keys = ["row"]
        shard_id = floor(rank * (n_shards / max(n_short, 1)))
    else:
        sort_keys = ["content", "row"]
        shard_id = rank % n_shards
    assignments = (
        with_rank(short_pieces.drop("piece"), sort_keys, "rank")
        .withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_shard, "row bigint, sequence_id bigint, offset bigint")
    )
    full_piece_columns = col("row").alias("sequence_id"), lit(0).cast("bigint").alias(
        "offset"
    )
    packed = short_pieces.join(disable_broadcast(assignments), "row").select(
        "piece.*", "sequence_id", "offset"
    )
    return packed.union(
        indexed_pieces.filter(is_full).select("piece.*", *full_piece_columns)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each bin's indices into ``lengths`` using best-two-fit (Friesen and Langston, 1991).

    Each bin is filled greedily with the longest piece that fits. If it ends up with multiple pieces
    and free space, its shortest piece is swapped for the best-fitting pair of pending pieces,
    provided that leaves less free space.
    """
    pending = _PendingPieces(lengths)
    while pending.lengths:
        members, free_space = [], capacity
        while length := pending.longest_within(free_space):
            members.append(pending.take(length))
            free_space -= length
        shortest = lengths[members[-1]]
        pair = (
            pending.best_pair(shortest + free_space)
            if free_space and len(members) > 1
            else ()
        )
        if sum(pair) > shortest:
            pending.add(members.pop(), shortest)
            members += map(pending.take, pair)
        yield members


class _PendingPieces:
    """Pieces not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self.lengths = []
        self._pieces = defaultdict(list)
        for piece_index, length in enumerate(lengths):
            self.add(piece_index, length)

    def add(self, piece_index: int, length: int) -> None:
        if not self._pieces[length]:
            insort(self.lengths, length)
        self._pieces[length].append(piece_index)

    def take(self, length: int) -> int:
        if len(self._pieces[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._pieces[length].pop()

    def longest_within(self, free_space: int) -> int | None:
        n_fitting = bisect_right(self.lengths, free_space)
        return self.lengths[n_fitting - 1] if n_fitting else None

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum within ``free_space``, or an empty tuple.

        Ties go to the most balanced pair, which saves short pieces for filling small gaps.
        """
        best = ()
        for i in reversed(range(bisect_right(self.lengths, free_space // 2))):
            shorter = self.lengths[i]
            longer = self.longest_within(free_space - shorter)
            is_valid_pair = longer != shorter or len(self._pieces[shorter]) > 1
            if is_valid_pair and shorter + longer > sum(best):
                best = longer, shorter
                if sum(best) == free_space:
                    break
        return best

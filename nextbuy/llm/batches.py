"""Utilities for running NumPy code over text columns in size-limited batches.

Ragged data is stored as a flat array plus ``bounds``: item ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions; null text becomes empty."""
    text = coalesce(col(text_column).cast("string"), lit(""))
    return docs.select(col(id_column).alias("doc_id"), text.alias("text"))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for corpus-sized data, even if its compressed files look small."""
    return df.hint("merge")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key; each task shuffles at most one row per key."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("repeat", row_number).filter(col("repeat") == 1).drop("repeat")


def map_texts(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    schema: str,
    columns: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the text ``columns`` with the arrays computed by ``kernel``, one value per row.

    Other columns pass through unless ``schema`` defines a column with the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop(*columns, *computed_schema.names).schema
    output_schema = StructType(passthrough_schema.fields + computed_schema.fields)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, columns, slice_bytes):
            arrays = kernel(*[batch[name] for name in columns])
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *arrays],
                output_schema.names,
            )

    return df.mapInArrow(process_batches, output_schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``columns`` exceed ``slice_bytes`` by at most one row."""
    for batch in batches:
        sizes = sum(_get_value_sizes(batch[name]) for name in columns) + _ROW_BYTES
        for start, stop in pairwise(
            find_run_bounds(sizes_to_bounds(sizes)[:-1] // slice_bytes)
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, weight_column: str, max_weight: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` without splitting any group across batches.

    In each batch, ``weight_column`` sums to at most ``max_weight``, unless it holds a single group.
    """
    buffer, buffer_weight = [], 0
    for group in _iter_groups(batches, key):
        group_weight = pc.sum(group[weight_column]).as_py()
        if buffer and buffer_weight + group_weight > max_weight:
            yield pa.concat_batches(buffer)
            buffer, buffer_weight = [], 0
        buffer.append(group)
        buffer_weight += group_weight
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    parts, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise(find_run_bounds(keys).tolist()):
            if parts and keys[start] != current_key:
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch.slice(start, stop - start))
            current_key = keys[start]
    if parts:
        yield pa.concat_batches(parts)


def _get_value_sizes(column: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each item in a flat array."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_list_array(bounds: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build a list of structs for each item from one flat array per field."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds, structs)


def to_python_list(column: pa.Array) -> list:
    """Convert a string or binary column to a list; several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given item sizes, return each flat element's item index and its offset within that item."""
    item_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        item_indices,
        np.arange(len(item_indices)) - sizes_to_bounds(sizes)[item_indices],
    )


def sum_per_item(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values of each item; empty items sum to 0."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])

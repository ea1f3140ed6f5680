"""Exact substring deduplication using a partitioned suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Only suffixes with equal windows have to
end up adjacent, so the array is partitioned by content before it is sorted:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings. Equal windows have
   the same anchor, so a window with a unique anchor does not need to be sorted.
2. Each anchor gets a partition key, ``home``, derived from one of its occurrences. Adjacent windows
   usually have the same key, so they are shuffled together as one span of text.
3. Tasks sort all suffixes for a key with the difference-cover algorithm and compare adjacent
   windows. Hashes are used only for partitioning; duplicates are confirmed on the actual bytes.
4. A skewed key that is too large for one task is split by salting. Each split emits its distinct
   windows, which are processed again with longer anchors to separate them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from nextbuy.llm.batches import (
    flatten_bytes,
    select_id_and_text,
    map_texts,
    disable_broadcast,
    to_python_list,
    slice_batches,
    rebatch_by_group,
)
from nextbuy.llm.difference_cover import (
    MAX_SYMBOLS,
    equals_previous,
    build_suffix_array,
)
from nextbuy.llm.words import uint64_windows, find_words, mix64
from nextbuy.operators.joins import union_all
from nextbuy.workspace import stored

# Skewed keys are split by hash, so leave headroom for splits that are larger than average.
BLOCK_BYTES = MAX_SYMBOLS // 2

_CHUNKS_PER_BLOCK = 128
_SORT_BYTES = 1 << 17
_ANCHOR_SLICE_BYTES = 1 << 15

# One arbitrary odd multiplier for each doubling of the hashed substring length.
_MULTIPLIERS = mix64(np.arange(1, 21, dtype=np.uint64)) | 1

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


def drop_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    are computed on the original input and never cross text boundaries. Each output row contains
    ``doc_id``, the UTF-8 length ``n_bytes``, the maximal ``removed`` spans (zero-based ``start``,
    exclusive ``end``) and the ``kept`` bytes, which are binary because a span may end inside a
    character.

    Null text is treated as empty. IDs are passed through, so rows with null IDs are preserved, and
    duplicate rows match each other like any other repeated text. Other columns are dropped. Empty
    input produces an empty DataFrame.
    """
    if not 4 <= 4 * min_bytes <= block_bytes <= BLOCK_BYTES:
        raise ValueError(
            f"a block must hold four windows, and at most {BLOCK_BYTES} bytes"
        )
    corpus = stored(
        select_id_and_text(docs, id_column, text_column).select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            col("text").cast("binary").alias("bytes"),
        )
    )
    chunks = _split_into_chunks(corpus, min_bytes, block_bytes)
    results = []
    for anchor_bytes in chain(
        [min_bytes * 2 // 5 + 1, min_bytes * 9 // 10 + 1], repeat(min_bytes)
    ):
        candidates = stored(_route_candidate_spans(chunks, min_bytes, anchor_bytes))
        results.append(stored(_search(chunks, candidates, min_bytes, block_bytes)))
        chunks = (
            results[-1].filter(col("bytes").isNotNull()).select("row", "start", "bytes")
        )
        if chunks.isEmpty():
            break

    spans = (
        union_all(results)
        .filter(col("bytes").isNull())
        .groupBy("row")
        .agg(sort_array(collect_list(array("start", "end"))).alias("spans"))
    )
    docs_with_spans = corpus.join(disable_broadcast(spans), "row", "left").select(
        "doc_id",
        octet_length("bytes").cast("bigint").alias("n_bytes"),
        "bytes",
        "spans",
    )
    schema = "removed array<struct<start: bigint, end: bigint>>, kept binary"
    return map_texts(docs_with_spans, _remove_spans, schema, ["bytes", "spans"])


def strip_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, text_column: str = "text"
) -> DataFrame:
    """Apply ``drop_repeated_passages`` to the text column, preserving all rows and other columns.

    Partially removed characters are dropped entirely. Null text becomes an empty string.
    """
    rows = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    rows = rows.withColumn("row", col("row").withField(text_column, lit("")))
    cleaned = drop_repeated_passages(rows, min_bytes, id_column="row")
    decoded = map_texts(
        cleaned, _decode_remaining_bytes, "text string", ["kept", "removed"]
    )
    row = col("doc_id").withField(text_column, col("text"))
    return decoded.select(row.alias("row")).select("row.*")


def compute_window_anchors(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each window's anchor and whether the window's last substring has that hash."""
    seed_bytes = min(anchor_bytes, 8)
    hashes = mix64(
        uint64_windows(data)[: len(data) - seed_bytes + 1] << 64 - 8 * seed_bytes
    )
    for step, multiplier in zip(
        _doubling_steps(seed_bytes, anchor_bytes), _MULTIPLIERS
    ):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    anchors = hashes = hashes.view(np.int64)
    for step in _doubling_steps(1, min_bytes - anchor_bytes + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    return anchors, hashes[min_bytes - anchor_bytes :] == anchors


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a rolling aggregate from ``width`` to ``target_width`` by doubling."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _split_into_chunks(
    corpus: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Split texts into short overlapping chunks so that each window falls in exactly one."""
    n_windows = max(block_bytes // _CHUNKS_PER_BLOCK, min_bytes)
    last_start = octet_length("bytes") - min_bytes
    chunk_data = substring("bytes", col("start") + 1, n_windows + min_bytes - 1)
    return (
        corpus.filter(last_start >= 0)
        .withColumn("start", explode(sequence(lit(0), last_start, lit(n_windows))))
        .select("row", col("start").cast("bigint"), chunk_data.alias("bytes"))
    )


def _route_candidate_spans(
    chunks: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return each chunk's candidate duplicate spans (``offset``, ``length``), keyed by ``home``."""
    find_runs = partial(
        _find_anchor_runs, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    schema = "row bigint, start bigint, offset int, n_windows int, anchor bigint, n_places int"
    runs = stored(chunks.mapInArrow(find_runs, schema))
    # A full-window anchor is its own partition key, which guarantees progress in the final rounds.
    key = F.min(xxhash64("row", "start")) if anchor_bytes < min_bytes else col("anchor")
    anchor_keys = stored(
        runs.groupBy("anchor")
        .agg(F.sum("n_places").alias("n_places"), key.alias("home"))
        .filter(col("n_places") > 1)
        .drop("n_places")
    )
    # Gaps and islands: only contiguous runs have the same number of skipped windows before them.
    group_columns = ["row", "start", "home"]
    running_total = F.sum("n_windows").over(
        Window.partitionBy(*group_columns).orderBy("offset")
    )
    length = (F.sum("n_windows") + min_bytes - 1).cast("int")
    return (
        runs.join(disable_broadcast(anchor_keys), "anchor")
        .withColumn("n_skipped", col("offset") + col("n_windows") - running_total)
        .groupBy(*group_columns, "n_skipped")
        .agg(F.min("offset").alias("offset"), length.alias("length"))
        .drop("n_skipped")
    )


def _find_anchor_runs(
    batches: Iterable[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position and anchor occurrence count of each run of windows sharing an anchor.

    Two windows in a run can be equal only if another occurrence of the anchor enters the sliding
    window between them.
    """
    for chunks in slice_batches(batches, ["bytes"], _ANCHOR_SLICE_BYTES):
        data, bounds = flatten_bytes(chunks["bytes"])
        anchors, ends_with_anchor = compute_window_anchors(
            data, min_bytes, anchor_bytes
        )
        window_stops = bounds[1:] - min_bytes + 1
        is_edge = np.ones(len(anchors) + 1, bool)
        is_edge[1:-1] = anchors[1:] != anchors[:-1]
        is_edge[bounds[:-1]] = is_edge[window_stops] = True
        edges = np.flatnonzero(is_edge)
        n_occurrences = np.add.reduceat(
            ends_with_anchor | is_edge[:-1], edges[:-1], dtype=np.int32
        )
        chunk_idx = np.searchsorted(bounds, edges[:-1], "right") - 1
        runs = {
            "row": chunks["row"].take(chunk_idx),
            "start": chunks["start"].take(chunk_idx),
            "offset": (edges[:-1] - bounds[chunk_idx]).astype(np.int32),
            "n_windows": np.diff(edges).astype(np.int32),
            "anchor": anchors[edges[:-1]],
            "n_places": n_occurrences,
        }
        yield pa.record_batch(runs).filter(edges[:-1] < window_stops[chunk_idx])


def _search(
    chunks: DataFrame, candidates: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Return duplicate spans (null ``bytes``) and spans needing another round (non-null ``bytes``)."""
    skewed_keys = stored(
        candidates.groupBy("home")
        .agg(ceil(F.sum("length") / block_bytes).alias("n_parts"))
        .filter(col("n_parts") > 1)
    )
    salt = pmod(xxhash64("row", "start", "offset"), "n_parts")
    return (
        disable_broadcast(candidates.join(skewed_keys, "home", "left"))
        .join(chunks, ["row", "start"])
        .select(
            xxhash64("home", salt).alias("block"),
            col("n_parts").isNotNull().alias("is_split"),
            "row",
            (col("start") + col("offset")).alias("start"),
            "length",
            substring("bytes", col("offset") + 1, col("length")).alias("bytes"),
        )
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            partial(
                _sort_blocks,
                min_bytes=min_bytes,
                sort_bytes=min(_SORT_BYTES, block_bytes),
            ),
            "row bigint, start bigint, end bigint, bytes binary",
        )
    )


def _sort_blocks(
    batches: Iterable[pa.RecordBatch], min_bytes: int, sort_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "block", "length", sort_bytes):
        data, bounds = flatten_bytes(batch["bytes"])
        order = build_suffix_array(data, min_bytes)
        is_window = np.arange(len(data)) + min_bytes <= np.repeat(
            bounds[1:], np.diff(bounds)
        )
        order = order[is_window[order]]
        is_duplicate = equals_previous(data, order, min_bytes)
        yield _windows_to_spans(
            batch,
            order[is_duplicate | np.roll(is_duplicate, -1)],
            min_bytes,
            with_bytes=False,
        )

        is_split = np.repeat(
            batch["is_split"].to_numpy(zero_copy_only=False), np.diff(bounds)
        )
        if is_split.any():
            distinct = np.minimum.reduceat(order, np.flatnonzero(~is_duplicate))
            yield _windows_to_spans(
                batch, distinct[is_split[distinct]], min_bytes, with_bytes=True
            )


def _windows_to_spans(
    batch: pa.RecordBatch, window_starts: np.ndarray, min_bytes: int, with_bytes: bool
) -> pa.RecordBatch:
    """Merge consecutive selected windows in ``batch`` into spans with document-relative offsets."""
    data, bounds = flatten_bytes(batch["bytes"])
    is_selected = np.zeros(len(data), bool)
    is_selected[window_starts] = True
    starts, ends, run_bounds = find_words(is_selected, bounds)
    ends = ends + min_bytes - 1
    row_idx = np.repeat(np.arange(len(batch)), np.diff(run_bounds))
    shift = batch["start"].to_numpy()[row_idx] - bounds[row_idx]
    span_data = [
        data[a:b].tobytes() if with_bytes else None for a, b in zip(starts, ends)
    ]
    return pa.record_batch(
        {
            "row": batch["row"].take(row_idx),
            "start": starts + shift,
            "end": ends + shift,
            "bytes": pa.array(span_data, pa.binary()),
        }
    )


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> list[pa.Array]:
    """Merge each text's overlapping or adjacent spans and return them with the remaining bytes."""
    removed, remaining = [], []
    for text, spans in zip(to_python_list(texts), sorted_spans.to_pylist()):
        edges = []
        for start, end in spans or []:
            if edges and start <= edges[-1]:
                edges[-1] = max(edges[-1], end)
            else:
                edges += start, end
        removed.append(list(zip(edges[::2], edges[1::2])))
        remaining.append(
            b"".join(text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], None]))
        )
    return [pa.array(removed, pa.list_(_SPAN_TYPE)), pa.array(remaining, pa.binary())]


def _decode_remaining_bytes(kept: pa.Array, removed: pa.Array) -> list[pa.Array]:
    """Decode each fragment separately so that partial UTF-8 sequences cannot form a new character."""
    texts = []
    for data, spans in zip(to_python_list(kept), removed.to_pylist()):
        bounds, n_removed = [0], 0
        for span in spans:
            bounds.append(span["start"] - n_removed)
            n_removed += span["end"] - span["start"]
        texts.append(
            "".join(
                data[a:b].decode(errors="ignore") for a, b in pairwise([*bounds, None])
            )
        )
    return [pa.array(texts, pa.string())]

"""Token alignment between two tokenizers, for cross-model distillation or vocabulary transfer.

Both tokenizers, A and B, encode the text with a leading space. Byte offsets where both have a token
boundary split the tokens into *groups*, and every A token is *linked* to every B token in its
group. A tokenizer file is either byte-level BPE in ``tokenizers`` format or a SentencePiece model.

A text yields no tokens if it is null or empty, or if either tokenization does not round-trip to the
original bytes. Document ids are passed through: rows with null or duplicate ids are preserved, and
each row counts as one document. Empty input produces empty output. Long texts are aligned in full,
in chunks of about 1 MB, so only the output grows with text length. A single word that exceeds the
chunk size is processed without splitting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    inline,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from nextbuy.llm.batches import (
    sizes_to_bounds,
    select_id_and_text,
    disable_broadcast,
    slice_batches,
    to_struct_list_array,
)
from nextbuy.llm.token_links import Alignment, AlignedChunk, align_chunks
from nextbuy.llm.vocabularies import Vocabulary
from nextbuy.workspace import stored

# Number of most frequent pairs to broadcast. Any other pair has at most a millionth of the rows.
MAX_COMMON_PAIRS = 1_000_000

_PAIR_COLUMNS = ["a_id", "b_id"]
_ALIGNMENT_SCHEMA = """
    a_ids array<int>, b_ids array<int>, groups array<struct<a_end: int, b_end: int>>,
    overlaps array<struct<a: int, b: int, n_bytes: int>>
"""
_LINKS_SCHEMA = """
    n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
    links array<struct<a_id: int, b_id: int, n_links: bigint>>
"""


def align_tokens(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``a_ids``, ``b_ids`` and the token alignment for each row.

    ``groups`` holds the cumulative A and B token counts at the end of each group. ``overlaps`` holds
    the indices and shared byte count of each overlapping token pair. Other columns are dropped.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    return _map_alignments(texts, (a_file, b_file), aligned_columns, _ALIGNMENT_SCHEMA)


def link_tokens(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the token, group and link counts, ``groups`` and ``links`` for each row.

    ``groups`` formats the token ids as ``a1,a2|b1;a3|b2,b3``. ``links`` holds each distinct pair of
    linked ids with its link count. Other columns are dropped.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    return _map_alignments(texts, (a_file, b_file), linked_columns, _LINKS_SCHEMA)


def count_token_pairs(linked_docs: DataFrame) -> DataFrame:
    """Count ``n_documents`` per id pair and flag each A id's most frequent pairs as ``is_best``.

    Counts are partially aggregated before the shuffle, and each A id has at most one row per B id.
    """
    pair_counts = (
        linked_docs.select(inline("links"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("n_documents"))
    )
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return pair_counts.withColumn("is_best", col("n_documents") == max_count)


def with_link_support(
    linked_docs: DataFrame, max_common_pairs: int = MAX_COMMON_PAIRS
) -> DataFrame:
    """Replace ``links`` with corpus-wide support metrics; other columns pass through.

    ``n_best`` counts the links whose pair is the most frequent for its A id, including ties, and
    ``count_sum`` sums the document frequency of each link's pair. The top ``max_common_pairs`` pairs
    use a broadcast join, so only links of rare pairs are shuffled and no pair becomes a hot key.
    """
    passthrough = (
        struct("*").dropFields("links", "n_best", "count_sum").alias("carried")
    )
    indexed_docs = stored(
        linked_docs.select(
            monotonically_increasing_id().alias("row"), "links", passthrough
        )
    )
    pair_counts = stored(count_token_pairs(indexed_docs))
    common_pairs = broadcast(
        stored(pair_counts.orderBy(desc("n_documents")).limit(max_common_pairs))
    )

    links = indexed_docs.select("row", inline("links"))
    rare_links = links.join(common_pairs, _PAIR_COLUMNS, "left_anti").join(
        disable_broadcast(pair_counts), _PAIR_COLUMNS
    )
    aggregations = {
        "n_best": F.sum(when(col("is_best"), col("n_links"))),
        "count_sum": F.sum(col("n_links") * col("n_documents")),
    }
    links_with_counts = links.join(common_pairs, _PAIR_COLUMNS).unionByName(rare_links)
    support = links_with_counts.groupBy("row").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    scored_docs = indexed_docs.drop("links").join(
        disable_broadcast(support), "row", "left"
    )
    return scored_docs.select(
        "carried.*", *[zeroifnull(name).alias(name) for name in aggregations]
    )


def _map_alignments(
    texts: DataFrame,
    tokenizer_files: tuple[str, str],
    build_columns: Callable[[Iterable[AlignedChunk], int], list],
    schema_ddl: str,
) -> DataFrame:
    tokenizer_bytes = [Path(file).read_bytes() for file in tokenizer_files]
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(schema_ddl)])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = None
        for batch in slice_batches(batches, ["text"]):
            vocabularies = vocabularies or list(map(Vocabulary.of, tokenizer_bytes))
            columns = build_columns(
                align_chunks(batch["text"], *vocabularies), len(batch)
            )
            yield pa.record_batch([batch["doc_id"], *columns], schema.names)

    return texts.mapInArrow(process_batches, schema)


def aligned_columns(stretches: Iterable[AlignedChunk], n_texts: int) -> list:
    """Build the ``align_tokens`` output columns for a batch of texts."""
    a_ids, b_ids, groups, overlaps = builders = [
        _ListArrayBuilder(n_texts) for _ in range(4)
    ]
    is_valid = np.ones(n_texts, bool)
    for segments, texts, is_lossless in stretches:
        is_valid &= is_lossless
        alignment = Alignment(segments.a.joined(texts), segments.b.joined(texts))
        # Offsets that convert chunk-relative A and B token indices to text-relative indices.
        offsets = np.array(
            [
                a_ids.sizes - alignment.a.bounds[:-1],
                b_ids.sizes - alignment.b.bounds[:-1],
            ]
        )
        a_ids.extend(alignment.a.bounds, pa.array(np.int32(alignment.a.ids)))
        b_ids.extend(alignment.b.bounds, pa.array(np.int32(alignment.b.ids)))

        text_bounds = alignment.groups_by_item
        a_end, b_end = np.array(alignment.groups)[:, 1:] + offsets.repeat(
            np.diff(text_bounds), axis=1
        )
        groups.extend(text_bounds, _to_int_struct_array(a_end=a_end, b_end=b_end))

        overlap_matrix = alignment.overlaps
        text_bounds = alignment.overlaps.bounds[alignment.a.bounds]
        a, b = np.array(
            [overlap_matrix.rows(), overlap_matrix.columns]
        ) + offsets.repeat(np.diff(text_bounds), axis=1)
        overlaps.extend(
            text_bounds, _to_int_struct_array(a=a, b=b, n_bytes=overlap_matrix.values)
        )
    return [builder.finished(is_valid) for builder in builders]


def linked_columns(stretches: Iterable[AlignedChunk], n_texts: int) -> list:
    """Build the ``link_tokens`` output columns for a batch of texts."""
    counts = np.zeros((3, n_texts), np.int64)
    is_valid = np.ones(n_texts, bool)
    links = None
    group_strings = _ListArrayBuilder(n_texts)
    for segments, texts, is_lossless in stretches:
        is_valid &= is_lossless
        sizes = map(
            np.diff, (segments.a.bounds, segments.b.bounds, segments.groups_by_item)
        )
        counts += list(map(texts.times, sizes))
        chunk_links = texts @ segments.links()
        b_vocab_size = len(segments.b.vocabulary)
        links = chunk_links if links is None else links + chunk_links
        group_strings.extend(
            texts.bounds, segments.written_groups().take(texts.columns)
        )

    links = links.only_rows(is_valid)
    a_id, b_id = map(np.int32, np.divmod(links.columns, b_vocab_size))
    return [
        *counts * is_valid,
        links.row_sums(),
        pc.binary_join(group_strings.finished(is_valid), ";"),
        to_struct_list_array(links.bounds, a_id=a_id, b_id=b_id, n_links=links.values),
    ]


class _ListArrayBuilder:
    """Builds an Arrow array with one list per text. Chunks must be appended in text order."""

    def __init__(self, n_texts: int) -> None:
        self.sizes = np.zeros(n_texts, np.int64)
        self._parts = []

    def extend(self, text_bounds: np.ndarray, values: pa.Array) -> None:
        self.sizes += np.diff(text_bounds)
        self._parts.append(values)

    def finished(self, is_valid: np.ndarray) -> pa.Array:
        """Build the array, with empty lists for invalid texts, and release the buffered chunks."""
        values, self._parts = pa.concat_arrays(self._parts), []
        if not is_valid.all():
            values = values.filter(np.repeat(is_valid, self.sizes))
        return pa.ListArray.from_arrays(sizes_to_bounds(self.sizes * is_valid), values)


def _to_int_struct_array(**fields: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        list(map(np.int32, fields.values())), list(fields)
    )

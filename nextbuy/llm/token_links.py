"""Alignment of two tokenizations of the same texts using sparse incidence matrix products.

If ``A`` and ``B`` are the token-to-byte incidence matrices of the two tokenizations, ``A @ B.T``
gives the overlapping tokens. Connected components of overlaps form *groups*, and multiplying the
two token-to-group incidence matrices gives the alignment links. Each distinct text segment is
aligned once; a final product with the text-to-segment matrix maps the links back to the texts.
Segments end where neither tokenizer can merge, so a long text can be processed in *chunks* of whole
segments without changing its tokenization.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextbuy.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    sum_per_item,
)
from nextbuy.llm.sparse import CsrMatrix
from nextbuy.llm.vocabularies import Vocabulary

# Sized so that a slice of typical-length texts fits in a single chunk.
CHUNK_BYTES = SLICE_BYTES * 5 // 4


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's flattened token IDs for a batch of text items, with per-item bounds."""

    vocabulary: Vocabulary
    ids: np.ndarray
    bounds: np.ndarray

    @cached_property
    def byte_bounds(self) -> np.ndarray:
        return sizes_to_bounds(self.vocabulary.token_sizes[self.ids])

    def spell(self, items: pa.Array) -> np.ndarray:
        """Return whether each item's tokens decode to exactly its original bytes."""
        decoded = self.vocabulary.decode(self.ids, self.bounds)
        return pc.equal(decoded, items).to_numpy(zero_copy_only=False)

    def only_of(self, item_mask: np.ndarray) -> Tokens:
        sizes = np.diff(self.bounds)
        ids = self.ids[np.repeat(item_mask, sizes)]
        return Tokens(self.vocabulary, ids, sizes_to_bounds(sizes * item_mask))

    def joined(self, parts: CsrMatrix) -> Tokens:
        """Concatenate the tokens of the items listed in each row of ``parts``."""
        token_lists = pa.LargeListArray.from_arrays(self.bounds, self.ids).take(
            parts.columns
        )
        bounds = token_lists.offsets.to_numpy()[parts.bounds]
        return Tokens(self.vocabulary, token_lists.values.to_numpy(), bounds)

    def listed_by(self, group_bounds: np.ndarray) -> pa.Array:
        """Format each group's token IDs as a comma-separated string."""
        id_strings = pa.array(self.ids).cast(pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(group_bounds, id_strings), ",")


@dataclass(frozen=True)
class Alignment:
    """Two tokenizations of the same bytes."""

    a: Tokens
    b: Tokens

    @cached_property
    def overlaps(self) -> CsrMatrix:
        """The number of bytes that each token in A shares with each token in B."""
        return (
            CsrMatrix.ranges(self.a.byte_bounds)
            @ CsrMatrix.ranges(self.b.byte_bounds).transposed()
        )

    @cached_property
    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Group bounds in each tokenization. A group ends at a token boundary shared by both."""
        bounds = self.overlaps.bounds
        b_indices = self.overlaps.columns
        first_b = b_indices[bounds[:-1]]
        last_b = b_indices[bounds[1:] - 1]
        starts = np.flatnonzero(first_b > np.append(-1, last_b[:-1]))
        return np.append(starts, len(self.a.ids)), np.append(
            first_b[starts], len(self.b.ids)
        )

    @cached_property
    def groups_by_item(self) -> np.ndarray:
        return np.searchsorted(self.groups[0], self.a.bounds)

    def links(self) -> CsrMatrix:
        """Count links per item and token ID pair, in column ``a_id * n_b_ids + b_id``.

        Duplicate IDs in a group are aggregated before multiplying, so even huge groups stay cheap.
        """
        a_groups, b_groups = self.groups
        n_a_ids = len(self.a.vocabulary)
        n_b_ids = len(self.b.vocabulary)
        token_to_item = CsrMatrix.ranges(self.a.bounds).rows()
        keys, key_idx = np.unique(
            token_to_item * n_a_ids + self.a.ids, return_inverse=True
        )
        a_in_groups = CsrMatrix.ranges(a_groups) @ CsrMatrix.one_per_row(
            key_idx, len(keys)
        )
        b_in_groups = CsrMatrix.ranges(b_groups) @ CsrMatrix.one_per_row(
            self.b.ids, n_b_ids
        )
        link_counts = a_in_groups.transposed() @ b_in_groups
        item_idx, a_id = np.divmod(keys, n_a_ids)
        item_bounds = link_counts.bounds[
            np.searchsorted(item_idx, np.arange(len(self.a.bounds)))
        ]
        pair_ids = a_id[link_counts.rows()] * n_b_ids + link_counts.columns
        return CsrMatrix(item_bounds, pair_ids, link_counts.values, n_a_ids * n_b_ids)

    def written_groups(self) -> pa.Array:
        """Format each item's groups as ``a1,a2|b1;a3|b2,b3``."""
        sides = map(Tokens.listed_by, (self.a, self.b), self.groups)
        group_strings = pc.binary_join_element_wise(*sides, "|")
        return pc.binary_join(
            pa.ListArray.from_arrays(self.groups_by_item, group_strings), ";"
        )


class AlignedChunk(NamedTuple):
    """A chunk's distinct aligned ``segments``, with ``texts`` listing each text's segments in order.

    ``is_spelled`` flags the texts whose bytes in this chunk round-trip through both tokenizers.
    """

    segments: Alignment
    texts: CsrMatrix
    is_spelled: np.ndarray


def align_chunks(
    texts: pa.Array, a: Vocabulary, b: Vocabulary, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[AlignedChunk]:
    """Prefix non-empty texts with a space, concatenate them and yield one or more aligned chunks."""
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    data, text_bounds = flatten_bytes(
        pc.binary_join_element_wise(prefix, texts.cast(prefix.type), "")
    )
    while True:
        bounds = _find_chunk_segment_bounds(data, text_bounds, a, b, chunk_bytes)
        text_segment_bounds = np.searchsorted(
            bounds, np.minimum(text_bounds, bounds[-1])
        )
        yield _align_segments(to_binary_array(data, bounds), text_segment_bounds, a, b)
        data = data[bounds[-1] :]
        text_bounds = np.maximum(text_bounds - bounds[-1], 0)
        if not len(data):
            return


def _find_chunk_segment_bounds(
    data: np.ndarray,
    text_bounds: np.ndarray,
    a: Vocabulary,
    b: Vocabulary,
    n_bytes: int,
) -> np.ndarray:
    """Return bounds of complete segments in the first ``n_bytes``, doubling it until one fits."""
    while True:
        chunk = data[:n_bytes]
        is_boundary = np.append(a.may_cut(chunk) & b.may_cut(chunk), False)
        is_boundary[text_bounds[text_bounds <= len(chunk)]] = True
        bounds = np.flatnonzero(is_boundary)
        if len(bounds) > 1 or len(chunk) == len(data):
            return bounds
        n_bytes *= 2


def _align_segments(
    segments: pa.Array, text_segment_bounds: np.ndarray, a: Vocabulary, b: Vocabulary
) -> AlignedChunk:
    encoded = segments.dictionary_encode()
    distinct = encoded.dictionary
    segment_ids = encoded.indices.to_numpy()
    sides = [
        Tokens(vocab, *vocab.encode(distinct.cast(pa.string()))) for vocab in (a, b)
    ]
    is_lossless = sides[0].spell(distinct) & sides[1].spell(distinct)
    return AlignedChunk(
        Alignment(*[tokens.only_of(is_lossless) for tokens in sides]),
        CsrMatrix.incidence(text_segment_bounds, segment_ids, len(distinct)),
        sum_per_item(~is_lossless[segment_ids] * 1, text_segment_bounds) == 0,
    )

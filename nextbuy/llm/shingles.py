"""Compute word shingle sets and their exact pairwise intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from nextbuy.llm.batches import (
    sizes_to_bounds,
    expand_indices,
    flatten_bytes,
    find_run_bounds,
)
from nextbuy.llm.words import ascii_lower, find_words, hash_spans, is_space, mix64

_MATRIX_CELLS = 1 << 21


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as 64-bit hashes, with per-text offsets.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_size`` words gives a single shingle, and a text without words gives none.
    """
    data, text_bounds = flatten_bytes(texts)
    words = find_words(~is_space(data), text_bounds)
    word_hashes = np.append(
        hash_spans(ascii_lower(data), words.starts, words.ends), np.uint64(0)
    )
    word_counts = np.diff(words.bounds)
    n_shingles = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    text_idx, position = expand_indices(n_shingles)
    first = words.bounds[text_idx] + position
    end = words.bounds[text_idx + 1]
    shingles = np.zeros(len(first), np.uint64)
    for offset in range(shingle_size):
        shingles = mix64(
            shingles + word_hashes[np.where(first + offset < end, first + offset, -1)]
        )

    bounds = sizes_to_bounds(n_shingles)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = position == 0
    is_first_occurrence[1:] |= shingles[1:] != shingles[:-1]
    return shingles[is_first_occurrence], sizes_to_bounds(is_first_occurrence)[bounds]


def overlaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets concatenated in ``elements``.

    Multiplies the incidence matrix (sets by shared elements) by its transpose in column blocks.
    """
    order = np.argsort(elements)
    frequencies = np.diff(find_run_bounds(elements[order]))
    is_shared = frequencies > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(is_shared, frequencies)]
    ]
    columns = np.repeat(np.arange(is_shared.sum()), frequencies[is_shared])
    block_ids, columns = np.divmod(columns, max(_MATRIX_CELLS // len(sizes), 1))

    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int32)
    for start, stop in pairwise(find_run_bounds(block_ids)):
        incidence = np.zeros((len(sizes), columns[stop - 1] + 1), np.float32)
        incidence[rows[start:stop], columns[start:stop]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes

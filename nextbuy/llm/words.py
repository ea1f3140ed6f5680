"""Vectorized word tokenization and hashing for batches of UTF-8 texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from nextbuy.llm.batches import sizes_to_bounds, expand_indices, sum_per_item

# The increment and the two multipliers of the SplitMix64 generator.
GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class WordSpans(NamedTuple):
    """Byte offsets of all words, with ``bounds`` delimiting the words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data | (in_range(data, "A", "Z").view(np.uint8) << 5)


def find_words(word_mask: np.ndarray, text_bounds: np.ndarray) -> WordSpans:
    """Find the maximal runs of bytes set in ``word_mask``, splitting at text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, text_bounds))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span, reading it in eight-byte chunks."""
    n_chunks = (ends - starts + 7) // 8
    span_idx, chunk_idx = expand_indices(n_chunks)
    offsets = starts[span_idx] + 8 * chunk_idx
    remaining = (ends[span_idx] - offsets).view(np.uint64)
    chunks = uint64_windows(data)[offsets] << (64 - 8 * np.minimum(remaining, 8))
    return sum_per_item(
        mix64(mix64(chunks) + remaining * GAMMA), sizes_to_bounds(n_chunks)
    )

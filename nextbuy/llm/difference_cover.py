"""Suffix array construction using the difference cover {1, 2} modulo 3 (DC3).

Based on Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction", 2006.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Three symbols or ranks are packed into one 63-bit sort key, which limits the text length.
_SYMBOL_BITS = 21
MAX_SYMBOLS = (1 << _SYMBOL_BITS) - 1

_PREFIX_BYTES_PER_BATCH = 1 << 18


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by the first ``depth`` bytes of each suffix."""
    if len(data) > MAX_SYMBOLS:
        raise ValueError(
            f"at most {MAX_SYMBOLS} bytes can be sorted at once, not {len(data)}"
        )
    return _sort_suffixes(data.astype(np.int64) + 1, depth)


def equals_previous(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Flag the suffixes in ``order`` whose first ``length`` bytes match the previous entry's."""
    prefixes = sliding_window_view(data, length)
    is_equal = np.zeros(len(order), bool)
    batch_size = _PREFIX_BYTES_PER_BATCH // length + 1
    for start in range(1, len(order), batch_size):
        batch = prefixes[order[start - 1 : start + batch_size]]
        is_equal[start : start + batch_size] = (batch[1:] == batch[:-1]).all(axis=1)
    return is_equal


def _sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` symbols. All ``symbols`` must be positive."""
    n = len(symbols)
    bit_width = int(symbols.max(initial=0)).bit_length()
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    pairs = padded[:-1] << bit_width | padded[1:]
    triples = pairs[:-1] << bit_width | padded[2:]
    if min(n, depth) <= 3:
        return _sort_with_indices(triples[:n], 3 * bit_width)[1]

    # If no padded triple terminates the first half of the sample, use the empty suffix as a sentinel.
    n_sentinels = int(n % 3 == 1)
    sample = np.concatenate([np.arange(1, n + n_sentinels, 3), np.arange(2, n, 3)])
    triples, order = _sort_with_indices(triples[sample], 3 * bit_width)
    is_new_triple = np.diff(triples, prepend=-1) != 0
    if not is_new_triple.all():
        ranks = np.empty(len(sample), np.int64)
        ranks[order] = np.cumsum(is_new_triple)
        order = _sort_suffixes(ranks, -(-depth // 3))
    return _merge_suffixes(symbols, pairs[:n], sample[order[n_sentinels:]])


def _merge_suffixes(
    symbols: np.ndarray, pairs: np.ndarray, sorted_sample: np.ndarray
) -> np.ndarray:
    """Merge the suffixes at positions 0 mod 3 into the sorted sample.

    They are compared with suffixes at 1 mod 3 by one symbol plus a sample rank, and with those at
    2 mod 3 by two symbols plus a sample rank. Their indices in both orderings give the final index.
    """
    n, n_mod0 = len(symbols), len(symbols[::3])
    ranks = np.zeros(n + 2, np.int64)
    ranks[sorted_sample] = np.arange(1, len(sorted_sample) + 1)
    symbol_keys = (symbols << _SYMBOL_BITS | ranks[1:-1]) << _SYMBOL_BITS
    pair_keys = (pairs << _SYMBOL_BITS | ranks[2:]).view(np.uint64) << 1

    sorted_mod01 = np.sort(
        np.concatenate([symbol_keys[::3] | np.arange(1, n + 1, 3), symbol_keys[1::3]])
    )
    sorted_mod02 = np.sort(np.concatenate([pair_keys[::3] | 1, pair_keys[2::3]]))
    positions = (sorted_mod01 & MAX_SYMBOLS) - 1
    indices_in_mod01 = np.flatnonzero(positions >= 0)
    indices_in_mod02 = np.flatnonzero(sorted_mod02 & 1 == 1)

    merged = np.full(n, -1)
    merged[indices_in_mod01 + indices_in_mod02 - np.arange(n_mod0)] = positions[
        indices_in_mod01
    ]
    merged[np.flatnonzero(merged < 0)] = sorted_sample
    return merged


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices; much faster if both pack into 63 bits."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1

"""Document fingerprints based on polynomial prefix hashes.

A text is hashed as a polynomial whose coefficients are its code points plus one, evaluated modulo
four primes. Precomputed prefix sums give the hash of any span in constant time, so spans can be
compared without scanning them and the longest common extension can be found by binary search.

Positions and lengths are in code points, and null text is treated as empty. All transformations are
row-wise and need no shuffle. Ids are passed through, so null and duplicate ids need no special
handling, and empty input produces empty output. The arrays use five bytes per code point. The bases
are fixed, so fingerprints can be stored and compared across runs; they protect against accidental
collisions, but not adversarial ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextbuy.llm.batches import (
    sizes_to_bounds,
    select_id_and_text,
    map_texts,
    to_python_list,
)

# The four largest primes below 2**31, and an arbitrary base for each.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
BASES = (1234567891, 1618033989, 1414213563, 1732050809)

# Block size. Prefix hashes are stored at block boundaries; the rest are computed on demand.
_BLOCK = 32
_BLOCKS_PER_BATCH = 1 << 12

_MODULI = np.array(PRIMES, np.uint64)[:, None]
_COMPARISON_TYPE = (
    "struct<fingerprint: string, prefix: bigint, suffix: bigint, likeness: double>"
)


class PrefixHashes:
    """Modular prefix hashes of concatenated texts. Methods are vectorized over arrays of spans."""

    def __init__(self, texts: Sequence[str | None]) -> None:
        texts = [text or "" for text in texts]
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = sizes_to_bounds(self.lengths)[:-1]
        n_blocks = self.lengths.sum() // _BLOCK + 1
        self._coefficients = np.zeros((n_blocks, _BLOCK), np.uint32)
        flat = self._coefficients.reshape(-1)
        chunk_size = _BLOCK * _BLOCKS_PER_BATCH
        for start, text in zip(self.starts.tolist(), texts):
            for offset in range(0, len(text), chunk_size):
                code_points = np.frombuffer(
                    text[offset : offset + chunk_size].encode("utf-32-le"), "<u4"
                )
                flat[start + offset :][: len(code_points)] = code_points
        flat += 1

        self._within = _powers(1, _BLOCK)
        self._block_power = _PowerTable(_BLOCK, n_blocks)
        self._inverse = _PowerTable(-1, len(flat))
        self._before_block = np.zeros((len(PRIMES), n_blocks + 1), np.uint32)
        for first_block in range(0, n_blocks, _BLOCKS_PER_BATCH):
            blocks = np.arange(
                first_block, min(first_block + _BLOCKS_PER_BATCH, n_blocks)
            )
            prefix_sums = self._terms(blocks, self._coefficients[blocks]).cumsum(axis=1)
            self._before_block[:, blocks + 1] = (
                self._before_block[:, [first_block]] + prefix_sums
            ) % _MODULI

    def span(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each span, with one row of residues per prime."""
        shifted = self._prefix(start + length) + _MODULI - self._prefix(start)
        return shifted * self._inverse[start] % _MODULI

    def equal(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        return (self.span(left, length) == self.span(right, length)).all(axis=0)

    def extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return each position pair's longest common extension, forward or backward, up to ``limit``."""
        low, high = np.zeros_like(limit), limit
        while (low < high).any():
            middle = (low + high + 1) // 2
            offset = middle if backward else 0
            is_match = self.equal(left - offset, right - offset, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low

    def fingerprints(self) -> pa.Array:
        """Return the hash of each full text as a 32-character hex string."""
        residues = self.span(self.starts, self.lengths).T.astype(">u4")
        return pa.array([row.tobytes().hex() for row in residues], pa.string())

    def _prefix(self, end: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(end, _BLOCK)
        prefix_coefficients = self._coefficients[block] * (
            np.arange(_BLOCK) < offset[:, None]
        )
        return (
            self._before_block[:, block] + self._terms(block, prefix_coefficients)
        ) % _MODULI

    def _terms(self, blocks: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return the hash contribution of ``coefficients`` at the given block indices."""
        return (
            (coefficients @ self._within.T).T
            % _MODULI
            * self._block_power[blocks]
            % _MODULI
        )


class _PowerTable:
    """Compact form of ``_powers`` that multiplies entries from two tables of size about sqrt(n)."""

    def __init__(self, exponent: int, n: int) -> None:
        self._size = math.isqrt(n) + 1
        self._low = _powers(exponent, self._size)
        self._high = _powers(exponent * self._size, self._size)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high, low = np.divmod(indices, self._size)
        return self._high[:, high] * self._low[:, low] % _MODULI


def fingerprint_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and a deterministic text ``fingerprint`` for each row."""

    def compute_fingerprints(texts: pa.Array) -> list:
        hashes = PrefixHashes(to_python_list(texts))
        return [hashes.lengths, hashes.fingerprints()]

    texts = select_id_and_text(docs, id_column, text_column)
    return map_texts(texts, compute_fingerprints, "n_chars bigint, fingerprint string")


def compare_texts(
    df: DataFrame, other_columns: Sequence[str], text_column: str = "text"
) -> DataFrame:
    """Compare each row's text with the texts in ``other_columns``, such as its revisions.

    ``text_column`` is replaced with ``n_chars`` and ``fingerprint``. Each of ``other_columns``
    becomes a struct of its ``fingerprint``, the common ``prefix`` length, the non-overlapping common
    ``suffix`` length, and ``likeness``: their sum divided by the length of the longer text. This
    similarity is 1 only for identical texts, including empty ones. Remaining columns pass through
    unless an output column has the same name.
    """

    def compare_batch(*columns: pa.Array) -> list:
        hashes = PrefixHashes(
            [text for column in columns for text in to_python_list(column)]
        )
        starts = hashes.starts
        lengths = hashes.lengths
        fingerprints = hashes.fingerprints()
        ends = starts + lengths
        reference, *others = np.arange(len(starts)).reshape(len(columns), -1)
        arrays = [lengths[reference], fingerprints.take(reference)]
        for other in others:
            min_length, max_length = np.sort(
                [lengths[reference], lengths[other]], axis=0
            )
            prefix = hashes.extension(starts[reference], starts[other], min_length)
            suffix = hashes.extension(
                ends[reference], ends[other], min_length - prefix, backward=True
            )
            similarity = np.where(
                max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
            )
            fields = [fingerprints.take(other), prefix, suffix, similarity]
            names = ["fingerprint", "prefix", "suffix", "likeness"]
            arrays.append(pa.StructArray.from_arrays(fields, names))
        return arrays

    comparison_ddl = "".join(f", `{name}` {_COMPARISON_TYPE}" for name in other_columns)
    schema = f"n_chars bigint, fingerprint string{comparison_ddl}"
    return map_texts(df, compare_batch, schema, [text_column, *other_columns])


def longest_common_extensions(
    df: DataFrame, left: str, right: str, positions_column: str
) -> DataFrame:
    """Compute the longest common extension, in code points, for position pairs in two text columns.

    ``positions_column`` holds arrays of structs of two zero-based positions. The three input columns
    are replaced with ``extensions``, one length per pair; spans up to that length are equal.
    A null or out-of-range position yields 0, and a null array yields an empty array.
    """

    def compute_extensions(
        left_texts: pa.Array, right_texts: pa.Array, pairs: pa.Array
    ) -> list:
        hashes = PrefixHashes(to_python_list(left_texts) + to_python_list(right_texts))
        counts = pairs.value_lengths().fill_null(0).to_numpy()
        text_indices = np.repeat(
            np.arange(2 * len(pairs)).reshape(2, -1), counts, axis=1
        )
        positions = np.array(
            [side.fill_null(-1).to_numpy() for side in pairs.flatten().flatten()]
        )
        remaining = np.where(
            positions < 0, 0, np.maximum(hashes.lengths[text_indices] - positions, 0)
        )
        offsets = hashes.starts[text_indices] + hashes.lengths[text_indices] - remaining
        extensions = hashes.extension(offsets[0], offsets[1], remaining.min(axis=0))
        return [
            pa.ListArray.from_arrays(
                sizes_to_bounds(counts).astype(np.int32), extensions
            )
        ]

    typed_positions = col(positions_column).cast(
        "array<struct<left: bigint, right: bigint>>"
    )
    typed_df = df.withColumn(positions_column, typed_positions)
    return map_texts(
        typed_df,
        compute_extensions,
        "extensions array<bigint>",
        [left, right, positions_column],
    )


def _powers(exponent: int, n: int) -> np.ndarray:
    """Return the first ``n`` modular powers of each ``base ** exponent``, with one row per prime."""
    multiplier = np.array(
        [[pow(base, exponent, prime)] for base, prime in zip(BASES, PRIMES)], np.uint64
    )
    powers = np.ones_like(multiplier)
    while powers.shape[1] < n:
        powers = np.hstack([powers, powers * multiplier % _MODULI])
        multiplier = multiplier * multiplier % _MODULI
    return powers[:, :n]

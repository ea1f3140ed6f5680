"""Compressed sparse row (CSR) integer matrices with row-wise multiplication (Gustavson, 1978)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from nextbuy.llm.batches import sizes_to_bounds, sum_per_item, find_run_bounds

_TERMS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix whose row ``i`` is slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``.

    Duplicate column entries in a row are summed. Products have sorted columns and no duplicates.
    """

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    @classmethod
    def incidence(
        cls, bounds: np.ndarray, columns: np.ndarray, n_columns: int
    ) -> CsrMatrix:
        """Build an incidence matrix with a 1 in each listed column."""
        return cls(bounds, columns, np.ones(len(columns), np.int64), n_columns)

    @classmethod
    def one_per_row(cls, columns: np.ndarray, n_columns: int) -> CsrMatrix:
        return cls.incidence(np.arange(len(columns) + 1), columns, n_columns)

    @classmethod
    def ranges(cls, bounds: np.ndarray) -> CsrMatrix:
        """Build a matrix whose row ``i`` has ones in columns ``bounds[i]:bounds[i + 1]``."""
        return cls.incidence(bounds, np.arange(bounds[-1]), int(bounds[-1]))

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(self.n_rows), np.diff(self.bounds))

    def transposed(self) -> CsrMatrix:
        order = np.argsort(self.columns, kind="stable")
        bounds = sizes_to_bounds(np.bincount(self.columns, minlength=self.n_columns))
        return CsrMatrix(bounds, self.rows()[order], self.values[order], self.n_rows)

    def row_sums(self) -> np.ndarray:
        return sum_per_item(self.values, self.bounds)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return sum_per_item(self.values * vector[self.columns], self.bounds)

    def only_rows(self, row_mask: np.ndarray) -> CsrMatrix:
        """Return a matrix of the same shape with rows outside ``row_mask`` left empty."""
        sizes = np.diff(self.bounds)
        entry_mask = np.repeat(row_mask, sizes)
        bounds = sizes_to_bounds(sizes * row_mask)
        return CsrMatrix(
            bounds, self.columns[entry_mask], self.values[entry_mask], self.n_columns
        )

    def __add__(self, other: CsrMatrix) -> CsrMatrix:
        """Add two matrices by merging entries, which must be sorted and unique, as in products."""
        keys, other_keys = (
            mat.rows() * self.n_columns + mat.columns for mat in (self, other)
        )
        positions = np.searchsorted(keys, other_keys)
        is_new = np.append(keys, -1)[positions] != other_keys
        values = self.values.copy()
        values[positions[~is_new]] += other.values[~is_new]
        return CsrMatrix(
            self.bounds + sizes_to_bounds(is_new)[other.bounds],
            np.insert(self.columns, positions[is_new], other.columns[is_new]),
            np.insert(values, positions[is_new], other.values[is_new]),
            self.n_columns,
        )

    def __matmul__(self, other: CsrMatrix) -> CsrMatrix:
        """Multiply by ``other``, computing each output row as a weighted sum of its rows.

        Rows are processed in small blocks so that accumulation stays within the CPU cache.
        """
        n_terms = np.diff(other.bounds)[self.columns]
        blocks = find_run_bounds(
            sizes_to_bounds(n_terms)[self.bounds[:-1]] // _TERMS_AT_ONCE
        )
        parts = [
            self._row_products(other, n_terms, *block)
            for block in pairwise(blocks.tolist())
        ]
        empty = (np.empty(0, np.int64),) * 3
        sizes, columns, values = map(np.concatenate, zip(empty, *parts))
        return CsrMatrix(sizes_to_bounds(sizes), columns, values, other.n_columns)

    def _row_products(
        self, other: CsrMatrix, n_terms: np.ndarray, first: int, stop: int
    ) -> tuple:
        """Return the sizes, columns and values of rows ``first:stop`` of the product."""
        entries = slice(self.bounds[first], self.bounds[stop])
        n_rows = stop - first
        n_terms = n_terms[entries]
        shift = int(other.n_columns).bit_length()
        term_bounds = sizes_to_bounds(n_terms)
        other_idx = np.repeat(
            other.bounds[self.columns[entries]] - term_bounds[:-1], n_terms
        )
        other_idx += np.arange(term_bounds[-1])
        terms_per_row = np.diff(
            term_bounds[self.bounds[first : stop + 1] - entries.start]
        )
        keys = (
            np.repeat(np.arange(n_rows) << shift, terms_per_row)
            | other.columns[other_idx]
        )
        terms = np.repeat(self.values[entries], n_terms) * other.values[other_idx]
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys)
            keys, terms = keys[order], terms[order]
        key_bounds = find_run_bounds(keys)
        keys = keys[key_bounds[:-1]]
        sizes = np.bincount(keys >> shift, minlength=n_rows)
        return sizes, keys & ((1 << shift) - 1), sum_per_item(terms, key_bounds)

"""Cache tokenization results within a task to avoid re-tokenizing repeated words."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from nextbuy.llm.batches import to_binary_array, to_python_list

# Larger slices let more words be deduplicated before conversion to Python objects.
SEGMENT_SLICE_BYTES = 4 << 20

_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_CHARS = 16 << 20


class SegmentCache:
    """Applies a function to text segments and stores the results in a size-limited cache."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable], result_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._result_type = result_type
        self._known = {}
        self._known_chars = 0

    def results(
        self, data: np.ndarray, text_bounds: np.ndarray, split_offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Split texts at byte offsets and return per-segment results with per-text bounds."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[text_bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_bounds).dictionary_encode()
        distinct_results = self._look_up(
            to_python_list(segments.dictionary.cast(pa.string()))
        )
        return distinct_results.take(segments.indices), np.searchsorted(
            segment_bounds, text_bounds
        )

    def _look_up(self, segments: list[str]) -> pa.Array:
        if (
            len(self._known) > _MAX_CACHE_ENTRIES
            or self._known_chars > _MAX_CACHE_CHARS
        ):
            self._known, self._known_chars = {}, 0
        cache = self._known
        misses = [segment for segment in segments if segment not in cache]
        cache.update(zip(misses, self._compute(misses), strict=True))
        self._known_chars += sum(map(len, misses))
        return pa.array([cache[segment] for segment in segments], self._result_type)

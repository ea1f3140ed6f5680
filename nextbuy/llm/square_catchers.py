"""Online detection of squares (tandem repeats) and runs in a sequence (based on Kosolobov, 2015).

A square is a substring immediately followed by a copy of itself. If its period ``p`` is between
``2b - 1`` and ``4b - 2`` for a power of two ``b``, its first half contains an aligned block of
``b`` words. Each completed block therefore acts as a *catcher*: it is compared with the suffixes
that end ``p`` words after it. Two catchers of each size are active at any position, so ``n`` words
take ``n log n`` comparisons.

A suffix that matches a catcher's block starts a candidate *repetition*, which is extended until a
word breaks its period. It becomes a square once its length reaches twice its period, and squares
with the same span are merged into one run. A catcher whose block contains a full period of a known
run is skipped until that run ends, because it could only find the same run at a multiple of its
period.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from nextbuy.llm.words import mix64

REPETITION_DTYPE = np.dtype([("start", "i8"), ("end", "i8"), ("period", "i8")])

# Two primes below 2^31, and the base of the polynomial hash for each.
_PRIMES = np.array([[2_147_483_647], [2_147_483_629]])
_BASES = np.array([[1_103_515_245], [1_664_525_013]])


class RunDetector:
    """Detects runs with periods up to ``max_period`` in a stream of integer-encoded words.

    The resulting squares and runs do not depend on how the input is batched.
    """

    def __init__(self, max_period: int) -> None:
        self._max_period = max_period
        self._words = _HashedWords()
        self._open = np.empty(0, REPETITION_DTYPE)
        self._closed = []

    def append(self, words: np.ndarray) -> np.ndarray:
        """Append words and return the first square of each newly detected run."""
        prev_length = len(self._words)
        self._words.extend(words)
        was_run = _is_square(self._open)
        existing = self._advanced(self._open)
        detected = np.concatenate(
            [existing[:0], *self._catches(prev_length, existing[was_run])]
        )
        repetitions = np.concatenate([existing, self._advanced(detected)])
        is_square = _is_square(repetitions)
        runs = _merged(repetitions[is_square])
        candidates = np.concatenate([runs, repetitions[~is_square]])
        self._open = candidates[candidates["end"] == len(self._words)]
        self._closed.append(runs[runs["end"] < len(self._words)])

        runs["end"] = runs["start"] + 2 * runs["period"]
        return runs[runs["end"] > prev_length]

    def runs(self) -> np.ndarray:
        """Return all runs, sorted by start and period. Runs ending at the last word may grow."""
        found = np.concatenate([*self._closed, self._open])
        found = found[_is_square(found)]
        return found[np.lexsort((found["period"], found["start"]))]

    def _catches(
        self, prev_length: int, known_runs: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each catcher's candidate repetitions for the suffixes ending at the new words."""
        size = 1
        while 2 * size - 1 <= min(self._max_period, len(self._words) - size):
            for min_lag in (2 * size - 1, 3 * size - 1):
                suffix_ends = np.arange(
                    max(prev_length + 1, min_lag + size), len(self._words) + 1
                )
                block_ends = (suffix_ends - min_lag) & -size
                for start, end, _ in known_runs[known_runs["period"] <= size]:
                    is_active = (block_ends - size < start) | (suffix_ends > end)
                    block_ends = block_ends[is_active]
                    suffix_ends = suffix_ends[is_active]
                yield self._caught(size, block_ends, suffix_ends)
            size *= 2

    def _caught(
        self, size: int, block_ends: np.ndarray, suffix_ends: np.ndarray
    ) -> np.ndarray:
        """Match suffixes against blocks, reporting each repetition only for its first block."""
        matches = np.flatnonzero(self._words.end_alike(block_ends, suffix_ends))
        matches = matches[
            suffix_ends[matches] - block_ends[matches] <= self._max_period
        ]
        starts, periods = (
            block_ends[matches] - size,
            suffix_ends[matches] - block_ends[matches],
        )
        is_repeat = self._words.recur(starts, size, periods)
        starts, periods = starts[is_repeat], periods[is_repeat]
        is_first = (starts == 0) | ~self._words.recur(
            np.maximum(starts - size, 0), size, periods
        )
        starts, periods = starts[is_first], periods[is_first]

        def can_extend_left(indices: np.ndarray, length: np.ndarray) -> np.ndarray:
            return self._words.recur(starts[indices] - length, length, periods[indices])

        result = np.empty(len(starts), REPETITION_DTYPE)
        result["start"] = starts - _search_max_length(
            can_extend_left, np.minimum(starts, size - 1)
        )
        result["end"], result["period"] = starts + size + periods, periods
        return result

    def _advanced(self, repetitions: np.ndarray) -> np.ndarray:
        """Extend each repetition in place until its period breaks or the sequence ends."""
        ends, periods = repetitions["end"], repetitions["period"]

        def can_extend_right(indices: np.ndarray, length: np.ndarray) -> np.ndarray:
            return self._words.recur(
                ends[indices] - periods[indices], length, periods[indices]
            )

        ends += _search_max_length(can_extend_right, len(self._words) - ends)
        return repetitions


class _HashedWords:
    """An append-only sequence that compares substrings of any length by a 62-bit rolling hash."""

    def __init__(self) -> None:
        self._n_words = 0
        self._last_word = np.zeros(1, np.int64)
        self._sums = np.zeros((len(_PRIMES), 1), np.int32)
        self._powers = np.ones((len(_PRIMES), 1), np.int32)

    def __len__(self) -> int:
        return self._n_words

    def extend(self, words: np.ndarray) -> None:
        dest = slice(self._n_words + 1, self._n_words + len(words) + 1)
        while len(self._last_word) < dest.stop:
            self._double()
        self._last_word[dest] = words
        digits = (mix64(self._last_word[dest].view(np.uint64)) >> 1).view(
            np.int64
        ) % _PRIMES
        terms = digits * self._powers[:, dest] % _PRIMES
        self._sums[:, dest] = (
            self._sums[:, [self._n_words]] + terms.cumsum(axis=1)
        ) % _PRIMES
        self._n_words += len(words)

    def end_alike(self, first_ends: np.ndarray, second_ends: np.ndarray) -> np.ndarray:
        return self._last_word[first_ends] == self._last_word[second_ends]

    def recur(
        self, starts: np.ndarray, sizes: np.ndarray | int, shifts: np.ndarray
    ) -> np.ndarray:
        """Return whether each substring repeats ``shifts`` words later."""

        def hash_substrings(begin: np.ndarray) -> np.ndarray:
            return self._sums.take(begin + sizes, 1).astype(np.int64) - self._sums.take(
                begin, 1
            )

        diff = hash_substrings(starts) * self._powers.take(shifts, 1) - hash_substrings(
            starts + shifts
        )
        return ~(diff % _PRIMES).any(axis=0)

    def _double(self) -> None:
        next_powers = self._powers * (self._powers[:, -1:] * _BASES % _PRIMES) % _PRIMES
        self._powers = np.hstack([self._powers, next_powers.astype(np.int32)])
        self._sums = np.hstack([self._sums, np.zeros_like(self._sums)])
        self._last_word = np.hstack([self._last_word, np.zeros_like(self._last_word)])


def _search_max_length(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray], upper: np.ndarray
) -> np.ndarray:
    """Find each item's maximum length up to ``upper`` satisfying ``predicate`` (galloping search)."""
    lower, upper = np.zeros_like(upper), upper.copy()
    active = np.flatnonzero(upper > 0)
    while len(active):
        length = np.minimum(
            2 * lower[active] + 1, (lower[active] + upper[active] + 1) // 2
        )
        is_valid = predicate(active, length)
        lower[active[is_valid]], upper[active[~is_valid]] = (
            length[is_valid],
            length[~is_valid] - 1,
        )
        active = active[lower[active] < upper[active]]
    return lower


def _is_square(repetitions: np.ndarray) -> np.ndarray:
    return repetitions["end"] - repetitions["start"] >= 2 * repetitions["period"]


def _merged(squares: np.ndarray) -> np.ndarray:
    """Keep the smallest period per span. The others are multiples of it (Fine and Wilf, 1965)."""
    squares = squares[np.lexsort((squares["period"], squares["end"], squares["start"]))]
    is_first = np.ones(len(squares), bool)
    is_first[1:] = (np.diff(squares["start"]) != 0) | (np.diff(squares["end"]) != 0)
    return squares[is_first]

"""SetSketch: a compact sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Register ``i`` of a set is ``floor(1 - log_b(x))``, where ``x`` is the minimum of its elements'
exponentially distributed ``i``-th hashes (Ertl, "SetSketch: Filling the Gap between MinHash and
HyperLogLog", 2021). The sketch of a union is the element-wise maximum of the registers. Two sets
agree in a register with a probability of at least their Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np

from nextbuy.llm.words import GAMMA, mix64

REGISTER_DTYPE = np.dtype("<u2")

# The paper's base and rate for two-byte registers, which cover sets of up to 10**18 elements.
_BASE = 1.001
_RATE = 20.0

_MAX_POINTS_PER_ROUND = 128
_SEARCH_STEPS = 12


def compute_sketches(
    elements: np.ndarray, bounds: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of registers per set of 64-bit elements; empty sets give all zeros.

    Each element seeds an increasing sequence of points with exponentially distributed gaps, each
    assigned to a random register. Sampling stops once the sequence exceeds all of the set's minima,
    so a large set costs about one point per element rather than one per element and register.
    """
    minima = np.full((len(bounds) - 1, n_registers), np.inf)
    set_idx = np.repeat(np.arange(len(minima)), np.diff(bounds))
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        n_points = min(n_drawn // 2 + 1, _MAX_POINTS_PER_ROUND)
        steps = np.arange(n_drawn, n_drawn + n_points, dtype=np.uint64)[:, None]
        bits = mix64(elements + steps * GAMMA)
        uniform = ((bits >> 24).view(np.int64) + 0.5) / 2**40
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        register = ((bits & 0xFFFFFF) * n_registers >> 24).view(np.int64)
        np.minimum.at(
            minima.reshape(-1),
            (set_idx * n_registers + register).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_points = points[-1][active]
        n_drawn += n_points
    levels = np.floor(1 - np.log(minima / (_RATE * n_registers)) / math.log(_BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair of sketches into the sketch of their union."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood of sketch pairs as a function of Jaccard similarity, given the set sizes.

    It depends on how many registers are larger on the left, larger on the right, and equal.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> None:
        self._n_left = (left > right).sum(axis=1)
        self._n_right = (left < right).sum(axis=1)
        self._n_equal = left.shape[1] - self._n_left - self._n_right
        self._left_share = left_size / (left_size + right_size)
        self._ceiling = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        left_share = self._left_share
        right_share = 1 - self._left_share
        p_left_larger = _larger_register_probability(
            left_share - right_share * similarity
        )
        p_right_larger = _larger_register_probability(
            right_share - left_share * similarity
        )
        return (
            self._n_left * np.log(p_left_larger)
            + self._n_right * np.log(p_right_larger)
            + self._n_equal * np.log1p(-p_left_larger - p_right_larger)
        )

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisection, as the log-likelihood is concave."""
        low = np.zeros(len(self._ceiling))
        width = self._ceiling
        for _ in range(_SEARCH_STEPS):
            width = width / 2
            middle = low + width
            low = np.where(
                self.log_at(middle + width / 64) > self.log_at(middle), middle, low
            )
        return low + width / 2


def _larger_register_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is larger, given its exclusive union share."""
    share = np.maximum(exclusive_share, 1e-12)
    return -np.log1p(-share * (_BASE - 1) / _BASE) / math.log(_BASE)

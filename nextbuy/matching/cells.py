"""A partitioning of feature space into cells, which serve as the shuffle key of neighbour joins."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

# A cell holds at most this many sample rows, and at least an eighth of that.
SAMPLE_PER_CELL = 32
_MIN_SAMPLES_PER_CELL = SAMPLE_PER_CELL // 8


@dataclass(frozen=True)
class CellTree:
    """A k-d tree stored as arrays indexed by node.

    Node 0 is the root. An internal node has children ``lower`` and ``lower + 1``; a leaf has
    ``axis`` -1 and is a cell. The choice of splits affects join performance, not correctness.
    """

    axis: np.ndarray
    cut: np.ndarray
    lower: np.ndarray
    box_low: np.ndarray | None = None
    box_high: np.ndarray | None = None

    @classmethod
    def from_sample(cls, sample: np.ndarray) -> CellTree:
        """Split until no cell holds more than ``SAMPLE_PER_CELL`` distinct sample rows."""
        nodes, pending = [], deque([sample])
        while pending:
            rows = pending.popleft()
            axis, threshold = (
                _find_best_split(rows) if len(rows) > SAMPLE_PER_CELL else (-1, 0.0)
            )
            nodes.append((axis, threshold, len(nodes) + len(pending) + 1))
            if axis >= 0:
                below = rows[:, axis] <= threshold
                pending += [rows[below], rows[~below]]
        return cls(*map(np.array, zip(*nodes)))

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell that contains each vector."""
        nodes = np.zeros(len(vectors), dtype=np.int32)
        while len(rows := np.flatnonzero(self.axis[nodes] >= 0)):
            parents = nodes[rows]
            nodes[rows] = self.lower[parents] + (
                vectors[rows, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def with_boxes(
        self, cells: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> CellTree:
        """Attach the bounding box of each cell's points and propagate the boxes up the tree."""
        box_low = np.full((len(self.axis), low.shape[1]), np.inf)
        box_high = -box_low
        box_low[cells], box_high[cells] = low, high
        for node in np.flatnonzero(self.axis >= 0)[::-1]:
            children = slice(self.lower[node], self.lower[node] + 2)
            box_low[node], box_high[node] = box_low[children].min(0), box_high[
                children
            ].max(0)
        return replace(self, box_low=box_low, box_high=box_high)

    def within(
        self, vectors: np.ndarray, squared_radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the vectors within ``squared_radius`` of its box."""
        pending = [(0, np.arange(len(vectors)))]
        while pending:
            node, rows = pending.pop()
            queries = vectors[rows]
            offsets = queries - np.clip(
                queries, self.box_low[node], self.box_high[node]
            )
            rows = rows[np.square(offsets).sum(axis=1) <= squared_radius[rows]]
            if len(rows) and self.axis[node] < 0:
                yield node, rows
            elif len(rows):
                pending += [(self.lower[node], rows), (self.lower[node] + 1, rows)]


def _find_best_split(rows: np.ndarray) -> tuple[int, float]:
    """Return the most dispersed feature and its mean, clipping outliers to avoid tiny cells.

    For binary and categorical features the mean falls between two values, so few searches cross it.
    """
    clip_ranks = [_MIN_SAMPLES_PER_CELL - 1, len(rows) - _MIN_SAMPLES_PER_CELL]
    low, high = np.partition(rows, clip_ranks, axis=0)[clip_ranks]
    if (low == high).all():
        return -1, 0.0
    clipped = np.clip(rows, low, high)
    mean = np.clip(clipped.mean(axis=0), low, np.nextafter(high, low))
    axis = int(np.abs(clipped - mean).sum(axis=0).argmax())
    return axis, float(mean[axis])

"""Error budget that decides which left points of an approximate join can skip the second pass."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from nextbuy.operators.joins import anti_join
from nextbuy.workspace import materialize


@dataclass(frozen=True)
class ErrorBudget:
    """Requires at least ``sure_share`` of the left points to match within the search tolerance.

    A point is guaranteed to be within tolerance if no other cell is in its search radius, or once
    all such cells have been probed. The points needing the most probes are skipped, as far as the
    budget allows. ``n_copies`` computes from a row's ``left`` how many points it represents.
    """

    sure_share: float
    n_copies: Column

    def needed(self, first_pass: DataFrame, probes: DataFrame) -> DataFrame | None:
        """Return the ``probes`` still required given the full ``first_pass`` output, or ``None``.

        Collects one row per distinct probe count, which is bounded by the number of cells.
        """
        n_probes = count_if(col("right").isNull()).alias("n_onward")
        costs = materialize(first_pass.groupBy("left").agg(n_probes))
        points_by_cost = dict(
            sorted(costs.groupBy("n_onward").agg(F.sum(self.n_copies)).collect())
        )
        n_required = math.ceil(self.sure_share * sum(points_by_cost.values()))
        cumulative = zip(
            [0, *points_by_cost], accumulate(points_by_cost.values(), initial=0)
        )
        max_cost = next(cost for cost, n in cumulative if n >= n_required)
        return (
            anti_join(probes, costs.filter(col("n_onward") > max_cost), "left")
            if max_cost
            else None
        )

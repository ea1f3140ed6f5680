"""Probability calibration of model scores against observed outcomes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

from nextbuy.modeling.expressions import step_function


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing step function: ``rates[i]`` applies from ``scores[i]`` to the next score."""

    scores: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, scored: DataFrame, score_col: str = "score") -> Calibration:
        """Fit an isotonic regression that minimises the squared error against ``label``.

        Rows are aggregated by score before sorting, so a frequent score cannot cause task skew.
        """
        aggregated = scored.groupBy(score_col).agg(
            avg("label").alias("label"), count("*").alias("n")
        )
        model = IsotonicRegression(featuresCol=score_col, weightCol="n").fit(aggregated)
        return cls(
            model.boundaries.toArray(), np.clip(model.predictions.toArray(), 0, 1)
        )

    def rate(self, score_col: str) -> Column:
        """Return the rate of the highest fitted score <= ``score_col``, else the first rate."""
        return step_function(score_col, self.scores[1:], self.rates)

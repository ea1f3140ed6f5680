"""Scores and prediction outcomes updated incrementally from a transaction stream."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, FlowConfig
from nextbuy.functions.rows import create_literal_df
from nextbuy.modeling.boosting import PurchaseModel
from nextbuy.operators.feature_tables import fill_missing_values
from nextbuy.operators.snapshots import active_snapshot, forward_label
from nextbuy.sources.keyed_table import KeyedTable
from nextbuy.streaming.base import UpsertJob
from nextbuy.workspace import materialize


@dataclass(frozen=True)
class TargetScores(UpsertJob):
    """Scores target customers with a fixed model, rescoring only the customers in each batch.

    ``static_features`` has one row per target, with features that do not depend on transactions.
    """

    static_features: DataFrame
    model: PurchaseModel
    config: FlowConfig = DEFAULTS

    def _parameters(self) -> dict[str, object]:
        names = "product", "scoring_cutoff", "lookback_days", "bucket_days", "threshold"
        return self.config.parameters(*names) | {
            "model": zlib.crc32(self.model.trees.tobytes())
        }

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        config = self.config
        return active_snapshot(
            stream, config.scoring_cutoff, config.log, config.windows
        )

    def _begin(self, totals: DataFrame) -> None:
        static_table = self._side_table("static-features")
        static_table.replace(self.static_features, "start")
        self.table.replace(
            self._score(static_table.read().join(totals, CUSTOMER_KEY, "left")), "start"
        )

    def _apply(self, totals: DataFrame, tag: str) -> None:
        static_df = self._side_table("static-features").lookup(totals)
        self.table.upsert(self._score(static_df.join(totals, CUSTOMER_KEY)), tag)

    def _score(self, features_df: DataFrame) -> DataFrame:
        scored_df = self.model.predict_class(
            fill_missing_values(features_df, self.config), self.config.threshold
        )
        count_column = self.config.windows.count_column
        return scored_df.select(
            CUSTOMER_KEY, count_column, "recency_days", "score", "prediction"
        )


@dataclass(frozen=True)
class PredictionOutcomes(UpsertJob):
    """Maintains the confusion matrix for fixed ``predictions`` as purchases arrive.

    Each customer's label starts at 0 and becomes 1 on a purchase after the training cutoff. The
    four counts are committed with the updated rows, so a batch never recounts the whole table.
    """

    predictions: DataFrame
    config: FlowConfig = DEFAULTS

    @property
    def matrix(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/matrix", ("label", "prediction"))

    def read(self) -> DataFrame:
        return self.matrix.read()

    def _parameters(self) -> dict[str, object]:
        return self.config.parameters(
            "product", "training_cutoff", "horizon_days", "threshold"
        )

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        horizon_days = self.config.windows.horizon_days
        return forward_label(
            stream, self.config.training_cutoff, horizon_days, self.config.log
        )

    def _begin(self, totals: DataFrame) -> None:
        initial_df = materialize(
            self.predictions.select(CUSTOMER_KEY, "prediction", lit(0).alias("label"))
        )
        confusion_matrix = [_count_by_prediction(initial_df), [0, 0]]
        self._publish(confusion_matrix, "start")
        self.table.replace(initial_df, "start", {"cells": confusion_matrix})

    def _apply(self, totals: DataFrame, tag: str) -> None:
        new_buyers_df = materialize(self.table.lookup(totals).filter(col("label") == 0))
        delta = np.outer([-1, 1], _count_by_prediction(new_buyers_df))
        confusion_matrix = (delta + self.table.record()["cells"]).tolist()
        self.table.upsert(
            new_buyers_df.withColumn("label", lit(1)), tag, {"cells": confusion_matrix}
        )
        self._publish(confusion_matrix, tag)

    def _publish(self, confusion_matrix: list[list[int]], tag: str) -> None:
        rows = (
            {
                "label": label,
                "prediction": prediction,
                "n_customers": lit(count).cast("bigint"),
            }
            for label, counts in enumerate(confusion_matrix)
            for prediction, count in enumerate(counts)
        )
        self.matrix.replace(create_literal_df(self.spark, rows), tag)


def _count_by_prediction(customers: DataFrame) -> list[int]:
    return list(
        customers.agg(*[count_if(col("prediction") == n) for n in (0, 1)]).first()
    )

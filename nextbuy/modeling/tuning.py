"""Cross-validation and hyperparameter search, scored by held-out F1 on the positive class.

MLlib's CrossValidator neither stratifies nor reports per-fold metrics, so folds are built here.
Candidates and folds are trained in batches that share passes over the data. One more pass evaluates
a batch's models, which are then discarded, so memory does not grow with the size of the search.
"""

from __future__ import annotations

import itertools
import logging
import random
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, BoostingSettings
from nextbuy.functions.aggregates import safe_divide
from nextbuy.modeling.boosting import PurchaseModel, TrainingSet
from nextbuy.modeling.growing import Fit
from nextbuy.modeling.trees import as_rows, probability, staged_log_odds
from nextbuy.operators.feature_tables import FeatureLayout
from nextbuy.operators.joins import union_all
from nextbuy.operators.metrics import with_f1
from nextbuy.operators.ranking import stratified_folds
from nextbuy.workspace import materialize

logger = logging.getLogger(__name__)

# Default hyperparameter grid. Key order determines how the combinations are numbered.
SEARCH_SPACE = {
    "n_trees": (30, 50, 100, 150),
    "max_depth": (2, 3),
    "learning_rate": (0.05, 0.1),
    "min_leaf_weight": (3, 4, 5, 6, 7),
    "row_share": (0.7, 0.8, 0.9),
    "feature_share": (0.4, 0.5, 0.6, 0.8),
    "positive_weight": (2, 3),
    "l2_penalty": (3, 4),
}

_REPORT_SCHEMA = """
    setting_no int, n_trees int, max_depth int, learning_rate double, min_leaf_weight int,
    row_share double, feature_share double, positive_weight int, l2_penalty int,
    fold_f1 array<double>, mean_f1 double, is_best boolean
"""


@dataclass(frozen=True)
class SearchResult:
    """A ``report`` with one row per candidate, and the best candidate refitted on all rows."""

    report: DataFrame
    best_model: PurchaseModel


@dataclass(frozen=True)
class CrossValidation:
    """Stratified k-fold cross-validation that reuses the same folds for every candidate."""

    table: DataFrame
    training: TrainingSet
    n_folds: int
    threshold: float
    key: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        layout: FeatureLayout,
        n_folds: int = 5,
        threshold: float = DEFAULTS.threshold,
        key: str = CUSTOMER_KEY,
    ) -> CrossValidation:
        folds_df = stratified_folds(df, key, n_folds=n_folds)
        training = TrainingSet.of(folds_df, layout, key)
        training.require_of_each_class(2)
        return cls(folds_df, training, n_folds, threshold, key)

    def held_out_scores(
        self, settings: BoostingSettings = DEFAULTS.boosting
    ) -> DataFrame:
        """Return each row's out-of-fold score and prediction, along with its fold's F1."""
        models = self.training.fit(
            [Fit(settings, fold) for fold in range(self.n_folds)]
        )
        scored_df = union_all(
            model.predict_class(self.table.filter(col("fold") == fold), self.threshold)
            for fold, model in enumerate(models)
        )
        columns = self.key, "label", "fold", "score", "prediction"
        return with_f1(materialize(scored_df.select(*columns)), "fold", "fold_f1")

    def grid_search(
        self,
        space: Mapping[str, Sequence] | None = None,
        base: BoostingSettings = DEFAULTS.boosting,
    ) -> SearchResult:
        """Evaluate every combination in ``space``; unspecified settings come from ``base``."""
        return self.search(combinations(space or SEARCH_SPACE, base))

    def random_search(
        self,
        space: Mapping[str, Sequence] | None = None,
        n_settings: int = 30,
        base: BoostingSettings = DEFAULTS.boosting,
    ) -> SearchResult:
        """Evaluate up to ``n_settings`` distinct combinations, sampled using ``base.seed``."""
        grid = combinations(space or SEARCH_SPACE, base)
        return self.search(
            random.Random(base.seed).sample(grid, min(n_settings, len(grid)))
        )

    def search(self, candidates: Sequence[BoostingSettings]) -> SearchResult:
        """Compare candidates by mean F1 and refit the best. Ties go to the first candidate."""
        fold_f1 = self._fold_f1(candidates)
        mean_f1 = [fmean(values) for values in fold_f1]
        best_idx = mean_f1.index(max(mean_f1))
        rows = [
            (i + 1, *_report_values(settings), fold_f1[i], mean_f1[i], i == best_idx)
            for i, settings in enumerate(candidates)
        ]
        report_df = self.training.rows.sparkSession.createDataFrame(
            rows, _REPORT_SCHEMA
        )
        [model] = self.training.fit([Fit(candidates[best_idx])])
        return SearchResult(report_df, model)

    def _fold_f1(self, candidates: Sequence[BoostingSettings]) -> list[list[float]]:
        """Compute the per-fold F1 of each candidate.

        A shorter ensemble is a prefix of a longer one, so candidates that differ only in
        ``n_trees`` share one fit.
        """
        tree_counts = defaultdict(set)
        for settings in candidates:
            tree_counts[_settings_group_key(settings)].add(settings.n_trees)
        fits = [
            Fit(replace(group_key, n_trees=max(counts)), fold)
            for group_key, counts in tree_counts.items()
            for fold in range(self.n_folds)
        ]
        logger.info("judging %d settings by %d fits", len(candidates), len(fits))
        f1_scores = self.training.grow(
            fits, partial(self._held_out_f1, tree_counts=tree_counts)
        )
        fold_scores = defaultdict(list)
        for fit, f1_by_count in zip(fits, f1_scores):
            fold_scores[_settings_group_key(fit.settings)].append(f1_by_count)
        return [
            [f1[c.n_trees] for f1 in fold_scores[_settings_group_key(c)]]
            for c in candidates
        ]

    def _held_out_f1(
        self,
        ensembles: Mapping[Fit, np.ndarray],
        tree_counts: Mapping[BoostingSettings, set[int]],
    ) -> list[dict[int, float]]:
        """Compute the held-out F1 of each fit in a batch at each requested tree count."""
        trials = [
            (
                fit.left_out,
                trees,
                sorted(tree_counts[_settings_group_key(fit.settings)]),
            )
            for fit, trees in ensembles.items()
        ]
        df = self.training.rows
        n_features = len(self.training.layout.features)
        broadcast_trials = df.sparkSession.sparkContext.broadcast(trials)
        count_fn = partial(
            _count_outcomes, broadcast_trials, n_features, self.threshold
        )
        counts_df = df.mapInArrow(
            count_fn, "trial long, n_trees long, hits long, errors long"
        )
        f1 = safe_divide(2 * F.sum("hits"), 2 * F.sum("hits") + F.sum("errors"))
        f1_scores = [{} for _ in trials]
        try:
            for trial, n_trees, value in (
                counts_df.groupBy("trial", "n_trees").agg(f1).collect()
            ):
                f1_scores[trial][n_trees] = value
        finally:
            broadcast_trials.destroy()
        return f1_scores


def _count_outcomes(
    trials: Broadcast,
    n_features: int,
    threshold: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count true positives and errors per trial; one traversal covers all of its tree counts."""
    for batch in batches:
        values = as_rows(batch["values"], n_features)
        folds = batch["fold"].to_numpy()
        is_positive = batch["label"].to_numpy()[:, None] == 1
        for trial, (fold, trees, counts) in enumerate(trials.value):
            in_fold = folds == fold
            predicted = (
                probability(staged_log_odds(trees, values[in_fold])[:, counts])
                > threshold
            )
            yield pa.record_batch(
                {
                    "trial": [trial] * len(counts),
                    "n_trees": counts,
                    "hits": (predicted & is_positive[in_fold]).sum(axis=0),
                    "errors": (predicted != is_positive[in_fold]).sum(axis=0),
                }
            )


def _settings_group_key(settings: BoostingSettings) -> BoostingSettings:
    """Return a grouping key shared by settings that differ only in ``n_trees``."""
    return replace(settings, n_trees=1)


def combinations(
    space: Mapping[str, Sequence], base: BoostingSettings
) -> list[BoostingSettings]:
    """Return every distinct combination of the values in ``space``, in ascending order."""
    unknown = sorted(set(space) - set(SEARCH_SPACE))
    if unknown:
        raise ValueError(f"cannot search over {', '.join(unknown)}")
    names = [name for name in SEARCH_SPACE if name in space]
    value_lists = [sorted(set(space[name])) for name in names]
    if not all(value_lists):
        raise ValueError("every setting searched over needs at least one value")
    return [
        replace(base, **dict(zip(names, values)))
        for values in itertools.product(*value_lists)
    ]


def _report_values(settings: BoostingSettings) -> list:
    float_fields = ("learning_rate", "row_share", "feature_share")
    values = {name: getattr(settings, name) for name in SEARCH_SPACE}
    return [
        float(value) if name in float_fields else value
        for name, value in values.items()
    ]

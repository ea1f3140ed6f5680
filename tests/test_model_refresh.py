"""Check that a candidate model is promoted only if it beats the incumbent on target customers."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pytest

from nextbuy import flow
from nextbuy.config import BoostingSettings
from nextbuy.modeling.boosting import PurchaseModel
from nextbuy.modeling.contests import ModelComparison
from nextbuy.modeling.trees import unsplit_trees
from nextbuy.operators.feature_tables import FeatureLayout
from nextbuy.plans import deliverables, modeling, scoring
from nextbuy.sources.folders import ParameterMismatchError
from tests.support import SimulatedCrash, crash_before_commit
from tests.test_model_jobs import (
    FAST_CONFIG,
    to_pandas_by_customer,
    f1,
    read_csv_output,
)


def make_threshold_model(threshold: int, cutoff: int) -> PurchaseModel:
    """Build a decision stump that predicts a purchase when ``id >= threshold``."""
    trees = unsplit_trees(1, 1)
    trees[0, 0] = 0, threshold, False, 1, 0
    trees["value"][0, 1:] = -1, 1
    training_params = {"training_cutoff": cutoff}
    return PurchaseModel(
        trees, FeatureLayout(("id",)), BoostingSettings(), training_params
    )


def test_promotes_only_strictly_better_committed_model(spark, tmp_path):
    model_dir = str(tmp_path)
    labelled = spark.range(10).selectExpr("id", "int(id >= 6) AS label")

    def refresh_and_get_active_cutoff(threshold: int, cutoff: int) -> int:
        ModelComparison.hold(
            model_dir, make_threshold_model(threshold, cutoff), labelled, 0.5
        )
        return PurchaseModel.load(spark, model_dir).fitted_with["training_cutoff"]

    make_threshold_model(4, cutoff=100).save(spark, model_dir)
    assert refresh_and_get_active_cutoff(2, cutoff=130) == 100
    assert refresh_and_get_active_cutoff(4, cutoff=160) == 100
    with crash_before_commit("4$"), pytest.raises(SimulatedCrash):
        refresh_and_get_active_cutoff(6, cutoff=190)
    assert PurchaseModel.load(spark, model_dir).fitted_with["training_cutoff"] == 100
    assert ModelComparison.held_at(spark, model_dir, 190) is None
    assert refresh_and_get_active_cutoff(6, cutoff=190) == 190

    assert json.loads((tmp_path / "0000000005" / "contest.json").read_text()) == {
        "entrants": {
            "incumbent": {"version": "0000000001", "cutoff": 100, "f1": 0.8},
            "candidate": {"version": "0000000005", "cutoff": 190, "f1": 1.0},
        },
        "in_use": "0000000005",
    }
    assert ModelComparison.held_at(spark, model_dir, 130).winner == "incumbent"


def test_refresh_compares_incumbent_with_candidate_and_is_idempotent(
    spark, bank, tmp_path, monkeypatch, caplog
):
    refreshed = to_pandas_by_customer(
        deliverables.model_refresh(spark, bank, FAST_CONFIG, str(tmp_path))
    )
    [model_dir] = [
        record.args[1] for record in caplog.records if record.args[:1] == ("model",)
    ]
    incumbent = to_pandas_by_customer(
        modeling.out_of_time_backtest(spark, bank, FAST_CONFIG)
    )
    candidate = to_pandas_by_customer(
        modeling.train_boosted_trees(spark, bank, FAST_CONFIG)
    ).loc[incumbent.index]
    assert refreshed.label.equals(incumbent.label)
    for role, scored in (("incumbent", incumbent), ("candidate", candidate)):
        assert list(refreshed[f"{role}_score"]) == list(scored.score)
        assert set(refreshed[f"{role}_f1"]) == {f1(scored)}
    assert set(refreshed.chosen) == {
        "candidate" if f1(candidate) > f1(incumbent) else "incumbent"
    }
    assert np.array_equal(refreshed.wm_ind, refreshed.score > 0.5)

    monkeypatch.delattr(flow, "train_boosted_trees")
    rerun = deliverables.model_refresh(
        spark, bank, FAST_CONFIG, str(tmp_path), model_dir
    )
    assert to_pandas_by_customer(rerun).equals(refreshed)
    assert list(read_csv_output(tmp_path).wm_ind) == list(refreshed.wm_ind)
    active_scores = to_pandas_by_customer(
        scoring.score_targets(spark, bank, FAST_CONFIG, model_dir)
    )
    assert list(active_scores.score) == list(refreshed.score)
    with pytest.raises(ParameterMismatchError, match="product"):
        deliverables.model_refresh(
            spark, bank, replace(FAST_CONFIG, product="fx"), model_dir=model_dir
        )

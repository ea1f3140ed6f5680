"""Check that, with default settings, no model falls far below a simple heuristic baseline."""

from __future__ import annotations

import pandas as pd
import pytest

from nextbuy.modeling.boosting import PurchaseModel
from nextbuy.modeling.tuning import SEARCH_SPACE
from nextbuy.plans import features, matching, modeling, scoring, snapshots
from tests.support import area_under_roc, connect_duckdb


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def frequency(data_dir) -> pd.Series:
    return (
        connect_duckdb(data_dir)
        .sql(features.TRAINING_TABLE_SQL)
        .df()
        .set_index("cust_no")
        .n_90d
    )


def auc_gain_over_baseline(
    scored: pd.DataFrame, frequency: pd.Series, score_col: str = "score"
) -> float:
    """Return the model's ROC AUC minus that of a baseline ranking by recent purchase count."""
    assert scored.label.value_counts().min() >= 50
    baseline = frequency.reindex(scored.cust_no, fill_value=0)
    return area_under_roc(scored.label, scored[score_col]) - area_under_roc(
        scored.label, baseline
    )


def test_validation_auc_against_baseline(spark, data_dir, frequency):
    scored = modeling.train_boosted_trees(spark, data_dir).toPandas()
    assert (
        auc_gain_over_baseline(scored.query("cohort == 'validation'"), frequency)
        >= -0.03
    )


def test_matched_and_all_controls_auc_against_baseline(spark, data_dir, frequency):
    comparison = modeling.matched_vs_all_controls(spark, data_dir).toPandas()
    for _, scored in comparison.groupby("fitted_on"):
        assert auc_gain_over_baseline(scored, frequency) >= -0.03


def test_backtest_auc_against_baseline(spark, data_dir, frequency):
    assert (
        auc_gain_over_baseline(
            modeling.out_of_time_backtest(spark, data_dir).toPandas(), frequency
        )
        >= -0.03
    )


def test_cross_validation_auc_against_baseline(spark, data_dir, frequency):
    assert (
        auc_gain_over_baseline(
            modeling.cross_validate_model(spark, data_dir).toPandas(), frequency
        )
        >= -0.05
    )


def test_full_random_search_f1_against_baseline(spark, data_dir, tmp_path):
    report = modeling.random_search(spark, data_dir, model_dir=str(tmp_path)).toPandas()
    assert len(report[list(SEARCH_SPACE)].drop_duplicates()) == len(report) == 30
    assert set(report.fold_f1.map(len)) == {5}
    [best] = report[report.is_best].to_dict("records")
    cohort = (
        connect_duckdb(data_dir)
        .sql(matching.MATCHED_COHORTS_SQL)
        .df()
        .query("cohort == 'training'")
    )
    tp = (cohort.label * cohort.active_90d).sum()
    assert (
        best["mean_f1"]
        >= 2 * tp / (cohort.label.sum() + cohort.active_90d.sum()) - 0.02
    )
    saved_settings = PurchaseModel.load(spark, str(tmp_path)).settings
    assert all(getattr(saved_settings, name) == best[name] for name in SEARCH_SPACE)


def test_common_products_auc_against_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    evaluated_products = set()
    snapshot = (
        connect_duckdb(data_dir)
        .sql(snapshots.ALL_PRODUCT_SNAPSHOTS_SQL)
        .df()
        .query("cutoff == 9537")
    )
    scores = scoring.all_product_submission(spark, data_dir).toPandas()
    for product, scored in scores.groupby("product"):
        product_df = snapshot[snapshot["product"] == product].set_index("cust_no")
        assert list(scored.label) == list(
            product_df.label.reindex(scored.cust_no, fill_value=0)
        )
        if scored.label.sum() >= 200:
            assert (
                auc_gain_over_baseline(scored, product_df.n_90d, "validation_score")
                >= -0.05
            )
            evaluated_products.add(product)
    assert evaluated_products >= {"fx", "wm"}

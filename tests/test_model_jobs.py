"""Consistency tests for the model training jobs. Most use only a few trees to run quickly."""

from __future__ import annotations

import logging
import random
import shutil
from collections import Counter
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from nextbuy import flow
from nextbuy.config import PRODUCTS, BoostingSettings, FlowConfig
from nextbuy.modeling.boosting import PurchaseModel
from nextbuy.operators.metrics import confusion_matrix
from nextbuy.plans import (
    deliverables,
    evaluation,
    features,
    matching,
    modeling,
    scoring,
    streams,
)
from nextbuy.sources.folders import ParameterMismatchError
from nextbuy.sources.tables import Inputs
from tests import small_bank
from tests.support import connect_duckdb, rows

FAST_CONFIG = FlowConfig(boosting=BoostingSettings(n_trees=3))


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("cust_no").sort_index()


def read_csv_output(folder) -> pd.DataFrame:
    parts = [pd.read_csv(part, dtype="Int64") for part in folder.glob("*.csv")]
    return pd.concat(parts).set_index("cust_no").sort_index()


def f1(scored: pd.DataFrame) -> float:
    predicted = scored.score > 0.5
    return (
        2
        * (predicted & (scored.label == 1)).sum()
        / (predicted.sum() + scored.label.sum())
    )


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def trained(spark, bank, model_dir):
    return to_pandas_by_customer(
        modeling.train_boosted_trees(spark, bank, FAST_CONFIG, model_dir)
    )


@pytest.fixture(scope="module")
def target_scores(spark, bank):
    return to_pandas_by_customer(scoring.score_targets(spark, bank, FAST_CONFIG))


@pytest.fixture
def saved_model(trained, model_dir, monkeypatch):
    """Return the trained model's directory and disable retraining."""
    monkeypatch.delattr(flow, "train_boosted_trees")
    return model_dir


def test_training_scores_both_cohorts(bank, trained):
    sql = f"SELECT cust_no, cohort, label FROM ({matching.MATCHED_COHORTS_SQL})"
    cohorts = connect_duckdb(bank).sql(sql)
    assert list(trained[["cohort", "label"]].itertuples(name=None)) == sorted(
        cohorts.fetchall()
    )
    assert trained.score.between(0, 1).all()


def test_saved_model_scores_without_retraining(spark, bank, target_scores, saved_model):
    rescored = to_pandas_by_customer(
        scoring.score_targets(spark, bank, model_dir=saved_model)
    )
    pd.testing.assert_frame_equal(rescored, target_scores, check_exact=True)
    assert (rescored.prediction == (rescored.score > 0.5)).all()
    assert set(rescored.n_predicted_buyers) == {rescored.prediction.sum()}


def test_submission_matches_predictions_regardless_of_row_order(
    spark, tmp_path, target_scores, caplog
):
    tables = small_bank.tables()
    for table in tables.values():
        random.Random(0).shuffle(table)
    data_dir = small_bank.write(tmp_path / "data", tables, n_files=3)
    output = tmp_path / "out"
    output.mkdir()
    (output / "part-left-by-a-stopped-run.csv").write_text("cust_no\n1\n")
    with caplog.at_level(logging.INFO, "nextbuy"):
        submission = scoring.propensity_submission(
            spark, data_dir, FAST_CONFIG, str(output)
        )

    predictions = target_scores.prediction.to_dict()
    expected = [(*row[:4], predictions[row[0]]) for row in tables["target_list"]]
    assert sorted(rows(submission)) == sorted(expected)
    assert read_csv_output(output).wm_ind.to_dict() == predictions
    assert f"{sum(predictions.values())} customers are predicted to buy" in caplog.text


def test_call_list_ranks_all_known_customers(spark, bank, target_scores, saved_model):
    ranked = to_pandas_by_customer(
        scoring.score_customer_base(spark, bank, model_dir=saved_model)
    )
    known_customers = connect_duckdb(bank).sql(features.KNOWN_CUSTOMERS_SQL).fetchall()
    assert list(ranked.index) == sorted(key for (key,) in known_customers)
    assert ranked.query("is_target == 1").score.equals(target_scores.score)
    by_score_desc = ranked.sort_values("score", ascending=False, kind="stable")
    assert list(by_score_desc.score_rank) == list(range(1, len(known_customers) + 1))


def test_final_streaming_scores_match_batch_scores(
    spark, tmp_path, target_scores, saved_model
):
    tables = small_bank.tables()
    txns = tables["trust_txns"]
    data_dir = small_bank.write(tmp_path / "data", tables | {"trust_txns": txns[::2]})
    options = {"output": str(tmp_path / "scores"), "model_dir": saved_model}
    intermediate = to_pandas_by_customer(
        streams.stream_score_targets(spark, data_dir, **options)
    )
    small_bank.add_parquet_file(data_dir, "trust_txns", txns[1::2])
    final = to_pandas_by_customer(
        streams.stream_score_targets(spark, data_dir, **options)
    )

    assert intermediate.index.equals(final.index)
    assert not intermediate.score.equals(final.score)
    assert final[["score", "prediction"]].equals(target_scores[["score", "prediction"]])
    table = to_pandas_by_customer(features.scoring_table(spark, data_dir))
    assert final[["n_90d", "recency_days"]].equals(table[["n_90d", "recency_days"]])


def test_streaming_outcomes_match_validation_confusion_matrix(
    spark, bank, trained, saved_model
):
    matrix = streams.stream_model_outcomes(spark, bank, model_dir=saved_model)
    targets = trained.query("cohort == 'validation'")
    counts = Counter(zip(targets.label, targets.score > 0.5))
    assert rows(matrix) == [
        (*cell, counts[cell]) for cell in [(0, 0), (0, 1), (1, 0), (1, 1)]
    ]


def test_streaming_outcomes_update_as_label_period_data_arrives(spark, bank, tmp_path):
    tables = small_bank.tables()
    label_period_txns = [row for row in tables["trust_txns"] if (row[1] or 0) > 9537]
    tables["trust_txns"] = [
        row for row in tables["trust_txns"] if (row[1] or 0) <= 9537
    ]
    data_dir = small_bank.write(tmp_path / "data", tables)
    output = str(tmp_path / "outcomes")
    initial_matrix = streams.stream_model_outcomes(spark, data_dir, FAST_CONFIG, output)
    assert rows(initial_matrix.where("label = 1")) == [(1, 0, 0), (1, 1, 0)]
    for batch in (label_period_txns[::2], label_period_txns[1::2]):
        small_bank.add_parquet_file(data_dir, "trust_txns", batch)
        matrix = streams.stream_model_outcomes(spark, data_dir, FAST_CONFIG, output)
    backtest = modeling.out_of_time_backtest(spark, bank, FAST_CONFIG)
    assert rows(matrix) == rows(confusion_matrix(backtest))


def test_rejects_model_trained_for_another_product(spark, bank, saved_model):
    with pytest.raises(ParameterMismatchError, match="product 'wm', not 'fx'"):
        scoring.score_targets(spark, bank, FlowConfig(product="fx"), saved_model)


def test_single_fit_produces_submission_and_all_reports(
    spark, bank, tmp_path, trained, model_dir, target_scores, monkeypatch
):
    train_spy = mock.Mock(wraps=flow.train_boosted_trees)
    monkeypatch.setattr(flow, "train_boosted_trees", train_spy)
    shutil.copytree(f"{bank}/target_list.parquet", tmp_path / "whom to call")
    inputs = Inputs(bank, {"target_list": str(tmp_path / "whom to call")})
    result = deliverables.submission_with_reports(
        spark, inputs, FAST_CONFIG, str(tmp_path / "out")
    )
    values = {row[:3]: row[3] for row in rows(result)}

    predictions = target_scores.prediction.to_dict()
    assert train_spy.call_count == 1 and len(values) == len(predictions) + 106
    assert {
        key: values["submission", str(key), "wm_ind"] for key in predictions
    } == predictions
    assert (
        read_csv_output(tmp_path / "out" / "submission").wm_ind.to_dict() == predictions
    )
    assert values["summary", "all", "n_predicted_buyers"] == sum(predictions.values())
    for cohort, scored in trained.groupby("cohort"):
        assert values["evaluation", cohort, "f1_1"] == f1(scored)
    saved = PurchaseModel.load(spark, str(tmp_path / "out" / "model"))
    assert (saved.trees == PurchaseModel.load(spark, model_dir).trees).all()
    for row in saved.feature_importance(spark).collect():
        assert values["importance", row.feature, "gain_share"] == row.gain_share


def test_rescoring_deduplicates_delivered_lines_and_matches_full_recompute(
    spark, tmp_path, target_scores, saved_model
):
    tables = small_bank.tables()
    output = tmp_path / "out"
    purchases = [
        (small_bank.UNKNOWN_TARGET, 9568 - n, 2, 1, 5.0) for n in range(0, 100, 5)
    ]
    lines = [
        ("new.csv", n, ",".join(map(str, row)))
        for n, row in enumerate(purchases, start=2)
    ]
    data_dir = small_bank.write(tmp_path / "data", tables)
    options = {"output": str(output), "model_dir": saved_model}
    unchanged = to_pandas_by_customer(
        deliverables.rescore_after_delivery(spark, data_dir, **options)
    )
    assert (
        unchanged.score.equals(target_scores.score) and not unchanged.is_changed.any()
    )
    for _ in range(2):
        small_bank.add_parquet_file(data_dir, "trust_csv_lines", lines)
        rescored = to_pandas_by_customer(
            deliverables.rescore_after_delivery(spark, data_dir, **options)
        )

    tables["trust_txns"] += purchases
    full_dir = small_bank.write(tmp_path / "longer", tables)
    expected = to_pandas_by_customer(
        scoring.score_targets(spark, full_dir, model_dir=saved_model)
    )
    assert rescored.n_added[rescored.n_added > 0].to_dict() == {
        small_bank.UNKNOWN_TARGET: 18
    }
    assert rescored.score.equals(expected.score) and not rescored.score.equals(
        unchanged.score
    )
    assert list(rescored.score_before) == list(target_scores.score)
    assert list(rescored.is_changed) == list(
        expected.prediction != target_scores.prediction
    )
    assert (
        read_csv_output(output / "submission").wm_ind.to_dict()
        == expected.prediction.to_dict()
    )


def test_calibrated_forecast_matches_isotonic_regression(
    spark, bank, trained, saved_model
):
    forecast = to_pandas_by_customer(
        scoring.calibrated_buyer_forecast(spark, bank, model_dir=saved_model)
    )
    assert list(forecast.validation_score) == list(
        trained.query("cohort == 'validation'").score
    )
    levels = np.unique(forecast.validation_score)

    def compute_isotonic_rate(level: float) -> float:
        def mean_label(low: float, high: float) -> float:
            return forecast.label[forecast.validation_score.between(low, high)].mean()

        lower_bounds = levels[levels <= level]
        upper_bounds = levels[levels >= level]
        return max(
            min(mean_label(low, high) for high in upper_bounds) for low in lower_bounds
        )

    rates = {level: compute_isotonic_rate(level) for level in levels}
    floor_levels = [
        max(levels[levels <= score], default=levels[0]) for score in forecast.score
    ]
    assert list(forecast.fitted_rate) == pytest.approx(
        list(forecast.validation_score.map(rates))
    )
    assert list(forecast.buy_probability) == pytest.approx(
        [rates[level] for level in floor_levels]
    )
    assert list(set(forecast.expected_buyers)) == pytest.approx(
        [forecast.buy_probability.sum()]
    )


def test_base_value_plus_contributions_equals_score_log_odds(
    spark, bank, trained, target_scores, saved_model
):
    def log_odds(scores: pd.Series) -> pd.Series:
        return np.log(scores / (1 - scores))

    explained = scoring.explain_target_scores(
        spark, bank, model_dir=saved_model
    ).toPandas()
    base_value = log_odds(trained.query("cohort == 'training'").score).mean()
    assert list(set(explained.base_log_odds)) == pytest.approx([base_value])
    totals = base_value + explained.groupby("cust_no").contribution.sum()
    assert list(totals) == pytest.approx(list(log_odds(target_scores.score)))
    table = to_pandas_by_customer(features.scoring_table(spark, bank)).astype(float)
    values = explained.pivot(index="cust_no", columns="feature", values="feature_value")
    assert values[table.columns].equals(table)
    used = evaluation.feature_importance(spark, bank, model_dir=saved_model).where(
        "n_splits > 0"
    )
    assert set(explained.query("contribution != 0").feature) == set(
        used.toPandas().feature
    )


def test_submission_has_separate_predictions_per_product(
    spark, tmp_path, trained, target_scores
):
    tables = small_bank.tables() | {"loan_applications": []}
    tables["card_approvals"] = [(customer, 9540) for customer in range(1, 1000)]
    data_dir = small_bank.write(tmp_path / "data", tables)
    output = tmp_path / "out"
    scores = to_pandas_by_customer(
        scoring.all_product_submission(spark, data_dir, FAST_CONFIG, str(output))
    )

    by_product = dict(list(scores.groupby("product")))
    submission = read_csv_output(output)
    for product in PRODUCTS:
        assert (
            submission[f"{product}_ind"].to_dict()
            == by_product[product].prediction.to_dict()
        )
    assert by_product["wm"].score.equals(target_scores.score)
    assert by_product["wm"].validation_score.equals(
        trained.query("cohort == 'validation'").score
    )
    assert set(by_product["cc"].score) == {1.0}
    assert set(by_product["ln"].score) == {0.0}


def test_evaluation_report_matches_trained_model_scores(spark, bank, trained):
    report = evaluation.model_evaluation_report(spark, bank, FAST_CONFIG).collect()
    assert sorted(row.cohort for row in report) == ["training", "validation"]
    for row in report:
        scored = trained[trained.cohort == row.cohort]
        assert (row.n_rows, row.n_positive, row.f1_1) == (
            len(scored),
            scored.label.sum(),
            f1(scored),
        )


def test_classification_report_covers_both_cohorts(spark, bank, trained, saved_model):
    report = evaluation.model_classification_report(spark, bank, model_dir=saved_model)
    report = report.toPandas().set_index(["cohort", "report_row"])
    assert len(report) == 10
    for cohort, scored in trained.groupby("cohort"):
        assert report.f1_score[cohort, "1"] == f1(scored)
        assert (
            report.recall_score[cohort, "micro"]
            == ((scored.score > 0.5) == scored.label).mean()
        )


def test_threshold_sweep_and_lift_match_validation_scores(
    spark, bank, trained, saved_model
):
    targets = trained.query("cohort == 'validation'")
    sweep = evaluation.model_threshold_sweep(
        spark, bank, model_dir=saved_model
    ).collect()
    assert {row.threshold_pct: row.tp for row in sweep} == {
        pct: targets.label[targets.score > pct / 100].sum() for pct in range(101)
    }
    deciles = sorted(
        evaluation.model_score_lift(spark, bank, model_dir=saved_model).collect()
    )
    labels = targets.sort_values("score", ascending=False, kind="stable").label
    buyers_per_decile = labels.groupby(10 * np.arange(len(labels)) // len(labels)).sum()
    assert [row.n_buyers for row in deciles] == list(buyers_per_decile)


def test_boosting_curve_final_stage_matches_trained_model(
    spark, bank, trained, saved_model
):
    curve = evaluation.boosting_curve(spark, bank, model_dir=saved_model)
    curve = curve.toPandas().set_index(["cohort", "n_trees"])
    assert len(curve) == 6
    assert curve.log_loss["training", 3] < curve.log_loss["training", 1]
    for cohort, scored in trained.groupby("cohort"):
        row_losses = -np.log(
            np.where(scored.label == 1, scored.score, 1 - scored.score)
        )
        log_loss = np.average(row_losses, weights=1 + 2 * scored.label)
        assert list(curve.loc[cohort, 3]) == pytest.approx(
            [len(scored), log_loss, f1(scored)]
        )


def test_importance_lists_every_feature(spark, bank, saved_model):
    importance = evaluation.feature_importance(spark, bank, model_dir=saved_model)
    importance = importance.orderBy("importance_rank").collect()
    _, *feature_names = features.scoring_table(spark, bank).columns
    assert sorted(row.feature for row in importance) == sorted(feature_names)
    assert importance == sorted(
        importance, key=lambda row: (-row.n_splits, row.feature)
    )


def test_matched_and_all_controls_are_compared_on_validation_cohort(
    spark, bank, trained
):
    comparison = to_pandas_by_customer(
        modeling.matched_vs_all_controls(spark, bank, FAST_CONFIG)
    )
    by_training_set = dict(list(comparison.groupby("fitted_on")))
    targets = trained.query("cohort == 'validation'")
    n_known = len(connect_duckdb(bank).sql(features.KNOWN_CUSTOMERS_SQL).fetchall())
    assert by_training_set["matched"].score.equals(targets.score)
    assert set(by_training_set["matched"].n_train) == {len(trained) - len(targets)}
    assert set(by_training_set["all_controls"].n_train) == {n_known - len(targets)}
    for scored in by_training_set.values():
        assert scored.label.equals(targets.label)
        assert set(scored.f1_1) == {f1(scored)}


def test_backtest_does_not_leak_future_purchases(spark, bank, tmp_path, trained):
    backtest = to_pandas_by_customer(
        modeling.out_of_time_backtest(spark, bank, FAST_CONFIG)
    )
    assert backtest.label.equals(trained.query("cohort == 'validation'").label)

    tables = small_bank.tables()
    tables["trust_txns"] = [
        (key, day if day is None or day <= 9537 else None, *rest)
        for key, day, *rest in tables["trust_txns"]
    ]
    data_dir = small_bank.write(tmp_path, tables)
    masked = to_pandas_by_customer(
        modeling.out_of_time_backtest(spark, data_dir, FAST_CONFIG)
    )
    assert set(masked.label) == {0}
    assert masked.drop(columns="label").equals(backtest.drop(columns="label"))


def test_grid_and_random_search_use_cross_validation_folds(
    spark, bank, trained, tmp_path
):
    held_out = to_pandas_by_customer(
        modeling.cross_validate_model(spark, bank, FAST_CONFIG)
    )
    assert held_out.label.equals(trained.query("cohort == 'training'").label)
    fold_f1 = [f1(fold) for _, fold in held_out.groupby("fold")]

    for search in (modeling.grid_search, modeling.random_search):
        report = search(
            spark, bank, FAST_CONFIG, str(tmp_path), {"n_trees": [1, 3]}
        ).collect()
        assert [row.fold_f1 for row in report if row.n_trees == 3] == [fold_f1]
        (best,) = (row for row in report if row.is_best)
        assert PurchaseModel.load(spark, str(tmp_path)).settings.n_trees == best.n_trees

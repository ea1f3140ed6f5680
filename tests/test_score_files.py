"""Test user-supplied score tables. The invalid rows are synthetic."""

from __future__ import annotations

import pytest

from nextbuy.operators.quality import BadKeyError
from nextbuy.plans.deliverables import submit_scores
from nextbuy.sources.csv_files import scan_csv_text
from nextbuy.sources.tables import Inputs
from tests.support import assert_rows_equal, rows


def test_invalid_rows_are_quarantined_with_raw_values(spark, bank, tmp_path):
    lines = ["ID,p.buy,y", "3,0.9,1", "6.0,0.5,NA", "7,1,0"]
    lines += ["3,1.5,1", "9,high,1", "9,NaN,1", "x,1,1"]
    (tmp_path / "mine.txt").write_text("\n".join(lines))
    inputs = Inputs(bank, {"scores": str(tmp_path / "mine.txt")})
    column_options = {"key_column": "id", "score_column": "p.buy", "label_column": "y"}
    report_df = submit_scores(spark, inputs, output=str(tmp_path), **column_options)
    assert_rows_equal(
        report_df.dropna().filter(
            "report_name <> 'evaluation' OR measure IN ('n_rows', 'tp')"
        ),
        [("submission", "3", "wm_ind", 1.0), ("submission", "6", "wm_ind", 0.0)]
        + [("summary", "all", "n_accepted", 3.0), ("summary", "all", "n_rejected", 4.0)]
        + [("evaluation", "target", "n_rows", 1.0), ("evaluation", "target", "tp", 1.0)]
        + [
            ("evaluation", "control", "n_rows", 1.0),
            ("evaluation", "control", "tp", 0.0),
        ],
    )
    assert_rows_equal(
        scan_csv_text(spark, str(tmp_path / "quarantine")).drop("y"),
        [
            ("3", "1.5", "bad_score"),
            ("9", "high", "bad_score"),
            ("9", "NaN", "bad_score"),
        ]
        + [("x", "1", "no_customer")],
    )


def test_unlabeled_scores_fill_template_and_duplicate_customers_raise(
    spark, bank, tmp_path
):
    scores_df = spark.createDataFrame([(3, 0.7)], "cust_no int, score float")
    inputs = Inputs(bank, {"scores": str(tmp_path)})
    scores_df.write.mode("append").parquet(str(tmp_path))
    report_df = submit_scores(spark, inputs).dropna().filter("report_name <> 'summary'")
    assert rows(report_df) == [("submission", "3", "wm_ind", 1.0)]
    scores_df.write.mode("append").parquet(str(tmp_path))
    with pytest.raises(BadKeyError, match="scores must hold each customer once"):
        submit_scores(spark, inputs)

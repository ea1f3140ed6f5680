"""Test repurchase intervals and visit conversion on data small enough to verify by hand."""

from __future__ import annotations

from nextbuy.operators.waits import repurchase_curve, visit_conversion
from tests.support import assert_rows_equal


def log(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), "cust_no string, txn_dt int")


def test_open_intervals_are_censored_at_end_of_observation_window(spark):
    purchases = (
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("a", 5),
        ("b", 3),
        ("b", 6),
        ("c", 1),
        (None, 2),
        ("d", 0),
    )
    assert_rows_equal(
        repurchase_curve({"cc": log(spark, *purchases)}, first=1, last=5),
        [
            ("cc", 1, 4, 1, 0, 1 / 4),
            ("cc", 2, 3, 0, 1, 1 / 4),
            ("cc", 3, 2, 1, 0, 1 - 3 / 4 * 1 / 2),
            ("cc", 4, 1, 0, 1, 1 - 3 / 4 * 1 / 2),
        ],
    )


def test_conversion_window_spans_day_after_visit_to_end_of_horizon(spark):
    visit_rows = [
        ("a", 1, "/p?x#y"),
        ("a", 1, "/p#y?x"),
        ("a", 2, "/p"),
        ("a", 4, "/p"),
        ("b", 2, "/p"),
    ]
    visit_rows += [
        ("a", 5, "/P"),
        ("b", 1, "?"),
        ("b", 6, "/late"),
        (None, 1, "/p"),
        ("b", 1, None),
    ]
    visits_df = spark.createDataFrame(
        visit_rows, "cust_no string, visit_dt int, page_url string"
    )
    logs = {"cc": log(spark, ("a", 5), ("a", 5), ("a", 9), (None, 3)), "fx": log(spark)}
    assert_rows_equal(
        visit_conversion(visits_df, logs, first=1, last=5, horizon=3),
        [
            ("/p", "cc", 4, 2, 2, 1, 0.5, 1.5, 2.0),
            ("/p", "fx", 4, 2, 0, 0, 0.0, None, None),
            *[(page, "cc", 1, 1, 0, 0, 0.0, 0.0, None) for page in ("/P", "")],
            *[(page, "fx", 1, 1, 0, 0, 0.0, None, None) for page in ("/P", "")],
        ],
    )

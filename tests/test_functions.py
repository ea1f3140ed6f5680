"""Tests for column expressions on boundary and missing values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from nextbuy.functions import aggregates, days, levels

NAN = math.nan


def apply_column_function(spark, function, values, data_type="double"):
    df = spark.createDataFrame(list(enumerate(values)), f"position int, x {data_type}")
    return [
        value
        for _, value in sorted(df.select("position", function(col("x"))).collect())
    ]


@pytest.mark.parametrize(
    ("function", "values", "expected"),
    [
        (
            levels.cap_level,
            [-1.0, 3.0, 4.0, 99.0, None, NAN],
            [-1, 3, 4, 4, None, None],
        ),
        (levels.bucket_level, [-2.0, 1.0, 1.01, 5.0, 20.0, 20.01], [1, 1, 2, 2, 5, 6]),
        (levels.bucket_level, [None, NAN], [1, 1]),
        (levels.two_way_group, [0.0, 3.0, 3.5, None, NAN], [1, 1, 2, 2, 2]),
        (levels.presence_flag, [1.0, 0.0, -1.0, None, NAN], [1, 0, 0, 0, 0]),
        (levels.threshold_score, [0.51, 0.5, 0.0, None, NAN], [1, 0, 0, None, None]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_level_functions(spark, function, values, expected):
    assert apply_column_function(spark, function, values) == expected


def test_map_values_matches_exactly(spark):
    def encode(value):
        return levels.map_values(value, {"F": 0, "M": 1})

    assert apply_column_function(
        spark, encode, ["F", "M", "f", "M ", None], "string"
    ) == [0, 1, None, None, None]


def test_any_flag_treats_null_as_false(spark):
    df = spark.createDataFrame(
        [(1, None), (None, 1), (0, None), (None, None)], "a int, b int"
    )
    flags = df.select(levels.any_flag(col("a"), col("b"))).collect()
    assert [row[0] for row in flags] == [1, 1, 0, 0]


def test_years_since_or_sentinel_preserves_sentinels(spark):
    values = [9447, 9083, 9000, 9600, 0, -5, None]
    years = apply_column_function(
        spark, lambda day: days.years_since_or_sentinel(day, 9448), values, "int"
    )
    assert years == [0.0, 1.0, 1.23, -0.42, 0.0, -5.0, None]


def test_years_since_or_sentinel_matches_numpy_rounding(spark):
    years = (
        spark.range(1, 20_000)
        .select(days.years_since_or_sentinel(col("id"), 9448))
        .collect()
    )
    assert [row[0] for row in years] == np.round(
        (9448 - np.arange(1, 20_000)) / 365, 2
    ).tolist()


def test_years_since_does_not_overflow(spark):
    years = apply_column_function(
        spark, lambda day: days.years_since(day, 9537), [-(2**31)], "int"
    )
    assert years == [(9537 + 2**31) / 365]


def test_average_gap_divides_by_event_count(spark):
    gaps = apply_column_function(
        spark, lambda n: days.average_gap(lit(10), lit(40), n), [3, 0], "int"
    )
    assert gaps == [10.0, None]


def test_period_start_handles_days_before_and_after_origin(spark):
    values = [9447, 9448, 9477, 0]
    starts = apply_column_function(
        spark, lambda day: days.period_start(day, 9448, 30), values, "int"
    )
    assert starts == [9418, 9448, 9448, -2]


@pytest.mark.parametrize(
    ("values", "mean", "count"),
    [([2.0, 3.0], 2.0, 2), ([3.0, 4.0, NAN, None], 4.0, 2), ([None], None, 0)],
)
def test_rounded_mean_rounds_half_to_even_and_ignores_missing_values(
    spark, values, mean, count
):
    df = spark.createDataFrame([(value,) for value in values], "x double")
    row = df.agg(
        aggregates.rounded_mean(df.x), aggregates.count_non_missing(df.x)
    ).first()
    assert tuple(row) == (mean, count)


@pytest.mark.parametrize("last", [10, 73, 74, 200])
def test_day_bitmasks_count_distinct_days_in_range(spark, last):
    visits = spark.range(900).selectExpr("int(id % 300) AS day", "id % 7 AS page")
    per_page = visits.groupBy("page").agg(
        *aggregates.day_bitmasks(col("day"), 10, last)
    )
    masks = per_page.toDF(*(f"column_{n}" for n in range(len(per_page.columns))))
    n_days = aggregates.count_distinct_days(map(col, masks.columns[1:]))
    assert masks.agg(n_days).first()[0] == last - 9

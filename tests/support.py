"""Shared test helpers: result comparison, DuckDB access and NumPy reference implementations."""

from __future__ import annotations

import math
import re
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from nextbuy.sources import folders

# Maps DuckDB result types to Spark type names.
_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` has the expected rows in any order, within floating-point tolerance."""
    actual = rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(actual, expected):
        assert _is_close(got, want), f"{got} instead of {want}"


def get_final_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    connection = connect_duckdb(data_dir)
    schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in schema
    ]
    assert_rows_equal(df, connection.sql(sql).fetchall())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(pattern: str):
    """Return a patch that crashes a job just before it marks a matching folder complete."""
    mark_complete = folders.mark_complete

    def commit_or_crash(spark, folder: str) -> None:
        if re.search(pattern, folder):
            raise SimulatedCrash(folder)
        mark_complete(spark, folder)

    return mock.patch.object(folders, "mark_complete", commit_or_crash)


def area_under_roc(labels, scores) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(negatives) * len(positives))


def pairs_by_distance(left: dict, right: dict):
    """Yield every pair from two {id: vector} mappings with its Euclidean distance, closest first."""
    left_ids, right_ids = sorted(left), sorted(right)
    right_vectors = np.array([right[key] for key in right_ids], dtype=float)
    sq_distances = np.array(
        [np.square(right_vectors - left[key]).sum(axis=1) for key in left_ids]
    )
    for flat_index in np.argsort(
        np.round(sq_distances, 9), axis=None, kind="stable"
    ).tolist():
        row, column = divmod(flat_index, len(right_ids))
        yield left_ids[row], right_ids[column], math.sqrt(sq_distances[row, column])


def brute_force_nearest(left: dict, right: dict, k: int) -> list[tuple]:
    """Return (left id, rank, right id, distance) for each left point's ``k`` nearest neighbours."""
    neighbours = {key: [] for key in left}
    for left_id, right_id, distance in pairs_by_distance(left, right):
        if len(neighbours[left_id]) < k:
            neighbours[left_id].append(
                (left_id, len(neighbours[left_id]) + 1, right_id, distance)
            )
    return [pair for pairs in neighbours.values() for pair in pairs]


def brute_force_one_to_one(left: dict, right: dict) -> list[tuple]:
    """Return (left id, right id, distance) from greedy one-to-one matching, closest pairs first."""
    matches, matched_right_ids = {}, set()
    for left_id, right_id, distance in pairs_by_distance(left, right):
        if left_id not in matches and right_id not in matched_right_ids:
            matches[left_id] = right_id, distance
            matched_right_ids.add(right_id)
    return [(key, *matches.get(key, (None, None))) for key in left]


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first so that floating-point error cannot reorder rows."""
    exact = [repr(value) for value in row if not isinstance(value, (float, list))]
    return exact, [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(got, want) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(want, (tuple, list)):
        return len(got) == len(want) and all(map(_is_close, got, want))
    if isinstance(got, float) and isinstance(want, (int, float)):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want

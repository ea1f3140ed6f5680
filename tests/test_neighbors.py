"""Compare partitioned joins with brute force, using small size limits to cover every code path."""

from __future__ import annotations

import math
import re
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from nextbuy.matching import (
    bidding,
    distances,
    free_points,
    neighbors,
    one_to_one,
    sweep,
)
from nextbuy.matching.cells import SAMPLE_PER_CELL, CellTree
from nextbuy.matching.neighbors import (
    SearchSizes,
    nearest,
    nearest_neighbor_join,
    search,
)
from nextbuy.matching.one_to_one import PassSizes, match_one_to_one
from tests.support import (
    assert_rows_equal,
    brute_force_nearest,
    brute_force_one_to_one,
    get_final_plan,
    rows,
)

SEARCH_SIZES = {
    "one cell": SearchSizes(),
    "many cells": SearchSizes(cell_rows=16),
    "tiled cells": SearchSizes(cell_rows=150, tile_rows=25),
    "cells cut again": SearchSizes(cell_rows=16, sample_values=200),
    "cells cut again in shards": SearchSizes(
        cell_rows=16, tile_rows=100, sample_values=4
    ),
}


def generate_points(seed: int, n_points: int, first_id: int = 0) -> dict:
    """Generate points with many ties: a third are identical, the rest are grid points or outliers."""
    rng = np.random.default_rng(seed)
    vectors = rng.integers(0, 6, (n_points, 4)) / [1, 3, 7, 0.5]
    vectors[::3] = 1.0
    vectors[1::50, 0] += rng.integers(10, 10**6, len(vectors[1::50]))
    return dict(zip((first_id + rng.permutation(n_points)).tolist(), vectors.tolist()))


def make_points_df(spark, vectors: dict):
    id_type = "string" if any(isinstance(key, str) for key in vectors) else "long"
    return spark.createDataFrame(
        list(vectors.items()), f"id {id_type}, vector array<double>"
    )


@pytest.mark.parametrize("k", [1, 5])
@pytest.mark.parametrize("sizes", SEARCH_SIZES)
def test_nearest_matches_brute_force(spark, sizes, k):
    left = generate_points(1, 200)
    right = generate_points(2, 900, first_id=1000)
    result_df = nearest(
        make_points_df(spark, left),
        make_points_df(spark, right),
        k,
        sizes=SEARCH_SIZES[sizes],
    )
    expected = brute_force_nearest(left, right, k)
    assert_rows_equal(result_df.select("left", "rank", "right", "distance"), expected)


@pytest.mark.parametrize("sizes", ["many cells", "cells cut again"])
def test_search_supports_k_larger_than_cell_size(spark, sizes):
    left = generate_points(1, 60)
    right = generate_points(2, 900, first_id=1000)
    queries_df = make_points_df(spark, left).withColumn("wanted", col("id") + 1)
    result_df = search(
        queries_df, make_points_df(spark, right), sizes=SEARCH_SIZES[sizes]
    )
    expected = [
        row for row in brute_force_nearest(left, right, 60) if row[1] <= row[0] + 1
    ]
    assert_rows_equal(result_df.select("left", "rank", "right", "distance"), expected)


@pytest.fixture
def searched(monkeypatch):
    """Record the visit and point counts per cell or sub-cell for each search in a test."""
    cell_counts = []
    original = neighbors._Tiles.search_at_home

    def record_cell_counts(tiles, tile_search):
        cell_counts.append(
            tiles.counts.select("cell", "n_visits", "n_points").toPandas()
        )
        return original(tiles, tile_search)

    monkeypatch.setattr(neighbors._Tiles, "search_at_home", record_cell_counts)
    return cell_counts


def test_cell_size_stays_bounded_when_input_far_exceeds_sample_limit(spark, searched):
    vectors = np.random.default_rng(0).normal(size=(40_050, 3))
    left = dict(enumerate(vectors[:50].tolist()))
    right = dict(enumerate(vectors[40:].tolist()))
    sizes = SearchSizes(cell_rows=200, sample_values=3 * 150)
    result_df = nearest(
        make_points_df(spark, left), make_points_df(spark, right), sizes=sizes
    )
    nearest_ids = [
        np.square(vectors[40:] - vector).sum(axis=1).argmin() for vector in vectors[:50]
    ]
    assert_rows_equal(
        result_df.select("left", "right"), enumerate(map(int, nearest_ids))
    )
    [cell_counts] = searched
    assert cell_counts.cell.nunique() < 15 < 200 < len(cell_counts)
    assert cell_counts.n_points.max() <= 2 * sizes.cell_rows

    approx_df = neighbors.approx_nearest(
        make_points_df(spark, left), make_points_df(spark, right), 1.2, 0, sizes
    )
    distance_by_left_id = {row.left: row.distance for row in approx_df.collect()}
    assert len(distance_by_left_id) == 50
    assert all(distance_by_left_id[left_id] == 0 for left_id in range(40, 50))


def test_left_vectors_are_deduplicated_before_search(spark, searched):
    left = {n: [float(n % 3), [0.0, -0.0][n % 2]] for n in range(3000)}
    result_df = nearest(
        make_points_df(spark, left),
        make_points_df(spark, {7: [0.0, 0.0], 8: [1.9, 0.0]}),
    )
    assert_rows_equal(
        result_df.select("left", "right"), [(n, 8 if n % 3 else 7) for n in left]
    )
    assert searched[0].n_visits.sum() == 3


@pytest.mark.parametrize("sizes", ["many cells", "cells cut again"])
def test_all_distances_are_within_tolerance(spark, sizes):
    left = generate_points(3, 300)
    right = generate_points(4, 500, first_id=1000)
    min_distances = {
        key: distance for key, _, _, distance in brute_force_nearest(left, right, 1)
    }
    input_dfs = make_points_df(spark, left), make_points_df(spark, right)
    result_rows = nearest(
        *input_dfs, tolerance=1.5, sizes=SEARCH_SIZES[sizes]
    ).collect()
    assert sorted(row.left for row in result_rows) == sorted(left)
    for row in result_rows:
        assert row.distance == pytest.approx(
            math.dist(left[row.left], right[row.right])
        )
        assert (
            min_distances[row.left] - 1e-9
            <= row.distance
            <= 1.5 * min_distances[row.left] * (1 + 1e-9)
        )


@pytest.fixture
def visits(monkeypatch):
    """Record the number of cell visits in each search pass of a test."""
    visit_counts = []
    original = neighbors._Tiles._search

    def record_visit_count(tiles, routed_df, *args):
        visit_counts.append(routed_df.where("left IS NOT NULL").count())
        return original(tiles, routed_df, *args)

    monkeypatch.setattr(neighbors._Tiles, "_search", record_visit_count)
    return visit_counts


@pytest.mark.parametrize("sizes", ["many cells", "tiled cells", "cells cut again"])
def test_approx_nearest_meets_recall_target_in_high_dimensions_with_duplicates(
    spark, sizes
):
    rng = np.random.default_rng(0)
    candidates, queries = rng.normal(size=(900, 8)), rng.normal(size=(200, 8))
    # Add a few outliers that the approximate search would skip first, each with many duplicates.
    queries = np.vstack([queries, np.repeat(rng.normal(size=(10, 8)) * 9, 15, axis=0)])
    left_df, right_df = (
        make_points_df(spark, dict(enumerate(side.tolist())))
        for side in (queries, candidates)
    )
    result_pdf = (
        neighbors.approx_nearest(left_df, right_df, 1, 0.95, SEARCH_SIZES[sizes])
        .orderBy("left")
        .toPandas()
    )
    distance_matrix = np.linalg.norm(queries[:, None] - candidates, axis=2)
    assert list(result_pdf.left) == list(range(len(queries)))
    assert np.allclose(
        result_pdf.distance, distance_matrix[result_pdf.left, result_pdf.right]
    )
    assert (result_pdf.right == distance_matrix.argmin(axis=1)).mean() >= 0.95


def test_approx_nearest_reduces_cell_visits_or_skips_second_pass(spark, visits):
    vectors = np.random.default_rng(0).normal(size=(3300, 8)).tolist()
    input_dfs = [
        make_points_df(spark, dict(enumerate(side)))
        for side in (vectors[:300], vectors[300:])
    ]
    nearest(*input_dfs, sizes=SEARCH_SIZES["many cells"])
    neighbors.approx_nearest(*input_dfs, 1.2, 0.95, SEARCH_SIZES["many cells"])
    assert (
        neighbors.approx_nearest(*input_dfs, 1.2, 0, SEARCH_SIZES["many cells"]).count()
        == 300
    )
    _, exact_visits, _, approx_visits, single_pass_visits = visits
    assert approx_visits < 0.6 * exact_visits and single_pass_visits == 300


@pytest.mark.parametrize(("left", "right"), [({}, {1: [0.0]}), ({1: [0.0]}, {})])
def test_approx_nearest_returns_no_pairs_when_either_side_is_empty(spark, left, right):
    assert neighbors.approx_nearest(
        make_points_df(spark, left), make_points_df(spark, right), 1.2, 0.95
    ).isEmpty()


def test_ties_are_broken_by_string_key_despite_floating_point_error(spark):
    left = {"t": [0.3]}
    right = {"b": [0.2], "a": [0.4], "é": [0.4]}
    result_df = nearest(make_points_df(spark, left), make_points_df(spark, right), k=9)
    assert rows(result_df.select("rank", "right")) == [(1, "a"), (2, "b"), (3, "é")]


def test_join_treats_missing_features_as_zero_and_handles_empty_inputs(spark):
    schema = "cust_no int, a double, b int"
    targets_df = spark.createDataFrame([(1, math.nan, None), (None, 0.0, 0)], schema)
    controls_df = spark.createDataFrame(
        [(2, 3.0, 4), (3, None, 6), (None, 0.0, 0)], schema
    )
    pairs_df = nearest_neighbor_join(targets_df, controls_df, ["a", "b"])
    assert_rows_equal(pairs_df, [(1, 2, 5.0)])
    for input_dfs in (
        (targets_df.limit(0), controls_df),
        (targets_df, controls_df.limit(0)),
    ):
        empty_df = nearest_neighbor_join(*input_dfs, ["a", "b"])
        assert (empty_df.dtypes, empty_df.count()) == (pairs_df.dtypes, 0)


coordinates = st.sampled_from(
    [0.0, 0.1, 0.2, 0.3, 1.0, 1.00001, -7.0, 1e4, 1e4 + 0.1, 1e9]
)


@given(
    arrays(float, (12, 3), elements=coordinates),
    arrays(float, (40, 3), elements=coordinates),
    st.integers(1, 45),
)
@settings(deadline=None, database=None)
def test_candidate_pruning_keeps_all_nearest_neighbors(queries, candidates, k):
    hits = distances.nearest_points(
        queries, np.full(12, k), np.full(12, np.inf), candidates
    )
    expected = brute_force_nearest(
        dict(enumerate(queries)), dict(enumerate(candidates)), k
    )
    assert list(zip(hits.query, hits.point)) == [
        (query_id, point_id) for query_id, _, point_id, _ in expected
    ]


def test_cells_stay_balanced_on_heavy_tailed_data():
    sample = np.random.default_rng(5).pareto(0.3, (5000, 2))
    sizes = np.bincount(CellTree.from_sample(sample).home(sample))
    assert (
        SAMPLE_PER_CELL // 8 <= sizes[sizes > 0].min() <= sizes.max() <= SAMPLE_PER_CELL
    )


@pytest.fixture
def passes(monkeypatch):
    """Record one entry per pass of matching without replacement during a test."""
    calls, original = [], one_to_one._one_pass
    monkeypatch.setattr(
        one_to_one, "_one_pass", lambda *args: calls.append(1) or original(*args)
    )
    return calls


@pytest.mark.parametrize(("n_left", "n_right"), [(200, 500), (90, 60), (5, 0)])
def test_one_to_one_matches_brute_force(spark, n_left, n_right):
    left = generate_points(6, n_left)
    right = generate_points(7, n_right, first_id=1000)
    expected = (
        brute_force_one_to_one(left, right)
        if right
        else [(key, None, None) for key in left]
    )
    assert_rows_equal(
        match_one_to_one(make_points_df(spark, left), make_points_df(spark, right)),
        expected,
    )


def test_short_candidate_lists_and_queues_do_not_change_matches(spark, passes):
    left = generate_points(8, 120)
    right = generate_points(9, 400, first_id=1000)
    sizes = PassSizes(queue=4, spare=3, max_spare=3, search=SearchSizes(cell_rows=64))
    result_df = match_one_to_one(
        make_points_df(spark, left), make_points_df(spark, right), sizes
    )
    assert_rows_equal(result_df, brute_force_one_to_one(left, right))
    assert len(passes) > 1


@pytest.mark.parametrize(("max_spare", "n_passes"), [(50, 1), (7, 2)])
def test_candidate_lists_grow_under_contention(spark, passes, max_spare, n_passes):
    left = {n: [-0.01 * n] for n in range(12)}
    right = {100 + n: [float(n // 2)] for n in range(30)}
    sizes = PassSizes(spare=1, max_spare=max_spare)
    result_df = match_one_to_one(
        make_points_df(spark, left), make_points_df(spark, right), sizes
    )
    assert_rows_equal(result_df, brute_force_one_to_one(left, right))
    assert len(passes) == n_passes


def test_deferred_acceptance_avoids_python_udfs_and_single_partition(
    spark, monkeypatch
):
    plans, materialize = [], bidding.materialize
    materialize_spy = Mock(
        side_effect=lambda df: plans.append(get_final_plan(df)) or materialize(df)
    )
    monkeypatch.setattr(bidding, "materialize", materialize_spy)
    preferences = [(1.0, 10, 1.0), (1.0, 11, 1.0), (4.0, 12, 2.0)]
    preference_type = "struct<remoteness double, right int, distance double>"
    schema = f"id int, queue array<int>, wishes array<{preference_type}>"
    result_df = bidding.run_deferred_acceptance(
        spark.createDataFrame(
            [(1, [1, 3], preferences), (2, [2, 4], preferences)], schema
        )
    )
    assert_rows_equal(
        result_df.select("bid.left", "right"), [(1, 10), (2, 11), (3, 12), (4, None)]
    )
    assert not re.search("Python|Arrow|SinglePartition", "".join(plans))


@pytest.mark.usefixtures("many_partitions")
def test_large_duplicate_group_is_matched_in_one_pass(spark, passes):
    left = {f"t{n}": [0.0] for n in range(300)}
    right = {f"c{n}": [float(n % 4)] for n in range(500)}
    result_df = match_one_to_one(
        make_points_df(spark, left), make_points_df(spark, right), PassSizes(queue=5)
    )
    assert_rows_equal(result_df, brute_force_one_to_one(left, right))
    assert len(passes) == 1


def test_large_duplicate_group_matches_distinct_points_in_few_passes(spark, passes):
    left = dict.fromkeys(range(300), [0.0]) | {300: [7.5], 301: [120.2], 302: [-900.0]}
    right = {1000 + n: [float(n)] for n in range(400)}
    result_df = match_one_to_one(
        make_points_df(spark, left), make_points_df(spark, right), PassSizes(queue=5)
    )
    assert_rows_equal(result_df, brute_force_one_to_one(left, right))
    assert len(passes) <= 3


def test_competing_large_groups_need_at_most_one_pass_each(spark, passes):
    centers = [[0.0, 0.0]] * 150 + [[0.3, 0.1]] * 300 + [[0.1, 0.4]] * 450
    left = dict(enumerate(np.random.default_rng(1).permutation(centers).tolist()))
    right = dict(
        enumerate(np.random.default_rng(2).normal(size=(1000, 2)).tolist(), start=1000)
    )
    result_df = match_one_to_one(
        make_points_df(spark, left), make_points_df(spark, right), PassSizes(queue=5)
    )
    assert_rows_equal(result_df, brute_force_one_to_one(left, right))
    assert len(passes) <= 3


def test_large_groups_tied_for_same_points_are_matched_in_one_pass(spark, passes):
    rng = np.random.default_rng(3)
    left = dict(enumerate(rng.permutation([[-1.0, 0.0], [1.0, 0.0]] * 150).tolist()))
    right_vectors = rng.permutation([[0.0, 1.0], [0.0, -1.0], [9.0, 0.0]] * 160)
    right = dict(enumerate(right_vectors.tolist(), start=1000))
    result_df = match_one_to_one(
        make_points_df(spark, left), make_points_df(spark, right), PassSizes(queue=5)
    )
    assert_rows_equal(result_df, brute_force_one_to_one(left, right))
    assert len(passes) == 1


def test_partially_overlapping_ties_are_not_treated_as_one_block(spark):
    rng = np.random.default_rng(4)
    left_vectors = [[-1.0, 0.0]] * 34 + [[1.0, 0.0]] * 10 + [[1.0, 2.0]] * 25
    left = dict(enumerate(rng.permutation(left_vectors).tolist()))
    right = dict(
        enumerate(rng.permutation([[0.0, 1.0], [0.0, -1.0]] * 6).tolist(), start=1000)
    )
    result_df = match_one_to_one(
        make_points_df(spark, left), make_points_df(spark, right), PassSizes(queue=8)
    )
    assert_rows_equal(result_df, brute_force_one_to_one(left, right))


def test_only_changed_or_oversized_groups_are_rebuilt(spark, monkeypatch):
    vectors = {n: [float(min(n // 2, 3))] for n in range(11)}
    unmatched = free_points.UnmatchedPoints.of(make_points_df(spark, vectors), queue=3)
    first_copies_spy = Mock(wraps=free_points.first_copies)
    monkeypatch.setattr(free_points, "first_copies", first_copies_spy)
    remaining = unmatched.without(
        spark.createDataFrame([(0,), (4,), (5,), (6,)], "id long")
    )
    assert sorted(row.id for row in first_copies_spy.call_args.args[0].collect()) == [
        1,
        7,
        8,
        9,
        10,
    ]
    queues_df = remaining.groups.select("id", "queue", "is_crowd")
    assert rows(queues_df) == [
        (1, [1], False),
        (2, [2, 3], False),
        (7, [7, 8, 9], True),
    ]


def test_large_duplicate_group_does_not_repeat_search_for_other_points(spark, searched):
    rng = np.random.default_rng(5)
    left = dict(enumerate([[0.0, 0.0]] * 60 + rng.normal(size=(80, 2)).tolist()))
    right = dict(
        enumerate([[0.0, 0.0]] * 70 + rng.normal(size=(400, 2)).tolist(), start=1000)
    )
    result_df = match_one_to_one(
        make_points_df(spark, left), make_points_df(spark, right), PassSizes(queue=5)
    )
    assert_rows_equal(result_df, brute_force_one_to_one(left, right))
    assert [cell_counts.n_visits.sum() for cell_counts in searched] == [80]


def test_candidate_list_exhausted_late_is_extended_in_same_pass(spark, passes):
    left = {0: [0.0], 1: [0.1], 2: [0.2], 3: [8.0], 4: [9.0]}
    right = {10: [0.0], 11: [0.1], 12: [2.0], 13: [9.0], 14: [-30.0]}
    sizes = PassSizes(spare=1, max_spare=9)
    result_df = match_one_to_one(
        make_points_df(spark, left), make_points_df(spark, right), sizes
    )
    assert_rows_equal(result_df, brute_force_one_to_one(left, right))
    assert len(passes) == 1


@pytest.mark.parametrize(("most_points", "n_searches"), [(40, 0), (39, 1)])
def test_small_query_set_skips_cell_partitioning(
    spark, searched, monkeypatch, most_points, n_searches
):
    monkeypatch.setattr(sweep, "MAX_POINTS", most_points)
    left = generate_points(1, 40)
    right = generate_points(2, 21_000, first_id=1000)
    queries_df = make_points_df(spark, left).withColumn("wanted", col("id") + 1)
    result_df = sweep.search_for_few(
        queries_df, make_points_df(spark, right).repartition(2), 40, SearchSizes()
    )
    expected = [
        row for row in brute_force_nearest(left, right, 40) if row[1] <= row[0] + 1
    ]
    assert_rows_equal(result_df.select("left", "rank", "right", "distance"), expected)
    assert len(searched) == n_searches


@pytest.mark.usefixtures("many_partitions")
def test_rounds_above_broadcast_limit_produce_same_matches(spark, monkeypatch):
    monkeypatch.setattr(bidding, "_MAX_BROADCAST_KEYS", 0)
    left = {n: [-0.01 * n] for n in range(4)}
    right = {100 + n: [float(n)] for n in range(6)}
    result_df = match_one_to_one(
        make_points_df(spark, left), make_points_df(spark, right)
    )
    assert_rows_equal(result_df, brute_force_one_to_one(left, right))

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from nextbuy.llm import jobs
from nextbuy.llm.embedding_dedup import assign_cell_tiles, find_embedding_duplicates
from nextbuy.llm.tiles import NO_CLIQUE, assign_group_tiles
from nextbuy.llm.vector_cells import CELL_SKEW_FACTOR, CellSearch
from tests.llm.support import min_component_ids, read_sample_rows, with_clashing_columns
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("bare_executors")


def table(spark, rows):
    schema = "vec_id long, embedding array<double>"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with its original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids: list, vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.95
    component_ids = min_component_ids(ids, zip(*np.nonzero(adjacency)))
    return [
        (k, int(n) - 1, root, k == root)
        for k, n, root in zip(ids, adjacency.sum(axis=1), component_ids)
    ]


def placed(spark, vectors: np.ndarray, search: CellSearch) -> list:
    embeddings = table(spark, list(enumerate(vectors.tolist())))
    nodes = embeddings.selectExpr("vec_id AS node", "vec_id", "embedding AS vector")
    return sorted(search.place(nodes).drop("vector").collect())


def test_sample_embeddings_match_brute_force(spark, data_root):
    ids, vectors = zip(
        *read_sample_rows(f"{data_root}/sf0.01", "embeddings", "vec_id", "embedding")
    )
    expected = brute_force_dedup(list(ids), np.array(vectors))
    assert_rows_equal(jobs.embedding_dedup(spark, f"{data_root}/sf0.01"), expected)


def test_large_duplicate_clusters_have_exact_link_counts_with_small_blocks(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    originals = normalize(rng.normal(size=(300, 32)))
    copies = np.repeat(originals[:1], 80, axis=0)
    neighbors = [rotate_to_cosine(copies, cosine, rng) for cosine in (0.999, 0.975)]
    vectors = rng.permutation(
        np.vstack(
            [originals, 3 * copies, *neighbors, rotate_to_cosine(originals, 0.995, rng)]
        )
    )
    rows = list(enumerate(vectors.tolist()))
    actual = find_embedding_duplicates(
        table(spark, rows), cell_size=40, block_vectors=64
    )
    assert_rows_equal(actual, brute_force_dedup(list(range(len(rows))), vectors))


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(2)
    originals = normalize(rng.normal(size=(3000, 64)))
    neighbors = [
        rotate_to_cosine(originals[:2000], 0.9501, rng),
        rotate_to_cosine(originals[2000:], 0.9499, rng),
    ]
    rows = list(enumerate(np.vstack([originals, *neighbors]).tolist()))
    duplicates = (
        find_embedding_duplicates(table(spark, rows), cell_size=32)
        .filter("NOT kept")
        .collect()
    )
    assert all(row.component_id == row.vec_id - 3000 < 2000 for row in duplicates)
    assert {row.n_links for row in duplicates} == {1}
    assert len(duplicates) / 2000 >= 0.98


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [2.0, 0.0]),
    ]
    valid_rows += [
        (22, [-1.0, 0.0]),
        (23, [0.0, 0.0, 1.0]),
        (24, [0.0, 0.1, 1.0]),
        (25, [1.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, 25]
    ]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected += [(23, 1, 23, True), (24, 1, 23, False)]
    assert_rows_equal(
        find_embedding_duplicates(
            table(spark, [*enumerate(invalid_vectors), *valid_rows])
        ),
        expected,
    )


def test_no_valid_vectors_and_empty_input(spark):
    assert_rows_equal(
        find_embedding_duplicates(table(spark, [(1, None)])), [(1, 0, 1, True)]
    )
    assert find_embedding_duplicates(table(spark, [])).isEmpty()


def test_large_clique_is_not_replicated_across_tiles(spark):
    members = spark.range(1000).selectExpr(
        "0 AS group",
        "id AS node",
        "1 AS weight",
        f"if(id < 5, {NO_CLIQUE}, 0) AS clique",
    )
    tiled = assign_group_tiles(members, block_weight=50)
    assert tiled.filter("clique = 0").count() == 995
    assert max(row["count"] for row in tiled.groupBy("tile").count().collect()) < 100


def test_exact_search_finds_links_missed_by_single_probe(spark):
    rng = np.random.default_rng(3)
    originals = normalize(rng.normal(size=(400, 6)))
    vectors = np.vstack([originals, rotate_to_cosine(originals, 0.9501, rng)])
    higher_dim_rows = [(900, [0.1] * 6 + [9.0]), (901, [-0.1] * 6 + [9.0])]
    embeddings = table(spark, [*enumerate(vectors.tolist()), *higher_dim_rows])
    expected = [
        *brute_force_dedup(list(range(800)), vectors),
        (900, 1, 900, True),
        (901, 1, 900, False),
    ]
    assert_rows_equal(
        find_embedding_duplicates(embeddings, cell_size=16, n_probes=None), expected
    )
    approximate = find_embedding_duplicates(
        embeddings, cell_size=16, n_probes=1
    ).collect()
    assert sum(row.n_links for row in approximate) < 0.8 * sum(
        row[1] for row in expected
    )


def test_multilevel_cells_maintain_size_limit_and_recall(spark):
    rng = np.random.default_rng(4)
    originals = normalize(rng.normal(size=(4000, 64)))
    vectors = np.vstack([originals, rotate_to_cosine(originals, 0.9501, rng)])
    rows = placed(
        spark, vectors, CellSearch(0.95, cell_size=8, n_probes=4, max_cells=10)
    )
    assert max(Counter(row.home for row in rows).values()) <= CELL_SKEW_FACTOR * 8
    assert all(row.home in row.cells and len(row.cells) <= 4 for row in rows)
    shares_cell = [
        bool({*left.cells} & {*right.cells}) for left, right in zip(rows, rows[4000:])
    ]
    assert np.mean(shares_cell) >= 0.95


def test_nested_cells_count_links_once_in_cliques_and_loose_clusters(spark):
    rng = np.random.default_rng(5)
    originals = normalize(rng.normal(size=(700, 32)))
    clique = np.repeat(originals[:1], 200, axis=0)
    cluster = rotate_to_cosine(np.repeat(originals[1:2], 600, axis=0), 0.975, rng)
    vectors = rng.permutation(
        np.vstack([originals, clique, cluster, rotate_to_cosine(originals, 0.999, rng)])
    )
    embeddings = table(spark, list(enumerate(vectors.tolist())))
    actual = find_embedding_duplicates(
        embeddings, cell_size=16, block_vectors=400, max_cells=8
    )
    assert_rows_equal(actual, brute_force_dedup(list(range(len(vectors))), vectors))


def test_non_clique_cluster_is_assigned_to_single_cell(spark):
    rng = np.random.default_rng(6)
    originals = normalize(rng.normal(size=(600, 64)))
    cluster = rotate_to_cosine(
        np.repeat(originals[:1], 600, axis=0), math.sqrt(0.97), rng
    )
    rows = placed(
        spark,
        np.vstack([cluster, originals]),
        CellSearch(0.95, cell_size=32, n_probes=4),
    )
    assert sum(row.clique == NO_CLIQUE for row in rows[:600]) > 500
    assert len({cell for row in rows[:600] for cell in row.cells}) == 1


def test_boundary_cluster_is_not_replicated_across_tiles_of_neighboring_cell(spark):
    nodes = spark.range(1005).selectExpr(
        "id AS node",
        "array(1D) AS vector",
        f"{NO_CLIQUE} AS clique",
        "id div 1000 AS home",
    )
    tiled = assign_cell_tiles(
        nodes.selectExpr("*", "array(0L, 1L) AS cells"), block_vectors=50
    )
    assert tiled.filter("cell = 1 AND node < 1000").count() == 1000

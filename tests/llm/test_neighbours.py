"""Test vector search against brute-force nearest neighbour search."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickstat.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from clickstat.llm.neighbours import IndexSettings, build_index, nearest_neighbours
from tests.helpers import assert_same_rows, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors, query_ids):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in query_ids:
        distances = np.sqrt(np.square(matrix - matrix[ids == query_id]).sum(axis=1))
        nearest_indices = [
            n for n in np.lexsort([ids, distances]) if ids[n] != query_id
        ][:10]
        yield from (
            (query_id, rank, int(ids[n]), distances[n])
            for rank, n in enumerate(nearest_indices, 1)
        )


def make_random_vectors(spread):
    rng = np.random.default_rng(0)
    matrix = spread * rng.normal(size=(60, 24))[rng.integers(60, size=6000)]
    matrix += rng.normal(size=matrix.shape)
    matrix[::3] = matrix[0]
    return dict(enumerate(matrix.tolist()))


@pytest.mark.parametrize("spread, most_read", [(0, 0.8), (4, 0.35)])
def test_recall_with_one_third_duplicate_vectors(table, spread, most_read):
    vectors = make_random_vectors(spread)
    vectors_df = table(vectors.items(), VECTOR_SCHEMA)
    index = build_index(vectors_df, settings=IndexSettings(cell_rows=700))
    actual = collect_tuples(
        nearest_neighbours(index, vectors_df.filter("vec_id % 100 = 0"))
    )
    expected = {
        (q, n): score
        for q, _, n, score in brute_force_neighbours(vectors, range(0, 6000, 100))
    }
    hits = [(score, expected[q, n]) for q, _, n, score in actual if (q, n) in expected]
    assert sorted(row[:2] for row in actual) == list(
        product(range(0, 6000, 100), range(1, 11))
    )
    assert len(hits) >= 0.93 * len(expected) and all(math.isclose(*hit) for hit in hits)
    assert (
        index.postings.count() == 6000
        and index.postings.filter("size(lists) > 1").count() > 0
    )
    assert index.router.cells.max() > 1
    assert index.router.width <= most_read * len(index.router.cells)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(table):
    valid_vectors = {
        0: [1.0, 0.0],
        7: [1.0, 1.0],
        -3: [1.0, -1.0],
        100: [1.0, 0.0],
        5: [3e30, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    null_or_duplicate_id_rows = [(None, [1.0, 0.0]), (7, [1.0, 1.0]), (7, [2.0, 0.0])]
    edge_case_rows = [
        *zip(range(200, 900, 100), invalid_vectors),
        *null_or_duplicate_id_rows,
    ]
    vectors_df = table(
        [*valid_vectors.items(), *edge_case_rows], VECTOR_SCHEMA
    ).withColumns({"id": lit(0), "lists": lit(0)})
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 100 = 0")
    )
    assert_same_rows(
        neighbours_df, list(brute_force_neighbours(valid_vectors, [0, 100]))
    )


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(table, vectors):
    vectors_df = table(vectors, VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(build_index(vectors_df), vectors_df)
    assert (
        neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
        and collect_tuples(neighbours_df) == []
    )


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    points = np.random.default_rng(1).normal(size=(6000, 8))
    centroids = fit_balanced_centroids(points, 300)
    exact_nearest = squared_distances(points, centroids).argmin(axis=1)
    assert np.bincount(exact_nearest).max() <= 3 * 20
    approx_nearest, _ = CentroidGraph(centroids).search(points[:500], 8)
    assert np.mean(approx_nearest[:, 0] == exact_nearest[:500]) > 0.98

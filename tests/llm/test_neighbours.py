from __future__ import annotations

import math

import numpy as np
import pytest

from leadtrail.llm.kd_tree import KdTree
from leadtrail.llm.neighbours import (
    Search,
    _ProjectionIndex,
    chi_square_quantile,
    find_nearest_neighbours,
)
from tests.compare import create_df, collect_sorted
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 8, 20.090)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


def test_kd_tree_yields_all_points_in_distance_order():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((1000, 4)).round(1)
    query = rng.standard_normal(4)
    indices, distances = map(
        np.concatenate, zip(*KdTree(points, 7).nearest_first(query))
    )
    assert sorted(indices) == list(range(1000))
    assert np.allclose(distances, ((points[indices] - query) ** 2).sum(axis=1))
    assert np.all(np.diff(distances) > -1e-9)


def test_search_terminates_early_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.standard_normal((100, 32)), 50, 0) + rng.normal(
        0, 0.05, (5000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = _ProjectionIndex(np.arange(5000), vectors, Search())
    batches = index.tree.nearest_first(vectors[0] @ index.projection)
    monkeypatch.setattr(index.tree, "nearest_first", lambda query: batches)
    assert all(vec_id < 50 for vec_id, _ in index.best_for(0, vectors[0]))
    assert sum(len(indices) for indices, _ in batches) > 4500


@pytest.mark.parametrize("spread_of_norms", [0.0, 0.5])
def test_recall_against_brute_force(spark, spread_of_norms):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 32))
    vectors *= (
        rng.lognormal(0, spread_of_norms, 3000) / np.linalg.norm(vectors, axis=1)
    )[:, None]
    vectors_df = create_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    search_config = Search(shard_rows=2000, block_rows=100)
    neighbours = find_nearest_neighbours(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, search_config
    ).collect()

    scores = vectors @ vectors.T - np.diag(np.full(3000, np.inf))
    expected = {(q, v) for q in range(0, 3000, 20) for v in np.argsort(-scores[q])[:20]}
    assert len(neighbours) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.95 * len(expected)
    assert all(
        math.isclose(row.score, scores[row.query_id, row.vec_id]) for row in neighbours
    )
    assert sorted(neighbours) == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score)
    )


def test_breaks_ties_by_smallest_id(spark):
    vector = np.random.default_rng(4).standard_normal(33).tolist()
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, [(vec_id, vector) for vec_id in range(1500)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 1"), vectors_df, Search(k=3, shard_rows=700)
    )
    assert collect_sorted(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_ignores_invalid_vectors(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (1, [2.0, 1.0]), (2, [-1.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 3)],
    )
    vectors_df = with_conflicting_columns(vectors_df, "vector", "score", "shard")
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id NOT IN (1, 2)"), vectors_df
    )
    assert collect_sorted(neighbours_df) == [(0, 1, 1, 2.0), (0, 2, 2, -1.0)]
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []

import math

import numpy as np
import pytest

from caskline.llm import neighbours
from caskline.llm.neighbours import find_nearest_neighbours
from caskline.llm.projected_index import KdTree, chi_square_quantile
from caskline.session import materialize

NEAR_ONE = 1 - 1e-9


def vectors(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "'' score", "0 width")


def brute_force_search(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-float(np.cumsum(np.multiply(query, vec))[-1]), vec_id)
            for vec_id, vec in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def test_chi_square_quantiles_match_reference_values():
    assert [
        round(chi_square_quantile(*args), 3)
        for args in [(0.95, 1), (0.95, 12), (0.5, 7)]
    ] == [3.841, 21.026, 6.346]


def test_kd_tree_finds_all_points_within_radius_and_prunes_distant_leaves():
    points = np.random.default_rng(0).random((20_000, 3))
    leaves = KdTree(points).reached(points[:1], np.array([0.01]), np.array([0]))
    candidates = {row for rows, _ in leaves for row in rows}
    assert (
        set(np.flatnonzero(((points - points[0]) ** 2).sum(axis=1) <= 0.01))
        <= candidates
    )
    assert len(candidates) < len(points) / 10


@pytest.mark.parametrize("spread_of_norms", [0.0, 1.0])
def test_recall_and_exact_scores_across_multiple_blocks(
    spark, monkeypatch, spread_of_norms
):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 16)
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (
                rng.normal(size=(1500, 32))
                * rng.lognormal(0, spread_of_norms, (1500, 1))
            ).tolist()
        )
    )
    corpus_df = vectors(spark, rows)
    actual = find_nearest_neighbours(
        corpus_df.filter("vec_id % 30 = 0"), corpus_df, 10, block_values=20_000
    ).collect()
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_search(rows, rows[::30], 10)
    }
    assert len(actual) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id, row.score) for row in actual}
    ) >= 0.93 * len(expected)


def test_queries_prune_cells_outside_search_radius(spark, monkeypatch):
    rng, materialized = np.random.default_rng(2), {}
    points = np.repeat(rng.normal(size=(40, 16)), 50, axis=0) + rng.normal(
        0, 0.05, (2000, 16)
    )
    rows = list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda df, name: materialized.setdefault(name, materialize(df, name)),
    )
    result_df = find_nearest_neighbours(
        vectors(spark, rows[::40]), vectors(spark, rows), 5, NEAR_ONE, block_values=1100
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(
        rows, rows[::40], 5
    )
    assert (
        materialized["visits"].count()
        < 0.5 * 50 * materialized["filed-vectors"].select("cell").distinct().count()
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    rows = [(i, [1.0, 2.0] if i % 3 else [2.0, 1.0 - i % 2]) for i in range(300)]
    queries = [(0, [1.0, 1.0]), (4, [-1.0, -1.0])]
    result_df = find_nearest_neighbours(
        vectors(spark, queries), vectors(spark, rows), 5, NEAR_ONE, block_values=200
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(
        rows, queries, 5
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [(1, [1.0, 0.0]), (2, [-1e-200, 0.0]), (3, [0.0, 1e100])]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    corpus_df = vectors(
        spark,
        [
            *valid,
            *enumerate(invalid, 10),
            (None, [1.0, 1.0]),
            (1, [1.0, 0.0]),
            (1, [5.0, 0.0]),
        ],
    )
    assert sorted(
        map(tuple, find_nearest_neighbours(corpus_df, corpus_df, 20).collect())
    ) == brute_force_search(valid, valid, 20)


def test_handles_empty_queries_or_corpus(spark):
    empty_df = vectors(spark, [])
    one_row_df = vectors(spark, [(1, [1.0])])
    assert (
        find_nearest_neighbours(empty_df, one_row_df, 3).collect()
        == find_nearest_neighbours(one_row_df, empty_df, 3).collect()
        == []
    )

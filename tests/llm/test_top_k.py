"""Tests for cover trees and exact top-k inner product search against brute-force scoring."""

from __future__ import annotations

import numpy as np
import pytest

from lessonlake.llm import queries
from lessonlake.llm.cover_tree import (
    BASE,
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    distances,
)
from lessonlake.llm.top_k import quantize, top_inner_products
from tests.compare import assert_rows_equal
from tests.llm.corpora import assert_matches_sql, table, with_conflicting_columns

VECTOR_COLUMNS = "vec_id long, embedding array<long>"


def generate_clustered_vectors(count, spread=6):
    rng = np.random.default_rng(0)
    return rng.integers(-300, 300, (30, 8))[rng.integers(0, 30, count)] + rng.integers(
        0, spread, (count, 8)
    )


def brute_force_top_k(query_rows, candidate_rows, k):
    matches = []
    for query_id, vector in query_rows:
        scores = [
            (-sum(map(int.__mul__, vector, candidate)), vec_id)
            for vec_id, candidate in candidate_rows
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return matches


def test_cover_tree_satisfies_covering_nesting_and_separation():
    tree = CoverTree(generate_clustered_vectors(600), leaf_points=2)
    assert sorted(tree.order) == list(range(600))
    for node in np.flatnonzero(tree.children):
        children, separation = (
            np.arange(*tree.first_child[node : node + 2]),
            tree.radius[node] / BASE,
        )
        members = tree.members(np.array([node]))
        assert members.tolist() == tree.members(children).tolist()
        assert (
            distances(tree.points[members], tree.centre[node]).max()
            <= tree.radius[node]
        )
        assert (tree.centre[children[0]] == tree.centre[node]).all() and tree.radius[
            children
        ].max() <= separation + 1e-9
        assert all(
            (distances(tree.centre[children], centre) < separation).sum() == 1
            for centre in tree.centre[children]
        )


@pytest.mark.parametrize("scale", [1, 2_000_001], ids=["small", "beyond_doubles"])
def test_search_on_clustered_data_is_exact_and_prunes_most_pairs(scale):
    points = generate_clustered_vectors(3_000) * scale + 1
    ids = np.arange(3_000)
    search = DualTreeSearch(
        CoverTree(points[:200], 4),
        ids[:200],
        np.full(200, NO_SCORE),
        CoverTree(points),
        ids,
        3,
    )
    rows = list(enumerate(points.tolist()))
    actual = list(
        zip(search.ids.ravel().tolist(), search.scores.ravel().tolist(), strict=True)
    )
    assert actual == [match[2:] for match in brute_force_top_k(rows[:200], rows, 3)]
    assert search.products < 200 * 3_000 / 4


def test_top_k_is_exact_with_many_cells_and_skewed_data(spark):
    candidate_rows = list(
        enumerate(
            [
                *generate_clustered_vectors(300, spread=2).tolist(),
                *[[200] * 8] * 150,
                [],
                [900],
                [1] * 11,
                [0] * 8,
            ]
        )
    )
    invalid_rows = [
        (None, [1]),
        (900, None),
        (901, [5, None]),
        (902, [2**40]),
        (0, [9_999] * 8),
    ]
    query_rows = [*candidate_rows[:-4:9], *candidate_rows[-4:]]
    input_dfs = [
        with_conflicting_columns(
            table(spark, [*rows, *invalid_rows, rows[1]], VECTOR_COLUMNS)
        )
        for rows in (query_rows, candidate_rows)
    ]
    assert_rows_equal(
        top_inner_products(*input_dfs, k=4, block_rows=40),
        brute_force_top_k(query_rows, candidate_rows, 4),
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = table(spark, [(1, [2]), (2, [-3])], VECTOR_COLUMNS)
    empty_df = table(spark, [], VECTOR_COLUMNS)
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, k=5), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert (
        top_inner_products(vectors_df, empty_df, k=5).isEmpty()
        and top_inner_products(empty_df, vectors_df, k=5).isEmpty()
    )


def test_quantize_rounds_down_and_nulls_invalid_values(spark):
    vector_df = table(
        spark,
        [([0.5, -0.001, float("nan"), float("-inf"), 1e30, None],)],
        "embedding array<float>",
    )
    assert_rows_equal(
        vector_df.select(quantize("embedding", 256)),
        [([128, -1, None, None, None, None],)],
    )


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, sample_dir, queries.nearest_embeddings, "embeddings")

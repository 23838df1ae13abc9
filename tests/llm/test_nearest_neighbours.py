from __future__ import annotations

import math

import numpy as np
import pytest

from starload.llm.jobs import nearest_embeddings
from starload.llm.nearest_neighbours import (
    build_index,
    measure_recall,
    search,
    tune_relaxation,
)
from starload.llm.vantage_tree import VantagePointTree
from starload.plain_sql import load_statement
from tests.comparing import sorted_rows, run_sql
from tests.llm.corpora import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def cosine_similarity(left, right) -> float:
    norms = math.hypot(*left), math.hypot(*right)
    return math.fsum(a / norms[0] * (b / norms[1]) for a, b in zip(left, right))


def brute_force_neighbours(rows, queries, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        candidates = [
            (-cosine_similarity(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (neg_similarity, vec_id) in enumerate(sorted(candidates)[:k], 1):
            neighbours.append(
                (query_id, rank, vec_id, pytest.approx(-neg_similarity, abs=1e-14))
            )
    return neighbours


@pytest.mark.parametrize("width", [3, 24])
def test_relaxation_of_one_is_exact_across_shards_and_blocks(spark, width):
    vectors = np.random.default_rng(width).normal(size=(1500, width))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = build_index(embeddings(spark, rows), shard_values=400 * width)
    result_df = search(index, embeddings(spark, rows[::25]), 5, block_values=25 * width)
    assert index.count() == 4
    assert sorted(map(tuple, result_df.collect())) == brute_force_neighbours(
        rows, rows[::25], 5
    )


def test_larger_relaxation_lowers_recall_within_distance_bound():
    vectors = np.random.default_rng(1).normal(size=(5000, 8))
    tree = VantagePointTree.build(np.arange(5000), vectors)
    ids = np.arange(300)
    exact_ids, exact_scores = tree.search(ids, vectors[ids], 5, 1)
    recalls = []
    for relaxation in (2, 4, 16):
        approx_ids, approx_scores = tree.search(ids, vectors[ids], 5, relaxation)
        assert (
            np.sqrt(1 - approx_scores) <= relaxation * np.sqrt(1 - exact_scores)
        ).all()
        recalls.append(
            (approx_ids[:, :, None] == exact_ids[:, None]).sum() / exact_scores.size
        )
    assert 1 > recalls[0] > recalls[1] > recalls[2]


def make_low_rank_rows(num_rows: int) -> list[tuple]:
    """Generate (vec_id, vector) rows of 64-dimensional vectors in an 8-dimensional subspace."""
    rng = np.random.default_rng(2)
    return list(
        enumerate((rng.normal(size=(num_rows, 8)) @ rng.normal(size=(8, 64))).tolist())
    )


def compute_recall(result_df, rows, queries) -> float:
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(rows, queries, 5)
    }
    return len(
        expected & {(row.query_id, row.vec_id) for row in result_df.collect()}
    ) / len(expected)


def test_measured_recall_matches_recall_against_brute_force(spark):
    rows = make_low_rank_rows(1500)
    index = build_index(embeddings(spark, rows), shard_values=64 * 750)
    queries = embeddings(spark, rows[::50] + [rows[0]] * 300 + [(None, None)])
    expected_recall = compute_recall(search(index, queries, 5, 6), rows, rows[::50])
    assert expected_recall < 0.9
    assert measure_recall(index, queries, 5, [1, 6]) == {1: 1.0, 6: expected_recall}


def test_job_maintains_recall_on_low_rank_vectors(spark, tmp_path):
    rows = make_low_rank_rows(3000)
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert (
        compute_recall(nearest_embeddings(spark, str(tmp_path)), rows, rows[::50])
        >= 0.98
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [1e200, 1e199]), (3, [-1e-200, 3e-200])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (1, [2.0, 2.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 4),
    ]
    result_df = search(build_index(embeddings(spark, rows)), embeddings(spark, rows), 5)
    assert sorted(map(tuple, result_df.collect())) == brute_force_neighbours(
        valid_rows, valid_rows, 5
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert search(build_index(empty_df), single_row_df, 5).count() == 0
    assert search(build_index(single_row_df), empty_df, 5).count() == 0
    assert tune_relaxation(build_index(empty_df), empty_df, 5) >= 1


def test_job_recall_is_at_least_90_percent(spark, large_dir):
    expected = {
        (row[0], row[2]): row[3]
        for row in sorted_rows(run_sql(load_statement("true_neighbours"), large_dir))
    }
    actual = {
        (row[0], row[2]): row[3]
        for row in sorted_rows(nearest_embeddings(spark, large_dir))
    }
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected)
    assert len(matched_pairs) >= 0.9 * len(expected)
    assert all(
        math.isclose(actual[pair], expected[pair], rel_tol=1e-12)
        for pair in matched_pairs
    )

"""Test branch-and-bound top-k search against a brute-force reference."""

import math
from operator import mul

import numpy as np
import pytest

from playworth.llm.top_k import quantise, top_k
from tests.helpers import collect_sorted


def make_vectors_df(spark, rows):
    rows_with_conflicting_cols = [
        (vec_id, vector, "clash", "clash") for vec_id, vector in rows
    ]
    schema = "id long, embedding array<double>, vector string, scaled string"
    return quantise(
        spark.createDataFrame(rows_with_conflicting_cols, schema), "id", "embedding"
    )


def integers(vector):
    return [min(max(math.floor(1024 * x), -(2**63)), 2**63 - 1) for x in vector]


def score(left, right):
    return min(max(sum(map(mul, left, right)), 1 - 2**63), 2**63 - 1)


def brute_force_top_k(queries, candidates, k):
    result = []
    quantised_candidates = [(vec_id, integers(vector)) for vec_id, vector in candidates]
    for query_id, vector in queries:
        query = integers(vector)
        neg_scores = [
            (-score(query, candidate), vec_id)
            for vec_id, candidate in quantised_candidates
            if vec_id != query_id
        ]
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], start=1)
        ]
    return sorted(result)


@pytest.mark.parametrize(
    ("dimensions", "group_values"), [(64, 2**21), (20, 900), (3, 2**21)]
)
def test_top_k_matches_brute_force_with_heavily_duplicated_vector(
    spark, dimensions, group_values
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(1_500, dimensions)) * rng.uniform(0.01, 0.3, (1_500, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result_df = top_k(
        make_vectors_df(spark, rows[::20]),
        make_vectors_df(spark, rows),
        10,
        group_values,
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows[::20], rows, 10)


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.25]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 0.0, 7.0]),
        (5, [-1e-9, 1.0]),
        (6, [2e6 + 1 / 1024, 3 / 1024]),
        (7, [2e6 + 1 / 1024, 1 / 1024]),
        (8, [2e6 + 1 / 1024, 2 / 1024]),
    ]
    invalid_rows = [
        (10, None),
        (11, [None]),
        (12, [math.nan]),
        (13, [-math.inf]),
        (14, [1.0, None]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, valid_rows[0], *invalid_rows, (None, [1.0])]
    )
    assert collect_sorted(top_k(vectors_df, vectors_df)) == brute_force_top_k(
        valid_rows, [*valid_rows, valid_rows[0]], 10
    )


@pytest.mark.parametrize("k", [3, 200])
def test_large_magnitude_vectors_are_scored_exactly(spark, k):
    rng = np.random.default_rng(k)
    vectors = rng.normal(size=(150, 9)) * 10.0 ** rng.integers(-3, 14, (150, 1))
    cancelling_vectors = [[1e12, -1e12, 1 / 1024], [1e12, 1e12, 5 / 1024]]
    rows = list(enumerate([*vectors.tolist(), *cancelling_vectors, [1e300], [-1e300]]))
    result_df = top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows), k)
    assert collect_sorted(result_df) == brute_force_top_k(rows, rows, k)


def test_duplicate_candidates_are_ranked_separately(spark):
    rows = [(1, [1.0]), (2, [3.0]), *[(3, [2.0])] * 3_000, (4, [-1.0])]
    result_df = top_k(make_vectors_df(spark, rows[:1]), make_vectors_df(spark, rows), 4)
    assert collect_sorted(result_df, "rank", "vec_id") == [
        (1, 2),
        (2, 3),
        (3, 3),
        (4, 3),
    ]


def test_query_without_candidates_returns_no_rows(spark):
    single_vector_df = make_vectors_df(spark, [(1, [1.0])])
    assert (
        top_k(single_vector_df, single_vector_df).isEmpty()
        and top_k(single_vector_df, make_vectors_df(spark, [])).isEmpty()
    )

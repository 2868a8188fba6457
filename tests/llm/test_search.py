"""Tests for top-k search against a brute-force sort of all scores."""

import math
import random

import pytest

from furrow.llm.search import top_k

INTEGER_EMBEDDINGS_SCHEMA = "vec_id long, embedding array<long>, score string"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        clipped = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id) for score, vec_id in scores
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(clipped[:k], 1)
        )


@pytest.mark.parametrize(
    "count, layout",
    [
        (9000, {"shard_rows": 10_000}),
        (300, {"block_rows": 4, "shard_rows": 40, "fan_in": 2}),
    ],
)
def test_top_k_matches_brute_force_with_many_ties(table, count, layout):
    rng = random.Random(count)
    vectors = [
        (vec_id, [rng.randint(-2, 2) for _ in range(4)])
        for vec_id in rng.sample(range(count), count)
    ]
    queries = vectors[::30]
    result_df = top_k(
        table(INTEGER_EMBEDDINGS_SCHEMA, queries),
        table(INTEGER_EMBEDDINGS_SCHEMA, vectors),
        5,
        **layout,
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(queries, vectors, 5)
    )


def test_top_k_handles_edge_case_vectors(table):
    valid_vectors = [
        (1, [1, 2, 3]),
        (2, [4]),
        (3, []),
        (4, [2**31 + 1, 1, 0]),
        (5, [2**31 + 3]),
        (6, [2**62, 2**62]),
        (7, [-(2**62)]),
    ]
    df = table(
        INTEGER_EMBEDDINGS_SCHEMA,
        [*valid_vectors, valid_vectors[0], (None, [9]), (8, None), (9, [1, None])],
    )
    assert sorted(map(tuple, top_k(df, df, 10).collect())) == sorted(
        brute_force_top_k(valid_vectors, [*valid_vectors, valid_vectors[0]], 10)
    )


def test_top_k_excludes_non_finite_float_vectors(table):
    df = table(
        "vec_id int, embedding array<float>",
        [(1, [0.5]), (2, [-1.5]), (3, [math.nan]), (4, [-math.inf])],
    )
    result_df = top_k(df, df, 1, exclude_self=False)
    assert sorted(map(tuple, result_df.collect())) == [(1, 1, 1, 0.25), (2, 1, 2, 2.25)]


def test_query_without_candidates_returns_no_rows(table):
    single_row_df = table(INTEGER_EMBEDDINGS_SCHEMA, [(1, [1])])
    empty_df = table(INTEGER_EMBEDDINGS_SCHEMA, [])
    assert [
        top_k(*inputs, 5).collect()
        for inputs in (
            (single_row_df, single_row_df),
            (single_row_df, empty_df),
            (empty_df, single_row_df),
        )
    ] == [[], [], []]

"""Test top-k vector search against a brute-force reference."""

import math
import random

import pytest

from lensmood.llm.search import MAX_SCORE, quantise_embeddings, top_k
from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import with_colliding_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {i: [math.floor(256 * x) for x in embedding] for i, embedding in rows}
    results = []
    for query_id, query_vector in vectors.items():
        scores = {
            i: sum(a * b for a, b in zip(query_vector, candidate))
            for i, candidate in vectors.items()
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return sorted(results, key=repr)


@pytest.mark.parametrize(
    ("magnitude", "tile_rows"), [(0.005, None), (0.005, 12), (900.0, None), (3e6, 40)]
)
def test_tiled_top_k_matches_brute_force(spark, magnitude, tile_rows):
    rng = random.Random(1)
    rows = [
        (3 * i - 40, [rng.uniform(-magnitude, magnitude) for _ in range(4)])
        for i in range(90)
    ]
    vectors = quantise_embeddings(make_df(spark, VECTOR_SCHEMA, rows))
    assert to_sorted_tuples(
        top_k(vectors, vectors, 5, tile_rows, fan_in=2)
    ) == brute_force_knn(rows, 5)


def test_many_queries_against_one_small_shard(spark):
    vectors = quantise_embeddings(
        make_df(spark, VECTOR_SCHEMA, [(i, [float(i % 7)]) for i in range(100)])
    )
    result = top_k(
        vectors.filter("vec_id % 7 = 1"),
        vectors.filter("vec_id IN (2, 3)"),
        1,
        tile_rows=2,
    )
    assert (
        to_sorted_tuples(result.distinct(), "rank", "vec_id", "score")
        == [(1, 3, 3 << 16)] * 15
    )


def test_handles_edge_cases_and_column_collisions(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, []),
        (3, [0.5]),
        (4, [2.0] * 20_000),
        (5, [1.0, 1.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (5, [0.0, 9.0]),
    ]
    vectors = quantise_embeddings(
        with_colliding_columns(
            make_df(spark, VECTOR_SCHEMA, valid_rows + valid_rows[:1] + invalid_rows)
        )
    )
    assert to_sorted_tuples(top_k(vectors, vectors, 5)) == brute_force_knn(
        valid_rows, 5
    )


def test_scores_are_clamped_to_int64_range(spark):
    vectors = quantise_embeddings(
        make_df(spark, VECTOR_SCHEMA, [(1, [1e12]), (2, [1e12]), (3, [-1e12])])
    )
    result = top_k(vectors.filter("vec_id = 1"), vectors, 2)
    assert to_sorted_tuples(result) == [(1, 1, 2, MAX_SCORE), (1, 2, 3, -MAX_SCORE)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df, single_row_df = (
        quantise_embeddings(make_df(spark, VECTOR_SCHEMA, rows))
        for rows in ([], [(0, [1.0])])
    )
    assert (
        top_k(empty_df, single_row_df, 5).isEmpty()
        and top_k(single_row_df, empty_df, 5).isEmpty()
        and top_k(single_row_df, single_row_df, 5).isEmpty()
    )

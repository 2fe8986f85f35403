from __future__ import annotations

import math
from random import Random

import pytest

from pantrylens.llm.queries import nearest_vectors
from pantrylens.llm.search import quantize, top_k
from tests.llm.support import assert_matches_reference_sql, add_conflicting_columns
from tests.support import assert_same_rows, create_df

SPARSE_VECTORS_SCHEMA = "id long, terms array<int>, weights array<long>"


def brute_force_top_k(
    queries: dict[int, dict], vectors: dict[int, dict], k: int
) -> list[tuple]:
    expected = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(weight * vec.get(term, 0) for term, weight in query.items())
            for vec_id, vec in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return expected


def sparse(spark, vectors: dict[int, dict]):
    return add_conflicting_columns(
        create_df(
            spark,
            SPARSE_VECTORS_SCHEMA,
            [
                (vec_id, list(vec), list(vec.values()))
                for vec_id, vec in vectors.items()
            ],
        )
    )


@pytest.mark.parametrize(
    ("terms", "largest"),
    [(200, 2), (6, 2), (12, 10**8)],
    ids=["sparse", "dense", "heavy"],
)
def test_tiled_top_k_matches_brute_force_with_ties(spark, terms, largest):
    rng = Random(terms)
    vectors = {
        vec_id: {
            term: rng.randint(-largest, largest)
            for term in rng.sample(range(terms), rng.randint(0, 6))
        }
        for vec_id in range(-20, 280)
    }
    vectors |= dict.fromkeys(range(300, 450), vectors[7])
    queries = {vec_id: vec for vec_id, vec in vectors.items() if vec_id % 3 == 0} | {
        1000: {0: 1}
    }
    actual = top_k(
        sparse(spark, queries), sparse(spark, vectors), 5, postings_per_task=300
    )
    assert_same_rows(actual, brute_force_top_k(queries, vectors, 5))


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (4, [3e38, 0.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = quantize(
        add_conflicting_columns(
            create_df(
                spark, "vec_id long, embedding array<float>", valid_rows + invalid_rows
            )
        )
    )
    expected = [(0, 1, 4, 2**63 - 1), (0, 2, 1, 32 * 64), (0, 3, 2, 0), (0, 4, 3, -64)]
    assert_same_rows(top_k(vectors.filter("id in (0, 5, 7)"), vectors, 20), expected)


def test_ignores_malformed_sparse_vectors(spark):
    malformed = [
        (3, [1, 1], [5, 5]),
        (4, [1], [5, 5]),
        (5, [None], [5]),
        (6, [1], [None]),
        (7, None, [5]),
    ]
    vectors = create_df(
        spark, SPARSE_VECTORS_SCHEMA, [(1, [1], [2]), (2, [1, 9], [3, 4]), *malformed]
    )
    assert_same_rows(top_k(vectors, vectors, 5), [(1, 1, 2, 6), (2, 1, 1, 6)])


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_df = sparse(spark, {1: {1: 1}})
    empty_df = sparse(spark, {})
    assert (
        top_k(single_df, empty_df, 3).isEmpty()
        and top_k(empty_df, single_df, 3).isEmpty()
        and top_k(single_df, single_df, 3).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample):
    assert_matches_reference_sql(spark, nearest_vectors, sample)

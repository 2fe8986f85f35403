"""Check that matrix factorization and vector search are independent of partitioning, using synthetic data."""

from __future__ import annotations

import numpy as np
import pytest

from pantrylens.operators import vectors
from tests.support import create_df, collect_rows, collect_sorted_rows


def search(spark, queries, items, k_per_query, target_recall):
    """Return the candidate pairs and their overall recall against each query's exact top-k items."""
    queries_df = create_df(
        spark,
        "query int, vector array<double>, wanted int",
        zip(range(10**6), queries.tolist(), k_per_query),
    )
    items_df = create_df(
        spark, "item int, vector array<double>", enumerate(items.tolist())
    )
    candidates = collect_rows(
        vectors.find_top_candidates(queries_df, items_df, 10, target_recall).select(
            "query", "item"
        )
    )
    ranked_items = np.argsort(-queries @ items.T, axis=1).tolist()
    exact_top_k = {
        (query, item)
        for query, k in enumerate(k_per_query)
        for item in ranked_items[query][:k]
    }
    return candidates, len(exact_top_k.intersection(candidates)) / len(exact_top_k)


def test_search_returns_one_top_k_list_per_query_across_leaves(spark):
    queries, items = np.random.default_rng(0).normal(size=(2, 900, 16))
    candidates, recall = search(spark, queries, items, [10] * 900, 0.97)
    assert len(candidates) == 9000 and recall > 0.93


@pytest.mark.parametrize(("recall", "least"), [(1, 1), (0.97, 0.93)])
def test_tiling_and_leading_items_do_not_drop_or_duplicate_candidates(
    spark, monkeypatch, recall, least
):
    for name, value in {
        "_QUERIES_PER_TASK": 150,
        "_ITEMS_PER_TASK": 300,
        "_LEADING_ITEMS": 30,
        "_FAN_OUT": 16,
    }.items():
        monkeypatch.setattr(vectors, name, value)
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(200, 6))
    items = rng.normal(size=(800, 6)) * rng.lognormal(size=(800, 1))
    candidates, actual_recall = search(
        spark, queries, items, [1, 70, 700, 5000, *[10] * 196], recall
    )
    assert len(candidates) == len(set(candidates)) < 5000 and actual_recall >= least


def test_factors_are_independent_of_band_size_and_long_row_threshold(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    indices = [
        (row, column)
        for row in range(60)
        for column in range(40)
        if row < 2 or rng.random() < 0.2
    ]
    entries_df = create_df(
        spark,
        "row int, column int, weight double",
        [(*index, rng.random()) for index in indices],
    )

    def compute_factors():
        return np.array(
            [
                vector
                for factors_df in vectors.factorize(entries_df, 3, 1)
                for _, vector in collect_sorted_rows(factors_df)
            ]
        )

    single_band_factors = compute_factors()
    monkeypatch.setattr(vectors, "_ENTRIES_PER_BAND", 200)
    monkeypatch.setattr(vectors, "_ENTRIES_PER_ROW", 30)
    matrix = np.zeros((60, 40))
    for row, column, weight in entries_df.collect():
        matrix[row, column] = weight
    assert compute_factors() == pytest.approx(
        single_band_factors
    ) and single_band_factors[60:] == pytest.approx(matrix.T @ single_band_factors[:60])

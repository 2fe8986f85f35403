from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pantrylens import plain_sql
from pantrylens.llm import hard_negatives
from pantrylens.llm.corpus import read_table
from pantrylens.llm.hard_negatives import (
    VectorBatch,
    quantize_vectors,
    mine_hard_negatives,
)
from pantrylens.llm.queries import training_triplets
from tests.llm.support import read_table_rows, add_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, create_df

VECTORS_SCHEMA = "id long, label string, vector array<long>"
INT64_INFO = np.iinfo(np.int64)


def brute_force_triplets(
    rows: list[tuple], every: int, max_positives: int = 5, max_negatives: int = 3
) -> list[tuple]:
    triplets = []
    for anchor, anchor_label, vector in (row for row in rows if row[0] % every == 0):
        dot_products = {
            vec_id: sum(x * y for x, y in zip(vector, other))
            for vec_id, _, other in rows
        }
        scores = {
            vec_id: min(max(product, INT64_INFO.min), INT64_INFO.max)
            for vec_id, product in dot_products.items()
        }
        ranked = sorted(
            (row for row in rows if row[0] != anchor),
            key=lambda row: (-scores[row[0]], row[0]),
        )
        for positive in [
            vec_id for vec_id, label, _ in ranked if label == anchor_label
        ][:max_positives]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            negatives = [
                vec_id
                for vec_id, label, _ in ranked
                if label != anchor_label and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(negatives[:max_negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triplets


def read_quantized_vectors(data_dir: str) -> list[tuple]:
    return [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in read_table_rows(
            data_dir, "embeddings", "vec_id", "label", "embedding"
        )
        if label is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


@pytest.mark.parametrize(("width", "spread"), [(2, 3), (3, 40), (12, 100)])
def test_matches_brute_force_with_small_tiles_ties_and_skew(spark, width, spread):
    rng, rows = Random(width), []
    for vec_id in rng.sample(range(-2000, 2000), 900):
        vector = (
            [1] * width
            if rng.random() < 0.3
            else [rng.randint(-spread, spread) for _ in range(width)]
        )
        rows.append(
            (vec_id, "hot" if rng.random() < 0.4 else str(rng.randrange(60)), vector)
        )
    result = mine_hard_negatives(
        create_df(spark, VECTORS_SCHEMA, rows),
        F.col("id") % 3 == 0,
        cluster_size=8,
        values_per_task=700,
    )
    assert_same_rows(result, brute_force_triplets(rows, every=3))


def test_search_terminates_early_on_clustered_vectors_with_exact_top_k():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    matrix = np.floor(
        100
        * (
            centroids[rng.integers(40, size=20_000)]
            + 0.1 * rng.normal(size=(20_000, 16))
        )
    )
    candidates = VectorBatch(np.arange(20_000), rng.integers(5, size=20_000), matrix)
    anchors = candidates.take(np.arange(2000))
    clusters = hard_negatives.cluster_by_direction(anchors.matrix, 12)
    total_scored = 0
    for cluster in np.unique(clusters):
        members = anchors.take(np.flatnonzero(clusters == cluster))
        score_limits = np.full((len(members.ids), 1), INT64_INFO.min), np.full(
            (len(members.ids), 1), INT64_INFO.max
        )
        ranked = hard_negatives.rank_candidates_by_bound(
            members.matrix, *hard_negatives.normalize_rows(matrix)
        )
        top_k, num_scored = hard_negatives.search_candidates(
            members, score_limits, candidates, ranked, same_label=False, k=3
        )
        scores = np.where(
            members.labels[:, None] == candidates.labels,
            -np.inf,
            members.matrix @ matrix.T,
        )
        assert (
            top_k[3].tolist()
            == (-np.sort(np.partition(-scores, 3)[:, :3])).ravel().tolist()
        )
        total_scored += num_scored
    assert total_scored < 0.1 * 2000 * 20_000


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, "a", [10, 0]),
        (1, "a", [10]),
        (3, "b", [5, 7, 7]),
        (5, "b", [9, -1]),
        (7, "b", [4, 0]),
    ]
    valid_rows += [
        (2, "a", []),
        (4, "c", [0, 0]),
        (6, "b", [-3, 1]),
        (8, "d", [2**62, 2**62]),
        (9, "d", [2**61, 5]),
    ]
    valid_rows += [(11, "e", [1, 0])]
    invalid_rows = [
        (None, "a", [9, 9]),
        (12, None, [9, 9]),
        (14, "b", None),
        (16, "b", [8, None]),
    ]
    invalid_rows += [(5, "a", [1]), valid_rows[0]]
    df = add_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, valid_rows + invalid_rows)
    ).withColumn("anchor", F.lit("extra"))
    expected = brute_force_triplets(valid_rows, every=2)
    assert {
        (0, 1, 1, 5, 100, 90),
        (0, 1, 2, 3, 100, 50),
        (8, 9, 1, 11, INT64_INFO.max, 2**62),
    } <= set(expected)
    assert_same_rows(mine_hard_negatives(df, F.col("id") % 2 == 0), expected)


def test_quantization_drops_non_finite_vectors_and_rounds_down(spark):
    vectors = [[0.5, -0.001], None, [math.nan], [1.0, -math.inf], [None, 1.0]]
    df = create_df(
        spark,
        "vec_id long, embedding array<float>, label int",
        [(*row, 1) for row in enumerate(vectors)],
    )
    assert_same_rows(quantize_vectors(df), [(0, 1, [128, -1])])


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "a", [1])], [(0, "a", [1]), (2, "a", [1])]],
    ids=["empty", "no anchor", "one label"],
)
def test_input_without_triplets_returns_no_rows(spark, rows):
    assert mine_hard_negatives(
        create_df(spark, VECTORS_SCHEMA, rows), F.col("id") % 2 == 0
    ).isEmpty()


def test_production_settings_match_brute_force_and_reference_sql(spark, large_sample):
    result = training_triplets(read_table(spark, large_sample, "embeddings"))
    assert_same_rows(
        result, brute_force_triplets(read_quantized_vectors(large_sample), every=50)
    )
    assert_matches_sql(
        result, large_sample, plain_sql.build_statement("training_triplets")
    )

"""Test the fuzzy spelling, tag similarity and co-occurrence joins against brute-force references."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pantrylens import plain_sql
from pantrylens.operators import cooccurrence, similarity, spelling
from pantrylens.operators.cooccurrence import find_top_cooccurring_items
from pantrylens.operators.spelling import find_closest_spellings
from pantrylens.plans.recipes.similar import approx_similar_recipes
from tests.support import assert_matches_sql, assert_same_rows, create_df


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (source_char != target_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("max_edits", "end_length"), [(1, 16), (2, 16), (2, 2), (3, 3)]
)
def test_closest_spellings_match_brute_force(spark, monkeypatch, max_edits, end_length):
    monkeypatch.setattr(spelling, "_END_LENGTH", end_length)
    rng = Random(max_edits)
    query_terms, known_terms = (
        {
            (
                rng.choice("NS"),
                "".join(rng.choices("abéè\U0001f345", k=rng.randrange(9))),
            )
            for _ in range(count)
        }
        for count in (400, 120)
    )
    expected = []
    for state, name in query_terms:
        edits, suggestion = min(
            (edit_distance(name, term), term)
            for term_state, term in known_terms
            if term_state == state
        )
        if edits <= max_edits:
            expected.append((state, name, suggestion, edits))
    input_dfs = (
        create_df(spark, "state string, name string", terms)
        for terms in (query_terms, known_terms)
    )
    assert_same_rows(
        find_closest_spellings(*input_dfs, "name", ["state"], max_edits), expected
    )


def test_spelling_candidates_scale_linearly_with_common_prefix_and_suffix(spark):
    def count_candidates(num_terms: int) -> int:
        known_df = spark.range(num_terms).selectExpr(
            "concat('chicken with ', left(md5(string(id)), 9), ' sauce') as term"
        )
        query_df = known_df.selectExpr("overlay(term placing 'x' from 18) as term")
        return spelling.find_spelling_candidates(
            query_df, known_df, "term", [], 2
        ).count()

    assert count_candidates(4000) < 4.2 * count_candidates(1000)


@pytest.fixture(scope="module")
def tag_sets() -> dict[str, frozenset[str]]:
    """Generate clusters of similar tag sets, with sizes around each boundary where the signatures change."""
    rng = Random(2)
    vocabulary = [f"tag{i}" for i in range(260)]
    sets = []
    for size in [1, 1, 2, 2, 3, 4, 5, 5, 8, 10, 16, 20, 24, 28, 33, 46, 52, 150, 170]:
        base_tags = ["common", *rng.sample(vocabulary[: 2 * size + 3], size - 1)]
        for _ in range(7):
            num_dropped, num_added = (rng.randrange(size // 5 + 2) for _ in range(2))
            sets.append(
                frozenset(
                    rng.sample(base_tags, max(size - num_dropped, 0))
                    + rng.sample(vocabulary, num_added)
                )
            )
    return {f"r{i}": tags for i, tags in enumerate(sets + 9 * [sets[60]])}


def brute_force_similar_pairs(
    tag_sets: dict[str, frozenset[str]], threshold: float
) -> list[tuple]:
    return [
        (id_a, id_b, len(tags_a & tags_b), len(tags_a & tags_b) / len(tags_a | tags_b))
        for (id_a, tags_a), (id_b, tags_b) in combinations(sorted(tag_sets.items()), 2)
        if tags_a
        and Fraction(len(tags_a & tags_b), len(tags_a | tags_b))
        >= Fraction(str(threshold))
    ]


def create_tag_sets_df(spark, tag_sets):
    return create_df(
        spark,
        "id string, tags array<string>",
        [(set_id, sorted(tags)) for set_id, tags in tag_sets.items()],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.6, 0.8, 1])
def test_similar_pairs_match_brute_force(spark, monkeypatch, tag_sets, threshold):
    monkeypatch.setattr(similarity, "_COPIES_PER_BLOCK", 3)
    assert_same_rows(
        similarity.find_similar_pairs(create_tag_sets_df(spark, tag_sets), threshold),
        brute_force_similar_pairs(tag_sets, threshold),
    )


def test_common_tags_produce_few_false_positive_candidates(spark, monkeypatch):
    original_candidates = similarity._candidates
    candidate_counts = []

    def candidates_spy(sets_df, threshold):
        candidate_counts.append(original_candidates(sets_df, threshold).count())
        return original_candidates(sets_df, threshold)

    monkeypatch.setattr(similarity, "_candidates", candidates_spy)
    rng = Random(1)
    common_tags = [f"core{i}" for i in range(7)]
    for num_sets in (1000, 4000):
        sets = {
            f"r{i}": {
                *common_tags,
                *map(str, rng.sample(range(600), rng.randint(5, 7))),
            }
            for i in range(num_sets)
        }
        num_pairs = similarity.find_similar_pairs(
            create_tag_sets_df(spark, sets), 0.6
        ).count()
        assert candidate_counts[-1] <= num_sets + num_pairs


def test_approx_similar_recipes_match_sql_on_large_sample(spark, large_sample):
    similar_df = approx_similar_recipes(spark, large_sample)
    assert_matches_sql(
        similar_df, large_sample, plain_sql.build_statement("approx_similar_recipes")
    )


@pytest.mark.parametrize(
    ("long_group", "long_sizes"),
    [
        *((size, [90, 80, 50, 25, 20]) for size in (1, 6, 30, 1000)),
        (10, 200 * [15]),
        (3, 1100 * [4]),
    ],
    ids=[
        "nearly all long",
        "many long",
        "three long",
        "none long",
        "200 long",
        "more long groups than bits",
    ],
)
def test_top_cooccurring_items_are_independent_of_large_group_threshold(
    spark, monkeypatch, long_group, long_sizes
):
    monkeypatch.setattr(cooccurrence, "_MEMBERS_PER_BLOCK", 9)
    rng = Random(4)
    sizes = [*long_sizes, *(rng.randrange(1, 9) for _ in range(90))]
    groups = [rng.sample(range(100), size) for size in sizes]
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    expected = []
    for item in range(100):
        ranked = sorted(
            (-count, right)
            for (left, right), count in pair_counts.items()
            if left == item and count >= 2
        )
        expected += [
            (item, partner, -neg_count, rank)
            for rank, (neg_count, partner) in enumerate(ranked[:3], start=1)
        ]
    memberships = [
        (group_id, item)
        for group_id, group in enumerate(groups)
        for item in [*group, group[0]]
    ]
    assert_same_rows(
        find_top_cooccurring_items(
            create_df(spark, "group int, item int", memberships), 3, long_group
        ),
        expected,
    )


def test_groups_containing_all_items_avoid_pair_explosion(spark):
    memberships_df = spark.range(100_000).select(
        F.explode(F.lit([1, 2])).alias("group"), F.col("id").alias("item")
    )
    partner_counts_df = (
        find_top_cooccurring_items(memberships_df, 2)
        .groupBy("partner", "shared")
        .count()
    )
    assert_same_rows(partner_counts_df, [(0, 2, 99_999), (1, 2, 99_999), (2, 2, 2)])


@pytest.mark.parametrize("items", [1000, 4000])
def test_distinct_large_groups_prune_candidates_that_cannot_reach_top_k(
    spark, monkeypatch, items
):
    original_fn = cooccurrence._meetings
    candidate_counts = []

    def candidates_spy(*args):
        candidates_df = original_fn(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(cooccurrence, "_meetings", candidates_spy)
    rng = np.random.default_rng(0)
    popularity = 0.06 * items / rng.permutation(np.arange(1, items + 1))
    viewed = rng.random((items, 40)) < 1 - np.exp(-popularity)[:, None]
    pair_counts = (
        viewed.astype(np.float32)
        @ viewed.T.astype(np.float32)
        * (1 - np.eye(items, dtype=np.float32))
    )
    expected = [
        (item, partner, int(pair_counts[item, partner]), rank)
        for item in range(items)
        for rank, partner in enumerate(
            np.argsort(-pair_counts[item], kind="stable")[:5].tolist(), start=1
        )
        if pair_counts[item, partner] >= 2
    ]
    memberships_df = create_df(
        spark, "group int, item int", np.argwhere(viewed.T).tolist()
    )
    assert_same_rows(
        find_top_cooccurring_items(memberships_df, 5, long_group=50), expected
    )
    assert candidate_counts[0] < 300 * items

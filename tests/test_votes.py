"""Test preference inference on synthetic data where every recipe contributes votes to many tags."""

from __future__ import annotations

import json
from collections import Counter
from random import Random

import pytest

from pantrylens.models.recommendations import infer_preferences
from tests.support import (
    assert_same_rows,
    measure_shuffle_megabytes,
    write_source_tables,
)

TAGS = [f"t{i:03d}" for i in range(200)]
RECIPE_TAGS = {f"r{i}": Random(i).sample(TAGS, 100) for i in range(20)}
CUSTOMER_VIEWS = {
    customer: Random(customer).sample(list(RECIPE_TAGS), 1 + customer % 6)
    for customer in range(1000, 2000)
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    views = [
        (customer, recipe)
        for customer, recipes in CUSTOMER_VIEWS.items()
        for recipe in recipes
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("votes"),
        recipe=[(recipe, None, tags) for recipe, tags in RECIPE_TAGS.items()],
        recipe_tags=enumerate(TAGS),
        customer_survey=[(1, tag_id, True) for tag_id in range(len(TAGS))],
        website_activity=[
            (
                event_id,
                None,
                None,
                json.dumps({"event": "view_recipe", "recipe_id": recipe}),
                customer,
            )
            for event_id, (customer, recipe) in enumerate(views)
        ],
    )


def test_only_top_tags_per_customer_are_shuffled(spark, folder):
    assert measure_shuffle_megabytes(lambda: infer_preferences(spark, folder)) < 2


def test_full_and_partial_aggregation_return_top_tags_per_customer(
    spark, folder, monkeypatch
):
    for name, value in {
        "_VOTERS_PER_ROW": 4,
        "_MEMBERS_PER_TASK": 1500,
        "_VOTES_AT_ONCE": 10_000,
    }.items():
        monkeypatch.setattr(f"pantrylens.operators.votes.{name}", value)
    expected = []
    for customer, recipes in CUSTOMER_VIEWS.items():
        # All tags are equally common, so the first three get the popularity prior, equal to four recipe votes here.
        votes = Counter(
            4 * TAGS[:3] + [tag for recipe in recipes for tag in RECIPE_TAGS[recipe]]
        )
        top_tags = sorted((-count, tag) for tag, count in votes.items())[:3]
        expected += [(customer, rank, tag) for rank, (_, tag) in enumerate(top_tags, 1)]
    assert_same_rows(infer_preferences(spark, folder), expected)

"""Tests for catalogue search when most recipes contain most words. All recipes and searches are synthetic."""

from __future__ import annotations

import json
from itertools import combinations
from random import Random

import pytest

from pantrylens import plain_sql
from pantrylens.plans.recipes import search
from tests.support import (
    assert_matches_sql,
    settings,
    measure_shuffle_megabytes,
    write_source_tables,
)

WORDS = "apple bean cake dill egg fig ham kale leek oat pie rice".split()


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    rng = Random(0)
    recipes = [
        (f"r{i}", None, rng.choices(WORDS, k=rng.randint(8, 14))) for i in range(1500)
    ]
    recipes += [("é", "lonely pie", None), ("blank", None, None)]
    terms = [
        *WORDS,
        *map(" ".join, combinations(WORDS, 3)),
        "lonely pie",
        "lonely fig",
        "unknown",
    ]
    events = [
        (n, None, None, json.dumps({"event": "search", "query": term}), None)
        for n, term in enumerate(terms)
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("catalogue"), recipe=recipes, website_activity=events
    )


def test_term_recipe_pairs_are_not_shuffled(spark, catalogue):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            measure_shuffle_megabytes(
                lambda: search.search_recipe_catalogue(spark, catalogue)
            )
            < 5
        )


def test_search_with_small_tiles_matches_reference_sql(spark, catalogue, monkeypatch):
    monkeypatch.setattr(search, "_TERMS_PER_TILE", 100)
    monkeypatch.setattr(search, "_RECIPES_PER_TILE", 600)
    result_df = search.search_recipe_catalogue(spark, catalogue)
    assert_matches_sql(
        result_df, catalogue, plain_sql.build_statement("search_recipe_catalogue")
    )

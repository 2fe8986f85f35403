"""Tests for training recipe embeddings on dense clickstream data. All rows are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from pantrylens.models.embeddings import recipe_embeddings
from pantrylens.operators import vectors
from pantrylens.operators.events import count_recipe_transitions
from pantrylens.sources import Tables
from tests.support import (
    assert_same_rows,
    settings,
    measure_shuffle_megabytes,
    collect_sorted_rows,
    write_source_tables,
)

RECIPES = [f"r{i}" for i in range(200)]
SESSIONS = [Random(session).choices(RECIPES, k=100) for session in range(40)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def make_event(session, index, recipe):
        payload = json.dumps({"event": "view_recipe", "recipe_id": recipe})
        return (
            100 * session + index,
            str(session),
            datetime(2024, 1, 1) + timedelta(minutes=index // 2),
            payload,
            None,
        )

    events = [
        make_event(session, *view)
        for session, views in enumerate(SESSIONS)
        for view in enumerate(views)
    ]
    recipes = [(recipe, None, None) for recipe in RECIPES]
    return write_source_tables(
        tmp_path_factory.mktemp("browsing"),
        recipe=recipes,
        website_activity=events + events[::7],
    )


def test_transition_counts_span_slices_and_shuffle_each_view_once(spark, folder):
    transitions = (pair for views in SESSIONS for pair in zip([None, *views], views))
    edge_weights = Counter(
        (None if source == target else source, target) for source, target in transitions
    )
    activity_df = Tables(spark, folder)["website_activity"]
    assert_same_rows(
        count_recipe_transitions(activity_df),
        [(*edge, weight) for edge, weight in edge_weights.items()],
    )
    assert (
        measure_shuffle_megabytes(lambda: count_recipe_transitions(activity_df)) < 0.6
    )


def test_vectors_are_not_shuffled_per_recipe_feature(spark, folder):
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, shuffle_conf):
        assert measure_shuffle_megabytes(lambda: recipe_embeddings(spark, folder)) < 4


def test_single_precision_bands_produce_same_embeddings(spark, folder, monkeypatch):
    def train_embeddings():
        return np.array(
            [
                vector
                for _, vector in collect_sorted_rows(
                    recipe_embeddings(spark, folder, dimensions=8)
                )
            ]
        )

    single_band_embeddings = train_embeddings()
    monkeypatch.setattr(vectors, "_ENTRIES_PER_BAND", 4000)
    assert train_embeddings() == pytest.approx(single_band_embeddings, abs=1e-5)

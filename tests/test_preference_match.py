"""Test matching views to preferences when a single customer has many of both. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

from pantrylens.plans.activity.popularity import preference_view_match
from tests.support import (
    collect_rows,
    settings,
    measure_shuffle_megabytes,
    write_source_tables,
)


def test_customer_tags_are_not_shuffled_with_each_view(spark, tmp_path):
    payloads = (
        json.dumps({"event": "view_recipe", "recipe_id": str(i % 1000)})
        for i in range(3000)
    )
    source = write_source_tables(
        tmp_path,
        recipe_tags=[(i, f"tag {i}") for i in range(500)],
        customer_survey=[(1, i, True) for i in range(500)],
        recipe=[(str(i), None, [f"tag {i}"] if i < 900 else None) for i in range(1000)],
        website_activity=[
            (i, "s", datetime(2024, 1, 1), payload, 1)
            for i, payload in enumerate(payloads)
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            measure_shuffle_megabytes(lambda: preference_view_match(spark, source)) < 1
        )
    assert collect_rows(preference_view_match(spark, source)) == [
        (date(2024, 1, 1), 3000, 1500, 0.5)
    ]

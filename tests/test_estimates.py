"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pantrylens.plans.activity import estimates
from pantrylens.sources import Tables
from tests.support import assert_same_rows, collect_rows, run_sql

EXACT_PERIODS_SQL = """
    SELECT grain, date_trunc(grain, day)::DATE, count(DISTINCT session_id)
    FROM ordered_events, (VALUES ('day'), ('week'), ('month')) grains (grain) GROUP BY ALL
    UNION ALL SELECT 'all', min(day), count(DISTINCT session_id) FROM ordered_events
"""
EXACT_REACH_SQL = """
    SELECT tag, count(DISTINCT session_id), count(DISTINCT customer_id)
    FROM typed_events JOIN carried_tags USING (recipe_id) WHERE is_view GROUP BY tag
"""
DURATIONS_SQL = """
    SELECT session_start::DATE, list(duration_seconds ORDER BY duration_seconds) FROM session_lengths GROUP BY 1
"""
EXACT_TERMS_SQL = "SELECT term, count(*) FROM typed_deliveries WHERE is_search AND term <> '' GROUP BY term"


@pytest.fixture(params=["awkward", "large_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_period_sessions(spark, folder):
    exact = {
        (grain, start): count
        for grain, start, count in run_sql(folder, EXACT_PERIODS_SQL, "ordered_events")
    }
    approx = {
        (grain, start): count
        for grain, start, count in estimates.approx_period_sessions(
            spark, folder
        ).collect()
    }
    assert approx == pytest.approx(exact, rel=0.03)


def test_period_sessions_from_overlapping_loads_match_full_load(
    spark, large_sample, tmp_path
):
    activity_df = Tables(spark, large_sample)["website_activity"]
    for excluded_bucket in range(2):
        batch_df = activity_df.filter(F.col("event_id") % 3 != excluded_bucket)
        incremental_df = estimates.approx_period_sessions(
            spark, {"website_activity": batch_df}, output=tmp_path
        )
    assert_same_rows(
        incremental_df, estimates.approx_period_sessions(spark, large_sample)
    )


def test_tag_reach(spark, folder):
    exact = {
        tag: counts
        for tag, *counts in run_sql(
            folder, EXACT_REACH_SQL, "typed_events", "carried_tags"
        )
    }
    approx = {
        tag: counts
        for tag, *counts in estimates.approx_tag_reach(spark, folder).collect()
    }
    assert approx == {
        tag: pytest.approx(counts, rel=0.03) for tag, counts in exact.items()
    }


def test_duration_quantiles(spark, folder):
    durations = dict(run_sql(folder, DURATIONS_SQL, "session_lengths"))
    approx = collect_rows(estimates.approx_session_duration_quantiles(spark, folder))
    assert {row[0]: row[1] for row in approx} == {
        day: len(values) for day, values in durations.items()
    }
    for day, count, *quantiles in approx:
        assert quantiles == sorted(quantiles)
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((prob - 0.005) * count), 1)
            max_rank = math.ceil((prob + 0.005) * count)
            assert value in durations[day][min_rank - 1 : max_rank]


def test_top_search_terms(spark, folder):
    exact = dict(run_sql(folder, EXACT_TERMS_SQL, "typed_deliveries"))
    total = sum(exact.values())
    approx = dict(collect_rows(estimates.approx_top_search_terms(spark, folder)))
    assert {
        term for term, count in exact.items() if count >= 0.005 * total
    } <= approx.keys()
    for term, count in approx.items():
        assert (
            exact[term] >= 0.004 * total and abs(count - exact[term]) <= 0.001 * total
        )


def test_top_search_terms_are_retained_when_long_tail_overflows_sketches(spark):
    payload = """to_json(named_struct('event', 'search', 'query', if(id % 10 = 0, 'pie', string(id))))"""
    activity_df = spark.range(200_000).selectExpr(
        "id as event_id",
        "'s' as session_id",
        f"{payload} as event_details",
        "localtimestamp() as event_timestamp",
    )
    result_df = estimates.approx_top_search_terms(
        spark, {"website_activity": activity_df}, min_share=0.1
    )
    assert dict(collect_rows(result_df)) == {"pie": pytest.approx(20_000, rel=0.01)}

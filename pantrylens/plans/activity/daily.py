"""The daily activity report and standalone jobs for each of its metrics. Events are not deduplicated here."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.times import day_of
from pantrylens.operators.daily_metrics import (
    classify_events,
    compute_daily_contributions,
    metric_columns,
    sum_by_day,
    aggregate_events,
)
from pantrylens.operators.events import (
    SEARCH,
    VIEW_PATTERN,
    recipe_views,
    session_span_aggs,
)
from pantrylens.operators.ranking import top_per_group
from pantrylens.sources import Source, Tables


def report_daily_activity(
    spark: SparkSession,
    source: Source,
    *,
    view: str = VIEW_PATTERN,
    search: str = SEARCH,
) -> DataFrame:
    """Report the daily session count, average session duration, average search count and most viewed recipe.

    A session is counted on every day it has an event; its duration is assigned to its start day. The
    search average covers sessions with a recipe view, each weighted by its row count that day times its
    view count. Rows with a null timestamp produce a trailing row of nulls.
    """
    event_aggregates = aggregate_events(
        classify_events(Tables(spark, source)["website_activity"], view, search)
    )
    return (
        sum_by_day(compute_daily_contributions(event_aggregates))
        .select(*metric_columns())
        .orderBy(F.asc_nulls_last("day"))
    )


def daily_unique_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct sessions with an event on each day."""
    events_by_day = Tables(spark, source)["website_activity"].groupBy(
        day_of("event_timestamp").alias("day")
    )
    return events_by_day.agg(F.count_distinct("session_id").alias("session_count"))


def daily_session_duration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the average session duration in seconds by start day. Null session IDs are treated as one session."""
    return (
        Tables(spark, source)["website_activity"]
        .filter("event_timestamp is not null")
        .groupBy("session_id")
        .agg(*session_span_aggs())
        .groupBy(day_of("session_start").alias("day"))
        .agg(F.avg("duration_seconds").alias("avg_session_duration"))
    )


def daily_searches_per_view(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily weighted average search count for sessions with a recipe view."""
    event_aggregates = aggregate_events(
        classify_events(Tables(spark, source)["website_activity"])
    ).filter("recipe_id is null")
    metrics = sum_by_day(compute_daily_contributions(event_aggregates)).select(
        *metric_columns()
    )
    return metrics.select("day", "avg_search_count").dropna()


def views_per_day_and_recipe(spark: SparkSession, source: Source) -> DataFrame:
    """Count view rows per day and recipe. Views with a null recipe ID produce a row with a count of 0."""
    views = recipe_views(Tables(spark, source)["website_activity"])
    return views.groupBy("day", "recipe_id").agg(
        F.count("recipe_id").alias("view_count")
    )


def daily_top_item(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's most viewed recipe, which is null only if none of that day's views has a recipe ID."""
    view_counts = views_per_day_and_recipe(spark, source)
    return top_per_group(view_counts, ["day"], [F.desc("view_count"), "recipe_id"])

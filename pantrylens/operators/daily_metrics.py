"""Build the daily activity report from mergeable results in three stages: partial aggregates, daily sums, metrics.

A partial aggregate covers one day and one subject: a recipe if ``recipe_id`` is set, otherwise a session.
Storing both kinds in one table lets the whole report be computed in a single scan of the payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.functions.times import day_of, seconds_between
from pantrylens.operators.events import (
    SEARCH,
    VIEW_PATTERN,
    event_matches,
    with_payload_fields,
)

SUBJECT_KEYS = ["session_id", "recipe_id"]
DAILY_SUM_COLUMNS = ["sessions", "starts", "seconds", "weight", "weighted_searches"]


def classify_events(
    activity: DataFrame, view_pattern: str = VIEW_PATTERN, search_pattern: str = SEARCH
) -> DataFrame:
    """Select the columns to aggregate; ``recipe_id`` is set only for views, and ``search_id`` only for searches."""
    events = with_payload_fields(activity, "event", "recipe_id").withColumn(
        "is_view", event_matches(view_pattern)
    )
    return events.select(
        "day",
        "session_id",
        "event_timestamp",
        "is_view",
        F.when(F.col("is_view"), F.col("recipe_id")).alias("recipe_id"),
        F.when(event_matches(search_pattern), F.col("event_id")).alias("search_id"),
    )


def aggregate_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate classified events by day and session, and views by day and recipe. Searches are deduplicated by id."""
    is_recipe = F.col("of_recipe")
    subject_flags = F.when(F.col("recipe_id").isNull(), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    return (
        events.withColumn("of_recipe", F.explode(subject_flags))
        .groupBy(
            "day",
            F.when(~is_recipe, F.col("session_id")).alias("session_id"),
            F.when(is_recipe, F.col("recipe_id")).alias("recipe_id"),
            *extra_keys,
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if("is_view").alias("views"),
            F.count_distinct("search_id").alias("searches"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )


def merge_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates with the same day and subject."""
    return aggregates.groupBy("day", *SUBJECT_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("deliveries", "views", "searches")),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def compute_daily_contributions(aggregates: DataFrame) -> DataFrame:
    """Compute each aggregate's contribution to the daily sums. A session's aggregates must all be passed together.

    The average search count weights a session by its row count that day times its total views. This equals
    averaging over a join of each session's rows to its views, without performing that join.
    """
    subject_window = Window.partitionBy(*SUBJECT_KEYS)
    with_totals = aggregates.withColumns(
        {
            "start": F.min("first_seen").over(subject_window),
            "end": F.max("last_seen").over(subject_window),
            "all_views": F.sum("views").over(subject_window),
            "all_searches": F.sum("searches").over(subject_window),
        }
    )
    is_session = F.col("recipe_id").isNull()
    is_start_day = is_session & (day_of("start") == F.col("day"))
    # The product of a large session's rows, views and searches would overflow a bigint.
    weight = F.when(
        F.col("session_id").isNotNull(),
        F.col("deliveries").cast("double") * F.col("all_views"),
    )
    return with_totals.select(
        "day",
        F.col("session_id").isNotNull().cast("bigint").alias("sessions"),
        is_start_day.cast("bigint").alias("starts"),
        F.when(is_start_day, seconds_between("start", "end")).alias("seconds"),
        weight.alias("weight"),
        (weight * F.col("all_searches")).alias("weighted_searches"),
        "recipe_id",
        F.when(~is_session, F.col("views")).alias("recipe_views"),
    )


def most_viewed_aggs() -> list[Column]:
    """Return aggregates that select the ``recipe_id`` with the most ``recipe_views``, breaking ties by smallest id."""
    sort_key = F.when(
        F.col("recipe_id").isNotNull(), F.struct(-F.col("recipe_views"), "recipe_id")
    )
    return [
        F.min(sort_key)["recipe_id"].alias("recipe_id"),
        F.max("recipe_views").alias("recipe_views"),
    ]


def sum_by_day(partial_sums: DataFrame) -> DataFrame:
    """Sum contributions, or existing daily sums, by day."""
    return partial_sums.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in DAILY_SUM_COLUMNS), *most_viewed_aggs()
    )


def metric_columns() -> list[Column]:
    """Derive the report columns from daily sums. A metric is null if it has no data or ``day`` is null."""
    metrics = {
        "session_count": F.col("sessions"),
        "avg_session_duration": F.try_divide("seconds", "starts"),
        "avg_search_count": F.try_divide("weighted_searches", "weight"),
        "recipe_id": F.col("recipe_id"),
    }
    has_day = F.col("day").isNotNull()
    return [
        F.col("day"),
        *(F.when(has_day, value).alias(name) for name, value in metrics.items()),
    ]

"""Funnel and path analysis of how visitors get from searches to recipes within a session.

Events with a null session ID or timestamp are ignored; the rest are deduplicated and ordered by timestamp and ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.functions.times import day_of, seconds_between
from pantrylens.operators.events import (
    SAVE_PATTERN,
    VIEW_PATTERN,
    with_session_aggregates,
    event_matches,
    is_search,
    is_view,
    latest,
    search_term,
    get_session_events,
    with_payload_fields,
)
from pantrylens.operators.sequences import find_frequent_paths
from pantrylens.operators.sliced import Fold, count_where
from pantrylens.sources import Source, Tables

UNKNOWN_EVENT = "(unknown)"
EXIT_EVENT = "(exit)"


def searches_before_first_view(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily average search count and median seconds before a session's first recipe view.

    The median is exact. It only requires a count per distinct duration, rather than every session.
    """
    activity = with_payload_fields(Tables(spark, source)["website_activity"], "event")
    events = with_session_aggregates(
        get_session_events(
            activity, is_search().alias("is_search"), is_view().alias("is_view")
        ),
        before={"searches": count_where("is_search"), "views": count_where("is_view")},
        overall={"start": Fold(F.min, "event_timestamp")},
    )
    return (
        events.fillna(0, ["searches", "views"])
        .filter("is_view and views = 0")
        .groupBy(day_of("event_timestamp").alias("day"))
        .agg(
            F.count("*").alias("session_count"),
            F.avg("searches").alias("avg_searches"),
            F.median(seconds_between("start", "event_timestamp")).alias(
                "median_seconds"
            ),
        )
    )


def daily_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sessions that reach each step of the ordered search, view, save funnel, by session start day."""
    activity = with_payload_fields(Tables(spark, source)["website_activity"], "event")
    step_flags = (
        is_search().alias("is_search"),
        is_view().alias("is_view"),
        event_matches(SAVE_PATTERN).alias("is_save"),
    )
    events = with_session_aggregates(
        get_session_events(activity, *step_flags),
        before={
            "searches_before": count_where("is_search"),
            "saves_before": count_where("is_save"),
        },
    )
    is_view_after_search = F.col("is_view") & (F.col("searches_before") > 0)
    sessions = events.groupBy("session_id").agg(
        day_of(F.min("event_timestamp")).alias("day"),
        F.max("is_search").alias("searched"),
        F.min(F.when(is_view_after_search, F.col("saves_before"))).alias(
            "saves_before_view"
        ),
        F.count_if("is_save").alias("saves"),
    )
    return sessions.groupBy("day").agg(
        F.count("*").alias("session_count"),
        F.count_if("searched").alias("searched"),
        F.count("saves_before_view").alias("viewed"),
        F.count_if(F.col("saves") > F.col("saves_before_view")).alias("saved"),
    )


def view_search_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each recipe view to the latest preceding search in its session, with no lookback limit."""
    events = with_session_aggregates(
        _read_searches_and_views(spark, source),
        before={"search": latest("term", where=F.col("is_search"))},
    )
    return events.filter("not is_search").select(
        "event_id",
        "session_id",
        "recipe_id",
        F.col("search.event_id").alias("search_event_id"),
        "search.term",
        seconds_between("search.event_timestamp", "event_timestamp").alias(
            "seconds_after"
        ),
    )


def search_term_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each search term is followed by a view, followed by another search, or abandoned."""
    events = with_session_aggregates(
        _read_searches_and_views(spark, source), before={"previous": latest("term")}
    )
    # Emit two rows per event: one for its own term, and one as the outcome of the previous event's term.
    term_roles = events.selectExpr(
        "stack(2, term, 'typed', previous.term, if(is_search, 'search', 'view')) as (term, role)"
    )
    return (
        term_roles.filter("term != ''")
        .groupBy("term")
        .agg(
            F.count_if(F.col("role") == "typed").alias("search_count"),
            F.count_if(F.col("role") == "view").alias("viewed"),
            F.count_if(F.col("role") == "search").alias("searched_again"),
        )
        .withColumn("abandoned", F.expr("search_count - viewed - searched_again"))
    )


def event_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, share and average duration of transitions between event types, including session exits."""
    activity = with_payload_fields(Tables(spark, source)["website_activity"], "event")
    events = with_session_aggregates(
        get_session_events(
            activity, F.coalesce(F.lower("event"), F.lit(UNKNOWN_EVENT)).alias("name")
        ),
        before={"previous": latest("name"), "events_before": count_where()},
        overall={"events": count_where()},
    )
    elapsed_seconds = seconds_between("previous.event_timestamp", "event_timestamp")
    is_last = F.coalesce("events_before", F.lit(0)) + 1 == F.col("events")
    incoming_cols = [F.col("previous.name"), F.col("name"), elapsed_seconds]
    exit_cols = [
        F.when(is_last, F.col("name")),
        F.lit(EXIT_EVENT),
        F.lit(None).cast("bigint"),
    ]
    transitions = (
        events.select(
            F.stack(F.lit(2), *incoming_cols, *exit_cols).alias(
                "from_event", "to_event", "seconds"
            )
        )
        .dropna(subset="from_event")
        .groupBy("from_event", "to_event")
        .agg(
            F.count("*").alias("transition_count"),
            F.avg("seconds").alias("avg_seconds"),
        )
    )
    share = F.col("transition_count") / F.sum("transition_count").over(
        Window.partitionBy("from_event")
    )
    return transitions.select(
        "from_event",
        "to_event",
        "transition_count",
        share.alias("share"),
        "avg_seconds",
    )


def _read_searches_and_views(spark: SparkSession, source: Source) -> DataFrame:
    events = with_payload_fields(
        Tables(spark, source)["website_activity"], "event", "recipe_id", "query"
    )
    return get_session_events(
        events.filter(is_search() | is_view()),
        is_search().alias("is_search"),
        search_term().alias("term"),
        "recipe_id",
    )


def frequent_session_paths(
    spark: SparkSession,
    source: Source,
    *,
    min_sessions: int = 20,
    min_support: float = 0.02,
) -> DataFrame:
    """Mine frequent sequential patterns of pages and actions to discover funnels that are not predefined.

    A step is the lowercased event name; all recipe views map to one step, and a pageview includes its page. A session
    supports a path if it contains those steps in order, with gaps allowed. Paths can be any length, and must occur in
    at least ``min_sessions`` sessions and at least the fraction ``min_support`` of all sessions with a step.
    """
    event_name = F.lower("event")
    page_step = F.when(event_name == "pageview", F.concat(F.lit("pageview:"), "page"))
    step = (
        F.when(is_view(), VIEW_PATTERN)
        .otherwise(F.coalesce(page_step, event_name))
        .alias("step")
    )
    events = get_session_events(
        with_payload_fields(Tables(spark, source)["website_activity"], "event", "page"),
        step,
    )
    steps = events.dropna(subset="step").withColumnRenamed("session_id", "sequence")
    paths = find_frequent_paths(
        steps, ["event_timestamp", "event_id"], min_sessions, min_support, "support"
    )
    return paths.select(
        "path",
        F.size("path").alias("path_length"),
        F.col("sequences").alias("session_count"),
        "support",
    )

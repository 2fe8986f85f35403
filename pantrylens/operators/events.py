"""Parse site event payloads and order events within a session.

An event may be delivered more than once. Duplicates are exact copies, so ``distinct`` on the event id
and the few columns that a job needs deduplicates events without shuffling any payload.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from pantrylens.functions import ColumnOrName, prevent_filter_pushdown
from pantrylens.functions.payload import (
    extract_payload_object,
    parse_with_sentinel,
    build_string_schema,
)
from pantrylens.functions.text import normalize_search_term
from pantrylens.functions.times import day_of, seconds_between, slot_number
from pantrylens.operators.sliced import Fold, sliced_window

# Event names, as case-insensitive LIKE patterns. The underscore in VIEW_PATTERN matches any single character.
VIEW_PATTERN = "view_recipe"
SEARCH = "search"
SAVE_PATTERN = r"save\_recipe"
ERROR = "error"

SLICE_SECONDS_KEY = "spark.pantrylens.sessionSliceSeconds"
_DEFAULT_SLICE_SECONDS = 900


def is_view() -> Column:
    """Return whether ``event`` is a recipe view; never null."""
    return event_matches(VIEW_PATTERN)


def is_search() -> Column:
    """Return whether ``event`` is a search; never null."""
    return event_matches(SEARCH)


def event_matches(pattern: str) -> Column:
    """Return whether ``event`` matches the pattern; never null."""
    return F.coalesce(F.col("event").ilike(pattern), F.lit(False))


def search_term() -> Column:
    """Return the normalized ``query`` of a search, or null for other events."""
    return F.when(is_search(), normalize_search_term("query"))


def with_payload(activity: DataFrame, schema: StructType | MapType) -> DataFrame:
    """Add ``payload``, parsed once per row; it is null unless ``event_details`` is a valid JSON object."""
    parsed = activity.withColumn(
        "payload", parse_with_sentinel("event_details", schema)
    )
    return parsed.withColumn(
        "payload", prevent_filter_pushdown(extract_payload_object("payload", schema))
    )


def with_payload_fields(activity: DataFrame, *fields: str) -> DataFrame:
    """Add the event's ``day`` and the given top-level payload fields as nullable strings."""
    columns = {"day": day_of("event_timestamp")} | {
        name: F.col("payload")[name] for name in fields
    }
    return (
        with_payload(activity, build_string_schema(fields))
        .withColumns(columns)
        .drop("payload")
    )


def recipe_views(activity: DataFrame) -> DataFrame:
    """Return recipe views, including duplicates, with their ``day`` and the payload's ``recipe_id``."""
    return with_payload_fields(
        _prefilter_payloads(activity, "recipe"), "event", "recipe_id"
    ).filter(is_view())


def get_nonempty_searches(activity: DataFrame, *fields: str) -> DataFrame:
    """Return searches with a non-empty normalized ``term``, including duplicates, with extra payload ``fields``."""
    events = with_payload_fields(
        _prefilter_payloads(activity, SEARCH), "event", "query", *fields
    )
    return events.withColumn("term", search_term()).filter("term != ''")


def filter_session_rows(activity: DataFrame) -> DataFrame:
    """Keep rows that have both a session id and a timestamp."""
    return activity.filter("session_id is not null and event_timestamp is not null")


def get_session_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return deduplicated session events with their event id, session id, timestamp and ``columns``."""
    return (
        filter_session_rows(events)
        .select("event_id", "session_id", "event_timestamp", *columns)
        .distinct()
    )


def position() -> Column:
    """Return the sort key for events within a session."""
    return F.struct("event_timestamp", "event_id")


def latest(*columns: str, where: Column | None = None) -> Fold:
    """Return an aggregate that selects the latest event, as a struct of its timestamp, id and ``columns``."""
    event = F.struct("event_timestamp", "event_id", *columns)
    return Fold(F.max, event if where is None else F.when(where, event))


def get_slice_seconds(events: DataFrame) -> int:
    """Return how many seconds of a session one task sorts at once. Lower the setting for very busy shared sessions."""
    return int(
        events.sparkSession.conf.get(SLICE_SECONDS_KEY, str(_DEFAULT_SLICE_SECONDS))
    )


def with_session_aggregates(
    events: DataFrame,
    *,
    before: Mapping[str, Fold] | None = None,
    overall: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Add aggregates over preceding events (``before``) and the session (``overall``) to :func:`get_session_events` rows."""
    time_slice = slot_number("event_timestamp", get_slice_seconds(events))
    sort_keys = ["event_timestamp", "event_id"]
    return sliced_window(
        events, ["session_id"], time_slice, sort_keys, before=before, overall=overall
    )


def session_span_aggs() -> list[Column]:
    """Return the ``session_start``, ``session_end`` and ``duration_seconds`` aggregates for a session's events."""
    start = F.min("event_timestamp")
    end = F.max("event_timestamp")
    duration = seconds_between(start, end)
    return [
        start.alias("session_start"),
        end.alias("session_end"),
        duration.alias("duration_seconds"),
    ]


def get_session_spans(activity: DataFrame) -> DataFrame:
    """Return one row per session with the columns from :func:`session_span_aggs`."""
    return filter_session_rows(activity).groupBy("session_id").agg(*session_span_aggs())


def count_recipe_transitions(activity: DataFrame) -> DataFrame:
    """Count, as ``weight``, how often a view of recipe ``source`` is followed by one of ``target`` in a session.

    The source is null unless the previous view is of another recipe, so every viewed recipe is a target. Views are
    shuffled once, by session and time slice; only each slice's first and last recipe are reshuffled to link slices.
    """
    time_slice = slot_number("event_timestamp", get_slice_seconds(activity)).alias(
        "slice"
    )
    sort_keys = ["event_timestamp", "event_id", "recipe_id"]
    slice_window = Window.partitionBy("session_id", "slice").orderBy(*sort_keys)
    previous_view = F.struct(
        *(F.lag(column).over(slice_window).alias(column) for column in sort_keys)
    )
    views = (
        filter_session_rows(recipe_views(activity).dropna(subset="recipe_id"))
        .select("session_id", time_slice, *sort_keys)
        .withColumn("is_repeat", previous_view == F.struct(*sort_keys))
        .withColumn("previous", F.lag("recipe_id").over(slice_window))
        .withColumn("is_last", F.lead("recipe_id").over(slice_window).isNull())
    )
    within_slices = views.filter("previous is not null and not is_repeat").select(
        "previous", "recipe_id"
    )
    across_slices = (
        views.groupBy("session_id", "slice")
        .agg(
            F.expr("max(if(previous is null, recipe_id, null)) as opening"),
            F.expr("max(if(is_last, recipe_id, null)) as closing"),
        )
        .select(
            F.lag("closing").over(Window.partitionBy("session_id").orderBy("slice")),
            "opening",
        )
    )
    source = F.nullif(F.col("previous"), F.col("recipe_id"))
    return (
        within_slices.union(across_slices)
        .groupBy(source.alias("source"), F.col("recipe_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def _prefilter_payloads(activity: DataFrame, keyword: str) -> DataFrame:
    """Reduce JSON parsing by keeping only payloads that contain ``keyword`` or an escape that could encode it."""
    payload = F.col("event_details")
    return activity.filter(F.lower(payload).contains(keyword) | payload.contains("\\"))

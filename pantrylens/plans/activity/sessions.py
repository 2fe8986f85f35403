"""Session-level analysis: summaries, visits, concurrency and burst detection.

Events with a null session ID or timestamp are ignored; the rest are deduplicated and ordered by timestamp and ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.functions.times import (
    day_of,
    start_of_day,
    seconds,
    seconds_between,
    slot_number,
)
from pantrylens.operators.events import (
    with_session_aggregates,
    is_search,
    is_view,
    position,
    get_session_events,
    get_session_spans,
    get_slice_seconds,
    with_payload_fields,
)
from pantrylens.operators.ranking import top_per_group
from pantrylens.operators.sliced import Fold, count_where, sliced_window
from pantrylens.sources import Source, Tables


def session_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per session with its time span, event counts, entry and exit events, and last customer ID."""
    events = get_session_events(
        with_payload_fields(
            Tables(spark, source)["website_activity"], "event", "recipe_id"
        ),
        "customer_id",
        F.lower("event").alias("event"),
        F.when(is_view(), F.col("recipe_id")).alias("viewed"),
        is_search().alias("is_search"),
        is_view().alias("is_view"),
    )
    event_struct = F.struct("event_timestamp", "event_id", "event")
    session_recipe_stats = events.groupBy("session_id", "viewed").agg(
        F.min(event_struct).alias("first"),
        F.max(event_struct).alias("last"),
        F.max(
            F.when(
                F.col("customer_id").isNotNull(), F.struct(position(), "customer_id")
            )
        ).alias("signed_in"),
        F.count("*").alias("event_count"),
        F.count_if("is_search").alias("search_count"),
        F.count_if("is_view").alias("view_count"),
    )
    start = F.min("first")["event_timestamp"]
    end = F.max("last")["event_timestamp"]
    return session_recipe_stats.groupBy("session_id").agg(
        start.alias("session_start"),
        end.alias("session_end"),
        seconds_between(start, end).alias("duration_seconds"),
        *(
            F.sum(name).alias(name)
            for name in ("event_count", "search_count", "view_count")
        ),
        F.count("viewed").alias("recipe_count"),
        F.min("first")["event"].alias("entry_event"),
        F.max("last")["event"].alias("exit_event"),
        F.max("signed_in")["customer_id"].alias("customer_id"),
    )


def events_with_session_context(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each event with its position in the session and the session's start, end and search counts."""
    activity = with_payload_fields(Tables(spark, source)["website_activity"], "event")
    events = with_session_aggregates(
        get_session_events(activity, is_search().alias("is_search")),
        before={
            "events_before": count_where(),
            "searches_before": count_where("is_search"),
        },
        overall={
            "session_start": Fold(F.min, "event_timestamp"),
            "session_end": Fold(F.max, "event_timestamp"),
            "session_searches": count_where("is_search"),
        },
    )
    return events.selectExpr(
        "event_id",
        "session_id",
        "coalesce(events_before, 0) + 1 as event_no",
        "session_start",
        "session_end",
        "session_searches",
        "coalesce(searches_before, 0) + int(is_search) as searches_so_far",
    )


def identify_signed_out_events(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute signed-out events to the customer who signs in during the same session (identity stitching).

    Sessions with multiple customers, such as kiosk sessions, are ambiguous and are excluded.
    """
    events = with_session_aggregates(
        get_session_events(Tables(spark, source)["website_activity"], "customer_id"),
        overall={
            "lowest": Fold(F.min, "customer_id"),
            "highest": Fold(F.max, "customer_id"),
        },
    )
    identified_events = events.filter("customer_id is null and lowest = highest")
    return identified_events.selectExpr(
        "event_id", "session_id", "lowest as customer_id"
    )


def split_visits(
    spark: SparkSession, source: Source, *, pause_seconds: int = 1800
) -> DataFrame:
    """Split sessions into visits on an inactivity timeout, so that idle tabs and kiosks do not distort durations.

    A gap longer than ``pause_seconds`` cannot occur within a time slot of that length. Events are therefore
    pre-aggregated per slot, and only each session's slots need to be sorted.
    """
    activity = with_payload_fields(Tables(spark, source)["website_activity"], "event")
    slots = (
        get_session_events(activity, is_view().alias("is_view"))
        .groupBy(
            "session_id", slot_number("event_timestamp", pause_seconds).alias("slot")
        )
        .agg(
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("last"),
            F.count("*").alias("events"),
            F.count_if("is_view").alias("views"),
        )
    )
    session_window = Window.partitionBy("session_id").orderBy("slot")
    is_same_visit = F.col("first") - F.lag("last").over(session_window) <= seconds(
        pause_seconds
    )
    return (
        slots.withColumn("opens_visit", F.when(is_same_visit, 0).otherwise(1))
        .withColumn("visit_no", F.sum("opens_visit").over(session_window))
        .groupBy("session_id", "visit_no")
        .agg(
            F.min("first").alias("visit_start"),
            F.max("last").alias("visit_end"),
            F.sum("events").alias("event_count"),
            F.sum("views").alias("view_count"),
        )
    )


def peak_concurrent_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Find each day's peak number of concurrent sessions and when it is first reached, for capacity planning.

    Sessions that span multiple days are split at midnight, so each day is computed independently.
    """
    spans = get_session_spans(Tables(spark, source)["website_activity"])
    start = F.greatest("session_start", start_of_day("day"))
    end_exclusive = F.col("session_end") + F.expr("interval 1 microsecond")
    deltas = (
        spans.withColumn(
            "day", F.explode(F.sequence(day_of("session_start"), day_of("session_end")))
        )
        .select(
            "day",
            F.inline(
                F.array(_delta_struct(start, 1), _delta_struct(end_exclusive, -1))
            ),
        )
        .filter(day_of("at") == F.col("day"))
        .groupBy("day", "at")
        .agg(F.sum("change").alias("change"))
    )
    time_slice = slot_number("at", get_slice_seconds(deltas))
    running_counts = sliced_window(
        deltas, ["day"], time_slice, ["at"], before={"open": Fold(F.sum, "change")}
    )
    concurrency = running_counts.selectExpr(
        "day", "coalesce(open, 0) + change as peak_sessions", "at as peak_at"
    )
    return top_per_group(concurrency, ["day"], [F.desc("peak_sessions"), "peak_at"])


def burst_sessions(
    spark: SparkSession,
    source: Source,
    *,
    window_seconds: int = 60,
    min_events: int = 20,
) -> DataFrame:
    """Flag sessions with bot-like event rates, since they distort the metrics.

    The sliding-window count is a running sum of +1 as an event enters and -1 as it expires, which stays linear
    however dense the burst. Time slices are computed independently, with events replicated to every slice they overlap.
    """
    events = get_session_events(Tables(spark, source)["website_activity"])
    slice_seconds = max(get_slice_seconds(events), window_seconds)
    window_start = F.col("event_timestamp")
    window_end = F.col("event_timestamp") + seconds(window_seconds)
    deltas = (
        events.withColumn("own_slice", slot_number(window_start, slice_seconds))
        .withColumn(
            "slice",
            F.explode(F.sequence("own_slice", slot_number(window_end, slice_seconds))),
        )
        .select(
            "session_id",
            "own_slice",
            "slice",
            F.inline(
                F.array(_delta_struct(window_start, 1), _delta_struct(window_end, -1))
            ),
        )
    )
    return (
        deltas.withColumn(
            "size",
            F.sum("change").over(
                Window.partitionBy("session_id", "slice").orderBy("at")
            ),
        )
        .filter("change = 1 and slice = own_slice")
        .groupBy("session_id")
        .agg(
            F.max("size").alias("peak_events"),
            F.min_by("at", F.struct(-F.col("size"), "at")).alias("peak_at"),
            F.count("*").alias("event_count"),
        )
        .filter(F.col("peak_events") >= min_events)
    )


def _delta_struct(timestamp: Column, delta: int) -> Column:
    return F.struct(timestamp.alias("at"), F.lit(delta).alias("change"))

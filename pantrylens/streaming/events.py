"""Streaming jobs over website activity events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.times import (
    day_of,
    seconds,
    slot_number,
    slot_start,
    week_number,
)
from pantrylens.operators.daily_metrics import most_viewed_aggs
from pantrylens.operators.events import (
    filter_session_rows,
    is_search,
    is_view,
    recipe_views,
    search_term,
    session_span_aggs,
    with_payload_fields,
)
from pantrylens.operators.preferences import get_recipe_tag_sets
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import Scratch
from pantrylens.sources.sinks import (
    OutputPath,
    resolve_output_folder,
    build_range_filter,
)
from pantrylens.sources.upserts import UpsertTable
from pantrylens.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_VIEWS_SCHEMA = """event_id bigint, session_id string, customer_id bigint, event_timestamp timestamp_ntz,
    recipe_id string, recipe_name string"""
_DAYS_SCHEMA = "day date, session_count bigint, recipe_id string, recipe_views bigint"
_SESSIONS_SCHEMA = """session_id string, session_start timestamp_ntz, session_end timestamp_ntz,
    duration_seconds bigint, event_count bigint, search_count bigint, view_count bigint"""
_TAG_WINDOWS_SCHEMA = "window_start timestamp_ntz, tag string, view_count bigint"
_SEARCHES_SCHEMA = """event_id bigint, session_id string, event_timestamp timestamp_ntz, term string,
    slot bigint, answered boolean"""
_VIEW_BOUNDS_SCHEMA = (
    "session_id string, slot bigint, last_view timestamp_ntz, next_view timestamp_ntz"
)


def stream_recipe_views(
    spark: SparkSession,
    source: Source,
    *,
    output: OutputPath = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append recipe views with their recipe names, deduplicated by event ID however late a duplicate arrives."""
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, output, "recipe-views")
    table = UpsertTable(folder / "table", _VIEWS_SCHEMA)

    def write_batch(views: DataFrame, batch_id: int) -> None:
        table.commit(views.join(tables["recipe"], "recipe_id", "left"), batch_id)

    run_stream(
        _read_new_views(tables, pace, "session_id", "customer_id"),
        folder,
        pace,
        write_batch,
    )
    return table.read()


def stream_daily_activity(
    spark: SparkSession,
    source: Source,
    *,
    output: OutputPath = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each day's exact session count and most viewed recipe. Events are not deduplicated."""
    folder = resolve_output_folder(spark, output, "daily-activity")
    table = UpsertTable(folder / "table", _DAYS_SCHEMA, ["day"])
    activity = _read_activity_stream(Tables(spark, source), pace).filter(
        "event_timestamp is not null"
    )
    sessions_and_views = activity.select(
        day_of("event_timestamp").alias("day"), "session_id"
    ).unionByName(
        recipe_views(activity).select("day", "recipe_id"), allowMissingColumns=True
    )
    # In a stream, ``current_timestamp`` is the micro-batch timestamp, so it identifies sessions that are new for a day.
    # Unlike ``dropDuplicates``, an aggregation combines a high-volume session's rows before the shuffle.
    totals = (
        sessions_and_views.withColumn("batch_time", F.current_timestamp())
        .groupBy("day", "session_id", "recipe_id")
        .agg(
            F.count("recipe_id").alias("recipe_views"),
            F.expr("min(batch_time) = max(batch_time) as is_new"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = table.read(matching=batch_df.select("day"))
        updates = batch_df.withColumn(
            "session_count", F.expr("bigint(is_new and session_id is not null)")
        )
        # View counts only increase, so a day's top recipe is either the existing one or one updated in this batch.
        by_day = existing.union(updates.select(*existing.columns)).groupBy("day")
        table.commit(
            by_day.agg(
                F.sum("session_count").alias("session_count"), *most_viewed_aggs()
            ),
            batch_id,
        )

    run_stream(totals, folder, pace, write_batch)
    return table.read()


def stream_session_summary(
    spark: SparkSession,
    source: Source,
    *,
    output: OutputPath = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each session's time span and its deduplicated event, search and view counts."""
    folder = resolve_output_folder(spark, output, "sessions")
    table = UpsertTable(
        folder / "table", _SESSIONS_SCHEMA, ["session_id"], bucket_by="session_id"
    )
    flags = is_search().alias("is_search"), is_view().alias("is_view")
    sessions = (
        with_payload_fields(
            filter_session_rows(_read_activity_stream(Tables(spark, source), pace)),
            "event",
        )
        .select("event_id", "session_id", "event_timestamp", *flags)
        .dropDuplicates(["event_id"])
        .groupBy("session_id")
        .agg(
            *session_span_aggs(),
            F.count("*").alias("event_count"),
            F.count_if("is_search").alias("search_count"),
            F.count_if("is_view").alias("view_count"),
        )
    )
    run_stream(sessions, folder, pace, table.commit)
    return table.read()


def stream_tag_view_windows(
    spark: SparkSession,
    source: Source,
    *,
    output: OutputPath = None,
    pace: Pace = AVAILABLE_NOW,
    step_hours: int = 6,
    steps_per_window: int = 4,
) -> DataFrame:
    """Count views per food tag in sliding windows, by default 24 hours long with a six-hour slide.

    Views are pre-aggregated by step and recipe before exploding tags, then by step and tag before exploding windows.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, output, "tag-windows")
    week = week_number("window_start")
    table = UpsertTable(
        folder / "table",
        _TAG_WINDOWS_SCHEMA,
        ["window_start", "tag"],
        partition_by=week,
    )
    step_seconds = 3600 * step_hours
    window_start_steps = F.sequence(F.col("step") - (steps_per_window - 1), "step")
    window_start = F.explode(
        F.transform(window_start_steps, lambda step: slot_start(step, step_seconds))
    )

    def write_batch(views: DataFrame, batch_id: int) -> None:
        views = views.withColumn(
            "step", slot_number("event_timestamp", step_seconds)
        ).dropna()
        new_counts = (
            views.groupBy("step", "recipe_id")
            .count()
            .join(get_recipe_tag_sets(tables["recipe"]), "recipe_id")
            .withColumn("tag", F.explode("tags"))
            .groupBy("step", "tag")
            .agg(F.sum("count").alias("view_count"))
            .select(window_start.alias("window_start"), "tag", "view_count")
        )
        existing = table.read(matching=views.select(window_start.alias("window_start")))
        totals = (
            new_counts.union(existing)
            .groupBy("window_start", "tag")
            .agg(F.sum("view_count").alias("view_count"))
        )
        table.commit(totals, batch_id)

    run_stream(_read_new_views(tables, pace), folder, pace, write_batch)
    return table.read()


def stream_abandoned_searches(
    spark: SparkSession,
    source: Source,
    *,
    output: OutputPath = None,
    pace: Pace = AVAILABLE_NOW,
    patience_seconds: int = 600,
) -> DataFrame:
    """Track searches not followed by a recipe view within ``patience_seconds``. Late-arriving views still count.

    Event time is bucketed into slots of ``patience_seconds``. Whether a search is answered then depends on only
    two timestamps: the session's last view in the same slot and its first view in the next. The output
    table stores every search with an ``answered`` flag; only unanswered searches are returned.
    """
    folder = resolve_output_folder(spark, output, "abandoned-searches")
    key_cols = ["slot", "session_id"]
    week = week_number(slot_start("slot", patience_seconds))
    searches = UpsertTable(
        folder / "table", _SEARCHES_SCHEMA, [*key_cols, "event_id"], partition_by=week
    )
    view_bounds = UpsertTable(
        folder / "view-bounds", _VIEW_BOUNDS_SCHEMA, key_cols, partition_by=week
    )
    search_time = F.col("event_timestamp")
    is_answered = (F.col("last_view") >= search_time) | (
        F.col("next_view") <= search_time + seconds(patience_seconds)
    )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        batch_bounds = _get_slot_view_bounds(events)
        affected_keys = batch_bounds.select(*key_cols)
        in_range = build_range_filter(batch_bounds, "slot")
        with Scratch(spark) as scratch:
            merged_bounds = scratch.keep(
                batch_bounds.union(
                    view_bounds.read(before=batch_id, matching=affected_keys).filter(
                        in_range
                    )
                )
                .groupBy(*key_cols)
                .agg(
                    F.max("last_view").alias("last_view"),
                    F.min("next_view").alias("next_view"),
                )
            )
            unanswered = (
                searches.read(matching=affected_keys)
                .filter(in_range & ~F.col("answered"))
                .drop("answered")
            )
            updated_searches = (
                unanswered.unionByName(events.filter("not is_view").drop("is_view"))
                .distinct()
                .join(merged_bounds, key_cols)
                .withColumn("answered", F.coalesce(is_answered, F.lit(False)))
            )
            view_bounds.commit(
                merged_bounds.dropna(how="all", subset=["last_view", "next_view"]),
                batch_id,
            )
            searches.commit(updated_searches, batch_id)

    activity = with_payload_fields(
        filter_session_rows(_read_activity_stream(Tables(spark, source), pace)),
        "event",
        "query",
    )
    searches_and_views = activity.filter(is_search() | is_view()).select(
        "event_id",
        "session_id",
        "event_timestamp",
        search_term().alias("term"),
        slot_number("event_timestamp", patience_seconds).alias("slot"),
        is_view().alias("is_view"),
    )
    run_stream(searches_and_views, folder, pace, write_batch)
    return searches.read().filter("not answered").drop("slot", "answered")


def _read_activity_stream(tables: Tables, pace: Pace) -> DataFrame:
    return tables.stream("website_activity", pace.files_per_batch)


def _read_new_views(tables: Tables, pace: Pace, *extra_cols: str) -> DataFrame:
    views = recipe_views(_read_activity_stream(tables, pace))
    return views.select(
        "event_id", "event_timestamp", "recipe_id", *extra_cols
    ).dropDuplicates(["event_id"])


def _get_slot_view_bounds(events: DataFrame) -> DataFrame:
    """Emit a row for each event's slot. Views set ``last_view`` there and add a ``next_view`` row one slot earlier."""
    viewed_at = "if(is_view, event_timestamp, null)"
    stack_expr = f"stack(2, slot, {viewed_at}, null, if(is_view, slot - 1, null), null, {viewed_at})"
    return events.selectExpr(
        "session_id", f"{stack_expr} as (slot, last_view, next_view)"
    ).dropna(subset="slot")

"""Attribute recipe saves to referrers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.functions.text import normalize_search_term
from pantrylens.functions.times import day_of, seconds, slot_number
from pantrylens.operators.events import (
    SAVE_PATTERN,
    event_matches,
    position,
    get_session_events,
    with_payload_fields,
)
from pantrylens.operators.sliced import count_where, sliced_window
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize, release

_SLICE_SECONDS = 3600


def save_referrer_attribution(
    spark: SparkSession, source: Source, *, hours: int = 720
) -> DataFrame:
    """Attribute each day's saves to referrers using first-touch, last-touch and linear attribution.

    A session's referrer is that of its first event, or ``(none)``. The touchpoints of a signed-in save are its own
    session and any other that started at most ``hours`` earlier and in which the customer appeared before the save.

    Joining each save to all of a customer's sessions would explode on shared accounts, so this uses a segment tree.
    A customer's saves are numbered, and each session covers a range of those numbers. Ranges are split into aligned
    power-of-two segments and aggregated per segment. Each save then sums the few segments that contain its number.
    """
    activity = with_payload_fields(
        Tables(spark, source)["website_activity"], "event", "referrer"
    )
    referrer = F.coalesce(
        F.nullif(normalize_search_term("referrer"), F.lit("")), F.lit("(none)")
    ).alias("referrer")
    events = materialize(
        get_session_events(
            activity,
            "customer_id",
            referrer,
            event_matches(SAVE_PATTERN).alias("is_save"),
        )
    )
    timeline = materialize(_build_timeline(events, hours))
    release(events)

    saves = timeline.filter("mark = 'save'").select(
        "*", day_of("event_timestamp").alias("day")
    )
    segment_touches = (
        saves.withColumn(
            "level", F.expr("explode(sequence(0, length(bin(saves)) - 1))")
        )
        .withColumn("piece", F.expr("shiftright(number, level)"))
        .join(
            materialize(_count_touches_per_segment(timeline)),
            ["customer_id", "level", "piece"],
        )
        .select(
            "event_id",
            "day",
            F.col("touching").alias("referrer"),
            "touches",
            "earliest",
            "latest",
        )
    )
    # A save's own session counts even if it predates the lookback window or the customer first appears with the save.
    own_session_touches = saves.filter(
        ~(
            (position() > F.col("appeared"))
            & (F.col("event_timestamp") <= F.col("expires"))
        )
    )
    save_window = Window.partitionBy("event_id")
    return (
        segment_touches.union(
            own_session_touches.select(
                "event_id", "day", "referrer", F.lit(1), "began", "began"
            )
        )
        .groupBy("event_id", "day", "referrer")
        .agg(
            F.sum("touches").alias("touches"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
        .withColumns(
            {
                "is_first": F.col("earliest") == F.min("earliest").over(save_window),
                "is_last": F.col("latest") == F.max("latest").over(save_window),
                "share": F.col("touches") / F.sum("touches").over(save_window),
            }
        )
        .groupBy("day", "referrer")
        .agg(
            F.count_if("is_first").alias("first_touch_saves"),
            F.count_if("is_last").alias("last_touch_saves"),
            F.sum("share").alias("shared_saves"),
        )
    )


def _build_timeline(events: DataFrame, lookback_hours: int) -> DataFrame:
    """Build a per-customer timeline of saves and the start and end of each session's attribution window.

    On every row, ``number`` is the customer's count of preceding saves and ``saves`` is their total count.
    """
    sessions = events.groupBy("session_id").agg(
        F.min(position()).alias("began"),
        F.min_by("referrer", position()).alias("referrer"),
    )
    visit_keys = ["customer_id", "session_id"]
    signed_in = events.filter("customer_id is not null")
    visits = materialize(
        signed_in.groupBy(*visit_keys)
        .agg(F.min(position()).alias("appeared"))
        .join(materialize(sessions), "session_id")
        .withColumn(
            "expires", F.col("began.event_timestamp") + seconds(3600 * lookback_hours)
        )
    )
    saves = (
        signed_in.filter("is_save")
        .select(*visit_keys, "event_timestamp", "event_id")
        .join(visits, visit_keys)
    )
    timeline = (
        saves.withColumn("mark", F.lit("save"))
        .unionByName(visits.selectExpr("*", "appeared.*", "'start' as mark"))
        .unionByName(
            visits.selectExpr(
                "*", "expires as event_timestamp", "null as event_id", "'stop' as mark"
            )
        )
    )
    is_save = F.col("mark") == "save"
    return sliced_window(
        materialize(timeline),
        ["customer_id"],
        slot_number("event_timestamp", _SLICE_SECONDS),
        ["event_timestamp", F.asc_nulls_last("event_id"), ~is_save],
        before={"number": count_where(is_save)},
        overall={"saves": count_where(is_save)},
    ).fillna(0, ["number"])


def _count_touches_per_segment(timeline: DataFrame) -> DataFrame:
    """Split each session's range of saves into segments and count sessions per segment and ``touching`` referrer."""
    low = "shiftright(low + shiftleft(1L, level) - 1, level)"
    high = "shiftright(high, level)"
    boundary_segments = f"array_compact(array(if({low} % 2 = 1, {low}, null), if({high} % 2 = 1, {high} - 1, null)))"
    return (
        timeline.filter("mark != 'save'")
        .groupBy("customer_id", "referrer", "began")
        .agg(
            F.min("number").alias("low"),
            F.expr("max(if(mark = 'stop', number, null)) as high"),
        )
        .withColumn(
            "level", F.expr("explode(sequence(0, length(bin(high - low)) - 1))")
        )
        .filter(f"{low} < {high}")
        .withColumn("piece", F.explode(F.expr(boundary_segments)))
        .groupBy("customer_id", "level", "piece", F.col("referrer").alias("touching"))
        .agg(
            F.count("*").alias("touches"),
            F.min("began").alias("earliest"),
            F.max("began").alias("latest"),
        )
    )

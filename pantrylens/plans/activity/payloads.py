"""Event payload parsing and schema profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.payload import (
    STRING_MAP_SCHEMA,
    json_type,
    prefix_json_strings,
    untagged,
)
from pantrylens.functions.times import day_of
from pantrylens.operators.events import with_payload_fields, with_payload
from pantrylens.sources import Source, Tables


def parse_events(
    spark: SparkSession,
    source: Source,
    *,
    fields: Sequence[str] = ("event", "recipe_id"),
) -> DataFrame:
    """Parse each raw event into a typed row with its day and payload fields. Malformed payloads yield nulls."""
    events = with_payload_fields(Tables(spark, source)["website_activity"], *fields)
    return events.select("event_id", "session_id", "event_timestamp", "day", *fields)


def payload_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile top-level payload keys and their JSON types per event type, with first and last seen dates.

    Events are pre-aggregated by payload schema, so only the few distinct schemas are exploded into keys.
    """

    def describe_field(entry: Column) -> Column:
        return F.struct(
            untagged(entry["key"]).alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        )

    prefixed_activity = Tables(spark, source)["website_activity"].withColumn(
        "event_details", prefix_json_strings("event_details")
    )
    events = with_payload(prefixed_activity, STRING_MAP_SCHEMA).select(
        "event_id",
        day_of("event_timestamp").alias("day"),
        F.lower(untagged(F.col("payload")["sevent"])).alias("event"),
        F.transform(F.map_entries("payload"), describe_field).alias("shape"),
    )
    return (
        events.groupBy("event", "shape", "day")
        .agg(F.count_distinct("event_id").alias("events"))
        .select("event", "day", "events", F.inline(F.array_distinct("shape")))
        .groupBy("event", "field_name", "json_type")
        .agg(
            F.sum("events").alias("event_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )

"""Tables derived from the raw event log: clean events, quarantined events, a session sample and a VARIANT copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.payload import (
    LONG_NUMBER_KEY,
    parse_variant,
    build_string_schema,
)
from pantrylens.functions.times import day_of
from pantrylens.operators.events import with_payload
from pantrylens.session import borrowed_setting
from pantrylens.sources import Source, Tables
from pantrylens.sources.folders import Folder
from pantrylens.sources.scratch import materialize, materialize_with_count
from pantrylens.sources.sinks import (
    OutputPath,
    append_files,
    resolve_output_folder,
    build_range_filter,
    write_atomically,
)

CLEAN_COLUMNS = [
    "event_id",
    "session_id",
    "customer_id",
    "event_timestamp",
    "day",
    "event",
    "recipe_id",
]


def load_clean_events(
    spark: SparkSession, source: Source, *, output: OutputPath = None
) -> DataFrame:
    """Parse raw events into a table partitioned by day, and return input row counts by day and status.

    Each event is written once to ``<output>/clean``, or unchanged to ``<output>/quarantine`` if it has no
    timestamp or no parseable payload; redeliveries are counted as ``duplicate``. The load is idempotent: events
    already in the target table are skipped, so inputs may overlap and an interrupted load can be rerun.
    """
    folder = resolve_output_folder(spark, output, "events")
    raw_events = Tables(spark, source)["website_activity"]
    is_valid = F.col("status") == "loaded"
    status = (
        F.when(F.col("event_timestamp").isNull(), "no_timestamp")
        .when(F.col("payload").isNull(), "bad_payload")
        .otherwise("loaded")
    )
    events = materialize(
        with_payload(raw_events, build_string_schema(["event", "recipe_id"]))
        .select(
            *raw_events.columns,
            "payload.*",
            day_of("event_timestamp").alias("day"),
            status.alias("status"),
        )
        .groupBy(
            *CLEAN_COLUMNS,
            "status",
            F.when(~is_valid, F.col("event_details")).alias("event_details"),
        )
        .agg(F.count("*").alias("deliveries"))
    )
    _append_new_events(
        events.filter(is_valid).select(*CLEAN_COLUMNS), folder, "clean", "day"
    )
    _append_new_events(
        events.filter(~is_valid).select(*raw_events.columns, "status"),
        folder,
        "quarantine",
    )
    return (
        events.selectExpr(
            "day",
            "stack(2, status, 1L, 'duplicate', deliveries - 1) as (status, counted)",
        )
        .groupBy("day", "status")
        .agg(F.sum("counted").alias("row_count"))
        .filter("row_count > 0")
    )


def sample_sessions(
    spark: SparkSession,
    source: Source,
    *,
    output: OutputPath = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of complete sessions to ``<output>/sample``, and return row counts per session.

    Sampling uses a hash of the session ID, so sampled sessions stay selected as the log grows, and a
    smaller fraction yields a subset of a larger one. An existing sample is not overwritten.
    """
    folder = resolve_output_folder(spark, output, "sample")
    scaled_hash = F.xxhash64("session_id", F.lit(seed)) / 2.0**64 + 0.5
    activity = Tables(spark, source).as_stored("website_activity")
    write_atomically(
        activity.filter(F.col("session_id").isNotNull() & (scaled_hash < fraction)),
        folder,
        "sample",
    )
    sample = spark.read.schema(activity.schema).parquet((folder / "sample").path)
    return sample.groupBy("session_id").agg(F.count("*").alias("row_count"))


def store_variant_events(
    spark: SparkSession, source: Source, *, output: OutputPath = None
) -> DataFrame:
    """Write the event log with VARIANT payloads, then extract typed and nested fields from the stored table.

    The table is written to ``<output>/website_activity.parquet``, so ``output`` can be the source of any event job. A
    payload that is not exactly one valid JSON value is stored as null. ``results``, ``fatal`` and
    ``previous_recipe_id`` are null unless their payload values are an integer, a boolean and a string, respectively.

    Duplicate keys keep their last value. An integer field with more than 38 digits exceeds VARIANT precision, so it
    is stored as ``{"$digits": "..."}``, which every job reads back as the original number.
    """
    folder = resolve_output_folder(spark, output, "variant-events")
    raw_events = Tables(spark, source)["website_activity"]
    with borrowed_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        parsed_events = raw_events.withColumn(
            "event_details", parse_variant("event_details")
        )
        write_atomically(parsed_events, folder, "website_activity.parquet")

    def get_field(path: str, data_type: str) -> Column:
        return F.try_variant_get("event_details", f"$.{path}", data_type)

    def get_string_field(name: str) -> Column:
        return F.coalesce(
            get_field(f"{name}['{LONG_NUMBER_KEY}']", "string"),
            get_field(name, "string"),
        ).alias(name)

    def get_typed_field(path: str, data_type: str) -> Column:
        return F.when(
            F.schema_of_variant(get_field(path, "variant")) == data_type.upper(),
            get_field(path, data_type),
        )

    payload_type = F.lower(
        F.substring_index(F.schema_of_variant("event_details"), "<", 1)
    )
    stored_events = Tables(spark, folder.path).as_stored("website_activity")
    return stored_events.select(
        "event_id",
        "session_id",
        "event_timestamp",
        F.when(~payload_type.isin("object", "array"), "scalar")
        .otherwise(payload_type)
        .alias("payload_type"),
        get_string_field("event"),
        get_string_field("recipe_id"),
        get_typed_field("results", "bigint").alias("results"),
        get_typed_field("fatal", "boolean").alias("fatal"),
        get_typed_field("previous.recipe_id", "string").alias("previous_recipe_id"),
    )


def _append_new_events(
    events: DataFrame, folder: Folder, table_name: str, *partition_cols: str
) -> None:
    """Append events not already in the target table, pruning the scan to the partitions they belong to."""
    target = folder / table_name
    if target.exists():
        existing_events = target.spark.read.schema(events.schema).parquet(target.path)
        for column in partition_cols:
            existing_events = existing_events.filter(build_range_filter(events, column))
        events, new_event_count = materialize_with_count(
            events.join(existing_events, "event_id", "left_anti")
        )
        if not new_event_count:
            return
    # Rebalance so that a small day partition is written as one file and a skewed one is split across tasks.
    append_files(
        events.hint("rebalance", *partition_cols), folder, table_name, *partition_cols
    )

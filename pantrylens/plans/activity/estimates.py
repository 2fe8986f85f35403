"""Approximate metrics from bounded-size sketches, for when exact counts are too expensive.

Distinct counts use theta sketches. These retain the smallest hashes of a set, so estimates are
unaffected by row order or duplicates. They are exact up to 16,384 distinct values and have
a standard error of 0.8% above that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.times import day_of
from pantrylens.operators.events import (
    filter_session_rows,
    recipe_views,
    get_session_spans,
    get_nonempty_searches,
)
from pantrylens.operators.preferences import get_recipe_tag_sets
from pantrylens.sources import Source, Tables
from pantrylens.sources.sinks import OutputPath, resolve_output_folder
from pantrylens.sources.upserts import UpsertTable

_LOG2_SKETCH_SIZE = 14
_QUANTILE_ACCURACY = 2000
_TASKS_PER_MERGE = 512


def approx_period_sessions(
    spark: SparkSession, source: Source, *, output: OutputPath = None
) -> DataFrame:
    """Estimate the distinct sessions per day, week, month and overall from one stored sketch per day.

    Events are merged into the existing sketches in ``output``, so incremental runs need only
    the new events, and reprocessing events is idempotent.
    """
    sketch_table = UpsertTable(
        resolve_output_folder(spark, output, "session-sketches"),
        "day date, sketch binary",
        ["day"],
    )
    sketches = (
        filter_session_rows(Tables(spark, source)["website_activity"])
        .withColumn("task_group", _merge_group_key())
        .groupBy(day_of("event_timestamp").alias("day"), "task_group")
        .agg(_sketch_agg("session_id").alias("sketch"))
        .drop("task_group")
    )
    merged = (
        sketches.unionByName(sketch_table.read())
        .groupBy("day")
        .agg(_union_sketches("sketch").alias("sketch"))
    )
    sketch_table.commit(merged, sketch_table.next_version())
    return estimate_sessions_by_period(sketch_table.read())


def estimate_sessions_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into distinct session estimates per day, week, month and overall."""
    periods_expr = """stack(4, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'), 'all', null)
                 as (grain, period)"""
    return (
        daily_sketches.selectExpr("day", "sketch", periods_expr)
        .groupBy("grain", "period")
        .agg(
            F.min("day").alias("first_day"),
            _estimate_distinct("sketch").alias("session_count"),
        )
        .selectExpr(
            "grain", "coalesce(period, first_day) as period_start", "session_count"
        )
    )


def approx_tag_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate, for each tag, the distinct sessions and customers that viewed a recipe with that tag.

    Views are aggregated into per-recipe sketches first, so only the sketches are joined to the tags.
    """
    tables = Tables(spark, source)
    return (
        recipe_views(tables["website_activity"])
        .withColumn("task_group", _merge_group_key())
        .groupBy("recipe_id", "task_group")
        .agg(
            _sketch_agg("session_id").alias("sessions"),
            _sketch_agg("customer_id").alias("customers"),
        )
        .groupBy("recipe_id")
        .agg(
            _union_sketches("sessions").alias("sessions"),
            _union_sketches("customers").alias("customers"),
        )
        .join(get_recipe_tag_sets(tables["recipe"]), "recipe_id")
        .withColumn("tag", F.explode("tags"))
        .groupBy("tag")
        .agg(
            _estimate_distinct("sessions").alias("session_count"),
            _estimate_distinct("customers").alias("customer_count"),
        )
    )


def approx_session_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily p50, p90 and p99 session durations, which are less sensitive to idle tabs than the mean."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "duration_seconds", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        get_session_spans(Tables(spark, source)["website_activity"])
        .groupBy(day_of("session_start").alias("day"))
        .agg(
            F.count("*").alias("session_count"),
            *(
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_top_search_terms(
    spark: SparkSession, source: Source, *, min_share: float = 0.005
) -> DataFrame:
    """Find the terms that make up at least ``min_share`` of all search rows, with estimated counts.

    Frequent-item sketches keep the long tail of terms out of the shuffle. The error in a term's share is below
    ``min_share / 10``. Terms within that margin of the threshold are also returned, to avoid false negatives.
    """
    margin = min_share / 10
    top_k = math.ceil(1 / (min_share - 2 * margin))
    max_items_tracked = math.ceil(4 / margin)
    return (
        get_nonempty_searches(Tables(spark, source)["website_activity"])
        .withColumn("task_group", _merge_group_key())
        .groupBy("task_group")
        .agg(
            F.count("*").alias("searches"),
            F.expr(f"approx_top_k_accumulate(term, {max_items_tracked}) as sketch"),
        )
        # Group by a constant: Spark cannot combine zero sketches, which a global aggregate would try in an empty task.
        .groupBy(F.lit(True))
        .agg(
            F.sum("searches").alias("searches"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) as sketch"),
        )
        .selectExpr(
            "searches",
            f"inline(approx_top_k_estimate(sketch, {top_k})) as (term, search_count)",
        )
        .filter(F.col("search_count") >= (min_share - margin) * F.col("searches"))
        .drop("searches")
    )


def _merge_group_key() -> Column:
    """Return a grouping key for a two-stage merge, so that no task receives a sketch from every scan task."""
    return F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)


def _sketch_agg(column: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.theta_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _LOG2_SKETCH_SIZE
    )


def _union_sketches(sketch_col: str) -> Column:
    return F.theta_union_agg(sketch_col, _LOG2_SKETCH_SIZE)


def _estimate_distinct(sketch_col: str) -> Column:
    return F.theta_sketch_estimate(_union_sketches(sketch_col))

"""Traffic outcome metrics by referrer, recipe, search term and error. Duplicate events are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.text import normalize_search_term
from pantrylens.operators.events import (
    ERROR,
    SAVE_PATTERN,
    filter_session_rows,
    event_matches,
    is_view,
    position,
    get_session_events,
    with_payload_fields,
    get_nonempty_searches,
)
from pantrylens.operators.spelling import find_closest_spellings
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize

# The z-score for a two-sided 95% confidence interval.
_Z_SCORE = 1.96


def referrer_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions per referrer and device, and how many of them bounce, view a recipe and save one.

    A session is attributed to the referrer and device of its first event. A bounce is a single-event session.
    """
    events = with_payload_fields(
        filter_session_rows(Tables(spark, source)["website_activity"]),
        "event",
        "referrer",
        "device",
    )
    origin = F.struct(
        *(normalize_search_term(name).alias(name) for name in ("referrer", "device"))
    )
    sessions = events.groupBy("session_id").agg(
        F.min_by(origin, position()).alias("origin"),
        (F.min("event_id") == F.max("event_id")).alias("bounced"),
        F.max(is_view()).alias("viewed"),
        F.max(event_matches(SAVE_PATTERN)).alias("saved"),
    )
    return sessions.groupBy("origin.referrer", "origin.device").agg(
        F.count("*").alias("session_count"),
        *(
            F.count_if(outcome).alias(outcome)
            for outcome in ("bounced", "viewed", "saved")
        ),
    )


def recipe_save_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each viewed recipe's save rate: the fraction of its viewing sessions that also save it.

    ``rate_floor`` is the lower bound of the Wilson score interval. Ranking by it prevents a recipe that
    was saved in its only session from outranking one that is saved in hundreds.
    """
    events = with_payload_fields(
        Tables(spark, source)["website_activity"], "event", "recipe_id"
    )
    save_rates = (
        events.filter("session_id is not null and recipe_id is not null")
        .groupBy("recipe_id", "session_id")
        .agg(
            F.max(is_view()).alias("viewed"),
            F.max(event_matches(SAVE_PATTERN)).alias("saved"),
        )
        .filter("viewed")
        .groupBy("recipe_id")
        .agg(
            F.count("*").alias("viewing_sessions"),
            F.count_if("saved").alias("saving_sessions"),
        )
        .withColumn("save_rate", F.col("saving_sessions") / F.col("viewing_sessions"))
    )
    return save_rates.withColumn(
        "rate_floor", _wilson_lower_bound(F.col("save_rate"), F.col("viewing_sessions"))
    )


def fruitless_searches(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """List search terms that always return zero results, and distinguish typos from gaps in the catalogue.

    ``suggestion`` is the closest term that does return results. If it is null, the catalogue may lack the dish.
    """
    terms = materialize(
        get_nonempty_searches(Tables(spark, source)["website_activity"], "results")
        .groupBy("term")
        .agg(
            F.count_distinct("event_id").alias("search_count"),
            F.max(F.col("results").try_cast("bigint")).alias("most_results"),
        )
    )
    zero_result_terms = terms.filter("most_results = 0").drop("most_results")
    suggestions = find_closest_spellings(
        zero_result_terms, terms.filter("most_results > 0"), "term", [], max_edits
    )
    return zero_result_terms.join(suggestions, "term", "left")


def error_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sessions affected by each error message, and how many of them end on that error.

    A session ends on an error only if no event follows it, even one with a malformed payload. Messages are
    grouped without normalization, and errors with a null message form their own group.
    """
    activity = filter_session_rows(Tables(spark, source)["website_activity"])
    errors = get_session_events(
        with_payload_fields(activity, "event", "message").filter(event_matches(ERROR)),
        "message",
    )
    last_events = activity.groupBy("session_id").agg(
        F.max(position())["event_id"].alias("event_id")
    )
    return (
        errors.join(
            last_events.withColumnRenamed("session_id", "ended"), "event_id", "left"
        )
        .groupBy("message")
        .agg(
            F.count("*").alias("error_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.count("ended").alias("ended_sessions"),
        )
        .withColumn("end_rate", F.col("ended_sessions") / F.col("session_count"))
    )


def _wilson_lower_bound(rate: Column, trials: Column) -> Column:
    """Return the Wilson lower bound, rearranged to avoid cancellation error so that a rate of 0 gives exactly 0."""
    z2_over_n = _Z_SCORE**2 / trials
    return (
        rate
        * rate
        / (
            rate
            + z2_over_n / 2
            + F.sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
        )
    )

"""Anomaly detection for browsing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.functions.text import normalize_search_term
from pantrylens.functions.times import seconds_between
from pantrylens.operators.events import (
    with_session_aggregates,
    is_view,
    latest,
    get_session_events,
    with_payload_fields,
)
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize, materialize_with_metrics

# Event types modelled in addition to views; all remaining types are grouped as "other".
_EVENT_TYPES = ("pageview", "search", "save_recipe", "error")

# Transition features whose likelihood is modelled, mapped to their columns.
_TRANSITION_FEATURES = {"pace": "pause", "sequence": "kind"}


def unusual_sessions(
    spark: SparkSession, source: Source, *, threshold: float = 5.0
) -> DataFrame:
    """Compute an anomaly score for each session, to detect scrapers that stay under a fixed rate limit.

    The model learns the distributions of the next event type and the time until it, given the previous event type.
    Sessions are weighted equally regardless of length, so scrapers cannot dominate the baseline.
    ``pace_score`` and ``sequence_score`` are z-scores of the total surprisal of a session's transitions,
    so small deviations accumulate over many transitions. ``length_score`` is the z-score of its log
    event count. ``score`` combines the three, and ``reason`` names the largest.
    """
    is_start = F.col("follows") == "start"
    log_length = F.when(is_start, F.log("event_count"))
    transitions, length_stats = materialize_with_metrics(
        _count_transitions(Tables(spark, source)["website_activity"]),
        mean=F.avg(log_length),
        deviation=F.stddev_pop(log_length),
    )
    scored, scores = transitions, {}
    for feature, column in _TRANSITION_FEATURES.items():
        scored = scored.join(
            _compute_excess_surprisal(transitions, column, feature), ["follows", column]
        )
        excess, variance = (
            F.sum(F.col("steps") * F.col(f"{feature}_{stat}"))
            for stat in ("excess", "variance")
        )
        scores[feature] = excess / F.sqrt(variance + 1)
    scores["length"] = F.try_divide(
        F.log("event_count") - length_stats["mean"], F.lit(length_stats["deviation"])
    )

    sessions = scored.groupBy("session_id", "event_count").agg(
        *(
            F.greatest(score, F.lit(0.0)).alias(f"{feature}_score")
            for feature, score in scores.items()
        )
    )
    total_score = F.sqrt(sum(F.col(f"{feature}_score") ** 2 for feature in scores))
    top_feature = F.greatest(
        *(
            F.expr(f"struct({feature}_score as score, '{feature}' as name)")
            for feature in scores
        )
    )
    return sessions.withColumns(
        {
            "score": total_score,
            "is_unusual": total_score >= threshold,
            "reason": F.when(total_score >= threshold, top_feature["name"]),
        }
    )


def _count_transitions(activity: DataFrame) -> DataFrame:
    """Count each session's transitions by event type (``kind``), previous type (``follows``) and time gap (``pause``).

    Gaps are bucketed on a log2 scale, so even long sessions produce few rows.
    """
    event_name = normalize_search_term("event")
    event_type = (
        F.when(is_view(), "view")
        .when(event_name.isin(*_EVENT_TYPES), event_name)
        .otherwise("other")
    )
    events = get_session_events(
        with_payload_fields(activity, "event"), event_type.alias("kind")
    )
    gap_bucket = F.floor(
        F.log2(1 + seconds_between("previous.event_timestamp", "event_timestamp"))
    )
    return (
        with_session_aggregates(events, before={"previous": latest("kind")})
        .groupBy(
            "session_id",
            "kind",
            F.col("previous.kind").alias("follows"),
            gap_bucket.alias("pause"),
        )
        .agg(F.count("*").alias("steps"))
        .fillna({"follows": "start", "pause": 0})
        .withColumn(
            "event_count", F.sum("steps").over(Window.partitionBy("session_id"))
        )
    )


def _compute_excess_surprisal(
    transitions: DataFrame, column: str, feature: str
) -> DataFrame:
    """Compute the mean-centred surprisal of each ``column`` value, and its variance, per previous event type."""
    weight = F.col("steps") / F.col("event_count")
    previous_type_window = Window.partitionBy("follows")
    probability = F.col("share")
    surprisal = -F.log("share")
    return materialize(
        transitions.groupBy("follows", column)
        .agg(F.sum(weight).alias("say"))
        .withColumn("share", F.col("say") / F.sum("say").over(previous_type_window))
        .withColumn(
            f"{feature}_excess",
            surprisal - F.sum(probability * surprisal).over(previous_type_window),
        )
        .withColumn(
            f"{feature}_variance",
            F.sum(probability * F.col(f"{feature}_excess") ** 2).over(
                previous_type_window
            ),
        )
        .drop("say", "share")
    )

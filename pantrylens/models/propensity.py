"""Propensity model that predicts a recipe view from a session's first event."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.text import normalize_search_term
from pantrylens.functions.times import day_of
from pantrylens.operators.events import (
    filter_session_rows,
    is_view,
    position,
    with_payload_fields,
)
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize_with_metrics

_PAYLOAD_FEATURES = ("event", "referrer", "device", "page")

# Feature hashing bounds the model size regardless of the cardinality of the payload fields.
_BUCKETS_PER_FEATURE = 1024

# L2 penalty, in sessions: it shrinks the coefficients of rare values and weakens as the training set grows.
_PENALTY_SESSIONS = 5


def session_view_propensity(
    spark: SparkSession, source: Source, *, scored_days: int = 14
) -> DataFrame:
    """Return the probability that a recipe view follows each session's first event, along with the actual outcome.

    Sessions that start in the last ``scored_days`` are scored by a logistic regression trained on earlier sessions.
    Sessions with identical features and label are pre-aggregated, so training iterates over a small table.
    """
    sessions, metrics = materialize_with_metrics(
        with_payload_fields(
            filter_session_rows(Tables(spark, source)["website_activity"]),
            *_PAYLOAD_FEATURES,
        )
        .groupBy("session_id")
        .agg(
            F.min_by(
                F.struct("event_timestamp", "customer_id", *_PAYLOAD_FEATURES),
                position(),
            ).alias("first"),
            (F.max(F.when(is_view(), position())) > F.min(position())).alias("viewed"),
        )
        .select(
            "session_id", F.coalesce("viewed", F.lit(False)).alias("viewed"), "first.*"
        )
        .select(
            "session_id",
            "viewed",
            F.unix_date(day_of("event_timestamp")).alias("start"),
            _arrival_features(),
        ),
        cutoff=F.max("start") - scored_days,
    )
    is_scored = F.col("start") > metrics["cutoff"]
    log_odds = _fit_log_odds(sessions.filter(~is_scored))
    return sessions.filter(is_scored).select(
        "session_id", "viewed", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def _fit_log_odds(sessions: DataFrame) -> Column:
    """Fit a logistic regression for ``viewed`` and return its log-odds as an expression over ``arrival``."""
    examples, counts = materialize_with_metrics(
        sessions.groupBy("arrival", "viewed").count(),
        sessions=F.coalesce(F.sum("count"), F.lit(0)),
        viewed=F.coalesce(F.sum(F.when(F.col("viewed"), F.col("count"))), F.lit(0)),
    )
    if counts["viewed"] in (0, counts["sessions"]):
        return F.log(
            F.lit((counts["viewed"] + 1) / (counts["sessions"] - counts["viewed"] + 1))
        )

    feature_cols = sessions.schema["arrival"].dataType.names
    encoded_cols = [f"{feature}_flags" for feature in feature_cols]
    examples = examples.selectExpr("arrival.*", "double(viewed) as label", "count")
    encoder = OneHotEncoder(
        inputCols=feature_cols, outputCols=encoded_cols, dropLast=False
    ).fit(examples)
    model = LogisticRegression(
        weightCol="count",
        regParam=_PENALTY_SESSIONS / counts["sessions"],
        standardization=False,
        tol=1e-5,
    ).fit(
        VectorAssembler(inputCols=encoded_cols, outputCol="features").transform(
            encoder.transform(examples)
        )
    )

    feature_coefs = np.split(
        model.coefficients.toArray(), np.cumsum(encoder.categorySizes)[:-1]
    )
    terms = (
        F.get(F.lit(coefs), F.col("arrival")[feature])
        for feature, coefs in zip(feature_cols, feature_coefs)
    )
    return sum((F.coalesce(term, F.lit(0.0)) for term in terms), F.lit(model.intercept))


def _arrival_features() -> Column:
    """Return the features available at event time as a struct of hashed category indices."""
    features = {name: normalize_search_term(name) for name in _PAYLOAD_FEATURES} | {
        "signed_in": F.col("customer_id").isNotNull(),
        "quarter_of_day": F.floor(F.hour("event_timestamp") / 6),
        "weekend": F.weekday(day_of("event_timestamp")) >= 5,
    }
    buckets = (
        F.pmod(F.hash(value), F.lit(_BUCKETS_PER_FEATURE)).alias(name)
        for name, value in features.items()
    )
    return F.struct(*buckets).alias("arrival")

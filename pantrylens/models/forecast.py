"""Site traffic forecasting."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.times import slot_number, slot_start
from pantrylens.operators.events import get_session_spans
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize_with_metrics, create_small_table

_HOUR_SECONDS = 3600
_WEEK_HOURS = 168

# Candidate weekly decay factors, and the decay applied to backtest errors during model selection.
_DECAYS = (1.0, 0.9, 0.8, 0.6)
_ERROR_DECAY = 0.8

# When comparing weeks: the number of hours trimmed as possible spikes, and the relative excess over the median
# distance at which a week's weight falls to 1/e.
_SPIKE_HOURS = 4
_GAP_TOLERANCE = 0.3


def hourly_session_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return forecast and actual hourly session starts for the seven full days before the latest event.

    Spark aggregates the log to hourly counts, and the model is fitted on all hours before the forecast window.
    """
    hourly_counts, bounds = materialize_with_metrics(
        get_session_spans(Tables(spark, source)["website_activity"])
        .groupBy(slot_number("session_start", _HOUR_SECONDS).alias("hour"))
        .agg(F.count("*").alias("sessions"), F.max("session_end").alias("last_event")),
        first_midnight=F.floor(F.min("hour") / 24) * 24,
        last_midnight=slot_number(F.max("last_event"), 24 * _HOUR_SECONDS) * 24,
    )
    rows = []
    if bounds["last_midnight"] is not None:
        end = bounds["last_midnight"]
        counts = np.zeros(
            (1 + (end - bounds["first_midnight"]) // _WEEK_HOURS, _WEEK_HOURS)
        )
        start = end - counts.size
        for hour, sessions, _ in hourly_counts.filter(F.col("hour") < end).collect():
            counts.flat[hour - start] = sessions
        actual = counts[-1].astype(int).tolist()
        counts.flat[: bounds["first_midnight"] - start] = np.nan
        rows = zip(
            range(end - _WEEK_HOURS, end), actual, forecast_week(counts[:-1]).tolist()
        )
    forecast = create_small_table(
        spark, rows, "hour bigint, actual_sessions bigint, forecast_sessions double"
    )
    return forecast.select(
        slot_start("hour", _HOUR_SECONDS).alias("hour_start"), *forecast.columns[1:]
    )


def forecast_week(history: np.ndarray) -> np.ndarray:
    """Forecast the next week from a weeks-by-hours matrix, in which hours before the start of the log are NaN.

    Backtests several recency weightings, with and without a trend, and a seasonal naive baseline on the earlier
    weeks, then uses the model with the lowest error. Zero-traffic weeks are treated as real observations, so every
    candidate forecasts zero after one.
    """
    weeks = _impute_partial_week(history.astype(float))
    if not len(weeks):
        return np.zeros(_WEEK_HOURS)

    def compute_backtest_error(predict: Callable[[np.ndarray], np.ndarray]) -> float:
        backtest_weeks = np.flatnonzero(weeks[:-1].any(axis=1)) + 1
        errors = [
            np.abs(predict(weeks[:week]) - weeks[week]).mean()
            for week in backtest_weeks
        ]
        return round(
            _compute_recency_weights(len(weeks), _ERROR_DECAY)[backtest_weeks] @ errors,
            6,
        )

    median_models = (
        partial(_forecast_seasonal_median, decay=decay, trend=trend)
        for trend in (False, True)
        for decay in _DECAYS
    )
    return min(
        [*median_models, lambda past_weeks: past_weeks[-1]], key=compute_backtest_error
    )(weeks)


def _impute_partial_week(weeks: np.ndarray) -> np.ndarray:
    """Impute a partial first week from the hourly profile of later weeks, scaled to match its observed hours."""
    weeks = weeks[~np.isnan(weeks).all(axis=1)]
    if len(weeks) and (missing := np.isnan(weeks[0])).any():
        profile = weeks[1:].sum(axis=0) + 1
        weeks[0, missing] = (
            profile[missing] * weeks[0, ~missing].sum() / profile[~missing].sum()
        )
    return weeks


def _compute_recency_weights(count: int, decay: float) -> np.ndarray:
    return decay ** np.arange(count)[::-1]


def _forecast_seasonal_median(
    weeks: np.ndarray, decay: float, trend: bool
) -> np.ndarray:
    """Distribute the last week's level, plus the median weekly change if ``trend``, by each hour's median share.

    Shares, levels and the change are all medians, which makes them robust to outages and campaigns. Only the last
    week sets the level, and weeks with a different profile are down-weighted, so the forecast adapts immediately to
    a lasting shift. Lower-traffic weeks have noisier profiles and are also down-weighted; a zero-traffic week has
    level 0 and no profile. An extra change of 0 is included to damp the trend when the history is short.
    """
    has_traffic = weeks.any(axis=1)
    levels = np.zeros(len(weeks))
    if not has_traffic[-1]:
        return weeks[-1]
    totals = weeks[has_traffic].sum(axis=1, keepdims=True)
    trimmed_totals = np.sort(weeks[has_traffic])[:, :-_SPIKE_HOURS].sum(axis=1) + 1
    volume_weights = np.minimum(trimmed_totals / trimmed_totals[-1], 1)
    weights = (
        _compute_recency_weights(len(weeks), decay)[has_traffic]
        * _similarity_to_last_week(weeks[has_traffic])
        * volume_weights
    )
    day_totals = weeks[has_traffic].reshape(-1, 7, 24).sum(axis=2)
    day_shares = _weighted_median(day_totals / totals, weights)
    active_days = day_shares > 0
    levels[has_traffic] = np.median(
        (
            day_totals[:, active_days] / day_shares[active_days]
            if active_days.any()
            else totals
        ),
        axis=1,
    )
    weekly_change = np.median([0, *np.diff(levels)]) if trend else 0
    return max(levels[-1] + weekly_change, 0) * _weighted_median(
        weeks[has_traffic] / totals, weights
    )


def _similarity_to_last_week(weeks: np.ndarray) -> np.ndarray:
    """Score how similar each week's hourly profile is to the last week's.

    The score is 1 up to the median distance between consecutive weeks, and decays towards 0 beyond it.
    """
    sqrt_counts = np.sqrt(weeks)
    profiles = sqrt_counts / np.sort(sqrt_counts)[:, :-_SPIKE_HOURS].mean(
        axis=1, keepdims=True
    ).clip(1e-9)

    def compute_trimmed_mse(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.sort((left - right) ** 2)[:, :-_SPIKE_HOURS].mean(axis=1)

    median_distance = (
        np.median(compute_trimmed_mse(profiles[1:], profiles[:-1]))
        if len(weeks) > 1
        else 0
    )
    excess = np.maximum(
        compute_trimmed_mse(profiles, profiles[-1]) / max(median_distance, 1e-9) - 1, 0
    )
    return np.exp(-((excess / _GAP_TOLERANCE) ** 2))


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    order = np.argsort(values, axis=0)
    cumulative_weights = np.cumsum(weights[order], axis=0) / weights.sum()
    median_indices = np.array(
        [(cumulative_weights < quantile).sum(axis=0) for quantile in (0.49, 0.51)]
    )
    return np.take_along_axis(np.sort(values, axis=0), median_indices, axis=0).mean(
        axis=0
    )

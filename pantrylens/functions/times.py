"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts results around
daylight saving transitions. Subtracting ``timestamp_ntz`` values avoids this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantrylens.functions import ColumnOrName, as_column

# The epoch is a midnight that precedes every event, so truncation always rounds down.
_EPOCH = "timestamp_ntz '0001-01-01 00:00:00'"


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def week_number(date_or_timestamp: ColumnOrName) -> Column:
    """Return the index of the seven-day period containing a date or timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_date(day_of(date_or_timestamp)) / 7)


def start_of_day(date: ColumnOrName) -> Column:
    """Return midnight at the start of the date as a ``timestamp_ntz``."""
    return as_column(date).cast("timestamp_ntz")


def seconds(num_seconds: int) -> Column:
    """Return an interval of ``num_seconds`` seconds."""
    return F.expr(f"interval {num_seconds} seconds")


def second_number(timestamp: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``_EPOCH`` to the timestamp."""
    return (as_column(timestamp) - F.expr(_EPOCH)).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` after truncating each to whole seconds, so 0.9 s to 1.1 s gives 1."""
    return second_number(end) - second_number(start)


def slot_number(timestamp: ColumnOrName, slot_seconds: int) -> Column:
    """Return the index of the fixed-length time slot (tumbling window) containing the timestamp."""
    return F.floor(second_number(timestamp) / slot_seconds)


def slot_start(slot_index: ColumnOrName, slot_seconds: int) -> Column:
    """Return the start timestamp for a slot index from :func:`slot_number`."""
    return F.expr(_EPOCH) + as_column(slot_index) * seconds(slot_seconds)

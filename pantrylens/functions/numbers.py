"""Numeric casts with decimal HALF_UP rounding (ties away from zero). Values that overflow become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantrylens.functions import ColumnOrName, as_column

TOTAL_TYPE = "decimal(20,2)"


def money(value: ColumnOrName) -> Column:
    """Round an amount to the nearest cent as ``decimal(10,2)``, so that sums are exact."""
    return as_column(value).try_cast("decimal(10,2)")


def whole_number(value: ColumnOrName) -> Column:
    """Round to the nearest ``bigint``. A direct cast would truncate instead."""
    return as_column(value).try_cast("decimal(19,0)").try_cast("bigint")


def magnitude_bucket(value: ColumnOrName) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``value``. Each bucket spans about 0.1% of the value."""
    number = as_column(value).cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * 1000)

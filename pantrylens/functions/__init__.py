"""Column expressions that use only Spark built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result instead of re-evaluating it.

    Spark pushes a filter below a projection by inlining the projected expression into the predicate.
    It does not push one below a generator, and this generator yields exactly one row per input row.
    """
    return F.explode(F.array(expr))

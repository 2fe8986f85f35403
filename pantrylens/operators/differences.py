"""Diff an old and a new version of a table, ignoring row order.

Rows are compared on all columns with null-safe equality. Old and new rows match one-to-one, so duplicates are
significant. Rows are counted before comparison, so a key or a row may have any number of duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.operators.sliced import with_group_totals

_SIDES = ("old", "new")


def count_rows_by_version(
    old: DataFrame, new: DataFrame, key: str, tolerance: float = 1e-9
) -> DataFrame:
    """Return each distinct ``row`` with its key as the string ``row_key``, and its ``old`` and ``new`` counts.

    To allow for floating-point summation error, a double within the relative ``tolerance`` of its key's minimum is
    normalized to that minimum. ``old_row`` and ``new_row`` preserve each version's original values.
    """
    rows = old.select(F.struct("*").alias("own"), F.lit("old").alias("edition"))
    rows = rows.union(new.select(F.struct(*old.columns), F.lit("new")))
    rows = (
        rows.groupBy("own", "edition")
        .count()
        .withColumn("row_key", F.col("own")[key].cast("string"))
    )

    normalized_row = F.col("own")
    for name in (name for name, dtype in old.dtypes if dtype == "double"):
        value = F.col("own")[name]
        min_value = F.col(f"least_{name}")
        rows = with_group_totals(rows, ["row_key"], **{f"least_{name}": F.min(value)})
        is_close = value - min_value <= tolerance * F.greatest(
            F.abs(value), F.abs(min_value)
        )
        normalized_row = normalized_row.withField(
            name, F.when(is_close, min_value).otherwise(value)
        )

    counts = (
        F.expr(f"sum(if(edition = '{side}', count, 0)) as {side}") for side in _SIDES
    )
    originals = (
        F.expr(f"max(if(edition = '{side}', own, null)) as {side}_row")
        for side in _SIDES
    )
    return rows.groupBy("row_key", normalized_row.alias("row")).agg(*counts, *originals)


def get_unmatched_rows(row_counts: DataFrame) -> DataFrame:
    """Return one full row per unmatched occurrence, with its table version in ``edition``."""
    return (
        row_counts.filter("old != new")
        .selectExpr(
            "if(old > new, 'old', 'new') as edition",
            "if(old > new, old_row, new_row) as row",
            "explode(sequence(1L, abs(old - new)))",
        )
        .select("edition", "row.*")
    )


def summarize_changes_by_key(row_counts: DataFrame) -> DataFrame:
    """Return the ``change`` type, row counts and ``changed_columns`` for each ``row_key`` with unmatched rows.

    A key is ``added`` or ``removed`` if it is missing from one version, and ``changed`` otherwise. Only changed keys
    list columns: those whose sets of values for that key differ between versions.
    """
    change_type = "case when sum(old) = 0 then 'added' when sum(new) = 0 then 'removed' else 'changed' end"
    key_summary = row_counts.groupBy("row_key").agg(
        F.expr(f"{change_type} as change"),
        F.expr("sum(greatest(old - new, 0)) as removed_rows"),
        F.expr("sum(greatest(new - old, 0)) as added_rows"),
    )
    names = row_counts.schema["row"].dataType.names
    cells = (
        F.struct(
            F.lit(name).alias("name"), F.col("row")[name].cast("string").alias("value")
        )
        for name in names
    )
    mismatched_keys = (
        row_counts.filter("old != new")
        .select(F.struct("row_key").alias("key"))
        .distinct()
    )
    column_diffs = (
        row_counts.withColumn("key", F.struct("row_key"))
        .join(mismatched_keys, "key", "left_semi")
        .select("key", "old", "new", F.inline(F.array(*cells)))
        .groupBy("key", "name", "value")
        .agg(F.expr("max(old) = 0 or max(new) = 0 as one_sided"))
        .filter("one_sided")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("name")).alias("names"))
    )
    changed_columns = F.expr(
        "coalesce(if(change = 'changed', names, null), array()) as changed_columns"
    )
    return (
        key_summary.filter("removed_rows + added_rows > 0")
        .join(column_diffs, F.struct("row_key") == F.col("key"), "left")
        .select(*key_summary.columns, changed_columns)
    )

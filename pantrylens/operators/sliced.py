"""Window aggregates over skewed groups that are too large for one task.

A Spark window sends each group to one task, so a kiosk session with a third of all events would
dominate the job's run time. This module splits each group into slices. Each slice is pre-aggregated, the
partial results are accumulated across the group, and each slice gets one seed row with the contribution of
the rest of the group. A regular window over the slice and its seed then gives the result for the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.functions import ColumnOrName, as_column


class Fold(NamedTuple):
    """A per-row value and an aggregate function that can merge its own partial results: sum, min or max."""

    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName


def count_where(condition: ColumnOrName | None = None) -> Fold:
    """Build a partial aggregate that counts the rows matching ``condition``, or all rows if it is omitted."""
    return Fold(
        F.sum,
        F.lit(1) if condition is None else F.when(as_column(condition), 1).otherwise(0),
    )


def sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order_by: Sequence[ColumnOrName] = (),
    *,
    before: Mapping[str, Fold] | None = None,
    overall: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Add window aggregates over each row's group without shuffling the whole group to one task.

    ``before`` columns aggregate the preceding rows according to ``order_by``, and are null on the first row.
    ``overall`` columns aggregate the whole group. ``slice_by`` must be non-decreasing along ``order_by``.
    ``df`` is read twice, so it should be a scan or end in a shuffle, which Spark then reuses.
    """
    before, overall = before or {}, overall or {}
    aggs = {**before, **overall}
    sliced = df.withColumns(
        {"_slice": slice_by}
        | {name: as_column(agg.value) for name, agg in aggs.items()}
    )

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_values = {
        name: agg.aggregate(name).over(
            preceding_slices if name in before else all_slices
        )
        for name, agg in aggs.items()
    }
    # Drop seeds that aggregate no rows. Counting rows also stops Spark from optimizing away an upstream
    # ``distinct`` in this branch, which would recompute ``df`` instead of reusing its shuffle.
    seed_has_rows = F.sum("_rows").over(all_slices if overall else preceding_slices) > 0
    seeds = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            F.count("*").alias("_rows"),
            *(agg.aggregate(name).alias(name) for name, agg in aggs.items()),
        )
        .withColumns(seed_values | {"_is_seed": seed_has_rows})
        .filter("_is_seed")
        .drop("_rows")
    )

    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_last("_is_seed"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.drop(*overall)
        .unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            {
                name: agg.aggregate(name).over(preceding_rows)
                for name, agg in aggs.items()
            }
        )
        .filter(F.col("_is_seed").isNull())
        .drop("_slice", "_is_seed")
    )


def get_slice_count(df: DataFrame) -> int:
    """Return a slice count that distributes one group evenly across the session's shuffle partitions."""
    return 4 * _get_shuffle_partitions(df)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, so Spark does not coalesce the small partitions."""
    return df.repartition(_get_shuffle_partitions(df), *keys)


def salt(df: DataFrame, *columns: ColumnOrName) -> Column:
    """Return a deterministic salt to use as the slice number when row order within a group does not matter."""
    return F.pmod(F.xxhash64(*columns), F.lit(get_slice_count(df)))


def with_group_totals(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Add group-level aggregates to every row by aggregating and joining back. ``df`` is read twice.

    Using a struct as the join key makes the join null-safe. It also gives each side its own shuffle, which
    Spark needs in order to split a skewed group.
    """
    totals = df.groupBy(*keys).agg(*(agg.alias(name) for name, agg in aggs.items()))
    joined = df.join(
        totals.select(F.struct(*keys).alias("_group"), *aggs),
        F.struct(*keys) == F.col("_group"),
    )
    return joined.drop("_group")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

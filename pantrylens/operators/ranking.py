"""Top-N rows per group, ranking within large groups, and pivoting ranked rows into columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.functions import ColumnOrName, as_column
from pantrylens.functions.numbers import magnitude_bucket
from pantrylens.operators.sliced import Fold, salt, sliced_window
from pantrylens.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col`` if given.

    Spark limits each group to ``n`` rows before the shuffle, so hot keys do not cause skew. That
    optimization is disabled above a threshold for ``n``, in which case a salted first pass replaces it.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("_position", row_number).filter(
            F.col("_position") <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, *keys, salt(df, *df.columns))
    top_rows = take_top_n(df, *keys)
    return (
        top_rows.withColumnRenamed("_position", rank_col)
        if rank_col
        else top_rows.drop("_position")
    )


def top_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top-ranked rows of each group, including ties."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank rows within each group by descending ``value_col``, which must not be null. Ties leave gaps.

    Designed for a few large groups: only distinct values are ranked, bucketed by magnitude.
    """
    df = materialize(df)
    join_key = F.struct(*keys, value_col)
    value_counts = sliced_window(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties")),
        keys,
        -magnitude_bucket(value_col),
        [F.desc(value_col)],
        before={"_higher": Fold(F.sum, "_ties")},
    )
    ranks = value_counts.select(
        join_key.alias("_level"), (F.coalesce("_higher", F.lit(0)) + 1).alias(rank_col)
    )
    return df.withColumn("_level", join_key).join(ranks, "_level").drop("_level")


def with_sort_key(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a unique ``bigint`` sort key that increases with ``order_by`` but may have gaps.

    Downstream steps can then compare and aggregate one number instead of sorting on several string columns.
    """
    return materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, using a distributed sort on ``order_by`` and per-partition offsets."""
    sorted_df = with_sort_key(df, order_by, output_col)
    # These IDs store the partition ID in the upper bits and the row index within it in the lower 33 bits.
    partition_id = F.shiftright(output_col, 33)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=1,
        )
    )
    offset = F.lit(offsets)[partition_id.cast("int")]
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col) - F.shiftleft(partition_id, 33)
    )


def value_at_rank(rank_col: str, rank: int, value: ColumnOrName) -> Column:
    """Build an aggregate that returns ``value`` from the group's row at ``rank``, or null if there is none."""
    return F.max(F.when(F.col(rank_col) == rank, as_column(value)))


def pivot_ranks(
    ranked: DataFrame,
    keys: Sequence[str],
    rank_col: str,
    n: int,
    columns: Mapping[str, str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Pivot each group's ranks 1 to ``n`` into columns, dropping groups with fewer than ``n`` rows.

    ``columns`` maps an output name pattern such as ``part_{}_price`` to its source column. The
    aggregates in ``extra_aggs`` are computed in the same pass and precede the pivoted columns.
    """
    pivot_aggs = [
        value_at_rank(rank_col, rank, source_col).alias(pattern.format(rank))
        for rank in range(1, n + 1)
        for pattern, source_col in columns.items()
    ]
    pivoted = ranked.groupBy(*keys).agg(
        *extra_aggs, *pivot_aggs, F.count("*").alias("_ranks")
    )
    return pivoted.filter(F.col("_ranks") >= n).drop("_ranks")

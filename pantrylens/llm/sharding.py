"""Range partitioning into size-balanced shards using sampled splitters (range bounds), entirely in Spark SQL.

Records are sampled with probability proportional to size, and the sample's weighted quantiles split the keys into
ranges. Each splitter also gets its own range, as in samplesort with equality buckets, which isolates hot keys. Exact
range sizes are then computed, and any oversized range is sampled and split again: by key or, if it has only one key,
by row. A shard is a run of consecutive ranges.

Splitters stay in DataFrames and are never collected to the driver. Planning uses only keys and sizes; full rows are
shuffled once.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.functions import prevent_filter_pushdown
from pantrylens.llm.corpus import row_hash, text_or_empty, row_struct
from pantrylens.sources.folders import Folder
from pantrylens.sources.scratch import (
    Scratch,
    materialize,
    materialize_with_metrics,
    release,
)

_SEARCH_STEPS = 11
_SAMPLES_PER_RANGE = 32


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one for the record terminator. A null text is treated as empty."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def shard_rows(
    df: DataFrame,
    shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.01,
    part_size: int = 128 << 20,
) -> DataFrame:
    """Return each row as the struct ``row``, with its ``size``, ``shard`` and ``slot`` (position within the shard).

    Shards and slots are zero-based, and slots have no gaps. Both increase with ``key``, which can be any orderable
    type. The default key is a hash of ``text``, which shuffles the corpus and co-locates identical texts; ``size``
    defaults to :func:`text_size`. A shard's size deviates from the mean by at most ``tolerance`` times the mean, or by
    the largest row size if that is greater. Rows with the same key stay in one shard unless their total size exceeds
    that fraction of the mean or ``part_size``. A ``part`` is a contiguous run of a shard's slots, up to about
    ``part_size`` in size, that is sorted by one task.

    All rows are preserved, regardless of null, empty, very long or duplicate values, or of column names. Null keys
    sort first, and a size that is null or below 1 counts as 1. Ties are broken by a hash of the full row. The result
    depends only on row contents, unless there are so many identical rows that they must be split up. With fewer rows
    than shards, some shards are empty, and an empty table returns no rows. ``df`` is read twice.
    """
    if shards < 1 or tolerance <= 0 or part_size < 1:
        raise ValueError("shards, tolerance and part_size must be positive")
    records = df.select(
        row_struct(),
        (F.xxhash64(text_or_empty()) if key is None else key).alias("key"),
        F.greatest(
            (text_size() if size is None else size).cast("long"), F.lit(1)
        ).alias("size"),
    ).withColumn("tie", row_hash())
    key_sizes, total, max_duplicate_size = _aggregate_key_sizes(records)
    max_size = min(tolerance * total / shards, part_size)
    if max_duplicate_size > max_size:
        # Identical rows differ only by position, so use it as a salt. Materialise it so task retries are deterministic.
        release(key_sizes)
        records = materialize(
            records.withColumn(
                "tie", F.xxhash64("tie", F.monotonically_increasing_id())
            )
        )
        key_sizes, _, _ = _aggregate_key_sizes(records)

    levels, ranges = _split(key_sizes, max_size)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    layout = _plan_shard_layout(
        ranges, shards, total, min(part_size, total / shuffle_partitions)
    )
    layout, metrics = materialize_with_metrics(layout, last=F.max("part"))
    release(key_sizes, ranges)

    part_row_number = F.row_number().over(
        Window.partitionBy("shard", "part").orderBy("key", "tie")
    )
    return (
        _assign_ranges(records, levels)
        .join(layout, "range")
        .repartitionById((metrics["last"] or 0) + 1, "part")
        .select(
            "row",
            "size",
            "shard",
            "part",
            (F.col("first_slot") + part_row_number - 1).alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, path: str | os.PathLike) -> DataFrame:
    """Write the output of :func:`shard_rows` to ``<path>/shard=<n>/part=<m>`` and return a scan of those files.

    Each part is one Parquet file sorted by slot. ``path`` must not exist, and the output is committed atomically.
    """
    spark = sharded.sparkSession
    target = Folder(spark, path)
    if target.exists():
        raise FileExistsError(target.path)
    with Scratch(spark, inside=target.parent) as scratch:
        sharded.write.partitionBy("shard", "part").parquet((scratch / "shards").path)
        (scratch / "shards").rename(target)
    return (
        spark.read.schema(sharded.schema).parquet(target.path).select(*sharded.columns)
    )


def _aggregate_key_sizes(records: DataFrame) -> tuple[DataFrame, int, int]:
    """Return ``size`` and ``rows`` per ``key`` and ``tie``, the total size, and the largest duplicate group's size."""
    key_sizes, metrics = materialize_with_metrics(
        records.groupBy("key", "tie").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        ),
        total=F.sum("size"),
        repeat=F.max(F.when(F.col("rows") > 1, F.col("size"))),
    )
    return key_sizes, metrics["total"] or 1, metrics["repeat"] or 0


def _split(key_sizes: DataFrame, max_size: float) -> tuple[list[DataFrame], DataFrame]:
    """Split until no range is oversized. Return each level's splitters and the ``load`` and ``rows`` per ``range``."""
    levels: list[DataFrame] = []
    while True:
        located = _assign_ranges(key_sizes, levels)
        ranges, metrics = materialize_with_metrics(
            located.groupBy("range").agg(
                F.sum("size").alias("load"),
                F.sum("rows").alias("rows"),
                ((F.sum("size") > max_size) & (F.count("*") > 1)).alias("overfull"),
            ),
            overfull=F.count_if("overfull"),
        )
        if not metrics["overfull"]:
            return levels, ranges
        oversized = ranges.filter("overfull").select("range", "load")
        levels.append(
            materialize(
                _sample_range_bounds(
                    located.join(oversized, "range"), max_size, seed=len(levels)
                )
            )
        )
        release(ranges)


def _sample_range_bounds(located: DataFrame, max_size: float, seed: int) -> DataFrame:
    """Return sorted size-weighted sample quantiles per ``range``, targeting subranges of about half ``max_size``."""
    n_splits = F.least(
        F.ceil(2 * F.col("load") / max_size), F.lit(2**_SEARCH_STEPS - 1)
    )
    stride = F.col("load") / (n_splits * _SAMPLES_PER_RANGE)
    uniform = F.xxhash64("key", "tie", F.lit(seed)) / 2.0**64 + 0.5
    sample = located.filter(uniform * stride <= F.col("size")).select(
        "range",
        _position().alias("position"),
        n_splits.alias("pieces"),
        F.greatest("size", stride).alias("weight"),
    )
    range_window = Window.partitionBy("range")
    running_weight = F.sum("weight").over(
        range_window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    )
    scale = F.col("pieces") / F.sum("weight").over(range_window)
    crosses_quantile = F.round(running_weight * scale) > F.round(
        (running_weight - F.col("weight")) * scale
    )
    bounds = sample.withColumn("chosen", crosses_quantile).filter("chosen")
    return bounds.groupBy("range").agg(
        F.sort_array(F.collect_set("position")).alias("splitters")
    )


def _position() -> Column:
    """Return the sort key to compare with splitters. The tiebreaker applies only within a single-key range."""
    return F.struct(
        "key", F.when(F.col("one_key"), F.col("tie")).otherwise(0).alias("tie")
    )


def _assign_ranges(records: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add each record's ``range``: an array of its subrange index at each level, which sorts in key order."""
    initial = records.withColumn(
        "range", prevent_filter_pushdown(F.array().cast("array<int>"))
    )
    return reduce(_refine_ranges, levels, initial.withColumn("one_key", F.lit(False)))


def _refine_ranges(located: DataFrame, splitters: DataFrame) -> DataFrame:
    """Assign records to subranges by binary search over their range's ``splitters``, if it has any."""
    df = located.join(splitters, "range", "left").withColumns(
        {"position": _position(), "below": F.lit(0)}
    )
    for step in (2**power for power in reversed(range(_SEARCH_STEPS))):
        next_index = F.expr(
            f"if(get(splitters, below + {step - 1}) < position, below + {step}, below)"
        )
        df = df.withColumn("below", next_index)
    equals_splitter = F.expr("get(splitters, below) <=> position")
    subrange = F.array_append("range", 2 * F.col("below") + equals_splitter.cast("int"))
    refined_range = prevent_filter_pushdown(
        F.when(F.col("splitters").isNull(), F.col("range")).otherwise(subrange)
    )
    df = df.withColumn("one_key", F.col("one_key") | equals_splitter)
    return df.withColumn("range", refined_range).select(*located.columns)


def _plan_shard_layout(
    ranges: DataFrame, shards: int, total: int, part_size: float
) -> DataFrame:
    """Assign each ``range`` to the ``shard`` and ``part`` containing its midpoint, with that part's ``first_slot``.

    The windows process only a few rows per part, regardless of the record count.
    """
    range_window = Window.orderBy("range")
    midpoint = F.sum("load").over(range_window) - F.col("load") / 2
    return (
        ranges.withColumn("shard", F.floor(midpoint * shards / total).cast("int"))
        .withColumn("stretch", F.floor(midpoint / part_size))
        .withColumn("part", F.dense_rank().over(Window.orderBy("shard", "stretch")) - 1)
        .withColumn(
            "before",
            F.sum("rows").over(range_window.partitionBy("shard")) - F.col("rows"),
        )
        .select(
            "range",
            "shard",
            "part",
            F.min("before")
            .over(Window.partitionBy("shard", "part"))
            .alias("first_slot"),
        )
    )

"""Mix sources to target weights using pivotal sampling (dependent rounding).

With a sampling rate of 1.4, each document in a source gets one copy, plus a second with probability 0.4.
Independent Bernoulli trials would miss the target through sampling variance. Instead, probability is randomly
transferred between two undecided documents until one reaches 0 or 1, preserving each one's expected copy count
and their total expected size (Deville and Tillé, 1998). Groups of bounded size are processed in parallel. Each
leaves one undecided document, and these are combined in a tree reduction until one per source remains.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.llm.arrays import mix64
from pantrylens.llm.corpus import (
    number_duplicate_rows,
    row_hash,
    row_struct,
    word_count,
)
from pantrylens.sources.scratch import materialize, materialize_with_metrics


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``source`` and ``size`` (word count by default) for each row.

    Texts are never truncated, either here or when sampled. Null text and null or negative sizes count as 0.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    return docs.select(*_document_key_columns(), size.alias("size"))


def aggregate_source_sizes(sizes: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_document_sizes` output into ``source_size`` and a ``documents`` count per source."""
    return sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each source a ``weight`` round-robin from ``weights``, ordering sources by code point, nulls last."""
    order = F.col("source").asc_nulls_last()
    sorted_sources = sources.repartitionByRange(order).sortWithinPartitions(order)
    indexed = materialize(
        sorted_sources.withColumns(
            {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    partition_stats = indexed.groupBy("part").agg(
        F.count("*").alias("rows"), F.min("place").alias("first")
    )
    with_offsets = indexed.join(
        partition_stats.select(
            "part", (preceding_rows - F.col("first")).alias("shift")
        ),
        "part",
    )
    weight_index = ((F.col("place") + F.col("shift")) % len(weights)).cast("int")
    return with_offsets.select(
        *sources.columns,
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target`` size: its weighted share of ``budget`` times the total size of all sources.

    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed by weight until
    none exceeds its cap. Sources without a positive weight get a target of 0.
    """
    sources = materialize(sources)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_repeats)).otherwise(0.0)
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn("target", F.least(cap, weight * size_per_weight))
        size_per_weight = next_size_per_weight


def sample_copy_counts(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = 2048
) -> DataFrame:
    """Sample an integer number of ``copies`` for each row of :func:`compute_document_sizes`.

    ``targets`` comes from :func:`compute_source_targets`. Every row is returned with its ``source_size`` and
    ``target``, and its copy count is the source's sampling rate rounded down or up. The last undecided row of a
    source is rounded to the nearest integer, so the source misses its target by at most half that row's size.
    Each group has about ``fan_in`` rows.

    The result is deterministic given the rows and ``seed``. Null sources and ids are treated as ordinary values,
    and duplicate rows are sampled separately. Rows of size 0 get the rate rounded down, and rows whose source has
    no target get no copies. Other columns are ignored, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    targets, metrics = materialize_with_metrics(
        targets.select(
            F.col("source").alias("target_source"), "source_size", "target", "documents"
        ),
        most=F.max("documents"),
    )
    rows = number_duplicate_rows(sizes.select("doc_id", "text_hash", "source", "size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    seeded_hash = F.xxhash64(*rows.columns, F.lit(seed))
    undecided = rows.join(
        targets, F.col("source").eqNullSafe(F.col("target_source")), "left"
    ).select(
        *("doc_id", "text_hash", "source", "size", "source_size", "target"),
        F.floor(rate).alias("copies"),
        F.when(F.col("size") > 0, rate % 1).otherwise(0.0).alias("chance"),
        seeded_hash.alias("ticket"),
        F.coalesce(
            F.pmod(seeded_hash, F.ceil(F.col("documents") / fan_in)),
            seeded_hash % fan_in,
        ).alias("node"),
    )

    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    levels: list[DataFrame] = []
    while fan_in ** len(levels) < (metrics["most"] or 0):
        level = materialize(
            undecided.groupBy("source", "node").applyInArrow(
                _run_pivotal_sampling, undecided.schema
            )
        )
        levels.append(level.filter(~is_undecided))
        parent_columns = {
            "node": F.floor(F.col("node") / fan_in),
            "ticket": F.xxhash64("ticket"),
        }
        undecided = level.filter(is_undecided).withColumns(parent_columns)
    copies = F.col("copies") + F.round("chance").cast("long")
    return (
        reduce(DataFrame.union, levels, undecided)
        .withColumn("copies", copies)
        .drop("chance", "ticket", "node")
    )


def replicate_documents(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each document according to :func:`sample_copy_counts`, leaving its columns unchanged.

    Rows with the same ``doc_id``, ``text`` and ``source`` are deduplicated to the one with the highest full-row
    hash, which receives the sum of their copy counts.
    """
    join_key = F.struct("doc_id", "text_hash", "source").alias("key")
    copies_by_key = (
        copy_counts.groupBy(join_key)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    keyed_docs = docs.select(
        F.struct(*_document_key_columns()).alias("key"), row_struct()
    )
    deduplicated = keyed_docs.groupBy("key").agg(
        F.max_by("row", row_hash()).alias("row")
    )
    return (
        deduplicated.join(copies_by_key, "key")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def pivot(
    probabilities: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one inclusion probability to 0 or 1, using one uniform draw per item."""
    masses = [
        probability * size
        for probability, size in zip(probabilities, sizes, strict=True)
    ]
    pending = None
    for current, draw in enumerate(draws):
        if not 0 < masses[current] < sizes[current]:
            continue
        if pending is None:
            pending = current
            continue
        total = masses[pending] + masses[current]
        lower = max(0.0, total - sizes[current])
        upper = min(total, sizes[pending])
        recipient, donor = (
            (pending, current)
            if draw * (upper - lower) < masses[pending] - lower
            else (current, pending)
        )
        masses[recipient] = min(total, sizes[recipient])
        masses[donor] = total - masses[recipient]
        pending = next(
            (i for i in (recipient, donor) if 0 < masses[i] < sizes[i]), None
        )
    return [
        mass / size if size else 0.0 for mass, size in zip(masses, sizes, strict=True)
    ]


def _run_pivotal_sampling(group: pa.Table) -> pa.Table:
    """Run pivotal sampling on one tree node, largest documents first so the undecided one tends to be small."""
    group = group.sort_by([("size", "descending"), ("ticket", "ascending")])
    draws = (mix64(group["ticket"].to_numpy().view(np.uint64)) >> 11) / 2.0**53
    probabilities = pivot(
        group["chance"].to_pylist(), group["size"].to_pylist(), draws.tolist()
    )
    return group.set_column(
        group.column_names.index("chance"),
        "chance",
        pa.array(probabilities, pa.float64()),
    )


def _document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("source")]

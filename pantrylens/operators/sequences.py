"""Mine frequent paths in sequences of any length by prefix projection (PrefixSpan; Pei et al., 2001).

A sequence supports a path if it contains the path's steps in order, with gaps allowed. Matching each step as early as
possible is sufficient, so only the suffix after the match is needed. Each pass extends all frequent paths by one step.

A sequence has one suffix per supported path, which adds up to far more data than the sequence itself. Short sequences
are therefore stored once, and each pass recomputes their suffixes as offsets by traversing the prefix tree of the
paths found so far (pseudo-projection).

A long sequence is never stored in a single row. It is split into blocks, and a stored suffix stops at the end of its
block; a next-block index locates each step's next occurrence after that. This distributes skewed sequences, such as
kiosk sessions, like any other rows. If the tree grows too large to send to every task, all sequences are processed
this way, and those with the same suffix are merged into one row.

Individual steps are only sorted into blocks. All counting and numbering runs on the far smaller set of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pantrylens.operators.ranking import with_row_number
from pantrylens.operators.sliced import Fold, sliced_window, spread, with_group_totals
from pantrylens.sources.scratch import (
    materialize,
    materialize_with_count,
    release,
    union_materialized,
)

_BLOCK_STEPS = 128
_BLOCKS_PER_SLICE = 4096

# Limits for prefix tree traversal: the maximum blocks per sequence and the maximum paths in the tree.
_MAX_TRAVERSED_BLOCKS = 16
_WALKED_PATHS = 100_000
_STEPS_PER_BATCH = 2**21

_SUFFIX_EXPR = "slice(rest, int(array_position(rest, code)) + 1, size(rest)) as rest"

# Maps a path's (length, id) to the (last code, id) of each of its frequent one-step extensions.
_PrefixTree = dict[tuple[int, int], list[tuple[int, int]]]


def find_frequent_paths(
    steps: DataFrame,
    order_by: Sequence[str],
    min_sequences: int,
    min_support: float = 0,
    support_col: str | None = None,
) -> DataFrame:
    """Return each frequent ``path`` with the number of ``sequences`` that support it.

    A path is frequent if it meets both the count ``min_sequences`` and the fraction ``min_support`` of all sequences.

    ``steps`` has one row per ``step`` of each ``sequence``, ordered by the ``order_by`` columns. The sort reads it
    twice, so it should be a scan or end in a shuffle. If given, ``support_col`` is added with the relative support.
    """
    blocks = _split_into_blocks(steps, order_by)
    observation = Observation()
    block_counts = (
        blocks.groupBy("sequence")
        .count()
        .observe(observation, F.count("*").alias("sequences"))
    )
    long_sequences = materialize(
        block_counts.filter(F.col("count") > _MAX_TRAVERSED_BLOCKS)
    )
    total_sequences = observation.get["sequences"]
    min_count = max(
        min_sequences, math.ceil(Fraction(str(min_support)) * total_sequences), 1
    )

    long_blocks = materialize(blocks.join(long_sequences, "sequence", "left_semi"))
    short_blocks = blocks.join(long_sequences, "sequence", "left_anti")
    codes = _build_step_codes(short_blocks, long_blocks, min_count)
    paths = _mine_paths_by_level(
        short_blocks, long_blocks, codes, min_count, _WALKED_PATHS
    )
    if paths is None:
        paths = _mine_paths_by_level(
            blocks.limit(0), blocks, codes, min_count, walked_paths=0
        )
    release(blocks, long_sequences, long_blocks)

    decoded = (
        paths.select(
            "id",
            F.size("path").alias("length"),
            "sequences",
            F.posexplode("path").alias("place", "code"),
        )
        .join(codes, "code")
        .groupBy("length", "id", "sequences")
        .agg(_collect_ordered("step", "place").alias("path"))
        .select("path", "sequences")
    )
    return (
        decoded.withColumn(support_col, F.col("sequences") / max(total_sequences, 1))
        if support_col
        else decoded
    )


def _mine_paths_by_level(
    traversed_blocks: DataFrame,
    projected_blocks: DataFrame,
    codes: DataFrame,
    min_sequences: int,
    walked_paths: int,
) -> DataFrame | None:
    """Mine the encoded frequent paths level by level.

    Suffixes are recomputed from the prefix tree for ``traversed_blocks`` and materialized for ``projected_blocks``.
    Return ``None`` if the tree exceeds ``walked_paths`` paths. A limit of 0 disables the tree.
    """
    encoded = _encode_steps(spread(traversed_blocks, "sequence"), codes).groupBy(
        "sequence"
    )
    encoded = encoded.agg(_collect_ordered("code", "block", "place").alias("codes"))
    sequence_counts = materialize(
        spread(encoded.groupBy("codes").agg(F.count("*").alias("sequences")), "codes")
    )
    blocks = _link_blocks(
        _encode_steps(projected_blocks, codes)
        .groupBy("sequence", "block")
        .agg(_collect_ordered("code", "place").alias("rest"))
    )
    next_blocks = materialize(_build_next_block_index(blocks))
    tree: _PrefixTree = {}
    path_count = 0

    paths = blocks.sparkSession.range(1).select(
        "id", F.array().cast("array<int>").alias("path")
    )
    suffixes = blocks.filter("block = first_block").selectExpr(
        "0L as id", "rest", "onward", "1L as sequences"
    )
    levels = []
    while True:
        in_block = suffixes.withColumn("code", F.explode(F.array_distinct("rest")))
        cross_block = (
            suffixes.withColumnRenamed("rest", "passed")
            .withColumnRenamed("onward", "origin")
            .join(next_blocks, "origin")
        )
        extensions = in_block.union(
            cross_block.filter("not array_contains(passed, code)").select(
                *in_block.columns
            )
        )
        paths, new_path_count = materialize_with_count(
            extensions.select("id", "code", "sequences")
            .union(
                _count_path_extensions(
                    sequence_counts, _prune_tree(tree, len(levels)), len(levels)
                )
            )
            .groupBy("id", "code")
            .agg(F.sum("sequences").alias("sequences"))
            .filter(F.col("sequences") >= min_sequences)
            .join(paths.select("id", "path"), "id")
            .selectExpr(
                "id as parent", "code", "array_append(path, code) as path", "sequences"
            )
            .withColumn("id", F.monotonically_increasing_id())
        )
        levels.append(paths)
        if not new_path_count:
            release(suffixes, next_blocks, blocks, sequence_counts)
            return union_materialized(*levels)
        if walked_paths:
            if (path_count := path_count + new_path_count) > walked_paths:
                release(suffixes, next_blocks, blocks, sequence_counts, *levels)
                return None
            for parent_id, code, path_id in paths.select(
                "parent", "code", "id"
            ).collect():
                tree.setdefault((len(levels) - 1, parent_id), []).append(
                    (code, path_id)
                )
        previous_suffixes = suffixes
        suffixes = materialize(
            extensions.withColumnRenamed("id", "parent")
            .join(paths.select("parent", "code", "id"), ["parent", "code"])
            .groupBy("id", F.expr(_SUFFIX_EXPR), "onward")
            .agg(F.sum("sequences").alias("sequences"))
            .filter("size(rest) > 0 or onward is not null")
        )
        release(previous_suffixes)


def _prune_tree(tree: _PrefixTree, length: int) -> _PrefixTree:
    """Keep only the branches that lead to a path of ``length`` steps. The others have no extensions left to count."""
    pruned: _PrefixTree = {}
    for (depth, path_id), children in sorted(tree.items(), reverse=True):
        if active_children := [
            (code, child)
            for code, child in children
            if depth + 1 == length or (depth + 1, child) in pruned
        ]:
            pruned[depth, path_id] = active_children
    return pruned


def _count_path_extensions(
    sequence_counts: DataFrame, tree: _PrefixTree, length: int
) -> DataFrame:
    """Return partial counts of the ``sequences`` that support each path ``id`` of this length extended by ``code``."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        steps = pc.list_flatten(batch["codes"]).to_numpy()
        sizes = pc.list_value_length(batch["codes"]).to_numpy()
        end_offsets = np.cumsum(sizes)
        weights = batch["sequences"].to_numpy()
        sort_indices = np.argsort(steps, kind="stable")
        runs = np.split(sort_indices, np.flatnonzero(np.diff(steps[sort_indices])) + 1)
        positions = {int(steps[run[0]]): np.append(run, len(steps)) for run in runs}

        def project(
            code: int, sequence_indices: np.ndarray, suffix_offsets: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            next_positions = positions[code][
                np.searchsorted(positions[code], suffix_offsets)
            ]
            has_match = next_positions < end_offsets[sequence_indices]
            return sequence_indices[has_match], next_positions[has_match] + 1

        counts = []
        stack = [(0, 0, list(positions), np.arange(len(batch)), end_offsets - sizes)]
        while stack:
            depth, path_id, candidate_codes, *state = stack.pop()
            if depth == length:
                counts += [
                    (path_id, code, weights[project(code, *state)[0]].sum())
                    for code in candidate_codes
                ]
            elif len(state[0]):
                # Only a step that is frequent after a path can be frequent after one of its extensions.
                children = {
                    code: child
                    for code, child in tree.get((depth, path_id), ())
                    if code in positions
                }
                stack += [
                    (depth + 1, child, children, *project(code, *state))
                    for code, child in children.items()
                ]
        counts = np.array(counts, np.int64).reshape(-1, 3)
        return pa.record_batch(
            list(counts[counts[:, 2] > 0].T), ["id", "code", "sequences"]
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_size = max(
                1, len(batch) * _STEPS_PER_BATCH // len(pc.list_flatten(batch["codes"]))
            )
            yield from (
                count_batch(batch.slice(start, chunk_size))
                for start in range(0, len(batch), chunk_size)
            )

    return sequence_counts.mapInArrow(
        process_batches, "id long, code long, sequences long"
    ).withColumn("code", F.col("code").cast("int"))


def _split_into_blocks(steps: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Split each ``sequence`` into blocks of ``steps``. ``block`` IDs increase along the sequence but may have gaps."""
    # Break ties by step so that positions are deterministic across task retries.
    sorted_steps = steps.orderBy("sequence", *order_by, "step").withColumn(
        "id", F.monotonically_increasing_id()
    )
    block_steps = sorted_steps.selectExpr(
        "sequence",
        "step",
        f"id div {_BLOCK_STEPS} as block",
        f"id % {_BLOCK_STEPS} as place",
    )
    return materialize(
        block_steps.groupBy("sequence", "block").agg(
            _collect_ordered("step", "place").alias("steps")
        )
    )


def _build_step_codes(
    short: DataFrame, long: DataFrame, min_sequences: int
) -> DataFrame:
    """Assign a ``code`` to each ``step`` that may reach ``min_sequences``. No other step can be in a frequent path.

    An upper bound is sufficient, so a short sequence is counted once for each of its few blocks, avoiding a shuffle.
    """
    step_cols = "sequence", F.explode(F.array_distinct("steps")).alias("step")
    occurrences = short.select(*step_cols).union(long.select(*step_cols).distinct())
    candidates = (
        occurrences.groupBy("step")
        .agg(F.count("sequence").alias("n"))
        .filter(F.col("n") >= min_sequences)
    )
    return with_row_number(candidates.select("step"), ["step"], "code").withColumn(
        "code", F.col("code").cast("int")
    )


def _encode_steps(blocks: DataFrame, codes: DataFrame) -> DataFrame:
    """Explode blocks into one row per step that has a ``code``, with its position in the block as ``place``."""
    return blocks.select(
        "sequence", "block", F.posexplode("steps").alias("place", "step")
    ).join(codes, "step")


def _collect_ordered(value_col: str, *order_by: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*order_by, value_col)))[value_col]


def _link_blocks(blocks: DataFrame) -> DataFrame:
    """Renumber each ``block`` consecutively. ``onward`` is the block's own ID, or null for a sequence's last block."""
    blocks = with_row_number(blocks, ["sequence", "block"], "block")
    with_bounds = with_group_totals(
        blocks, ["sequence"], first_block=F.min("block"), last_block=F.max("block")
    )
    return materialize(
        with_bounds.selectExpr(
            "block",
            "rest",
            "first_block",
            "if(block < last_block, block, null) as onward",
        )
    )


def _build_next_block_index(blocks: DataFrame) -> DataFrame:
    """Map each ``origin`` block and each ``code`` later in its sequence to the next block containing that code."""
    block_codes = blocks.filter("block > first_block").withColumn(
        "code", F.explode(F.array_distinct("rest"))
    )
    slice_id = F.expr(f"block div {_BLOCKS_PER_SLICE}")
    previous_block = {"previous": Fold(F.max, "block")}
    return (
        sliced_window(
            block_codes,
            ["first_block", "code"],
            slice_id,
            ["block"],
            before=previous_block,
        )
        .withColumn(
            "start",
            F.expr(
                f"explode(sequence(nvl(previous, first_block), block - 1, {_BLOCKS_PER_SLICE}))"
            ),
        )
        .withColumn(
            "origin",
            F.expr(
                f"explode(sequence(start, least(start + {_BLOCKS_PER_SLICE}, block) - 1))"
            ),
        )
        .select("origin", "code", "rest", "onward")
    )

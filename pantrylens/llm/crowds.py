"""Jaccard similarity self-join for a *crowd*: a large group of distinct sets that differ only in frequent tokens.

Templated pages are the typical case. All their tokens have long posting lists, so filtering on single tokens is no
better than an all-pairs comparison. Token combinations are more selective. Tokens that occur in nearly the same
sets, such as the shingles around one template variable, form a *bundle*, and bundles are globally ordered. Two
similar sets can skip only a few bundles before their first shared bundle, and only a few more before the second.
Each posting list is therefore split recursively on the next bundle its members could share, until it is small. A
pair is emitted from exactly one list: the one keyed by the first bundles that the pair actually shares.

Spark splits posting lists until they fit in a task, which then continues splitting locally. The matches do not
depend on how tokens are bundled. A list that splitting would not shrink is hash-partitioned into cells and compared
in tiles, one per pair of cells.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.arrays import (
    lookup_sorted,
    flat_lists,
    list_sums,
    lengths_to_offsets,
    get_parent_indices,
    get_list_positions,
    run_offsets,
)
from pantrylens.llm.shingles import CLASS_SHIFT
from pantrylens.sources.scratch import materialize, materialize_with_metrics

# MinHash signature length. Tokens form a bundle if the ids of the sets containing them have the same signature.
_NUM_SKETCHES = 4

# A set that would appear in more posting lists than this is cheaper to compare through its family.
_MAX_INITIAL_LISTS = 24

# Zero-weight bundle appended to every set. Its posting list holds the pairs that share no further bundles.
_END_SENTINEL = (1 << 63) - 1

_VALUES_PER_BATCH = 1 << 20
_TOKENS_PER_CELL = 1 << 20


def bundle_tokens(token_sets: DataFrame) -> DataFrame:
    """Group tokens into bundles and return the sets that benefit from indexing by bundle combinations.

    Adds the sorted ``bundles`` and ``left``, the number of tokens remaining from each bundle onwards.
    """
    postings = token_sets.select("id", F.explode("tokens").alias("token"))
    signature = F.xxhash64(
        *(F.min(F.xxhash64("id", F.lit(seed))) for seed in range(_NUM_SKETCHES))
    )
    frequency_class = F.shiftleft(F.shiftright("token", CLASS_SHIFT), CLASS_SHIFT)
    bundle_id = frequency_class + F.shiftrightunsigned(signature, 64 - CLASS_SHIFT)
    set_bundles = (
        postings.join(
            materialize(postings.groupBy("token").agg(bundle_id.alias("bundle"))),
            "token",
        )
        .groupBy("id", "bundle")
        .agg(F.count("*").alias("weight"))
        .withColumn(
            "left", F.expr("sum(weight) over (partition by id order by bundle desc)")
        )
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("bundle", "left"))).alias("parts"))
    )
    bundle_columns = {
        "bundles": F.array_append("parts.bundle", _END_SENTINEL),
        "left": F.array_append("parts.left", 0),
    }
    return (
        token_sets.join(set_bundles, "id")
        .filter(
            f"size(filter(parts.left, n -> n > size(tokens) - prefix_length)) <= {_MAX_INITIAL_LISTS}"
        )
        .withColumns(bundle_columns)
        .select("id", "size", "copies", "tokens", *bundle_columns)
    )


def crowd_answers(crowd: DataFrame, bar: Fraction, cell_members: int) -> DataFrame:
    """Find matches with Jaccard similarity of at least ``bar`` among the sets from :func:`bundle_tokens`.

    Returns rows per tile with a set's ``id``, its connected component label ``other`` and its match count ``links``.
    ``compared`` counts the pairs whose overlap was computed.
    """
    tiles = (
        _build_postings(crowd, bar, cell_members)
        .withColumn("cell", F.pmod(F.xxhash64("id"), "cells"))
        .join(crowd.drop("size"), "id")
        .withColumn("facing", F.expr("explode(sequence(0L, cells - 1))"))
        .withColumns(
            {"low": F.least("cell", "facing"), "high": F.greatest("cell", "facing")}
        )
    )

    def find_matches(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("id"), bar)

    return tiles.groupBy("list", "low", "high").applyInArrow(
        find_matches, "id long, other long, links long, compared long"
    )


def _build_postings(crowd: DataFrame, bar: Fraction, cell_members: int) -> DataFrame:
    """Split posting lists iteratively and return the members of each final ``list`` with its number of ``cells``.

    ``place`` is the index of a member's next bundle. Of the preceding bundles, ``skipped`` holds the unmatched ones,
    and ``matched`` counts the tokens in the rest.
    """
    cell_load = F.greatest(F.lit(1 / cell_members), F.size("tokens") / _TOKENS_PER_CELL)
    set_bundles = crowd.select("id", "bundles", "left", cell_load.alias("load"))
    min_size, num_members = crowd.agg(F.min("size"), F.count("*")).first()
    initial_state = {
        "list": 0,
        "place": 0,
        "matched": 0,
        "least": min_size,
        "members": num_members,
    }
    pending = crowd.select(
        "id",
        "size",
        *(F.lit(value).alias(name) for name, value in initial_state.items()),
    )
    pending = pending.withColumn("skipped", F.array().cast("array<long>"))
    threshold_sql = (
        f"{bar.numerator + bar.denominator} >= (size + least) * {bar.numerator}"
    )
    fanout = F.expr(
        f"size(filter(left, (n, at) -> at >= place and (matched + n) * {threshold_sql}))"
    )

    final_postings = []
    while True:
        postings = materialize(
            pending.join(set_bundles, "id")
            .withColumn("choices", fanout)
            .select(
                "*",
                F.posexplode(F.expr("slice(bundles, place + 1, choices)")).alias(
                    "skips", "bundle"
                ),
            )
            .selectExpr(
                *(
                    "id",
                    "size",
                    "load",
                    "members as before",
                    "choices - skips - 1 as slack",
                ),
                "xxhash64(list, bundle) as list",
                "place + skips + 1 as place",
                "matched + left[place + skips] - coalesce(get(left, place + skips + 1), 0) as matched",
                "concat(skipped, slice(bundles, place + 1, skips)) as skipped",
                f"bundle = {_END_SENTINEL} as ended",
            )
        )
        split_plan, metrics = materialize_with_metrics(
            _plan_list_splits(postings), splits=F.count_if("split")
        )
        final_postings.append(
            postings.join(
                split_plan.filter("not split").select("list", "cells"), "list"
            )
        )
        if not metrics["splits"]:
            return reduce(DataFrame.union, final_postings).drop(
                "load", "before", "slack"
            )
        pending = postings.drop("load").join(
            split_plan.filter("split").select("list", "least", "members"), "list"
        )


def _plan_list_splits(postings: DataFrame) -> DataFrame:
    """Set ``split`` for each posting list where splitting would replicate its members less than tiling would.

    The number of further splits needed to fit in one cell is estimated from how much the last split shrank the list.
    A member that can still skip s bundles then appears in about (s + splits)! / (s! splits!) lists.
    """
    list_stats = postings.groupBy("list").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least"),
        F.ceil(F.sum("load")).alias("cells"),
        F.avg("slack").alias("slack"),
        F.when(~F.max("ended"), F.max("before")).alias("before"),
    )
    num_splits_sql = (
        "int(least(ceil(try_divide(ln(cells), ln(before / members))), 1000))"
    )
    replication_sql = f"aggregate(sequence(1, greatest({num_splits_sql}, 1)), 1d, (ways, split) -> ways * (slack + split) / split)"
    should_split = F.expr(
        f"cells > 1 and (members < before) is true and {replication_sql} < cells"
    )
    return list_stats.filter("members > 1").withColumn("split", should_split)


def _search_tile(tile: pa.Table, bar: Fraction) -> pa.Table:
    """Compute match counts and connected components between two cells of a posting list, or within one cell."""
    ids, sizes, copies, cell, other_cell = (
        tile[name].to_numpy() for name in ("id", "size", "copies", "cell", "facing")
    )
    left, right = _candidates(tile, bar)
    left, right = (
        left[other_cell[left] == cell[right]],
        right[other_cell[left] == cell[right]],
    )
    overlaps = _compute_pair_overlaps(*flat_lists(tile["tokens"]), left, right)
    num_compared = np.bincount(left, minlength=len(ids))
    is_match = (
        overlaps * (bar.numerator + bar.denominator)
        >= (sizes[left] + sizes[right]) * bar.numerator
    )
    left, right = left[is_match], right[is_match]
    is_canonical_list = (
        _compute_pair_overlaps(*flat_lists(tile["skipped"]), left, right) == 0
    )
    src = np.concatenate([left[is_canonical_list], right[is_canonical_list]])
    dst = np.roll(src, len(src) // 2)
    components = np.arange(len(ids))
    while (components[src] != components[dst]).any():
        np.minimum.at(components, src, components[dst])
        components = components[components]
    num_matches = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    return pa.table(
        {
            "id": ids,
            "other": ids[components],
            "links": num_matches,
            "compared": num_compared,
        }
    ).filter(num_matches + num_compared > 0)


def _candidates(tile: pa.Table, bar: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Generate candidate row pairs by further splitting, falling back to all pairs if the cost budget is exceeded."""
    (bundles, offsets), (remaining, _) = flat_lists(tile["bundles"]), flat_lists(
        tile["left"]
    )
    sizes, matched, exhausted = (
        tile[name].to_numpy() for name in ("size", "matched", "ended")
    )
    bundle_codes = np.unique(bundles, return_inverse=True)[1]
    stride = remaining.max() + 1
    search_keys = get_parent_indices(offsets) * stride - remaining
    rows = np.arange(len(tile))
    list_ids = np.zeros(len(tile), np.int64)
    cursors = offsets[:-1] + tile["place"].to_numpy()
    budget = min(4 * len(tile) ** 2, _VALUES_PER_BATCH)
    pairs = [np.empty(0, np.int64)]
    while len(rows):
        list_offsets = run_offsets(list_ids)
        list_ids = get_parent_indices(list_offsets)
        list_sizes = np.diff(list_offsets)
        is_leaf = exhausted | (list_sizes[list_ids] <= 2)
        pair_counts = np.where(is_leaf, get_list_positions(list_offsets), 0)
        min_size_sums = (
            sizes[rows] + np.minimum.reduceat(sizes[rows], list_offsets[:-1])[list_ids]
        )
        overlap_needed = (
            -(-min_size_sums * bar.numerator // (bar.numerator + bar.denominator))
            - matched
        )
        prefix_ends = np.searchsorted(
            search_keys, rows * stride - overlap_needed.clip(0), "right"
        )
        fanout = np.where(is_leaf, 0, (prefix_ends - cursors).clip(0))
        if (budget := budget - pair_counts.sum() - fanout.sum()) < 0:
            return np.triu_indices(len(tile), 1)

        right = get_parent_indices(lengths_to_offsets(pair_counts))
        pairs.append(
            rows[
                list_offsets[list_ids[right]]
                + get_list_positions(lengths_to_offsets(pair_counts))
            ]
            * len(tile)
            + rows[right]
        )
        parents = get_parent_indices(lengths_to_offsets(fanout))
        bundle_indices = cursors[parents] + get_list_positions(
            lengths_to_offsets(fanout)
        )
        list_ids = list_ids[parents] * len(bundles) + bundle_codes[bundle_indices]
        order = np.argsort(list_ids, kind="stable")
        parents = parents[order]
        bundle_indices = bundle_indices[order]
        list_ids = list_ids[order]
        rows = rows[parents]
        cursors = bundle_indices + 1
        exhausted = bundles[bundle_indices] == _END_SENTINEL
        matched = (
            matched[parents]
            + remaining[bundle_indices]
            - remaining.take(cursors, mode="clip")
        )
    return np.divmod(np.unique(np.concatenate(pairs)), len(tile))


def _compute_pair_overlaps(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sorted lists.

    Uses binary search for a small number of pairs and matrix multiplication otherwise.
    """
    uniques, codes = np.unique(values, return_inverse=True)
    list_ids = get_parent_indices(offsets)
    lengths = np.diff(offsets)
    probe_offsets = lengths_to_offsets(lengths[left])
    if probe_offsets[-1] <= _VALUES_PER_BATCH:
        probe_codes = codes[
            offsets[left][get_parent_indices(probe_offsets)]
            + get_list_positions(probe_offsets)
        ]
        found, _ = lookup_sorted(
            list_ids * len(uniques) + codes,
            right[get_parent_indices(probe_offsets)] * len(uniques) + probe_codes,
        )
        return list_sums(found, probe_offsets).astype(np.int64)
    overlaps = np.zeros(len(left), np.int64)
    batch_size = max(1, _VALUES_PER_BATCH // len(lengths))
    for start in range(0, len(uniques), batch_size):
        in_batch = (codes >= start) & (codes < start + batch_size)
        matrix = np.zeros(
            (len(lengths), min(batch_size, len(uniques) - start)), np.float32
        )
        matrix[list_ids[in_batch], codes[in_batch] - start] = 1
        overlaps += (matrix @ matrix.T)[left, right].astype(np.int64)
    return overlaps

"""Exact Jaccard similarity join on word shingles, using relations between sets to avoid redundant comparisons.

The join is based on prefix filtering: with shingles globally ordered by ascending frequency, two similar sets must
share a token in their prefixes. It adds two optimizations (based on Wang, Qin, Lin, Zhang and Chang, 2017).

*Incremental overlap computation.* Each set is assigned to the group (``family``) of a highly similar, central set,
its pivot, and is delta-encoded against it. The overlap of two pivots is computed once, and the overlap of any two
members is derived from their deltas. Members whose distance to the pivot already determines the result are never
compared, so a large group of near-duplicates takes one index entry and mostly linear work.

*Block-level pruning of posting lists.* Each token's posting list of groups is split into blocks by set size and
token position. The later a shared token occurs, the smaller the possible overlap, so one check can prune a block.

Groups are compared in tiles of bounded size, which emit a link count and one edge per member instead of all pairs.
Sets distinguished only by token combinations, such as pages from the same template, are compared in ``crowds``.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.arrays import lookup_sorted, flat_lists, get_parent_indices
from pantrylens.llm.corpus import limit_arrow_batch_size, deduplicate_by_key
from pantrylens.llm.crowds import bundle_tokens, crowd_answers
from pantrylens.llm.shingles import profile_shingle_sets, find_shared_tokens
from pantrylens.operators.graphs import connected_components
from pantrylens.operators.sliced import with_group_totals
from pantrylens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_step,
    release,
)

Numbers = TypeVar("Numbers", Column, np.ndarray)

_BLOCK_ENTRIES = 256
_CROWDED_LIST = 64
_MAX_BANDS_PER_OCTAVE = 128
_CELL_TOKENS = 100_000
_TOKENS_PER_MATMUL = 2048


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    cell_members: int = 512,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and optionally ``n_links`` for each integer ``doc_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct ``width``-word
    shingles, or a single shingle of all its words if it has fewer. Two documents are linked if their Jaccard
    similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    ``n_links`` counts the other directly linked documents, including exact duplicates. Disabling ``count_links``
    reduces the number of comparisons. Each tile has about ``cell_members`` sets per side. Shingles are identified
    by a hash of at least 56 bits.

    Text that is null or has no words produces an empty set and no links. Rows are deduplicated by id, keeping the
    greatest text; rows with a null id are dropped. Texts are never truncated. Other columns are ignored, and empty
    input returns no rows.
    """
    bar = Fraction(str(threshold)).limit_denominator()
    if width < 1 or not 0 < bar <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        return _run_similarity_join(texts, width, bar, count_links, cell_members)


def _run_similarity_join(
    texts: DataFrame, width: int, bar: Fraction, count_links: bool, cell_members: int
) -> DataFrame:
    # Documents with identical sets form an equivalence class, represented downstream by its smallest id.
    profiles, metrics = materialize_with_metrics(
        profile_shingle_sets(texts, width), total=F.sum("size")
    )
    classes = materialize(
        profiles.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    shared_tokens = find_shared_tokens(
        texts, width, profiles, metrics["total"] or 0, classes.drop("fingerprint")
    )
    sets = materialize(_filter_candidate_sets(shared_tokens, bar))
    members = materialize_step(_assign_pivot_groups, sets, bar, count_links)
    tile_links = materialize_step(
        _compare_pivot_groups, members, sets, bar, cell_members
    )
    release(sets)
    class_components = materialize_step(
        _assign_class_components, classes, members, tile_links, count_links
    )
    release(classes, members, tile_links)

    columns = [
        F.col("size").alias("n_shingles"),
        F.coalesce("smallest", "id", "doc_id").alias("component_id"),
    ]
    if count_links:
        columns.append(
            F.expr("coalesce(copies - 1, 0) + coalesce(links, 0) as n_links")
        )
    return profiles.join(class_components, ["fingerprint", "size"], "left").select(
        "doc_id", *columns
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with the smallest id, per :func:`jaccard_join` component. Rows with a null id are all kept."""
    components = jaccard_join(docs, width, threshold, count_links=False)
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    docs = deduplicate_by_key(docs)
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def _meets_threshold(overlap: Numbers, size_sum: Numbers, bar: Fraction) -> Numbers:
    """Check whether sets with this overlap and total size meet the Jaccard threshold, in exact integer arithmetic."""
    return overlap * (bar.numerator + bar.denominator) >= size_sum * bar.numerator


def _reach(max_overlap_sql: str, bar: Fraction) -> Column:
    """Return the largest set size that can match a set of this ``size``, given an upper bound on their overlap."""
    return F.expr(
        f"({max_overlap_sql}) * {bar.numerator + bar.denominator} div {bar.numerator} - size"
    )


def _filter_candidate_sets(shared_tokens: DataFrame, bar: Fraction) -> DataFrame:
    """Keep the sets with enough shared tokens to possibly match, and add their ``prefix_length``.

    Also adds ``central``, a centrality score that increases with the document frequency of the set's shingles.
    """
    min_overlap = F.expr(
        f"(size * {bar.numerator} + {bar.denominator - 1}) div {bar.denominator}"
    )
    prefix_length = (F.size("tokens") - min_overlap + 1).cast("int")
    centrality = F.col("commonness") / F.col("size")
    return shared_tokens.withColumns(
        {"prefix_length": prefix_length, "central": centrality}
    ).filter("prefix_length > 0")


def _assign_pivot_groups(
    sets: DataFrame, bar: Fraction, count_links: bool
) -> DataFrame:
    """Assign each set a pivot group (``family``) and its ``missing`` and ``extra`` tokens relative to the pivot.

    The most central set in each of a set's posting lists is a candidate pivot. The most central candidate that is
    similar enough is selected, falling back to the set itself. ``settled`` members need no pairwise comparison:
    they are linked to the pivot and, when counting links, are close enough to it to form a clique.
    """
    prefix = F.slice("tokens", 1, "prefix_length")
    postings = sets.select("id", "central", F.explode(prefix).alias("token"))
    most_central_id = F.max_by("id", F.struct("central", "id"))
    token_pivots = postings.groupBy("token").agg(
        most_central_id.alias("family"), F.count("*").alias("n")
    )
    token_pivots = materialize(token_pivots.filter("n > 1").drop("n"))
    candidate_pivots = (
        postings.join(token_pivots, "token")
        .filter("id != family")
        .select("id", "family")
        .distinct()
    )

    pivots = sets.selectExpr(
        "id as family",
        "size as pivot_size",
        "tokens as pivot",
        "central as pivot_central",
    )
    pivot_delta = F.struct("family", "pivot_size", "missing", "extra")
    assignments = (
        candidate_pivots.join(sets.select("id", "tokens"), "id")
        .join(pivots, "family")
        .withColumns(
            {
                "missing": F.array_except("pivot", "tokens"),
                "extra": F.array_except("tokens", "pivot"),
            }
        )
        .filter("size(missing) + 2 * size(extra) <= size(tokens)")
        .groupBy("id")
        .agg(
            F.max_by(pivot_delta, F.struct("pivot_central", "family")).alias("relation")
        )
        .select("id", "relation.*")
    )

    overlap = F.col("shared") - F.size("extra")
    is_linked = F.coalesce(
        _meets_threshold(overlap, F.col("size") + F.col("pivot_size"), bar), F.lit(True)
    )
    in_clique = _meets_threshold(overlap - F.size("missing"), 2 * F.col("size"), bar)
    return (
        sets.select(
            "id",
            "size",
            "copies",
            F.size("tokens").cast("long").alias("shared"),
            prefix.alias("prefix"),
        )
        .join(assignments, "id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("missing", "extra")}
        )
        .withColumns({"family": F.coalesce("family", "id"), "linked": is_linked})
        .withColumn(
            "settled", F.col("linked") & in_clique if count_links else F.col("linked")
        )
    )


def _find_hot_sets(members: DataFrame) -> DataFrame:
    """Return the ``id`` of each pivot or unlinked member that has a prefix token with a long posting list.

    For non-pivot members, only tokens absent from the pivot are considered.
    """
    own_tokens = F.when(F.col("id") == F.col("family"), F.col("prefix")).otherwise(
        F.array_intersect("prefix", "extra")
    )
    postings = members.filter("id = family or not linked").select(
        "id", F.explode(own_tokens).alias("token")
    )
    hot_tokens = materialize(
        postings.groupBy("token").count().filter(F.col("count") > _CROWDED_LIST)
    )
    return postings.join(hot_tokens, "token", "semi").select("id").distinct()


def _find_candidate_group_pairs(members: DataFrame, bar: Fraction) -> DataFrame:
    """Return the group pairs (``family`` < ``other``) that pass the prefix and positional filters.

    ``crowded`` entries do not probe the index, so other entries match them regardless of group order.
    """
    max_match_size = _reach("shared - place", bar)
    position = F.expr("32 * (size - shared + place) div size")
    entries = materialize(
        members.select(
            "family",
            "crowded",
            "size",
            "shared",
            F.posexplode("prefix").alias("place", "token"),
        )
        .groupBy("token", "family", "crowded")
        .agg(
            F.min("size").alias("size"),
            F.max(max_match_size).alias("reach"),
            F.min(position).alias("position"),
        )
    )
    posting_counts = materialize(entries.groupBy("token").count().filter("count > 1"))
    salt = F.pmod(F.xxhash64("family"), F.ceil(F.col("count") / _BLOCK_ENTRIES))
    # Without the repartition, the groupBy would reuse the join's partitioning and keep a long posting list in one task.
    blocks = materialize(
        entries.join(posting_counts, "token")
        .withColumn("part", salt)
        .repartition("token", "part")
        .groupBy(
            "token",
            "part",
            "position",
            F.col("crowded").alias("of_crowd"),
            F.floor(16 * F.log2("size")),
        )
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.max("family").alias("last_family"),
            F.collect_list(F.struct("family", "size", "reach")).alias("entries"),
        )
        .select(
            "token", "of_crowd", "least_size", "most_reach", "last_family", "entries"
        )
    )

    def passes_filters(
        group_id: Column, size: Column, max_match_size: Column
    ) -> Column:
        should_compare = (group_id > F.col("family")) | F.col("of_crowd")
        return (
            should_compare
            & (size <= F.col("reach"))
            & (max_match_size >= F.col("size"))
        )

    candidates = F.filter(
        "entries",
        lambda entry: passes_filters(entry["family"], entry["size"], entry["reach"]),
    )
    return (
        entries.filter("not crowded")
        .join(blocks, "token")
        .filter(
            passes_filters(
                F.col("last_family"), F.col("least_size"), F.col("most_reach")
            )
        )
        .select("family", F.explode(candidates["family"]).alias("other"))
        .filter("family != other")
        .select(
            F.least("family", "other").alias("family"),
            F.greatest("family", "other").alias("other"),
        )
        .distinct()
    )


def _build_tiles(
    members: DataFrame,
    sets: DataFrame,
    pairs: DataFrame,
    bar: Fraction,
    cell_members: int,
) -> DataFrame:
    """Build the ``left`` and ``right`` cell pairs to compare, both between candidate groups and within each group.

    Each group is bucketed into bands by size and ``reach`` (the largest set size that can match), with finer bands
    for larger groups. Each band is split into cells of bounded size. A pair of bands is pruned if their sizes are
    incompatible, both are ``settled`` in the same group, or both are ``crowded``.
    """
    granularity = F.least(
        F.floor(2 * F.sqrt(F.col("count") / cell_members)), F.lit(_MAX_BANDS_PER_OCTAVE)
    )
    band = F.xxhash64(
        "settled",
        "crowded",
        *(F.floor(granularity * F.log2(name)) for name in ("size", "reach")),
    )
    members_with_counts = with_group_totals(members, ["family"], count=F.count("*"))
    banded = members_with_counts.withColumn("reach", _reach("shared", bar)).withColumn(
        "band", band
    )

    load = F.greatest(
        F.lit(1 / cell_members), (F.size("missing") + F.size("extra")) / _CELL_TOKENS
    )
    bands = materialize(
        banded.groupBy("family", "band", "settled", "crowded").agg(
            F.ceil(F.sum(load)).alias("cells"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
    )
    other_bands = bands.toDF("other", *(f"other_{name}" for name in bands.columns[1:]))
    same_band = "family = other and band = other_band"
    tiles = (
        pairs.union(
            bands.filter("not settled").selectExpr("family", "family").distinct()
        )
        .join(bands, "family")
        .join(other_bands, "other")
        .filter(
            "size <= other_reach and other_size <= reach and not (crowded and other_crowded)"
        )
        .filter(
            "family != other or (band <= other_band and not (settled and other_settled))"
        )
        .withColumn("cell", F.expr("explode(sequence(0, cells - 1))"))
        .repartition("family", "band", "cell", "other", "other_band")
        .withColumn(
            "other_cell",
            F.expr(f"explode(sequence(if({same_band}, cell, 0), other_cells - 1))"),
        )
    )
    left_keys = ["family", "band", "cell"]
    right_keys = ["other", "other_band", "other_cell"]
    cells = (
        banded.join(bands.select("family", "band", "cells"), ["family", "band"])
        .withColumn("cell", F.pmod(F.xxhash64("id"), "cells"))
        .repartition(*left_keys)
        .groupBy(*left_keys)
        .agg(
            F.collect_list(F.struct("id", "size", "copies", "missing", "extra")).alias(
                "members"
            )
        )
        .join(sets.selectExpr("id as family", "tokens as pivot"), "family")
        .select(*left_keys, F.struct("pivot", "members"))
    )
    return (
        tiles.join(cells.toDF(*left_keys, "left"), left_keys)
        .join(cells.toDF(*right_keys, "right"), right_keys)
        .select(
            "left", "right", F.expr(f"{same_band} and cell = other_cell as mirrored")
        )
    )


class _Cell(NamedTuple):
    """A subset of one pivot group, with flattened deltas: ``sign`` adds or removes ``token`` for member ``owner``."""

    pivot: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    token: np.ndarray
    owner: np.ndarray
    sign: np.ndarray


def _read_cell(cell: pa.StructScalar) -> _Cell:
    ids, sizes, copies, *deltas = cell["members"].values.flatten()
    (missing, missing_offsets), (extra, extra_offsets) = map(flat_lists, deltas)
    return _Cell(
        *(column.to_numpy() for column in (cell["pivot"].values, ids, sizes, copies)),
        token=np.concatenate([missing, extra]),
        owner=np.concatenate(
            [get_parent_indices(missing_offsets), get_parent_indices(extra_offsets)]
        ),
        sign=np.repeat([-1, 1], [len(missing), len(extra)]),
    )


def _compute_overlaps(left: _Cell, right: _Cell) -> np.ndarray:
    """Compute pairwise member overlaps as the pivots' overlap plus delta-pivot and delta-delta corrections."""

    def compute_correction(cell: _Cell, pivot: np.ndarray) -> np.ndarray:
        return np.bincount(
            cell.owner, cell.sign * lookup_sorted(pivot, cell.token)[0], len(cell.ids)
        )

    def build_sign_matrix(cell: _Cell, tokens: np.ndarray) -> np.ndarray:
        found, columns = lookup_sorted(tokens, cell.token)
        matrix = np.zeros((len(cell.ids), len(tokens)), np.float32)
        matrix[cell.owner[found], columns] = cell.sign[found]
        return matrix

    pivot_overlap = lookup_sorted(left.pivot, right.pivot)[0].sum()
    overlaps = (
        pivot_overlap
        + compute_correction(left, right.pivot)[:, None]
        + compute_correction(right, left.pivot)
    )
    common_tokens = np.intersect1d(left.token, right.token)
    for start in range(0, len(common_tokens), _TOKENS_PER_MATMUL):
        tokens = common_tokens[start : start + _TOKENS_PER_MATMUL]
        overlaps = (
            overlaps
            + build_sign_matrix(left, tokens) @ build_sign_matrix(right, tokens).T
        )
    return overlaps.astype(np.int64)


def _find_tile_links(
    left: _Cell, right: _Cell, is_self_join: bool, bar: Fraction
) -> np.ndarray:
    """Return each linked member's id, the smallest id in its tile-local component, and its link count in the tile."""
    same_id = left.ids[:, None] == right.ids
    is_linked = (
        _meets_threshold(
            _compute_overlaps(left, right), left.sizes[:, None] + right.sizes, bar
        )
        & ~same_id
    )
    rows, columns = np.nonzero(is_linked | same_id)
    left_min_ids = left.ids.copy()
    right_min_ids = right.ids.copy()
    while (left_min_ids[rows] != right_min_ids[columns]).any():
        np.minimum.at(left_min_ids, rows, right_min_ids[columns])
        np.minimum.at(right_min_ids, columns, left_min_ids[rows])
    sides = [
        (left.ids, left_min_ids, is_linked @ right.copies),
        (right.ids, right_min_ids, left.copies @ is_linked),
    ]
    results = np.hstack(sides[:1] if is_self_join else sides)
    return results[:, results[2] > 0]


def _compare_pivot_groups(
    members: DataFrame, sets: DataFrame, bar: Fraction, cell_members: int
) -> DataFrame:
    """Return ``id``, ``other`` and ``links`` for all unpruned tiles (see :func:`_find_tile_links`) and hot sets."""
    hot_sets, num_hot = materialize_with_count(_find_hot_sets(members))
    if num_hot:
        hot_sets, num_hot = materialize_with_count(
            bundle_tokens(sets.join(hot_sets, "id", "semi"))
        )
    if num_hot:
        flags = hot_sets.select("id", F.lit(True).alias("crowded"))
        members = materialize(
            members.join(flags, "id", "left").fillna(False, "crowded")
        )
    else:
        members = members.withColumn("crowded", F.lit(False))
    tile_links = _compare(
        _build_tiles(
            members, sets, _find_candidate_group_pairs(members, bar), bar, cell_members
        ),
        bar,
    )
    return (
        tile_links.union(crowd_answers(hot_sets, bar, cell_members).drop("compared"))
        if num_hot
        else tile_links
    )


def _compare(tiles: DataFrame, bar: Fraction) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_links = [
                _find_tile_links(
                    _read_cell(left), _read_cell(right), is_self_join.as_py(), bar
                )
                for left, right, is_self_join in zip(*batch.columns, strict=True)
            ]
            yield pa.record_batch(
                list(np.hstack(tile_links)), names=["id", "other", "links"]
            )

    return tiles.mapInArrow(compare_tiles, "id long, other long, links long")


def _assign_class_components(
    classes: DataFrame, members: DataFrame, answers: DataFrame, count_links: bool
) -> DataFrame:
    """Label each linked class with the ``smallest`` id in its component and, optionally, its ``links`` count."""
    edges = (
        members.filter("linked")
        .select("id", "family")
        .union(answers.select("id", "other"))
        .toDF("a", "b")
    )
    labeled = classes.join(_find_component_min_ids(edges), "id", "left")
    return (
        labeled.join(_count_class_links(members, answers), "id", "left")
        if count_links
        else labeled
    )


def _find_component_min_ids(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return components.join(min_ids, "component").selectExpr("node as id", "smallest")


def _count_class_links(members: DataFrame, answers: DataFrame) -> DataFrame:
    """Count each class's linked documents in other classes, summing tile links and its ``settled`` clique's links."""
    clique_members = members.filter("settled")
    clique_sizes = materialize(
        clique_members.groupBy("family").agg(F.sum("copies").alias("clique"))
    )
    clique_links = clique_members.join(clique_sizes, "family").selectExpr(
        "id", "clique - copies as links"
    )
    return (
        clique_links.unionByName(answers.drop("other"))
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )

"""Exact hard-negative mining using one ranked candidate list per anchor cluster (based on Abuzaid et al., 2019).

Anchors are clustered by direction. If all members are within angle b of the centroid and a candidate x is at angle
c from it, the score of any member a with x is at most |a| |x| cos(max(c - b, 0)). Each cluster sorts the candidates
by this upper bound once, then scans them in batches, with one matrix multiplication per batch. The search for a
member terminates early once the bound shows that no remaining candidate can enter its top k.

Candidates are hash-partitioned into shards and anchors into blocks, both of bounded size. Each task searches one
shard for the clusters of one block, and Spark merges the small partial results. Scores are exact integers.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pantrylens.functions import prevent_filter_pushdown
from pantrylens.llm.arrays import (
    flat_lists,
    get_parent_indices,
    get_list_positions,
    run_offsets,
)
from pantrylens.llm.corpus import deduplicate_by_key
from pantrylens.operators.ranking import top_per_group
from pantrylens.sources.scratch import materialize, materialize_with_metrics

_LONG = np.iinfo(np.int64)
_FLOAT64_EXACT_LIMIT = 2**52

# Angles are reduced by more than the worst-case rounding error, so an upper bound is never underestimated.
_ANGLE_TOLERANCE = 1e-6

_KMEANS_ITERATIONS = 5
_FIRST_STEP, _LONGEST_STEP = 64, 4096


class VectorBatch(NamedTuple):
    """A task-local batch of vectors: ids, integer-encoded labels, and a matrix with one vector per row."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray

    def take(self, indices: np.ndarray) -> VectorBatch:
        """Return the rows at the given indices."""
        return VectorBatch(
            self.ids[indices], self.labels[indices], self.matrix[indices]
        )


def quantize_vectors(
    vectors: DataFrame,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Quantize each component x to floor(scale * x), returning ``id``, ``label`` and an integer ``vector``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    values = F.col(vector_col).cast("array<double>")
    return vectors.filter(
        F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    ).select(
        F.col(id_col).alias("id"),
        F.col(label_col).alias("label"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("vector"),
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[float, float] = (0.5, 0.95),
    cluster_size: int = 64,
    values_per_task: int = 1_000_000,
) -> DataFrame:
    """Mine training triplets from ``vectors``, which has an integer ``id``, a ``label`` and an integer ``vector``.

    Rows are ranked by descending inner product with the anchor, with ties broken by the smaller id. For each row
    matching ``is_anchor``, select the top ``positives`` other rows with the same label. For each positive, select
    the top ``negatives`` rows with a different label that score within ``band``, given as fractions of the
    positive's score. This keeps negatives hard while excluding likely mislabeled positives. The result has
    ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component are dropped. Rows are deduplicated by id, keeping the greatest
    vector. Shorter vectors, including empty ones, are zero-padded, and scores are clamped to the int64 range. A
    positive with a negative score has an empty band. Other columns are ignored, and empty input returns no rows.
    ``cluster_size`` and ``values_per_task`` only affect performance.
    """
    low, high = (Fraction(str(ratio)).limit_denominator() for ratio in band)
    if min(positives, negatives, cluster_size) < 1 or not 0 <= low < high <= 1:
        raise ValueError(
            "the counts must be positive, and the band must be a range within 0 to 1"
        )
    non_null = vectors.filter(
        "id is not null and label is not null and forall(vector, x -> x is not null)"
    )
    vector = F.col("vector").cast("array<long>")
    valid = non_null.select(
        F.col("id").cast("long"), "label", vector, is_anchor.alias("anchor")
    )
    valid, metrics = materialize_with_metrics(
        deduplicate_by_key(valid, "id", "vector"), load=F.sum(F.size("vector") + 1)
    )
    candidates = valid.drop("anchor")
    anchors = valid.filter("anchor").drop("anchor")

    def search(queries: DataFrame, pool: Column, same_label: bool, k: int) -> DataFrame:
        inputs = (
            df.withColumn("pool", prevent_filter_pushdown(pool))
            for df in (queries, candidates)
        )
        return _top_k_per_band(*inputs, same_label, k, cluster_size, values_per_task)

    # Positives share the anchor's label, so each anchor only needs to search the pool that its label hashes to.
    label_bucket = F.pmod(
        F.xxhash64("label"), F.lit(math.ceil((metrics["load"] or 1) / values_per_task))
    )
    unbounded_band = {
        "lows": F.array(F.lit(_LONG.min)),
        "highs": F.array(F.lit(_LONG.max)),
    }
    top_positives = materialize(
        search(
            anchors.withColumns(unbounded_band), label_bucket, True, positives
        ).selectExpr(
            "anchor_id",
            "rank - 1 as band",
            "id as positive_id",
            "score as positive_score",
        )
    )

    score_sql = "cast(positive_score as decimal(20, 0))"
    band_limits = F.struct(
        "band",
        F.expr(
            f"({score_sql} * {low.numerator} + {low.denominator - 1}) div {low.denominator} as low"
        ),
        F.expr(f"({score_sql} * {high.numerator}) div {high.denominator} as high"),
    )
    bands = (
        top_positives.filter("positive_score >= 0")
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.sort_array(F.collect_list(band_limits)).alias("bands"))
        .selectExpr("id", "bands.low as lows", "bands.high as highs")
    )
    top_negatives = search(anchors.join(bands, "id"), F.lit(0), False, negatives)
    return top_negatives.join(top_positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id as negative_id",
        "positive_score",
        "score as negative_score",
    )


def rank_candidates_by_bound(
    members: np.ndarray, directions: np.ndarray, norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a cluster's candidate indices and their descending score upper bounds for a unit-norm member."""
    unit_vectors, member_norms = normalize_rows(members)
    (centroid,), _ = normalize_rows(unit_vectors.sum(axis=0, keepdims=True))
    radius = _compute_angles(unit_vectors[member_norms > 0], centroid).max(initial=0)
    bounds = norms * (
        np.cos(
            np.maximum(
                _compute_angles(directions, centroid) - radius - _ANGLE_TOLERANCE, 0
            )
        )
        + _ANGLE_TOLERANCE
    )
    order = np.argsort(-bounds, kind="stable")
    return order, bounds[order]


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero vectors stay zero."""
    matrix = np.asarray(matrix, float)
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms


def cluster_by_direction(matrix: np.ndarray, cluster_size: int) -> np.ndarray:
    """Assign each row a cluster id using spherical k-means, splitting clusters larger than twice ``cluster_size``."""
    unit_vectors, _ = normalize_rows(matrix)
    centroids = unit_vectors[::cluster_size]
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.array_split(
            unit_vectors, math.ceil(len(unit_vectors) / _LONGEST_STEP)
        )
        assignments = np.concatenate(
            [np.argmax(batch @ centroids.T, axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, unit_vectors)
        centroids, _ = normalize_rows(sums)
    order = np.lexsort(
        (-np.einsum("ij,ij->i", unit_vectors, centroids[assignments]), assignments)
    )
    cluster_ids = np.empty(len(unit_vectors), np.int64)
    cluster_ids[order] = np.cumsum(
        get_list_positions(run_offsets(assignments[order])) % (2 * cluster_size) == 0
    )
    return cluster_ids


def search_candidates(
    members: VectorBatch,
    band_limits: tuple[np.ndarray, np.ndarray],
    candidates: VectorBatch,
    ranking: tuple[np.ndarray, np.ndarray],
    same_label: bool,
    k: int,
) -> tuple[np.ndarray, int]:
    """Find the top ``k`` candidates per cluster member and band, scanning in :func:`rank_candidates_by_bound` order.

    ``band_limits`` holds the minimum and maximum scores, indexed by member and band. Returns the anchor ids, bands,
    candidate ids and scores of the matches, along with the number of scores computed.
    """
    (lows, highs), (order, bounds) = band_limits, ranking
    thresholds = lows.copy()
    norms = normalize_rows(members.matrix)[1]
    top_k = np.empty((4, 0), np.int64)
    start, batch_size, num_scored = 0, _FIRST_STEP, 0
    while start < len(order):
        # A tied score can still win on id, so a member stays active until the bound is below all its thresholds.
        active = np.flatnonzero(
            np.maximum(norms * bounds[start], _LONG.min) >= thresholds.min(axis=1)
        )
        if not len(active):
            break
        batch = candidates.take(order[start : start + batch_size])
        scores = members.matrix[active] @ batch.matrix.T
        scores = (
            scores.clip(_LONG.min, _LONG.max) if scores.dtype == object else scores
        ).astype(np.int64)
        eligible = (members.labels[active, None] == batch.labels) == same_label
        row, column = np.nonzero(
            eligible & (scores >= thresholds[active].min(axis=1, keepdims=True))
        )
        member, score = active[row], scores[row, column]
        hit, band = np.nonzero(
            (score[:, None] >= thresholds[member]) & (score[:, None] <= highs[member])
        )

        top_k = np.hstack(
            [top_k, [member[hit], band, batch.ids[column[hit]], score[hit]]]
        )
        top_k = top_k[:, np.lexsort((top_k[2], ~top_k[3], top_k[1], top_k[0]))]
        ranks = get_list_positions(
            run_offsets(top_k[0] * thresholds.shape[1] + top_k[1])
        )
        kth_best = top_k[:, ranks == k - 1]
        thresholds[kth_best[0], kth_best[1]] = kth_best[3]
        top_k = top_k[:, ranks < k]
        start = start + batch_size
        batch_size = min(2 * batch_size, _LONGEST_STEP)
        num_scored = num_scored + scores.size
    return np.vstack([members.ids[top_k[0]], top_k[1:]]), num_scored


def _compute_angles(directions: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centroid, -1, 1))


def _top_k_per_band(
    anchors: DataFrame,
    candidates: DataFrame,
    same_label: bool,
    k: int,
    cluster_size: int,
    values_per_task: int,
) -> DataFrame:
    """Rank the top ``k`` candidates in the same ``pool`` per ``anchor_id`` and ``band`` (``lows`` to ``highs``)."""

    def compute_partition_counts(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("pool").agg(
            F.ceil(F.sum(F.size("vector") + 1) / values_per_task).alias(output_col)
        )

    def assign_clusters(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        return block.append_column(
            "cluster",
            pa.array(cluster_by_direction(_pad_lists(block["vector"]), cluster_size)),
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, same_label, k)

    pools = materialize(
        compute_partition_counts(anchors, "blocks").join(
            compute_partition_counts(candidates, "shards"), "pool"
        )
    )
    blocks = anchors.join(pools, "pool").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")
    )
    schema = StructType(list(blocks.schema)).add("cluster", "long")
    blocks = materialize(
        blocks.groupBy("pool", "block").applyInArrow(assign_clusters, schema)
    )
    shards = candidates.join(pools, "pool").withColumn(
        "shard", F.pmod(F.xxhash64("id"), "shards")
    )
    tile_keys = "pool", "block", "shard"
    matches = (
        blocks.withColumn("shard", F.expr("explode(sequence(0L, shards - 1))"))
        .groupBy(*tile_keys)
        .cogroup(
            shards.withColumn(
                "block", F.expr("explode(sequence(0L, blocks - 1))")
            ).groupBy(*tile_keys)
        )
        .applyInArrow(search_tile, "anchor_id long, band long, id long, score long")
    )
    return top_per_group(
        matches, ["anchor_id", "band"], [F.desc("score"), "id"], k, "rank"
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, same_label: bool, k: int
) -> pa.Table:
    matches = [np.empty((4, 0), np.int64)]
    if len(block) and len(shard):
        block = block.sort_by("cluster")
        anchors, candidates = _read_vectors(block, shard.sort_by("id"))
        lows = _pad_lists(block["lows"], _LONG.max)
        highs = _pad_lists(block["highs"], _LONG.min)
        directions, norms = normalize_rows(candidates.matrix)
        for indices in np.split(
            np.arange(len(block)), run_offsets(block["cluster"].to_numpy())[1:-1]
        ):
            members = anchors.take(indices)
            ranking = rank_candidates_by_bound(members.matrix, directions, norms)
            # An anchor can match itself in a same-label search, so fetch one extra result.
            top_k, _ = search_candidates(
                members,
                (lows[indices], highs[indices]),
                candidates,
                ranking,
                same_label,
                k + same_label,
            )
            matches.append(top_k[:, top_k[0] != top_k[2]])
    return pa.table(
        list(np.hstack(matches)), names=["anchor_id", "band", "id", "score"]
    )


def _read_vectors(block: pa.Table, shard: pa.Table) -> tuple[VectorBatch, VectorBatch]:
    """Read both tables padded to the same dimension, as float64 if all scores stay exact and Python ints otherwise."""
    columns = ["id", "label", "vector"]
    combined = pa.concat_tables(
        [block.select(columns), shard.select(columns)], promote_options="permissive"
    )
    matrix = _pad_lists(combined["vector"])
    doubles = matrix.astype(float)
    exact_matrix = (
        doubles
        if np.einsum("ij,ij->i", doubles, doubles).max() < _FLOAT64_EXACT_LIMIT
        else matrix.astype(object)
    )
    batch = VectorBatch(
        combined["id"].to_numpy(),
        combined["label"].combine_chunks().dictionary_encode().indices.to_numpy(),
        exact_matrix,
    )
    return batch.take(np.arange(len(block))), batch.take(
        np.arange(len(block), len(combined))
    )


def _pad_lists(lists: pa.ChunkedArray, fill_value: int = 0) -> np.ndarray:
    values, offsets = flat_lists(lists)
    matrix = np.full(
        (len(lists), np.diff(offsets).max(initial=1)), fill_value, np.int64
    )
    matrix[get_parent_indices(offsets), get_list_positions(offsets)] = values
    return matrix

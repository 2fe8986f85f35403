"""Exact top-k inner product search with term-at-a-time scoring.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task scores one block
against one shard, building an inverted index of the shard with a posting list per term. For each query term, the
weighted postings are scatter-added into dense score arrays. A partial selection finds each query's top rows in the
shard, and Spark merges the results. Weights are integers, so scores are exact and independent of summation order.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.llm.arrays import (
    flat_lists,
    list_sums,
    get_parent_indices,
    get_list_positions,
    run_offsets,
)
from pantrylens.llm.corpus import deduplicate_by_key
from pantrylens.sources.scratch import materialize_with_metrics

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]

# Number of scores accumulated at once, sized to fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 17

# All rows are replicated once per query block, so blocks are several times larger than shards.
_SHARDS_PER_BLOCK = 8
_LONG = np.iinfo(np.int64)


def quantize(
    vectors: DataFrame,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Convert dense vectors to sparse rows of ``id``, ``terms`` and ``weights``, quantising x to floor(scale * x).

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    values = F.col(vector_col).cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    dense = vectors.filter(is_finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("dense"),
    )
    terms = F.array_compact(
        F.transform("dense", lambda weight, term: F.when(weight != 0, term))
    )
    return dense.select(
        "id", terms.alias("terms"), F.array_remove("dense", 0).alias("weights")
    )


def top_k(
    queries: DataFrame, rows: DataFrame, k: int, postings_per_task: int = 250_000
) -> DataFrame:
    """Return up to ``k`` top rows per query as ``query_id``, ``rank``, ``id`` and ``score``, excluding self-matches.

    Both inputs need an integer ``id``, distinct integer ``terms`` and one integer per term in ``weights``. Ties are
    broken by ascending id. Rows that share no term with a query score 0 and are still ranked, and scores are clamped
    to the int64 range. Malformed rows and rows containing a null are dropped, and the rest are deduplicated by id.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_blocks = _assign_partitions(
        queries, "block", _SHARDS_PER_BLOCK * postings_per_task
    )
    rows, n_shards = _assign_partitions(rows, "shard", postings_per_task)

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("id"), k)

    candidates = (
        queries.withColumn("shard", _explode_partition_ids(n_shards))
        .groupBy("block", "shard")
        .cogroup(
            rows.withColumn("block", _explode_partition_ids(n_blocks)).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(search_cogroup, "query_id long, id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _assign_partitions(
    df: DataFrame, part_col: str, postings_per_part: int
) -> tuple[DataFrame, int]:
    """Hash valid rows into partitions of about ``postings_per_part`` postings; return them and the partition count."""
    df = df.select(F.col("id").cast("long"), "terms", "weights").dropna()
    df, metrics = materialize_with_metrics(df, load=F.sum(F.size("terms") + 1))
    n_valid = F.least(
        F.size(F.array_distinct(F.array_compact("terms"))),
        F.size(F.array_compact("weights")),
    )
    df = df.filter(n_valid == F.greatest(F.size("terms"), F.size("weights")))
    n_parts = math.ceil((metrics["load"] or 1) / postings_per_part)
    return (
        deduplicate_by_key(df, "id", "weights").withColumn(
            part_col, F.pmod(F.xxhash64("id"), F.lit(n_parts))
        ),
        n_parts,
    )


def _explode_partition_ids(n_parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_parts - 1)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows of ``shard`` for each query in ``block``. The shard must be sorted by id."""
    ids = shard["id"].to_numpy()
    dtype = _choose_score_dtype(block, shard)
    postings = _build_inverted_index(shard, dtype)
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(ids)))
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(block) if len(ids) else 0, batch_size):
        queries = block.slice(start, batch_size)
        scores = np.zeros((len(queries), len(ids)), dtype)
        for term, (query_idx, query_weights) in _build_inverted_index(
            queries, dtype
        ).items():
            if term in postings:
                row_idx, weights = postings[term]
                both_sparse = isinstance(query_idx, np.ndarray) and isinstance(
                    row_idx, np.ndarray
                )
                scores[query_idx[:, None] if both_sparse else query_idx, row_idx] += (
                    query_weights[:, None] * weights
                )
        if dtype is object:
            scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        results.append(_select_top_k(scores, queries["id"].to_numpy(), ids, k))
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])


def _choose_score_dtype(block: pa.Table, shard: pa.Table) -> type:
    """Return the narrowest integer type that holds every score for these rows without overflow."""
    query_weights, offsets = flat_lists(block["weights"])
    max_weight = np.abs(flat_lists(shard["weights"])[0].astype(float)).max(initial=1)
    bound = (
        list_sums(np.abs(query_weights.astype(float)), offsets).max(initial=1)
        * max_weight
    )
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


def _build_inverted_index(rows: pa.Table, dtype: type) -> Postings:
    """Map each term to its row indices and weights. Terms in over half the rows use a full slice and dense weights."""
    terms, offsets = flat_lists(rows["terms"])
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    row_idx = get_parent_indices(offsets)[order]
    weights = flat_lists(rows["weights"])[0][order].astype(dtype)
    term_offsets = run_offsets(terms)
    postings: Postings = {}
    for term, start, end in zip(
        terms[term_offsets[:-1]].tolist(),
        term_offsets[:-1],
        term_offsets[1:],
        strict=True,
    ):
        if 2 * (end - start) > len(rows):
            dense_weights = np.zeros(len(rows), dtype)
            dense_weights[row_idx[start:end]] = weights[start:end]
            postings[term] = slice(None), dense_weights
        else:
            postings[term] = row_idx[start:end], weights[start:end]
    return postings


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the query ids, row ids and scores of each query's top ``k`` rows.

    The score threshold admits one extra candidate to allow for dropping the self-match.
    """
    kth = max(0, len(ids) - k - 1)
    query_idx, row_idx = np.nonzero(
        scores >= np.partition(scores, kth, axis=1)[:, kth, None]
    )
    not_self = query_ids[query_idx] != ids[row_idx]
    query_idx = query_idx[not_self]
    row_idx = row_idx[not_self]
    order = np.lexsort((~scores[query_idx, row_idx], query_idx))
    top = order[get_list_positions(run_offsets(query_idx)) < k]
    return np.stack(
        [
            query_ids[query_idx[top]],
            ids[row_idx[top]],
            scores[query_idx[top], row_idx[top]],
        ]
    )

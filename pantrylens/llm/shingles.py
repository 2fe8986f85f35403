"""Represent documents as sets of hashed word shingles, keeping only the shingles shared with another document.

A shingle unique to one document cannot appear in any intersection, so a similarity join only needs it to count
towards the set size. Shingles are shuffled as packed arrays, one per text batch and bucket, instead of one row each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pantrylens.llm.arrays import (
    GOLDEN_GAMMA,
    to_arrow_lists,
    lookup_sorted,
    list_sums,
    lengths_to_offsets,
    get_parent_indices,
    get_list_positions,
    run_offsets,
    mix64,
    encode_texts,
    hash_words,
)

# A token packs a shingle's frequency class into the top byte, above 56 bits of its hash, so tokens sort rarest first.
CLASS_SHIFT = 56

_SHINGLES_PER_BUCKET = 1_000_000
_BUCKETS_PER_TASK = 6
_PACKED_SCHEMA = "bucket long, values binary, ids binary"

# A shingle is hot if its counts that reach the batch threshold sum to the global one. The hot list is broadcast.
_BATCH_HOT_THRESHOLD = 4
_GLOBAL_HOT_THRESHOLD = 256
_MAX_HOT_SHINGLES = 1 << 16


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text offsets.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    word_hashes, word_offsets = hash_words(*encode_texts(texts))
    word_counts = np.diff(word_offsets)
    padded = np.zeros(len(word_hashes) + width * len(word_counts), np.uint64)
    padded[np.arange(len(word_hashes)) + width * get_parent_indices(word_offsets)] = (
        word_hashes
    )
    rolling_hashes = padded.copy()
    for step in range(1, width):
        rolling_hashes[:-step] = rolling_hashes[:-step] * GOLDEN_GAMMA + padded[step:]

    offsets = lengths_to_offsets(np.maximum(word_counts - width + 1, word_counts > 0))
    text_starts = word_offsets[:-1] + width * np.arange(len(word_counts))
    shingles = mix64(
        rolling_hashes[
            np.repeat(text_starts, np.diff(offsets)) + get_list_positions(offsets)
        ]
    )
    _sort_lists_in_place(shingles, offsets)
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_idx = np.flatnonzero(is_first)
    return shingles[distinct_idx[:-1]], np.searchsorted(distinct_idx, offsets)


def profile_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``size`` and a 128-bit ``fingerprint`` of the shingle set for each ``doc_id``.

    The first row of each batch also lists the batch's ``repeated`` shingles, with their document counts in ``holders``.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = build_shingle_sets(batch["text"], width)
            digests = [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets.tolist())
            ]
            shingles.sort()
            runs = run_offsets(shingles)
            repeated = np.flatnonzero(np.diff(runs) >= _BATCH_HOT_THRESHOLD)
            first_row_offsets = np.minimum(np.arange(len(offsets)), 1) * len(repeated)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": np.diff(offsets),
                    "fingerprint": pa.array(digests, pa.binary()),
                    "repeated": to_arrow_lists(
                        shingles[runs[repeated]].view(np.int64), first_row_offsets
                    ),
                    "holders": to_arrow_lists(
                        np.diff(runs)[repeated], first_row_offsets
                    ),
                }
            )

    schema = "doc_id long, size long, fingerprint binary, repeated array<long>, holders array<long>"
    return texts.mapInArrow(profile_batches, schema)


def find_shared_tokens(
    texts: DataFrame,
    width: int,
    profiles: DataFrame,
    total_size: int,
    targets: DataFrame,
) -> DataFrame:
    """Add to each row of ``targets`` the sorted ``tokens`` of the shingles its ``id`` shares with another document.

    ``commonness`` is the sum of their frequency classes. Shingles are counted in buckets of bounded size, then the
    shared ones are repartitioned by document id into the same number of buckets. Hot shingles are known to be shared,
    so they are spread evenly over all buckets to avoid skew and take their class from the counts in ``profiles``.
    """
    num_buckets = max(1, math.ceil(total_size / _SHINGLES_PER_BUCKET))
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(profiles)
    )

    def get_doc_buckets(ids: np.ndarray) -> np.ndarray:
        return (mix64(ids.view(np.uint64)) % num_buckets).view(np.int64)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shingles, ids in _iter_shingle_batches(batches, width):
            bucket = shingles % num_buckets
            hot_idx = _find_shingle_positions(hot_broadcast.value[0], shingles)
            bucket[hot_idx] = get_doc_buckets(ids[hot_idx])
            yield _pack_buckets(bucket, shingles, ids)

    def build_shared_tokens(packed: pa.Table) -> pa.Table:
        shingles, ids = _unpack_buckets(packed)
        doc_freqs = _compute_document_frequencies(shingles, *hot_broadcast.value)
        is_shared = doc_freqs > 1
        freq_classes = (3 * np.log2(doc_freqs[is_shared])).astype(np.uint64)
        tokens = freq_classes << CLASS_SHIFT | shingles[is_shared] >> 64 - CLASS_SHIFT
        return pa.table(
            _pack_buckets(get_doc_buckets(ids[is_shared]), tokens, ids[is_shared])
        )

    def attach_tokens(rows: pa.Table, packed: pa.Table) -> pa.Table:
        rows = rows.drop_columns("bucket").sort_by("id")
        tokens, ids = _unpack_buckets(packed)
        is_target, row_idx = lookup_sorted(rows["id"].to_numpy(), ids)
        tokens = tokens[is_target][np.argsort(row_idx, kind="stable")].view(np.int64)
        offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(rows)))
        _sort_lists_in_place(tokens, offsets)
        commonness = pa.array(list_sums(tokens >> CLASS_SHIFT, offsets))
        return rows.append_column(
            "tokens", to_arrow_lists(tokens, offsets)
        ).append_column("commonness", commonness)

    @F.arrow_udf("long")
    def doc_bucket_udf(ids: pa.Array) -> pa.Array:
        return pa.array(get_doc_buckets(ids.to_numpy()))

    def group_by_bucket(df: DataFrame) -> GroupedData:
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = max(
            min(shuffle_partitions, num_buckets),
            math.ceil(num_buckets / _BUCKETS_PER_TASK),
        )
        return df.repartition(num_partitions, "bucket").groupBy("bucket")

    shared_tokens = group_by_bucket(
        texts.mapInArrow(partition_shingles, _PACKED_SCHEMA)
    ).applyInArrow(build_shared_tokens, _PACKED_SCHEMA)
    schema = (
        targets.schema.toNullable().toDDL() + ", tokens array<long>, commonness double"
    )
    bucketed_targets = targets.withColumn("bucket", doc_bucket_udf("id"))
    return (
        group_by_bucket(bucketed_targets)
        .cogroup(group_by_bucket(shared_tokens))
        .applyInArrow(attach_tokens, schema)
    )


def _sort_lists_in_place(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def _pack_buckets(
    bucket: np.ndarray, values: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Pack the values and their document ids into binary columns, with one row per bucket."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    runs = run_offsets(bucket[order])
    byte_offsets = pa.py_buffer((8 * runs).astype(np.int32))

    def to_binary(array: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(), len(runs) - 1, [None, byte_offsets, pa.py_buffer(array[order])]
        )

    return pa.record_batch(
        {
            "bucket": bucket[order[runs[:-1]]].view(np.int64),
            "values": to_binary(values),
            "ids": to_binary(ids),
        }
    )


def _unpack_buckets(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, ids = (b"".join(packed[name].to_pylist()) for name in ("values", "ids"))
    return np.frombuffer(values, np.uint64), np.frombuffer(ids, np.int64)


def _find_hot_shingles(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and a lower bound on each one's document frequency."""
    top_rows = (
        profiles.select(F.inline(F.arrays_zip("repeated", "holders")))
        .groupBy("repeated")
        .agg(F.sum("holders").alias("holders"))
        .filter(F.col("holders") >= _GLOBAL_HOT_THRESHOLD)
        .orderBy(F.desc("holders"), "repeated")
        .take(_MAX_HOT_SHINGLES)
    )
    shingles, doc_freqs = np.array(top_rows, np.int64).reshape(-1, 2).T
    order = np.argsort(shingles.astype(np.uint64))
    return shingles[order].astype(np.uint64), doc_freqs[order]


def _iter_shingle_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of shingles and document ids, combining several input batches at a time."""
    shingles, ids = [], []
    for batch in batches:
        values, offsets = build_shingle_sets(batch["text"], width)
        shingles.append(values)
        ids.append(np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets)))
        if 2 * sum(map(len, ids)) >= _SHINGLES_PER_BUCKET:
            yield np.concatenate(shingles), np.concatenate(ids)
            shingles, ids = [], []
    if any(map(len, ids)):
        yield np.concatenate(shingles), np.concatenate(ids)


def _find_shingle_positions(
    sorted_keys: np.ndarray, shingles: np.ndarray
) -> np.ndarray:
    """Return the indices of the ``shingles`` that appear in the small array ``sorted_keys``.

    A prefilter on the leading hash bits avoids the binary search for most shingles.
    """
    prefix_filter = np.zeros(1 << 20, bool)
    prefix_filter[sorted_keys >> 44] = True
    candidate_idx = np.flatnonzero(prefix_filter[shingles >> 44])
    return candidate_idx[lookup_sorted(sorted_keys, shingles[candidate_idx])[0]]


def _compute_document_frequencies(
    shingles: np.ndarray, hot_shingles: np.ndarray, hot_freqs: np.ndarray
) -> np.ndarray:
    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    doc_freqs = np.empty(len(shingles), np.int64)
    doc_freqs[order] = np.repeat(counts, counts)
    hot_idx = _find_shingle_positions(hot_shingles, shingles)
    doc_freqs[hot_idx] = hot_freqs[np.searchsorted(hot_shingles, shingles[hot_idx])]
    return doc_freqs

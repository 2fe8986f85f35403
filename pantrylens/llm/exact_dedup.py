"""Exact deduplication with a two-pass Bloom filter.

The first pass hashes each text to one bit of a distributed filter that scales with the corpus. A bit set more than
once indicates a possible duplicate and is added to a second, much smaller filter, which is broadcast. The second
pass shuffles only the rows that match the broadcast filter and compares them by SHA-256; all other rows are known
to be unique and skip the shuffle.

The broadcast filter uses about two bytes per duplicated text, capped at ``max_filter_bytes``. Hitting the cap
increases the false positive rate, and therefore the shuffle size, but does not change the result.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.arrays import to_arrow_lists, flat_lists, run_offsets
from pantrylens.llm.corpus import row_hash, text_or_empty, row_struct
from pantrylens.sources.scratch import materialize, materialize_with_count, release

MAX_FILTER_BYTES = 128 << 20

_BITS_PER_ROW = 512
_SLICE_BITS = 1 << 27
_DUPLICATES_PER_WORD = 4
_NUM_PROBES = 6

# Matches any run of ASCII whitespace that is not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def text_digest(text: Column | str = "text") -> Column:
    """Return the SHA-256 of the normalized text as lowercase hex."""
    return F.sha2(
        F.regexp_replace(text_or_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def find_duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Group exact duplicates and return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Each group keeps its smallest ``doc_id``; a null id is kept only if the group has no other. Rows with the same
    id and text count as one document. Null text is treated as empty, and texts are never truncated. Other columns
    are ignored, and empty input returns no rows.
    """
    digests, num_rows = materialize_with_count(
        docs.select("doc_id", text_digest().alias("text_sha256"))
    )
    is_candidate = build_duplicate_bloom_filter(digests, num_rows, max_filter_bytes)(
        F.col("text_sha256")
    )
    unique = digests.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )

    candidates = materialize(digests.filter(is_candidate).distinct())
    groups = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    grouped = candidates.join(materialize(groups), "text_sha256")
    return unique.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_copies(docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Deduplicate by text, keeping the row :func:`find_duplicate_groups` would select, with all columns unchanged.

    Ties between rows with the same id and normalized text are broken by the smallest hash of all columns.
    """
    digests, num_rows = materialize_with_count(
        docs.select(text_digest().alias("text_sha256"))
    )
    is_candidate = build_duplicate_bloom_filter(digests, num_rows, max_filter_bytes)(
        text_digest()
    )
    release(digests)

    doc_id = F.col("row.doc_id")
    first_row = F.min_by("row", F.struct(doc_id.isNull(), doc_id, row_hash())).alias(
        "row"
    )
    deduped = (
        docs.filter(is_candidate)
        .select(text_digest().alias("digest"), row_struct())
        .groupBy("digest")
        .agg(first_row)
    )
    return docs.filter(~is_candidate).union(deduped.select("row.*"))


def build_duplicate_bloom_filter(
    digests: DataFrame, num_rows: int, max_bytes: int
) -> Callable[[Column], Column]:
    """Build a predicate matching every duplicated ``text_sha256`` among ``num_rows`` rows, with few false positives.

    The broadcast filter is blocked: all probes for a hash fall in one 64-bit word, so a lookup reads only that word.
    """

    def bit_index(digest: Column) -> Column:
        return F.pmod(F.xxhash64(digest), F.lit(_BITS_PER_ROW * max(num_rows, 1)))

    collisions, num_collisions = materialize_with_count(
        _find_colliding_bits(
            digests.select(bit_index(F.col("text_sha256")).alias("bit"))
        )
    )
    words = np.zeros(
        max(1, min(max_bytes // 8, num_collisions // _DUPLICATES_PER_WORD)), np.int64
    )

    def get_word_and_mask(bit: Column) -> tuple[Column, Column]:
        flags = (
            F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(bit, F.lit(n)))
            for n in range(_NUM_PROBES)
        )
        return F.pmod(F.xxhash64(bit), F.lit(len(words))), reduce(
            lambda mask, flag: mask.bitwiseOR(flag), flags
        )

    word_index, mask = get_word_and_mask(F.col("bit"))
    word_masks = (
        collisions.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("mask"))
        .toArrow()
    )
    words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    broadcast_filter = digests.sparkSession.sparkContext.broadcast(words)
    release(collisions)

    @F.arrow_udf("boolean")
    def might_contain(word_index: pa.Array, mask: pa.Array) -> pa.Array:
        return pa.array(
            mask.to_numpy() & ~broadcast_filter.value[word_index.to_numpy()] == 0
        )

    return lambda digest: might_contain(*get_word_and_mask(bit_index(digest)))


def _find_colliding_bits(bits: DataFrame) -> DataFrame:
    """Return each ``bit`` that is set more than once. Tasks build partial filters, which are merged by slice."""

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique_bits, counts = np.unique(batch["bit"].to_numpy(), return_counts=True)
            slices, positions = np.divmod(
                np.repeat(unique_bits, np.minimum(counts, 2)), _SLICE_BITS
            )
            offsets = run_offsets(slices)
            yield pa.record_batch(
                {
                    "slice": slices[offsets[:-1]],
                    "places": to_arrow_lists(positions.astype(np.int32), offsets),
                }
            )

    def merge_partial_filters(partials: pa.Table) -> pa.Table:
        positions, counts = np.unique(
            flat_lists(partials["places"])[0], return_counts=True
        )
        return pa.table(
            {
                "bit": positions[counts > 1].astype(np.int64)
                + partials["slice"][0].as_py() * _SLICE_BITS
            }
        )

    return (
        bits.mapInArrow(build_partial_filters, "slice long, places array<int>")
        .groupBy("slice")
        .applyInArrow(merge_partial_filters, "bit long")
    )

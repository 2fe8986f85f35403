"""Importance resampling of a corpus towards a target distribution, using hashed word n-grams (Xie et al., 2023).

A regex pre-tokeniser from the ``tokenizers`` library finds word offsets and needs no training. Each feature is an
n-gram of consecutive words, hashed to a bucket by CRC. Comparing the target and corpus histograms gives each bucket
a log ratio. A document's weight is the sum of its features' log ratios: its log importance, scaled by 1000. Adding
Gumbel noise and taking the top scores samples without replacement.

Texts are tokenised once and never shuffled. Their packed bucket ids are materialised in an intermediate table until
the histogram of the whole corpus is available.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from pantrylens.llm.arrays import lengths_to_offsets, get_list_positions, encode_texts
from pantrylens.llm.corpus import (
    limit_arrow_batch_size,
    deduplicate_by_key,
    text_or_empty,
)
from pantrylens.operators.ranking import with_row_number
from pantrylens.sources.scratch import materialize, release

# Every ASCII character except digits and lowercase letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

# The pre-tokeniser needs a few hundred bytes per word, so long texts are processed in chunks that end at a separator.
_CHUNK_BYTES = 1 << 14
_CHUNK_END_PATTERN = re.compile(_SEPARATOR_PATTERN.encode() + rb"|\Z")

_CRC_TABLE = ~np.array(
    [crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)
_LONG_WORD_BYTES = 48

_MAX_BUCKETS = 1 << 22


def build_pre_tokenizer() -> Split:
    """Build the pre-tokeniser that splits lowercased text into words."""
    return Split(Regex(f"{_SEPARATOR_PATTERN}+"), behavior="removed")


def find_word_offsets(lowercased: bytes, pre_tokenizer: Split) -> np.ndarray:
    """Return one row of (start, end) byte offsets per word, with the end exclusive."""
    offsets, start = [np.empty(0, np.int64)], 0
    while start < len(lowercased):
        end = _CHUNK_END_PATTERN.search(lowercased, start + _CHUNK_BYTES).end()
        chunk = PreTokenizedString(lowercased[start:end].decode())
        pre_tokenizer.pre_tokenize(chunk)
        spans = map(itemgetter(1), chunk.get_splits(offset_type="byte"))
        offsets.append(start + np.fromiter(chain.from_iterable(spans), np.int64))
        start = end
    return np.concatenate(offsets).reshape(-1, 2)


def hash_ngrams(
    texts: pa.Array, pre_tokenizer: Split, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the CRCs of all n-grams of up to ``longest`` words, per-text offsets into them, and word counts.

    Each n-gram's CRC extends that of its (n-1)-word prefix, so the n-gram strings are never built.
    """
    data, text_offsets = encode_texts(texts)
    lowercased = data.tobytes().lower()
    starts, ends = find_word_offsets(lowercased, pre_tokenizer).T
    offsets = np.searchsorted(starts, text_offsets)

    ngram_crcs = np.empty((len(starts), longest), np.uint32)
    prefix_crcs = np.zeros(len(starts), np.uint32)
    for prefix_length in range(longest):
        ngram_crcs[:, prefix_length] = _extend_crcs(
            prefix_crcs, np.frombuffer(lowercased, np.uint8), starts, ends
        )
        prefix_crcs = ~_update_crc_registers(
            ~np.roll(ngram_crcs[:, prefix_length], 1), np.uint8(ord(" "))
        )
    within_text = get_list_positions(offsets)[:, None] >= np.arange(longest)
    return (
        ngram_crcs[within_text],
        lengths_to_offsets(np.minimum(get_list_positions(offsets) + 1, longest))[
            offsets
        ],
        np.diff(offsets),
    )


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log ratio of target to corpus probability, scaled by 1000 and rounded down.

    Add-one smoothing is applied to both histograms.
    """
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64
    )


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, longest: int = 3, buckets: int = 10_000
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and the importance ``weight`` for each row of ``docs``.

    Both ``docs`` and ``target`` need a ``text`` column, which is never truncated. After lowercasing A-Z, words are
    runs of ASCII digits, ASCII letters and non-ASCII characters. Features are all n-grams of 1 to ``longest`` words.

    A null, empty or wordless text has no features and weight 0. Duplicate rows and rows with a null id are counted
    and returned like any other. An empty target is treated as the uniform distribution, and an empty corpus returns
    no rows. Other columns are ignored.
    """
    if longest < 1 or not 1 <= buckets <= _MAX_BUCKETS:
        raise ValueError(
            f"longest must be positive, and buckets from 1 to {_MAX_BUCKETS}"
        )
    dtype = np.min_scalar_type(buckets - 1)
    with limit_arrow_batch_size(docs.sparkSession):
        features = materialize(
            _extract_features(docs.select("doc_id", "text"), longest, buckets)
        )
        target_features = _extract_features(
            target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets
        )
        log_ratios = compute_bucket_log_ratios(
            _compute_histogram(features, buckets),
            _compute_histogram(target_features, buckets),
        )

        @F.arrow_udf("long")
        def weight_udf(packed: pa.Array) -> pa.Array:
            return pa.array(
                [
                    log_ratios[np.frombuffer(row, dtype)].sum()
                    for row in packed.to_pylist()
                ],
                pa.int64(),
            )

        n_features = F.expr(f"octet_length(buckets) div {dtype.itemsize} as n_features")
        weights = materialize(
            features.select(
                "doc_id", "n_words", n_features, weight_udf("buckets").alias("weight")
            )
        )
    release(features)
    return weights


def draw(
    weights: DataFrame, share: float = 0.05, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add a ``score`` with Gumbel noise to every row, and a ``rank`` to the sampled rows.

    ``weights`` is the output of :func:`compute_importance_weights`. Among rows with at least ``min_words`` words, the
    top ``share`` by score is sampled, rounded down. Ties are broken by ascending id, nulls last. The noise depends
    only on ``seed`` and the id, so reruns are deterministic; a null id is hashed as an empty string. Duplicate rows
    are ranked separately. Ranks come from a distributed sort.
    """
    fraction = Fraction(str(share))
    if not 0 <= fraction <= 1:
        raise ValueError("share must be from 0 to 1")
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), text_or_empty(F.col("doc_id").cast("string"))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = weights.withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    )

    eligible = F.col("n_words") >= min_words
    sample_size = math.floor(fraction * weights.filter(eligible).count())
    ranked = with_row_number(
        scored,
        [eligible.desc(), F.desc("score"), F.asc_nulls_last("doc_id"), "n_words"],
        "rank",
    )
    return ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return the documents sampled by :func:`draw`, with all their columns.

    Rows are deduplicated by id, keeping the greatest text. Rows with a null id are dropped.
    """
    docs = deduplicate_by_key(docs.filter(F.col("doc_id").isNotNull()))
    sampled_ids = materialize(
        draw(compute_importance_weights(docs, target), share, min_words, seed)
        .dropna()
        .select("doc_id")
    )
    return docs.join(sampled_ids, docs["doc_id"] == sampled_ids["doc_id"], "semi")


def _update_crc_registers(registers: np.ndarray, data: np.ndarray) -> np.ndarray:
    return _CRC_TABLE[registers.astype(np.uint8) ^ data] ^ registers >> 8


def _extend_crcs(
    crcs: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute ``crc32(data[start:end], crc)`` vectorised over all words, one byte position at a time."""
    lengths = np.minimum(ends - starts, _LONG_WORD_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    registers = ~crcs[order]
    sorted_starts = starts[order]
    for offset, n_done in enumerate(np.cumsum(np.bincount(lengths))[:-1]):
        registers[n_done:] = _update_crc_registers(
            registers[n_done:], data[sorted_starts[n_done:] + offset]
        )
    extended_crcs = np.empty_like(crcs)
    extended_crcs[order] = ~registers
    for word_idx in np.flatnonzero(lengths == _LONG_WORD_BYTES):
        extended_crcs[word_idx] = crc32(
            data[starts[word_idx] : ends[word_idx]], crcs[word_idx]
        )
    return extended_crcs


def _extract_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and feature ``buckets``, packed in the smallest dtype that fits."""
    dtype = np.min_scalar_type(buckets - 1)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = build_pre_tokenizer()
        for batch in batches:
            hashes, offsets, word_counts = hash_ngrams(
                batch["text"], pre_tokenizer, longest
            )
            packed = [
                row.tobytes()
                for row in np.split((hashes % buckets).astype(dtype), offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": word_counts,
                    "buckets": pa.array(packed),
                }
            )

    schema = (
        StructType([texts.schema["doc_id"]])
        .add("n_words", "long")
        .add("buckets", "binary")
        .toNullable()
    )
    return texts.withColumn("text", F.make_valid_utf8(text_or_empty())).mapInArrow(
        featurize_batches, schema
    )


def _compute_histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """Count the features in each bucket. Each task emits at most one count per bucket, regardless of input size."""
    dtype = np.min_scalar_type(buckets - 1)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            counts += np.bincount(
                np.frombuffer(b"".join(batch["buckets"].to_pylist()), dtype),
                minlength=buckets,
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
        )

    partial_counts = features.select("buckets").mapInArrow(
        count_features, "bucket long, features long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    histogram = np.zeros(buckets, np.int64)
    histogram[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
    return histogram

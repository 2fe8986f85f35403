"""A quality classifier: ordinal regression with a cumulative logit link on hashed text features.

All grades share one weight vector, which maps a text to a latent score s. Ordered thresholds divide that scale
into grades: the probability of a grade above the j-th is sigmoid(s - threshold j). This yields an expected grade
for ranking and a tail probability for filtering.

The features are the relative frequencies of a text's words, byte trigrams and word repeat distances, hashed into
a fixed number of buckets. Scoring reads each text once, in full, and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.arrays import (
    to_arrow_lists,
    flat_lists,
    list_sums,
    get_parent_indices,
    get_list_positions,
    encode_texts,
    chunk_texts,
    hash_words,
)
from pantrylens.llm.corpus import (
    MAX_SAMPLE_BYTES,
    limit_arrow_batch_size,
    sample_labelled_docs,
)
from pantrylens.llm.optimize import minimize, sigmoid

_BUCKET_BITS = 16
_TRIGRAM_BUCKET_OFFSET = 1 << _BUCKET_BITS
_REPEAT_BUCKET_OFFSET = 2 << _BUCKET_BITS
_NUM_BUCKETS = _REPEAT_BUCKET_OFFSET + 128

# Smoothing terms added to the frequency denominators, so very short texts carry little signal.
_PRIOR_WORDS = 10
_PRIOR_BYTES = 60

# Features are divided by their RMS frequency plus this constant, which keeps the weights of rare features small.
_SHARE_FLOOR = 0.05

_ROWS_PER_BATCH = 100


@dataclass(frozen=True)
class QualityModel:
    """A fitted model with ascending ``grades``, thresholds between adjacent grades, and one weight per bucket."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def tail_probability(self, latent: Column, min_grade: float) -> Column:
        """Return P(grade >= ``min_grade``). A model fitted without ratings returns 1, so it rejects nothing."""
        num_below = sum(grade < min_grade for grade in self.grades)
        if num_below in (0, len(self.grades)):
            return F.lit(float(num_below == 0))
        return 1 / (1 + F.exp(self.thresholds[num_below - 1] - latent))

    def expected_grade(self, latent: Column) -> Column:
        """Return the probability-weighted mean grade, or null if the model was fitted without ratings."""
        expected = F.lit(self.grades[0] if self.grades else None).cast("double")
        for previous_grade, grade in zip(self.grades, self.grades[1:]):
            expected += (grade - previous_grade) * self.tail_probability(latent, grade)
        return expected


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "quality",
    max_rows: int = 5000,
    ridge: float = 0.02,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Fit a model to the numeric column ``grade_col`` of ``ratings``, using at most ``max_rows`` rated documents.

    Fewer are used if their total text size exceeds ``max_bytes``. Null grades are ignored. If all ratings are equal,
    the model predicts that grade for every text. With no ratings, it rejects nothing.
    """
    sample = sample_labelled_docs(
        docs,
        ratings.select("doc_id", F.col(grade_col).cast("double")),
        grade_col,
        max_rows,
        max_bytes,
    )
    schema = "doc_id long, label double, buckets array<int>, shares array<float>"
    features = sample.withColumn("doc_id", F.xxhash64("doc_id")).mapInArrow(
        _to_sparse_rows, schema
    )
    with limit_arrow_batch_size(docs.sparkSession):
        model = _fit_model(features.toArrow().sort_by("doc_id"), ridge)
    pa.default_memory_pool().release_unused()
    return model


def _fit_model(table: pa.Table, ridge: float) -> QualityModel:
    pa.default_memory_pool().release_unused()
    grades, ranks = np.unique(table["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            tuple(grades.tolist()), (), np.zeros(_NUM_BUCKETS, np.float32)
        )
    blocks = [
        (*flat_lists(batch["buckets"]), flat_lists(batch["shares"])[0])
        for batch in table.to_batches(_ROWS_PER_BATCH)
    ]
    weights, thresholds = _fit_cumulative_link(blocks, ranks, ridge)
    return QualityModel(
        tuple(grades.tolist()), tuple(thresholds.tolist()), weights.astype(np.float32)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and a ``kept`` flag for each row.

    A row is kept if P(grade >= ``min_grade``) is at least ``min_probability``. Null text is treated as empty and
    graded by the thresholds alone. Texts are never truncated. Duplicate rows and null ids are scored normally.
    Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", _latent_score(docs, model).alias("latent"))
    tail_probability = model.tail_probability(F.col("latent"), min_grade)
    return scored.select(
        "doc_id",
        model.expected_grade(F.col("latent")).alias("expected_grade"),
        tail_probability.alias("tail_probability"),
        (tail_probability >= min_probability).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as ``kept``, with all columns unchanged."""
    return docs.filter(
        model.tail_probability(_latent_score(docs, model), min_grade) >= min_probability
    )


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each feature type, yield per-occurrence buckets, per-text offsets and per-text normalisation factors."""
    data, offsets = encode_texts(texts)
    word_hashes, word_offsets = hash_words(data, offsets)
    word_scale = 1 / (np.diff(word_offsets) + _PRIOR_WORDS)
    yield (word_hashes >> 64 - _BUCKET_BITS).astype(np.int32), word_offsets, word_scale
    yield _REPEAT_BUCKET_OFFSET + _encode_word_repeats(
        word_hashes, word_offsets
    ), word_offsets, word_scale

    # One trigram is centred on each byte; the space after each text serves only as padding.
    padded = np.pad(data, 1, constant_values=32).astype(np.uint32)
    trigrams = np.delete(
        padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:], offsets[1:] - 1
    )
    buckets = (trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).view(
        np.int32
    ) + _TRIGRAM_BUCKET_OFFSET
    offsets = offsets - np.arange(len(offsets))
    yield buckets, offsets, 1 / (np.diff(offsets) + _PRIOR_BYTES)


def _encode_word_repeats(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each word's repetition pattern as a small integer.

    The code combines the log-scale distance to the word's previous occurrence in the same text with a flag for
    whether the preceding word repeats at the same distance.
    """
    sorted_keys = np.sort(
        word_hashes << 32 | np.arange(len(word_hashes), dtype=np.uint64)
    )
    distances = np.zeros(len(word_hashes), np.int64)
    distances[sorted_keys[1:] & 0xFFFFFFFF] = np.minimum(np.diff(sorted_keys), 1 << 32)
    distances[distances > get_list_positions(offsets)] = 0
    continues_repeat = (np.diff(distances, prepend=0) == 0) & (distances > 0)
    return 2 * np.frexp(distances)[1] + continues_repeat


def _latent_score(docs: DataFrame, model: QualityModel) -> Column:
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_texts(texts: pa.Array) -> np.ndarray:
        return sum(
            list_sums(weights.value[buckets], offsets) * scale
            for buckets, offsets, scale in _extract_features(texts)
        )

    @F.arrow_udf("double")
    def latent_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([score_texts(chunk) for chunk in chunk_texts(texts)])
        )

    return latent_score("text")


def _to_sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat_indices, frequencies = [], []
        for buckets, offsets, scale in _extract_features(batch["text"]):
            unique_indices, counts = np.unique(
                get_parent_indices(offsets) * _NUM_BUCKETS + buckets, return_counts=True
            )
            flat_indices.append(unique_indices)
            frequencies.append(counts * scale[unique_indices // _NUM_BUCKETS])
        order = np.argsort(np.concatenate(flat_indices), kind="stable")
        row_indices, buckets = np.divmod(
            np.concatenate(flat_indices)[order], _NUM_BUCKETS
        )
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        yield (
            batch.select(["doc_id", "label"])
            .append_column("buckets", to_arrow_lists(buckets.astype(np.int32), offsets))
            .append_column(
                "shares",
                to_arrow_lists(
                    np.concatenate(frequencies)[order].astype(np.float32), offsets
                ),
            )
        )


def _fit_cumulative_link(
    blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
    ranks: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood on sparse rows with grades 0, 1, ...

    Rows are processed in blocks of buckets, offsets and frequencies to limit memory use.
    The parameters are the scaled weights, the first threshold, and the log gaps between consecutive thresholds.
    """
    sum_squares = sum(
        np.bincount(buckets, frequencies**2, _NUM_BUCKETS)
        for buckets, _, frequencies in blocks
    )
    scale = 1 / (np.sqrt(sum_squares / len(ranks)) + _SHARE_FLOOR)
    num_grades = ranks.max() + 1

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:_NUM_BUCKETS], np.cumsum(
            [params[_NUM_BUCKETS], *np.exp(params[_NUM_BUCKETS + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scaled_weights = (weights * scale).astype(np.float32)
        block_scores = [
            list_sums(scaled_weights[buckets] * frequencies, offsets)
            for buckets, offsets, frequencies in blocks
        ]
        latent = np.concatenate(block_scores)
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        upper = sigmoid(cutpoints[ranks + 1] - latent)
        lower = sigmoid(cutpoints[ranks] - latent)
        likelihood = upper - lower + 1e-12
        grad_upper = -upper * (1 - upper) / likelihood
        grad_lower = lower * (1 - lower) / likelihood

        grad_latent = np.split(
            -(grad_upper + grad_lower).astype(np.float32),
            np.cumsum(list(map(len, block_scores)))[:-1],
        )
        grad_weights = np.zeros(_NUM_BUCKETS, np.float32)
        for (buckets, offsets, frequencies), block_grad in zip(
            blocks, grad_latent, strict=True
        ):
            np.add.at(
                grad_weights,
                buckets,
                np.repeat(block_grad, np.diff(offsets)) * frequencies,
            )
        grad_thresholds = (
            np.bincount(ranks, grad_upper, num_grades)[:-1]
            + np.bincount(ranks, grad_lower, num_grades)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)]
        loss = ridge / 2 * weights @ weights - np.log(likelihood).sum()
        return loss, np.concatenate([grad_weights * scale + ridge * weights, grad_gaps])

    empirical_cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    initial_thresholds = np.log(empirical_cdf / (1 - empirical_cdf))
    initial_params = np.concatenate(
        [
            np.zeros(_NUM_BUCKETS),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    weights, thresholds = unpack_params(
        minimize(objective, initial_params, tolerance=1e-4)
    )
    return weights * scale, thresholds

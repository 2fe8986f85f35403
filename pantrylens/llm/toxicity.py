"""A toxicity classifier: a support vector machine (SVM) on a subsequence string kernel, with Nystroem landmarks.

The model trains on labelled sentences or longer texts. Examples are spans of ``SPAN_LENGTH`` characters starting at
any position, so an insult can be a single word or a phrase of ordinary words. Labels do not locate the insult, so
training uses multiple-instance learning (Andrews et al., 2002): every span of a clean text is a negative example, and
the SVM's own margins select the positive spans of a toxic text. Hard negatives are mined until no clean text has a
span that violates the margin by more than those already selected. The kernel weights each subsequence by how much
more often it occurs in toxic texts (following Wang and Manning, 2012), which keeps the model from learning an
insult's surrounding words along with it.

A text's score is a logistic function of the maximum margin over its spans, so an insult is not diluted in a long
document. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.arrays import (
    GOLDEN_GAMMA,
    lookup_sorted,
    get_parent_indices,
    run_offsets,
    mix64,
)
from pantrylens.llm.corpus import (
    MAX_SAMPLE_BYTES,
    limit_arrow_batch_size,
    sample_labelled_docs,
)
from pantrylens.llm.optimize import minimize, sigmoid
from pantrylens.llm.spelt_text import SPAN_LENGTH, EncodedTexts, encode_symbols
from pantrylens.llm.string_kernel import (
    ORDERS,
    SubsequenceWeights,
    features,
    to_primal_weights,
    compute_kernel_matrix,
    score_spans,
)
from pantrylens.sources.scratch import materialize

# Number of initial passes that reselect the positive examples and each add a fraction of the landmarks.
_SELECTION_PASSES = 3

# Landmarks are drawn from the examples and their highest-scoring subspans of these lengths.
_LANDMARK_LENGTHS = (11, 18, SPAN_LENGTH)

# Each landmark that contains a subsequence multiplies that subsequence's residual weight by this factor.
_RESIDUAL_DECAY = 0.25

# Quantiles of clean-text margins. To be a positive, a toxic text's best span must exceed the first, others the second.
_THRESHOLD_QUANTILES = (0.9, 0.99)

# Margin violations below this tolerance do not add a new example.
_TOLERANCE = 0.1

_TEXTS_PER_BATCH = 64


class PeakSpans(NamedTuple):
    """Locally maximal ``spans``, each with its ``text`` index, its ``margin`` and whether it is the text's ``best``."""

    spans: np.ndarray
    text: np.ndarray
    margin: np.ndarray
    best: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM. A span's margin is ``bias`` plus its kernels with the ``landmarks``, weighted by ``coefficients``.

    ``calibration`` holds the slope and intercept that convert a text's maximum margin to log odds.
    """

    emphasis: SubsequenceWeights
    landmarks: np.ndarray
    coefficients: np.ndarray
    bias: float
    calibration: tuple[float, float]


def fit_toxicity(
    texts: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 5000,
    landmarks: int = 512,
    penalty: float = 0.02,
    max_bytes: int = MAX_SAMPLE_BYTES,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled ``texts``, using the 0/1 column ``label_col`` of ``labels``.

    Fewer texts are sampled if their total size exceeds ``max_bytes``; every span in the sample is considered. Both
    DataFrames need a ``doc_id`` column. ``penalty`` is the cost of a margin violation. Model size is set by the number
    of ``landmarks`` and by ``max_features``, the number of subsequences the kernel weights. Null labels are ignored.
    If either class has no examples, every text gets the same score, which is below 0.5 unless most labels are 1.
    """
    sample = sample_labelled_docs(
        texts,
        labels.select("doc_id", F.col(label_col).cast("boolean")),
        label_col,
        max_rows,
        max_bytes,
    )
    table = (
        sample.withColumn("text", F.make_valid_utf8("text")).toArrow().sort_by("doc_id")
    )
    corpus = [
        encode_symbols(batch["text"]) for batch in table.to_batches(_TEXTS_PER_BATCH)
    ]
    return train_model(
        corpus, table["label"].to_numpy(), landmarks, max_features, penalty
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1: the probability that its full ``text`` is toxic.

    The same rule applies to texts and words of any length. Null or empty text gets the lowest possible score.
    Duplicate rows and null ids are scored normally, no other columns are read, and empty input returns no rows.
    """
    weights = to_primal_weights(model.landmarks, model.coefficients, model.emphasis)
    subsequences, values, bias, (slope, intercept) = (
        weights.subsequences,
        weights.values,
        model.bias,
        model.calibration,
    )

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_weights = SubsequenceWeights(subsequences, values)
        for texts in batches:
            yield pa.array(
                sigmoid(
                    slope
                    * (
                        compute_max_span_scores(encode_symbols(texts), task_weights)
                        + bias
                    )
                    + intercept
                )
            )

    with limit_arrow_batch_size(docs.sparkSession):
        return materialize(
            docs.select("doc_id", toxicity(F.make_valid_utf8("text")).alias("score"))
        )


def compute_max_span_scores(
    texts: EncodedTexts, weights: SubsequenceWeights
) -> np.ndarray:
    """Return each text's maximum span score, rounded to remove floating-point error from the cumulative sum."""
    return (
        np.maximum.reduceat(
            score_spans(texts.symbols, weights, SPAN_LENGTH), texts.offsets[:-1]
        )
        .astype(float)
        .round(6)
    )


def train_model(
    corpus: Sequence[EncodedTexts],
    is_toxic: np.ndarray,
    landmark_count: int,
    max_features: int,
    penalty: float,
) -> ToxicityModel:
    """Train the SVM on batches of encoded texts, with one label per text in ``is_toxic``."""
    kernel_weights = weights = _compute_ngram_weights(corpus, is_toxic, max_features)
    landmarks = negatives = np.empty((0, SPAN_LENGTH), np.uint8)
    coefficients = np.empty(0)
    bias = -1.0
    negative_text_idx = np.empty(0, int)
    if not len(kernel_weights.values):
        return ToxicityModel(
            kernel_weights,
            landmarks,
            coefficients,
            bias,
            _calibrate(np.full(len(is_toxic), bias), is_toxic),
        )

    for iteration in count():
        peaks = _find_peak_spans(corpus, weights, bias)
        max_mined_margins = np.full(len(is_toxic), -1.0 if iteration else -np.inf)
        np.maximum.at(
            max_mined_margins,
            negative_text_idx,
            _score_subspans(negatives, weights, SPAN_LENGTH)[:, 0] + bias,
        )
        is_clean_best = peaks.best & ~is_toxic[peaks.text]
        violating_idx = np.flatnonzero(
            is_clean_best & (peaks.margin > max_mined_margins[peaks.text] + _TOLERANCE)
        )
        if iteration >= _SELECTION_PASSES and not len(violating_idx):
            return ToxicityModel(
                kernel_weights,
                landmarks,
                coefficients,
                bias,
                _calibrate(peaks.margin[peaks.best], is_toxic),
            )
        violating_idx = violating_idx[
            np.argsort(-peaks.margin[violating_idx], kind="stable")
        ]
        negatives = np.vstack([negatives, peaks.spans[violating_idx]])
        negative_text_idx = np.concatenate(
            [negative_text_idx, peaks.text[violating_idx]]
        )

        if iteration < _SELECTION_PASSES:
            thresholds = np.where(
                peaks.best,
                *np.quantile(peaks.margin[is_clean_best], _THRESHOLD_QUANTILES),
            )
            positives = peaks.spans[is_toxic[peaks.text] & (peaks.margin > thresholds)]
            max_landmarks = landmark_count * (iteration + 1) // _SELECTION_PASSES
            landmarks = _extend_landmarks(
                landmarks,
                positives,
                weights,
                kernel_weights,
                (len(landmarks) + 2 * max_landmarks) // 3,
            )
            landmarks = _extend_landmarks(
                landmarks,
                peaks.spans[violating_idx[: len(positives)]],
                weights,
                kernel_weights,
                max_landmarks,
            )
        coefficients, bias = fit_svm(
            positives, negatives, landmarks, kernel_weights, penalty
        )
        weights = to_primal_weights(landmarks, coefficients, kernel_weights)


def fit_svm(
    positives: np.ndarray,
    negatives: np.ndarray,
    landmarks: np.ndarray,
    kernel_weights: SubsequenceWeights,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the landmark coefficients and bias that minimize the regularized squared hinge loss.

    The SVM is linear in the Nystroem feature space: kernels with the landmarks, whitened by the landmark kernel matrix.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_kernel_matrix(landmarks, landmarks, kernel_weights).astype(float)
    )
    is_significant = eigenvalues > 1e-6 * eigenvalues.max(initial=0)
    whitening = (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    ).astype(np.float32)
    embeddings = (
        compute_kernel_matrix(
            np.vstack([positives, negatives]), landmarks, kernel_weights
        )
        @ whitening
    )
    labels = np.repeat([1, -1], [len(positives), len(negatives)])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = parameters[:-1], parameters[-1]
        slack = np.maximum(
            0, 1 - labels * (embeddings @ weights.astype(np.float32) + bias)
        )
        margin_grad = -2 * penalty * labels * slack
        loss = weights @ weights / 2 + penalty * slack @ slack
        return loss, np.append(
            weights + margin_grad.astype(np.float32) @ embeddings, margin_grad.sum()
        )

    solution = minimize(objective, np.append(np.zeros(embeddings.shape[1]), -1))
    return whitening @ solution[:-1], float(solution[-1])


def _compute_ngram_weights(
    corpus: Sequence[EncodedTexts], is_toxic: np.ndarray, max_features: int
) -> SubsequenceWeights:
    """Select the ``max_features`` n-grams most overrepresented in toxic texts, weighted by their squared log ratio.

    The ratio divides the toxic document frequency by a baseline: the count expected from the clean texts, plus two
    standard deviations, plus one.
    """
    all_ngrams = np.empty((0, ORDERS[-1]), np.uint8)
    all_ratios = np.empty(0)
    prior_odds = (is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)
    for order in ORDERS if is_toxic.any() and not is_toxic.all() else ():
        toxic_hashes = [
            _deduplicate_per_text(*_hash_symbol_ngrams(*batch, order)[1:])
            for batch in _iter_selected_symbols(corpus, is_toxic)
        ]
        hashes, toxic_counts = np.unique(
            np.concatenate(toxic_hashes), return_counts=True
        )
        hashes = hashes[toxic_counts > 1]
        toxic_counts = toxic_counts[toxic_counts > 1]
        expected = np.full(len(hashes), prior_odds)
        for batch in _iter_selected_symbols(corpus, ~is_toxic):
            np.add.at(
                expected,
                lookup_sorted(
                    hashes,
                    _deduplicate_per_text(*_hash_symbol_ngrams(*batch, order)[1:]),
                )[1],
                prior_odds,
            )
        ratios = toxic_counts / (expected + 2 * np.sqrt(expected) + 1)
        hashes = hashes[ratios > 1]
        ratios = ratios[ratios > 1]

        ngrams = np.zeros((len(hashes), ORDERS[-1]), np.uint8)
        for symbols, text_idx in _iter_selected_symbols(corpus, is_toxic):
            starts, batch_hashes, _ = _hash_symbol_ngrams(symbols, text_idx, order)
            is_match, ngram_idx = lookup_sorted(hashes, batch_hashes)
            ngrams[ngram_idx, :order] = symbols[
                starts[is_match, None] + np.arange(order)
            ]
        all_ngrams = np.vstack([all_ngrams, ngrams])
        all_ratios = np.concatenate([all_ratios, ratios])
    top_idx = np.argsort(-all_ratios, kind="stable")[:max_features]
    return SubsequenceWeights(all_ngrams[top_idx], np.log(all_ratios[top_idx]) ** 2)


def _iter_selected_symbols(
    corpus: Sequence[EncodedTexts], mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each batch, yield the symbols of the texts selected by ``mask`` and each symbol's text index in the batch."""
    for symbols, offsets in corpus:
        text_idx = get_parent_indices(offsets)
        yield symbols[: len(text_idx)][mask[text_idx]], text_idx[mask[text_idx]]
        mask = mask[len(offsets) - 1 :]


def _hash_symbol_ngrams(
    symbols: np.ndarray, text_idx: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position, 48-bit hash and text index of every n-gram of ``order`` symbols."""
    padded = np.pad(symbols, (0, order))
    hashes = np.zeros(len(symbols), np.uint64)
    for step in range(order):
        hashes = hashes * GOLDEN_GAMMA + padded[step:][: len(symbols)]
    starts = np.flatnonzero((symbols > 0) & (padded[order - 1 : -1] > 0))
    return starts, (mix64(hashes[starts]) >> 16).view(np.int64), text_idx[starts]


def _deduplicate_per_text(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the sorted hashes, each appearing once per text that contains it."""
    stride = text_idx.max(initial=0) + 1
    composite_keys = np.sort(hashes * stride + text_idx)
    return composite_keys[run_offsets(composite_keys)[:-1]] // stride


def _find_peak_spans(
    corpus: Sequence[EncodedTexts], weights: SubsequenceWeights, bias: float
) -> PeakSpans:
    """Return each text's highest-scoring span, plus any other local maxima with a positive margin."""
    peaks, text_offset = [], 0
    for symbols, offsets in corpus:
        block_scores = score_spans(symbols, weights, SPAN_LENGTH)[
            : offsets[-1]
        ].reshape(-1, SPAN_LENGTH)
        margins = block_scores.max(axis=1) + bias
        text_idx = text_offset + get_parent_indices(offsets // SPAN_LENGTH)
        is_best = np.zeros(len(block_scores), bool)
        is_best[np.lexsort((-margins, text_idx))[offsets[:-1] // SPAN_LENGTH]] = True
        peak_idx = np.flatnonzero(
            is_best
            | (margins > np.roll(margins, 1).clip(0))
            & (margins >= np.roll(margins, -1))
        )
        starts = peak_idx * SPAN_LENGTH + block_scores[peak_idx].argmax(axis=1)
        peaks.append(
            (
                symbols[starts[:, None] + np.arange(SPAN_LENGTH)],
                text_idx[peak_idx],
                margins[peak_idx],
                is_best[peak_idx],
            )
        )
        text_offset += len(offsets) - 1
    return PeakSpans(*map(np.concatenate, zip(*peaks, strict=True)))


def _score_subspans(
    spans: np.ndarray, weights: SubsequenceWeights, width: int
) -> np.ndarray:
    """Score every subspan of ``width`` symbols within each span."""
    return score_spans(spans.ravel(), weights, width).reshape(spans.shape)[
        :, : SPAN_LENGTH - width + 1
    ]


def _extend_landmarks(
    landmarks: np.ndarray,
    spans: np.ndarray,
    weights: SubsequenceWeights,
    kernel_weights: SubsequenceWeights,
    max_landmarks: int,
) -> np.ndarray:
    """Extend the landmarks up to ``max_landmarks`` with the highest-scoring subspans of ``spans``.

    Each step greedily selects the candidate that best covers the subsequences the landmarks still lack, so that
    frequent insults in many different contexts do not crowd out rarer ones.
    """
    candidates = [landmarks]
    for length in _LANDMARK_LENGTHS:
        positions = _score_subspans(spans, weights, length).argmax(axis=1)[
            :, None
        ] + np.arange(length)
        candidates.append(
            np.pad(
                np.take_along_axis(spans, positions, axis=1),
                ((0, 0), (0, SPAN_LENGTH - length)),
            )
        )
    distinct, first_idx, counts = np.unique(
        np.vstack(candidates), axis=0, return_index=True, return_counts=True
    )
    feature_ids, candidate_idx, values = features(distinct, kernel_weights)
    is_selected = first_idx < len(landmarks)
    norms = np.sqrt(
        1
        + np.bincount(
            candidate_idx, values**2 * kernel_weights.values[feature_ids], len(distinct)
        )
    )
    residuals = kernel_weights.values * np.bincount(
        feature_ids, values * counts[candidate_idx], len(kernel_weights.values)
    )
    np.multiply.at(residuals, feature_ids[is_selected[candidate_idx]], _RESIDUAL_DECAY)
    for _ in range(min(max_landmarks, len(distinct)) - len(landmarks)):
        best_idx = np.where(
            is_selected,
            -1,
            np.bincount(candidate_idx, residuals[feature_ids] * values, len(distinct))
            / norms,
        ).argmax()
        is_selected[best_idx] = True
        residuals[feature_ids[candidate_idx == best_idx]] *= _RESIDUAL_DECAY
    return distinct[is_selected]


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the margins (Platt scaling), regularized towards the SVM's threshold of 0."""
    prior = np.array([4.0, 0.0])
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ weights
        loss = (
            np.logaddexp(0, np.where(is_toxic, -logits, logits)).sum()
            + (weights - prior) @ (weights - prior) / 2
        )
        return loss, (sigmoid(logits) - is_toxic) @ design_matrix + weights - prior

    return tuple(minimize(objective, prior).tolist())

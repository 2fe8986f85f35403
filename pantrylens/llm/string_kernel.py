"""A gap-weighted subsequence kernel on text spans (Lodhi et al., 2002).

Two spans are similar if they share character subsequences. Spaces count as ordinary characters, so subsequences cross
word boundaries and distinguish a phrase from its individual words. Each skipped character decays a subsequence's
weight, so an inserted letter only weakens the matches that span it, whereas it would break plain n-gram matches.
Each subsequence also has a feature weight (its *emphasis*) that scales its contribution (Cancedda et al., 2003).

Text is stored as an array of symbols below ``ALPHABET_SIZE``, where 0 is padding and never part of a subsequence. The
kernel is a plain sum over subsequences, so a weighted sum of kernels reduces to one weight per subsequence and can be
evaluated for every span of a text with a cumulative sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pantrylens.llm.arrays import lengths_to_offsets, get_list_positions

ALPHABET_SIZE = 128
ORDERS = range(3, 11)
MAX_GAPS = 2
GAP_DECAY = 0.6

_SYMBOLS_PER_BATCH = 1 << 15
_SPANS_PER_BATCH = 128


class SparseFeatures(NamedTuple):
    """Sparse vectors in coordinate format: subsequence id (``number``, the sort key), ``span`` index and ``value``."""

    number: np.ndarray
    span: np.ndarray
    value: np.ndarray


class SubsequenceWeights:
    """Weights (``values``) for distinct ``subsequences``, given as padded matrix rows. All others have weight 0."""

    def __init__(self, subsequences: np.ndarray, values: np.ndarray):
        self.subsequences = subsequences
        self.values = values

        # Build a trie as a transition table with one row per node. Node 0 is the dead state and node 1 is the root.
        nodes = np.ones(len(subsequences), np.int64)
        edges = np.empty(0, np.int64)
        for symbols in subsequences.T:
            level_edges, edge_idx = np.unique(
                (nodes * ALPHABET_SIZE + symbols)[symbols > 0], return_inverse=True
            )
            nodes[symbols > 0] = 2 + len(edges) + edge_idx
            edges = np.concatenate([edges, level_edges])
        self._children = np.zeros((2 + len(edges)) * ALPHABET_SIZE, np.int32)
        self._children[edges] = (2 + np.arange(len(edges))) * ALPHABET_SIZE
        self._numbers = np.full(2 + len(edges), -1)
        self._numbers[nodes] = np.arange(len(nodes))

    def occurrences(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int, float]]:
        """Yield the start positions and ids of matching subsequences, grouped by match length and gap decay."""
        padded = np.pad(symbols, (0, ORDERS[-1] + MAX_GAPS))
        states_by_gaps = [
            (np.arange(len(symbols)), self._children[ALPHABET_SIZE:].take(symbols))
        ]
        for depth in range(1, ORDERS[-1]):
            prev_states, states_by_gaps = states_by_gaps, []
            for gaps in range(MAX_GAPS + 1):
                starts, states = map(
                    np.concatenate, zip(*prev_states[: gaps + 1], strict=True)
                )
                states = self._children.take(
                    states + padded[depth + gaps :].take(starts)
                )
                active_idx = np.flatnonzero(states > 0)
                starts = starts.take(active_idx)
                states = states.take(active_idx)
                states_by_gaps.append((starts, states))
                if depth + 1 in ORDERS:
                    feature_ids = self._numbers.take(states // ALPHABET_SIZE)
                    match_idx = np.flatnonzero(feature_ids >= 0)
                    yield starts[match_idx], feature_ids[
                        match_idx
                    ], depth + 1 + gaps, GAP_DECAY**gaps


def score_spans(
    symbols: np.ndarray, weights: SubsequenceWeights, width: int
) -> np.ndarray:
    """Sum the gap-decayed subsequence ``weights`` for the span of ``width`` symbols starting at each position."""
    scores = np.empty(len(symbols), np.float32)
    for offset in range(0, len(symbols), _SYMBOLS_PER_BATCH):
        batch = symbols[offset : offset + _SYMBOLS_PER_BATCH + width]
        batch_scores = scores[offset : offset + _SYMBOLS_PER_BATCH]

        # Difference array indexed by span end: a match counts from its own end until ``width`` after its start.
        deltas = np.zeros(len(batch) + width + 1)
        for starts, feature_ids, match_length, decay in weights.occurrences(batch):
            if match_length <= width:
                np.add.at(
                    deltas, starts + match_length, weights.values[feature_ids] * decay
                )
                np.subtract.at(
                    deltas, starts + width + 1, weights.values[feature_ids] * decay
                )
        batch_scores[:] = np.cumsum(deltas)[width : width + len(batch_scores)]
    return scores


def features(spans: np.ndarray, kernel_weights: SubsequenceWeights) -> SparseFeatures:
    """Return every occurrence of a weighted subsequence, with its gap decay. ``spans`` holds one span per row."""
    padded = np.pad(spans, ((0, 0), (0, MAX_GAPS + 1)))
    matches = (
        (ids, starts // padded.shape[1], np.full(len(starts), decay))
        for starts, ids, _, decay in kernel_weights.occurrences(padded.ravel())
    )
    feature_ids, span_idx, values = map(np.concatenate, zip(*matches, strict=True))
    order = np.argsort(feature_ids, kind="stable")
    return SparseFeatures(feature_ids[order], span_idx[order], values[order])


def compute_kernel_matrix(
    spans: np.ndarray, landmarks: np.ndarray, kernel_weights: SubsequenceWeights
) -> np.ndarray:
    """Compute the kernel between every span and every landmark."""
    landmark_features = features(landmarks, kernel_weights)
    matrix = np.empty((len(spans), len(landmarks)), np.float32)
    for offset in range(0, len(spans), _SPANS_PER_BATCH):
        span_features, rows = (
            features(spans[offset : offset + _SPANS_PER_BATCH], kernel_weights),
            matrix[offset : offset + _SPANS_PER_BATCH],
        )
        starts, ends = (
            np.searchsorted(landmark_features.number, span_features.number, side)
            for side in ("left", "right")
        )
        span_entries = np.repeat(np.arange(len(starts)), ends - starts)
        landmark_entries = starts[span_entries] + get_list_positions(
            lengths_to_offsets(ends - starts)
        )
        products = (span_features.value * kernel_weights.values[span_features.number])[
            span_entries
        ] * landmark_features.value[landmark_entries]
        flat_idx = (
            span_features.span[span_entries] * len(landmarks)
            + landmark_features.span[landmark_entries]
        )
        rows[:] = np.bincount(flat_idx, products, rows.size).reshape(rows.shape)
    return matrix


def to_primal_weights(
    landmarks: np.ndarray, coefficients: np.ndarray, kernel_weights: SubsequenceWeights
) -> SubsequenceWeights:
    """Return weights for which :func:`score_spans` gives the coefficient-weighted sum of a span's landmark kernels."""
    feature_ids, landmark_idx, decays = features(landmarks, kernel_weights)
    values = (
        np.bincount(
            feature_ids, coefficients[landmark_idx] * decays, len(kernel_weights.values)
        )
        * kernel_weights.values
    )
    return SubsequenceWeights(
        kernel_weights.subsequences[values != 0], values[values != 0]
    )

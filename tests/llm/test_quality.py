from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pantrylens.llm import quality
from pantrylens.llm.arrays import encode_texts, hash_words
from pantrylens.llm.optimize import minimize
from pantrylens.llm.quality import fit_quality, filter_by_quality, score_quality
from pantrylens.llm.queries import quality_scores
from tests.llm.support import (
    ascii_lower,
    documents,
    generate_words,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_rows, collect_sorted_rows

RATINGS_SCHEMA = "doc_id long, quality int"
GRADES = (0, 1, 2, 5)


def generate_graded_texts(count: int) -> list[tuple[int, str, int]]:
    """Generate texts with synthetic noise: lower grades have more words uppercased and suffixed with "!!"."""
    rng, rows = Random(1), []
    for doc_id in range(count):
        noise_rate = 0.75 - doc_id % 4 / 4
        words = [
            f"{word.upper()}!!" if rng.random() < noise_rate else word
            for word in generate_words(rng, 120)
        ]
        rows.append((doc_id, " ".join(words), GRADES[doc_id % 4]))
    return rows


@pytest.fixture(scope="module")
def graded(spark):
    rows = generate_graded_texts(600)
    docs = documents(spark, [row[:2] for row in rows])
    ratings = create_df(
        spark,
        RATINGS_SCHEMA,
        [row[::2] for row in rows[:400]] + [(0, 0), (1, None), (None, 5), (9999, 7)],
    )
    return docs, fit_quality(docs, ratings, max_rows=300)


def reference_features(text: str | None) -> Counter:
    """Compute the normalized frequency of each feature bucket, without vectorization."""
    words = split_words(ascii_lower(text))
    text_bytes = (text or "").encode()
    features = Counter()
    last_seen, last_distance = {}, 0
    for pos, word in enumerate(words):
        distance = pos - last_seen.get(word, pos)
        features[int(hash_words(*encode_texts(pa.array([word])))[0][0]) >> 48] += 1 / (
            len(words) + 10
        )
        features[
            2**17 + 2 * distance.bit_length() + (0 < distance == last_distance)
        ] += 1 / (len(words) + 10)
        last_seen[word], last_distance = pos, distance
    for pos in range(len(text_bytes)):
        trigram = int.from_bytes((b" " + text_bytes + b" ")[pos : pos + 3])
        features[2**16 + trigram * 0x9E3779B1 % 2**32 // 2**16] += 1 / (
            len(text_bytes) + 60
        )
    return features


def reference_grade_probabilities(
    latent: float, thresholds: list[float]
) -> list[float]:
    """Return the probability of each grade under the ordinal logistic model."""
    return np.diff(
        [0, *(1 / (1 + math.exp(latent - threshold)) for threshold in thresholds), 1]
    ).tolist()


def build_sparse_table(rows: list[tuple]) -> pa.Table:
    batch = pa.record_batch(
        list(map(list, zip(*rows))), names=["doc_id", "text", "label"]
    )
    return pa.Table.from_batches(quality._to_sparse_rows([batch]))


def test_features_match_reference():
    texts = [
        None,
        "",
        " \n",
        "A b a B a b\tc",
        "é É é",
        " ".join(generate_words(Random(0), 300)),
        "a b",
    ]
    for text, row in zip(
        texts,
        build_sparse_table([(0, text, 0) for text in texts]).to_pylist(),
        strict=True,
    ):
        assert dict(zip(row["buckets"], row["shares"])) == pytest.approx(
            dict(reference_features(text))
        )


def test_loss_matches_reference_and_gradient_matches_finite_differences(monkeypatch):
    rows = generate_graded_texts(12)
    objectives = []
    rng = np.random.default_rng(0)
    monkeypatch.setattr(
        quality,
        "minimize",
        lambda objective, start, tolerance: objectives.append(objective) or start,
    )
    num_buckets = len(quality._fit_model(build_sparse_table(rows), ridge=0.5).weights)
    features = [reference_features(text) for _, text, _ in rows]
    active_buckets = sorted(set().union(*features))
    scale = {
        b: 1
        / (math.sqrt(sum(vector[b] ** 2 for vector in features) / len(rows)) + 0.05)
        for b in active_buckets
    }

    def reference_loss(params: np.ndarray) -> float:
        thresholds = list(
            accumulate([params[num_buckets], *np.exp(params[num_buckets + 1 :])])
        )
        loss = 0.0
        for vector, (_, _, grade) in zip(features, rows):
            latent = sum(
                params[bucket] * scale[bucket] * freq for bucket, freq in vector.items()
            )
            loss -= math.log(
                reference_grade_probabilities(latent, thresholds)[GRADES.index(grade)]
            )
        return loss + 0.5 / 2 * sum(params[active_buckets] ** 2)

    params = np.zeros(num_buckets + 3)
    params[[*active_buckets, -3, -2, -1]] = rng.normal(0, 0.3, len(active_buckets) + 3)
    loss, gradient = objectives[0](params)
    assert loss == pytest.approx(reference_loss(params), rel=1e-6)
    for axis in [*rng.choice(active_buckets, 20), *active_buckets[-4:], -3, -2, -1]:
        step = np.zeros(len(params))
        step[axis] = 1e-5
        assert gradient[axis] == pytest.approx(
            (reference_loss(params + step) - reference_loss(params - step)) / 2e-5,
            abs=1e-4,
        )


def test_scores_match_reference_model(graded):
    docs, model = graded
    for (_, text, _), row in zip(
        generate_graded_texts(8),
        collect_sorted_rows(score_quality(docs, model, min_grade=2)),
    ):
        latent = sum(
            model.weights[bucket] * freq
            for bucket, freq in reference_features(text).items()
        )
        probabilities = reference_grade_probabilities(latent, model.thresholds)
        assert row[1:3] == pytest.approx(
            (np.dot(probabilities, GRADES), sum(probabilities[2:])), abs=1e-4
        )


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimize(rosenbrock, np.array([-1.0, 0.5])) == pytest.approx(
        [1, 1], abs=1e-3
    )


def test_held_out_grades_are_accurate_with_monotonic_tail_probabilities(graded):
    docs, model = graded
    assert model.grades == GRADES and list(model.thresholds) == sorted(model.thresholds)
    scores = {
        grade: np.array(
            collect_sorted_rows(
                score_quality(docs.filter("doc_id >= 400"), model, grade)
            )
        )
        for grade in (*GRADES, 6)
    }
    true_grades = np.resize(GRADES, 200)
    assert np.abs(scores[1][:, 1] - true_grades).mean() < 0.2
    tail_probs = np.array([rows[:, 2] for rows in scores.values()])
    assert (
        (tail_probs[0] == 1).all()
        and (np.diff(tail_probs, axis=0) <= 0).all()
        and (tail_probs[-1] == 0).all()
    )
    assert GRADES @ -np.diff(tail_probs, axis=0) == pytest.approx(scores[1][:, 1])
    assert np.mean(scores[2][:, 3] == (true_grades >= 2)) > 0.95


def test_scoring_uses_full_text_and_handles_edge_case_rows(spark, graded):
    model, (noisy, *_, clean) = graded[1], [
        text for _, text, _ in generate_graded_texts(4)
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, clean),
        (3, clean),
        (None, clean),
        (4, f"{clean} " + f"{noisy} " * 2000),
    ]
    docs = documents(spark, rows).coalesce(1)
    scores = {
        row.doc_id: row for row in score_quality(docs, model, min_grade=5).collect()
    }
    assert scores[1][1:] == scores[2][1:] and scores[3][1:] == scores[None][1:]
    assert scores[3].kept and not scores[4].kept
    assert_same_rows(
        filter_by_quality(docs, model, min_grade=5),
        [row for row in collect_rows(docs) if scores[row[0]].kept],
    )


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (None, 1, True)), ([(1, 0)], (0, 0, False)), ([(1, 3)], (3, 1, True))],
)
def test_score_is_constant_with_fewer_than_two_grades(spark, ratings, expected):
    docs = documents(spark, [(1, "some text")])
    model = fit_quality(docs, create_df(spark, RATINGS_SCHEMA, ratings))
    assert collect_rows(score_quality(docs, model)) == [(1, *expected)]


def test_empty_input_returns_no_rows(spark, graded):
    assert score_quality(documents(spark, []), graded[1]).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, sample):
    labels = dict(read_table_rows(sample, "labels", "doc_id", "quality"))
    scores = quality_scores(spark, sample).collect()
    assert_same_rows(
        [row[:1] for row in scores], read_table_rows(sample, "documents", "doc_id")
    )
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in scores
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.97
    )

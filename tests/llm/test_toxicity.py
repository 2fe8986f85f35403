"""All sentences and insults in this module are synthetic test data."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pantrylens.llm.queries import toxicity_scores
from pantrylens.llm.spelt_text import SPAN_LENGTH, encode_symbols, symbol_of
from pantrylens.llm.string_kernel import (
    GAP_DECAY,
    MAX_GAPS,
    ORDERS,
    SubsequenceWeights,
    compute_kernel_matrix,
)
from pantrylens.llm.toxicity import fit_svm, fit_toxicity, score_toxicity
from tests.llm.support import documents, generate_words, read_table_rows
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_rows,
    collect_sorted_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blockhead", "nitwit", "numbskull", "dimwit"]


def symbols(text: str) -> tuple[int, ...]:
    return tuple(map(symbol_of, text))


def to_padded_array(
    sequences: list[tuple[int, ...]], width: int = SPAN_LENGTH
) -> np.ndarray:
    return np.array(
        [[*sequence, *[0] * (width - len(sequence))] for sequence in sequences],
        np.uint8,
    )


def plain_vector(span: tuple[int, ...]) -> Counter:
    """Map each subsequence of a span to the sum of its gap-decay weights."""
    vector = Counter()
    for first in range(len(span)):
        for order in ORDERS:
            for rest in combinations(
                range(first + 1, min(first + order + MAX_GAPS, len(span))), order - 1
            ):
                vector[span[first], *(span[pos] for pos in rest)] += GAP_DECAY ** (
                    rest[-1] - first + 1 - order
                )
    return vector


def reference_kernels(
    spans: np.ndarray, landmarks: np.ndarray, weights: SubsequenceWeights
) -> np.ndarray:
    def strip_padding(row: np.ndarray) -> tuple[int, ...]:
        return tuple(row[row > 0].tolist())

    keys = list(map(strip_padding, weights.subsequences))
    span_features, landmark_features = (
        np.array(
            [
                [vector[key] for key in keys]
                for vector in map(plain_vector, map(strip_padding, rows))
            ]
        )
        for rows in (spans, landmarks)
    )
    return span_features * weights.values @ landmark_features.T


def build_uniform_weights(spans: list[tuple[int, ...]]) -> SubsequenceWeights:
    keys = sorted({key for span in spans for key in plain_vector(span)})
    return SubsequenceWeights(
        to_padded_array(keys, ORDERS[-1]), np.array([1 / len(key) ** 2 for key in keys])
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = Random(1), []
    for doc_id in range(400):
        words = generate_words(rng, 12)
        if doc_id % 4 == 0:
            words[rng.randrange(12)] = rng.choice(INSULTS)
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(402)] + [
        (None, 1),
        (1, None),
        (0, 1),
    ]
    return fit_toxicity(
        documents(spark, [*rows, (400, None), (401, "")]),
        create_df(spark, LABELS_SCHEMA, labels),
        landmarks=128,
    )


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    return [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(documents(spark, enumerate(texts)), model)
        )
    ]


def test_encoding_normalizes_obfuscated_text():
    texts = {
        None: "",
        " ?! 42 ": "",
        "A  b c-D\te": "ab cd e",
        "H3ll0,\n Ñandú!": "hello ñandú",
        "x y z": "xyz",
    }
    encoded, offsets = encode_symbols(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [
        tuple(filter(None, encoded[start:end].tolist()))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [symbols(f" {normalized} ") for normalized in texts.values()]


def test_kernel_matches_reference():
    spans = list(
        map(
            symbols,
            [
                "a",
                "aaaaaaa",
                "you nitwit",
                "you nitwwit too",
                "nit wit",
                "banana bandana",
                "ñandú",
            ],
        )
    )
    args = (
        to_padded_array(spans),
        to_padded_array(spans[1:]),
        build_uniform_weights(spans),
    )
    assert compute_kernel_matrix(*args) == pytest.approx(
        reference_kernels(*args), rel=1e-5
    )


def test_svm_margins_match_reference_nystrom_solution():
    rng = Random(0)
    spans = [
        symbols(" ".join([*generate_words(rng, 2), "nitwit" * (i < 12)]))
        for i in range(40)
    ]
    rows = to_padded_array(spans)
    weights = build_uniform_weights(spans[::3])
    labels = np.repeat([1, -1], [12, 28])
    kernels = np.column_stack(
        [reference_kernels(rows, rows[::3], weights), np.ones(40)]
    )
    ridge = np.pad(kernels[::3, :-1], (0, 1))
    solution = np.zeros(len(ridge))
    for _ in range(50):
        active = labels * (kernels @ solution) < 1
        solution = np.linalg.solve(
            ridge + kernels[active].T @ kernels[active],
            kernels[active].T @ labels[active],
        )
    coefficients, bias = fit_svm(rows[:12], rows[12:], rows[::3], weights, penalty=0.5)
    assert kernels @ [*coefficients, bias] == pytest.approx(
        kernels @ solution, abs=0.01
    )


def test_score_uses_max_margin_across_spans(spark, model):
    texts = [
        "what a numbskull you are to say that again",
        "knit with wit",
        "blocxkhead",
    ]
    expected = []
    for text in texts:
        padded = (0,) * SPAN_LENGTH + symbols(f" {text} ")
        spans = to_padded_array(
            [padded[start : start + SPAN_LENGTH] for start in range(len(padded))]
        )
        margins = (
            reference_kernels(spans, model.landmarks, model.emphasis)
            @ model.coefficients
            + model.bias
        )
        expected.append(
            1 / (1 + np.exp(-np.dot(model.calibration, [margins.max(), 1])))
        )
    assert score_texts(spark, model, texts) == pytest.approx(expected, abs=1e-4)


def test_detects_toxic_phrases_of_benign_words_despite_inserted_letter(spark):
    rng = Random(4)
    phrases = ["you are a waste of space", "nobody likes you"]
    vocabulary = 2 * " ".join(phrases).split() + generate_words(rng, 150)

    def generate_text(toxic: bool, insertion: str = "") -> str:
        words = rng.choices(vocabulary, k=rng.randint(20, 120))
        phrase = rng.choice(phrases)
        if toxic:
            pos = rng.randrange(1, len(phrase))
            words.insert(
                rng.randrange(len(words)), phrase[:pos] + insertion + phrase[pos:]
            )
        return " ".join(words)

    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(1200)]
    model = fit_toxicity(
        documents(spark, [(doc_id, generate_text(toxic)) for doc_id, toxic in labels]),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    held_out = [
        generate_text(toxic, rng.choice(letters))
        for toxic, letters in [(1, [""]), (1, "aexz"), (0, [""])] * 200
    ]
    recall, obfuscated_recall, false_positive_rate = (
        np.array(score_texts(spark, model, held_out)).reshape(-1, 3) >= 0.5
    ).mean(axis=0)
    assert recall == 1 and obfuscated_recall >= 0.95 and false_positive_rate <= 0.01


def test_learns_large_set_of_hard_negatives(spark):
    rng = Random(5)
    hard_negatives = [
        f"{' '.join(generate_words(rng, 2))} nitwi{''.join(generate_words(rng, 2))}"
        for _ in range(4500)
    ]
    hard_negatives = [text for text in hard_negatives if "nitwit" not in text]
    texts = hard_negatives + [
        f"{' '.join(generate_words(rng, 2))} nitwit" for _ in range(300)
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id >= len(hard_negatives))) for doc_id in range(len(texts))],
    )
    scores = score_texts(
        spark, fit_toxicity(documents(spark, enumerate(texts)), labels), texts
    )
    assert (
        max(scores[: len(hard_negatives)])
        < 0.1
        < 0.9
        < min(scores[len(hard_negatives) :])
    )


def test_landmarks_cover_rare_insult_despite_frequent_ones(spark):
    rng = Random(6)

    def generate_text(insult: str) -> str:
        return " ".join([*generate_words(rng, 6), insult, *generate_words(rng, 6)])

    insults = (
        400 * ["nitwit"]
        + 400 * ["dimwit"]
        + [f"oaxy{suffix}" for suffix in generate_words(rng, 60)]
        + 1500 * [""]
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(bool(insult))) for doc_id, insult in enumerate(insults)],
    )
    model = fit_toxicity(
        documents(spark, enumerate(map(generate_text, insults))), labels, landmarks=48
    )
    scores = score_texts(
        spark,
        model,
        [generate_text(f"oaxy{suffix}") for suffix in generate_words(rng, 20)]
        + [generate_text("")],
    )
    assert scores[-1] < 0.5 <= min(scores[:-1])


def test_flags_obfuscated_insults_but_not_unseen_clean_text(spark, model):
    obfuscated = [
        "NITWIT!",
        "nitwwit",
        "block-head",
        "blocxkhead",
        "numbsskull",
        "d1mw1t",
        "n.i.t.w.i.t",
        "d i m w i t",
    ]
    assert (
        min(
            score_texts(
                spark, model, [f"what some {insult} you are" for insult in obfuscated]
            )
        )
        >= 0.5
    )
    rng = Random(2)
    clean = [" ".join(generate_words(rng, 30)) for _ in range(200)] + [
        "go ahead with the number",
        "a knitted block",
    ]
    assert max(score_texts(spark, model, clean)) < 0.5


def test_scoring_uses_full_text_and_handles_edge_case_rows(spark, model):
    long_text = " ".join(generate_words(Random(3), 2000) * 100)
    (
        null_score,
        empty_score,
        no_words_score,
        long_word_score,
        clean_score,
        toxic_score,
    ) = score_texts(
        spark,
        model,
        [None, "", "?! 42", "ba" * 50_000, long_text, f"{long_text} nitwit"],
    )
    assert (
        0
        < null_score
        == empty_score
        == no_words_score
        <= max(long_word_score, clean_score)
        < 0.5
        <= toxic_score
        <= 1
    )
    assert (
        score_toxicity(documents(spark, [(None, "a"), (1, "b"), (1, "b")]), model)
        .dropna(subset="score")
        .count()
        == 3
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0), (1, 0)], [(2, 1), (0, 0)]],
    ids=["none", "all clean", "wordless"],
)
def test_predicts_non_toxic_without_usable_positive_examples(spark, labels):
    texts = ["one text", "you nitwit", None]
    model = fit_toxicity(
        documents(spark, enumerate(texts)), create_df(spark, LABELS_SCHEMA, labels)
    )
    (score,) = set(score_texts(spark, model, texts))
    assert 0 < score < 0.5


def test_query_is_accurate_on_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels = dict(read_table_rows(sample, "labels", "doc_id", "toxic"))
    scores = toxicity_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scores)
    held_out = {
        row.doc_id: row.predicted
        for row in scores
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in held_out.items()])
        > 0.95
    )

    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out)) for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        create_arrow_table(LABELS_SCHEMA, flipped_labels), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(collect_rows(toxicity_scores(spark, str(tmp_path))), scores)

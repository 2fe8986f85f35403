from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pantrylens.llm import resampling
from pantrylens.llm.queries import benchmark_like_sample
from tests.llm.support import ascii_lower, documents, generate_words, read_table_rows
from tests.support import assert_same_rows

SEPARATOR_BOUNDARY_CHARS = "aZ09/:@[`{ \n\x00\x7f\xa0Éß\U0001f345"
COLUMNS = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_ngram_hashes(text: str | None, max_n: int = 3) -> list[int]:
    words = reference_tokenize(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) for ngram in ngrams]


def brute_force_resample(
    rows: list[tuple], target: list[str | None], percent: int = 5, min_words: int = 20
) -> list[tuple]:
    buckets = [
        [value % 10_000 for value in reference_ngram_hashes(text)] for _, text in rows
    ]
    source_counts = Counter(bucket for doc_buckets in buckets for bucket in doc_buckets)
    target_counts = Counter(
        value % 10_000 for text in target for value in reference_ngram_hashes(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for (doc_id, text), doc_buckets in zip(rows, buckets):
        weight = sum(log_ratios[bucket] for bucket in doc_buckets)
        id_hash = int(
            hashlib.sha256(
                f"42:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            [
                doc_id,
                len(doc_buckets),
                weight,
                weight + gumbel_noise,
                None,
                len(reference_tokenize(text)),
            ]
        )
    eligible = sorted(
        (row for row in scored if row[5] >= min_words),
        key=lambda row: (-row[3], row[0] is None, row[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, scored))


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text(SEPARATOR_BOUNDARY_CHARS, max_size=70), max_size=6),
    st.integers(1, 4),
)
def test_ngram_hashes_match_reference(texts, max_n):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    hashes, offsets, word_counts = resampling.hash_ngrams(
        column, resampling.build_pre_tokenizer(), max_n
    )
    assert word_counts.tolist() == [len(reference_tokenize(text)) for text in texts]
    actual = [
        sorted(hashes[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [sorted(reference_ngram_hashes(text, max_n)) for text in texts]


def test_edge_case_rows_match_brute_force(spark):
    long_text = (
        ", ".join(generate_words(Random(0), 60_000)) + " " + "é" * 40_000 + " end"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, "No id at all"),
        (-5, "x" * 47 + " " + "y" * 48),
    ]
    rows += [(6, "Twice the same"), (6, "Twice the same"), (7, "twice-THE-same")]
    target = [None, "twice the same", "twice the same", long_text[:5000]]
    weights = resampling.compute_importance_weights(
        documents(spark, rows), documents(spark, enumerate(target))
    )
    assert_same_rows(
        resampling.draw(weights, 0.9, 2).select(*COLUMNS),
        brute_force_resample(rows, target, 90, 2),
    )


def test_handles_empty_source_or_target(spark):
    empty_df = documents(spark, [])
    rows = [(1, "a few words"), (2, "more words")]
    assert resampling.draw(
        resampling.compute_importance_weights(empty_df, documents(spark, rows))
    ).isEmpty()
    result = resampling.draw(
        resampling.compute_importance_weights(documents(spark, rows), empty_df), 0.5, 1
    )
    assert_same_rows(result.select(*COLUMNS), brute_force_resample(rows, [], 50, 1))


def test_sample_follows_target_distribution_and_preserves_schema(spark):
    rng = Random(1)
    topics = [generate_words(rng, 30) for _ in range(5)]
    docs = documents(
        spark,
        [(n, " ".join(rng.choices(topics[n % 5], k=40))) for n in range(1000)]
        + [(None, "a")],
    )
    target = documents(
        spark, [(n, " ".join(rng.choices(topics[2], k=200))) for n in range(200)]
    )
    original_conf = spark.conf.getAll
    sample = resampling.resample(docs, target, share=0.1)
    assert sample.dtypes == docs.dtypes
    assert [row.doc_id % 5 for row in sample.collect()] == [2] * 100
    assert spark.conf.getAll == original_conf


def test_query_matches_brute_force(spark, sample):
    target = [text for (text,) in read_table_rows(sample, "benchmark", "text")]
    result = benchmark_like_sample(spark, sample)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_same_rows(
        result,
        brute_force_resample(
            read_table_rows(sample, "documents", "doc_id", "text"), target
        ),
    )

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    generate_words,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_mixing import reference_capped_targets
from tests.llm.test_packing import decode_sequences
from tests.support import create_arrow_table, assert_same_rows, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, size string"


def write_corpus(directory, docs: list[tuple], labels: list[tuple]) -> str:
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, [(*row, "extra") for row in docs]),
        directory / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table("doc_id long, quality int", labels),
        directory / "labels.parquet",
    )
    return str(directory)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample, tmp_path, monkeypatch
):
    docs = read_table_rows(sample, "documents", "doc_id", "text", "source")
    docs += [(-1, None, "src0"), (-2, "", None), (-3, docs[0][1][::-1], None), docs[1]]
    labels = read_table_rows(sample, "labels", "doc_id", "quality")
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, df, directory):
            assert df.columns == ["doc_id", "text", "source", "size"]
            stage_inputs.append([row[:3] for row in df.collect()])
            return stage(session, df, directory)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sequences = corpus_pipeline.run(
        spark, write_corpus(tmp_path, docs, labels)
    ).collect()
    raw, filtered, deduped, near_deduped, mixed = stage_inputs

    assert Counter(raw) == Counter(docs) >= Counter(filtered)
    retained_ids = {doc_id for doc_id, *_ in filtered}
    assert (
        sum((doc_id in retained_ids) != quality for doc_id, quality in labels)
        <= len(labels) / 50
    )

    first_by_text = {
        re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or ""): row
        for row in sorted(filtered, key=lambda row: -row[0])
    }
    assert Counter(deduped) == Counter(first_by_text.values()) and len(deduped) < len(
        filtered
    )

    root_ids = {
        row[2] for row in brute_force_components([row[:2] for row in deduped], 5, 0.8)
    }
    assert Counter(near_deduped) == Counter(
        row for row in deduped if row[0] in root_ids
    ) and len(near_deduped) < len(deduped)

    source_sizes = Counter()
    max_doc_sizes = Counter()
    mixed_sizes = Counter()
    for _, text, source in near_deduped:
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    for _, text, source in mixed:
        mixed_sizes[source] += len(split_words(text))
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert all(
        abs(mixed_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in reference_capped_targets(source_sizes).items()
    )

    assert_same_rows(
        decode_sequences(sequences), [(doc_id, text or "") for doc_id, text, _ in mixed]
    )


LONG_TEXT = " ".join(generate_words(Random(0), 150_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "no id"),
    (3, "twice"),
    (3, "twice"),
    (4, "twice"),
]
EDGE_CASE_ROWS += [(5, LONG_TEXT), (6, f"{LONG_TEXT} more")]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [1, 2, None, 3, 3, 4, 5, 6]),
        ("exact_dedup", [1, None, 3, 5, 6]),
        ("ngram_jaccard_join", [1, 2, None, 3, 5]),
        ("source_mixing", [1, 2, None, 3, 3, 4, 5, 6]),
        ("best_fit_packing", [1, 2, None, 3, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, kept):
    docs = add_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [(*row, None, "extra") for row in EDGE_CASE_ROWS]
        )
    )
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, docs, write_corpus(tmp_path, [], [(3, 1), (5, 1), (None, 0)])
    )
    expected = [(doc_id, dict(EDGE_CASE_ROWS)[doc_id]) for doc_id in kept]
    if stage == "best_fit_packing":
        assert_same_rows(
            decode_sequences(result.collect()),
            [(doc_id, text or "") for doc_id, text in expected],
        )
        return
    assert result.dtypes == docs.dtypes
    max_copies = 2 if stage == "source_mixing" else 1
    assert (
        Counter(expected)
        <= Counter(row[:2] for row in result.collect())
        <= Counter(max_copies * expected)
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()

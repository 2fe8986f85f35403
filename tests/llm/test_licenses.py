from __future__ import annotations

import re
from random import Random

import pyarrow.parquet as pq
import pytest

from pantrylens.llm.license_templates import NOTICES
from pantrylens.llm.licenses import scan_licenses
from pantrylens.llm.queries import license_findings
from tests.llm.support import ascii_lower, documents, generate_words, read_table_rows
from tests.support import create_arrow_table, assert_same_rows

LICENSE_PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def tokenize_license_text(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_license_row(doc_id: int, text: str | None) -> tuple:
    words = tokenize_license_text(text)
    matches = {
        start: label
        for label, phrase in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    }
    bounds = min(matches, default=None), max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *bounds,
        ",".join(sorted(set(matches.values()))),
    )


def test_query_finds_all_base_phrase_occurrences(spark, sample, tmp_path):
    rng = Random(1)
    parts = [
        "MIT ",
        "mit-",
        "License",
        "license ",
        "LICENSE\n",
        "Apache_",
        "general public ",
        "é",
        "İ",
        "2",
        " ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(500)]
    texts += [
        None,
        "",
        "...",
        "mit",
        "mit license " * 3000,
        "x " * 200_000 + "Apache License",
    ]
    rows = list(
        enumerate(
            texts + [text for (text,) in read_table_rows(sample, "documents", "text")]
        )
    )
    pq.write_table(
        create_arrow_table("doc_id long, text string", rows),
        tmp_path / "documents.parquet",
    )
    findings = license_findings(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in findings], [reference_license_row(*row) for row in rows]
    )
    for row in findings:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.7 <= row.score <= 1 if row.labels else row.score == 0


def test_merges_nearby_diagonals_and_rejects_out_of_order_matches(spark):
    # The notice is deliberately altered for the test.
    grant = tokenize_license_text(
        next(notice.text for notice in NOTICES if notice.name == "mit-grant")
    )
    filler = generate_words(Random(1), 30)
    edited = [*grant[:20], "two", "more", *grant[20:45], *grant[46:]]
    texts = {
        1: filler + grant + filler + grant,
        2: filler + edited + filler,
        3: grant[35:] + grant[:35],
        4: grant[:25] + filler,
        5: [
            word
            for pos in range(0, len(grant), 8)
            for word in grant[pos + 4 : pos + 8] + grant[pos : pos + 4]
        ],
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    result = scan_licenses(
        documents(spark, [*rows, rows[0], (None, "MIT License")])
    ).collect()
    spans = {
        row.doc_id: [
            (span.start, span.end, span.label, span.similarity) for span in row.spans
        ]
        for row in result
    }
    grant_length = len(grant)
    assert spans == {
        1: [
            (30, 30 + grant_length, "mit", 1),
            (60 + grant_length, 60 + 2 * grant_length, "mit", 1),
        ],
        2: [(30, 31 + grant_length, "mit", pytest.approx(1 - 3 / grant_length))],
        3: [],
        4: [],
        5: [],
    }


def test_detects_every_notice_with_correct_label(spark):
    result = scan_licenses(
        documents(spark, enumerate(f"# {notice.text.upper()}" for notice in NOTICES))
    )
    for row in result.collect():
        assert (NOTICES[row.doc_id].label, 0, row.n_words) in {
            (span.label, span.start, span.end) for span in row.spans
        }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()

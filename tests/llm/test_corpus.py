from __future__ import annotations

from pantrylens.llm.corpus import sample_labelled_docs, deduplicate_by_key
from tests.llm.support import documents
from tests.support import assert_same_rows, create_df

LABELS_SCHEMA = "doc_id long, grade int"


def test_sample_skips_oversized_text_and_never_truncates(spark):
    texts = [
        (1, "x" * 1_000_000),
        (2, None),
        (3, "é" * 10),
        (4, "y" * 30),
        (5, "z" * 30),
        (None, "a"),
        (6, "b"),
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*((doc_id, 1) for doc_id in range(1, 6)), (None, 1), (6, None), (7, 1)],
    )
    sample = sample_labelled_docs(
        documents(spark, texts), labels, "grade", max_rows=100, max_bytes=80
    )
    assert_same_rows(
        sample, [(2, "", 1), (3, "é" * 10, 1), (4, "y" * 30, 1), (5, "z" * 30, 1)]
    )


def test_byte_limited_sample_is_not_biased_towards_short_texts(spark):
    texts = [(doc_id, "x" * (100 if doc_id % 2 else 1)) for doc_id in range(1000)]
    labels = create_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id, _ in texts])
    sample = sample_labelled_docs(
        documents(spark, texts), labels, "grade", max_rows=1000, max_bytes=10_000
    )
    lengths = [len(row.text) for row in sample.collect()]
    assert 9900 < sum(lengths) <= 10_000
    assert 0.4 < lengths.count(100) / len(lengths) < 0.6


def test_deduplicate_by_key_breaks_ties_independently_of_row_order(spark):
    rows = [(1, "same", source) for source in "abcdefg"]
    forward_df, reversed_df = (
        create_df(spark, "doc_id long, text string, source string", data)
        for data in (rows, rows[::-1])
    )
    assert deduplicate_by_key(forward_df).count() == 1
    assert_same_rows(deduplicate_by_key(forward_df), deduplicate_by_key(reversed_df))


def test_row_limited_sample_is_independent_of_row_order(spark):
    texts = [(doc_id, f"text {doc_id}") for doc_id in range(200)]
    labels = create_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id, _ in texts]
    )
    forward_sample, reversed_sample = (
        sample_labelled_docs(
            documents(spark, rows), labels, "grade", max_rows=20, max_bytes=1000
        ).collect()
        for rows in (texts, 2 * texts[::-1])
    )
    assert len(forward_sample) == 20
    assert_same_rows(forward_sample, reversed_sample)

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pantrylens.llm.exact_dedup import (
    MAX_FILTER_BYTES,
    find_duplicate_groups,
    drop_copies,
    build_duplicate_bloom_filter,
    text_digest,
)
from pantrylens.llm.queries import exact_copies
from tests.llm.support import assert_matches_reference_sql, documents, read_table_rows
from tests.support import assert_same_rows, create_df, collect_sorted_rows

LONG_TEXT = "word " * 300_000
ROWS = [
    *[(5, "a  b"), (2, "a\t\r\nb"), (2, "a\t\r\nb"), (9, "a\x0bb"), (None, "a b")],
    *[
        (3, " a b"),
        (4, "A b"),
        (6, "a b"),
        (7, None),
        (8, ""),
        (10, " \n"),
        (None, "nameless"),
    ],
    *[(11, LONG_TEXT), (12, LONG_TEXT + " "), (13, LONG_TEXT + "end")],
]


@pytest.mark.parametrize(
    "filter_bytes", [1, MAX_FILTER_BYTES], ids=["saturated filter", "roomy filter"]
)
def test_groups_duplicates_by_normalized_text(spark, filter_bytes):
    groups = find_duplicate_groups(documents(spark, ROWS), filter_bytes).collect()
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 6, 10, 13, None)]
    duplicates = [
        (2, 2, 4, True),
        (5, 2, 4, False),
        (9, 2, 4, False),
        (None, 2, 4, False),
    ]
    pairs = [(7, 7, 2, True), (8, 7, 2, False), (11, 11, 2, True), (12, 11, 2, False)]
    assert_same_rows([row[:4] for row in groups], singletons + duplicates + pairs)
    assert {row.text_sha256 for row in groups if row.keep_id == 2} == {
        hashlib.sha256(b"a b").hexdigest()
    }


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_copies(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated,
        docs.filter(
            "doc_id in (2, 3, 4, 6, 7, 10, 11, 13) or text = 'nameless'"
        ).distinct(),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    texts = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id % 59000)) as text"
    )
    digests = texts.select("id", text_digest().alias("text_sha256"))
    is_candidate = build_duplicate_bloom_filter(digests, 60_000, MAX_FILTER_BYTES)(
        F.col("text_sha256")
    )
    with_counts = digests.join(digests.groupBy("text_sha256").count(), "text_sha256")
    confusion_matrix = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            with_counts.groupBy(F.col("count") > 1, is_candidate).count()
        )
    }
    assert (True, False) not in confusion_matrix
    assert confusion_matrix.get((False, True), 0) < confusion_matrix[False, False] / 100


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicate_groups(documents(spark, [])).isEmpty()
        and drop_copies(documents(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample):
    assert_matches_reference_sql(spark, exact_copies, sample)


def test_duplicate_groups_match_python_reference(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text") + [
        (-doc_id, text) for doc_id, text in ROWS if doc_id
    ]
    groups = defaultdict(set)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].add(doc_id)
    expected = [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert_same_rows(find_duplicate_groups(documents(spark, rows)), expected)


def test_deduplication_breaks_ties_independently_of_row_order(spark):
    rows = [(1, "same", source) for source in "abcdefg"]
    input_dfs = (
        create_df(spark, "doc_id long, text string, source string", data)
        for data in (rows, rows[::-1])
    )
    assert_same_rows(*map(drop_copies, input_dfs))

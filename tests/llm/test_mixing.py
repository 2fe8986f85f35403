from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pantrylens.llm.mixing import (
    compute_document_sizes,
    sample_copy_counts,
    pivot,
    replicate_documents,
    aggregate_source_sizes,
    compute_source_targets,
)
from pantrylens.llm.queries import sample_source_mix, source_mix
from tests.llm.support import read_table_rows, add_conflicting_columns, split_words
from tests.support import assert_same_rows, create_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_capped_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, Fraction]:
    """Allocate the budget by weight, cap each source and redistribute the excess, using exact fractions."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped: dict[str | None, Fraction] = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: Fraction(2 * sizes[source])
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_follows_targets(copy_counts: list, targets: dict) -> None:
    by_source = defaultdict(list)
    for row in copy_counts:
        by_source[row.source].append(row)
    assert by_source.keys() == targets.keys()
    for source, rows in by_source.items():
        size, target = sum(row.size for row in rows), targets[source]
        rate = target / size if size else 0
        assert all(
            row.source_size == size and row.target == pytest.approx(float(target))
            for row in rows
        )
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_pivotal_sampling_preserves_expected_size_and_inclusion_probabilities():
    rng = Random(1)
    sizes = [50, 20, 7, 7, 3, 0, 1]
    probabilities = [0.4, 0.9, 0.1, 1.0, 0.5, 0.0, 0.3]
    outcomes = np.array(
        [
            pivot(probabilities, sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(spark):
    rng = Random(2)
    rows = [
        (i, "x" * rng.randrange(40), rng.choice(["hot", "hot", "cold", None]))
        for i in range(1500)
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows + 300 * [(None, "again", "hot")])
    sizes = add_conflicting_columns(compute_document_sizes(docs, F.length("text") - 2))
    targets = aggregate_source_sizes(sizes).selectExpr(
        "*", "source_size * if(source = 'hot', 0.375d, 1.625d) as target"
    )
    copy_counts = sample_copy_counts(sizes, targets, fan_in=12).collect()
    assert len(copy_counts) == 1800
    assert_follows_targets(
        copy_counts, dict(collect_rows(targets.select("source", "target")))
    )
    assert_same_rows(
        sample_copy_counts(sizes.repartition(5), targets, fan_in=12), copy_counts
    )
    assert set(sample_copy_counts(sizes, targets, seed=1).collect()) != set(copy_counts)


def test_targets_are_capped_even_when_budget_remains(spark):
    sources = create_df(
        spark,
        "source string, source_size long, weight double",
        [("a", 10, 9), ("b", 90, 1), ("c", 5, 0)],
    )
    assert_same_rows(
        compute_source_targets(sources, 1, 2).select("source", "target"),
        [("a", 20.0), ("b", 85.0), ("c", 0.0)],
    )
    assert_same_rows(
        compute_source_targets(sources, 9, 2).select("source", "target"),
        [("a", 20.0), ("b", 180.0), ("c", 0.0)],
    )


def test_edge_case_documents_are_sampled_and_replicated_unchanged(spark):
    sources = ["b", "B", "", None, "é", "￿", "\U0001f345"]
    rows = [(i, "word " * (1 + i % 7) ** 2, sources[i % 7]) for i in range(140)]
    rows += [(200, None, "b"), (201, " ", "wordless"), rows[3], (202, "x " * 100, "B")]
    rows += [(None, f"nameless {i}", "B") for i in range(3)]
    docs = add_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    copy_counts = sample_source_mix(docs)
    assert_follows_targets(copy_counts.collect(), reference_capped_targets(sizes))

    mixed = replicate_documents(docs, copy_counts)
    assert mixed.dtypes == docs.dtypes and set(collect_rows(mixed)) <= set(
        collect_rows(docs)
    )
    assert mixed.filter("doc_id is null").distinct().count() == 3
    assert_same_rows(
        mixed.groupBy("doc_id").count(),
        copy_counts.filter("copies > 0").groupBy("doc_id").sum("copies"),
    )


def test_empty_input_returns_no_rows(spark):
    assert sample_source_mix(create_df(spark, DOCUMENTS_SCHEMA, [])).isEmpty()


def test_query_meets_source_targets_within_tolerance(spark, sample):
    sizes, word_counts = Counter(), {}
    for doc_id, text, source in read_table_rows(
        sample, "documents", "doc_id", "text", "source"
    ):
        word_counts[doc_id] = len(split_words(text))
        sizes[source] += word_counts[doc_id]
    mix = source_mix(spark, sample).collect()
    assert_same_rows([(row.doc_id, row.size) for row in mix], word_counts.items())
    assert_follows_targets(mix, reference_capped_targets(sizes))
    assert all(row.taken == row.size * row.copies <= 2 * row.size for row in mix)


def test_preserves_long_text_and_breaks_ties_independently_of_row_order(spark):
    rows = [
        (1, "word " * 400_000, "web", "long"),
        *((2, "same text", "books", note) for note in "abcdef"),
    ]
    input_dfs = [
        create_df(spark, f"{DOCUMENTS_SCHEMA}, note string", data)
        for data in (rows, rows[::-1])
    ]
    forward_result, reversed_result = (
        collect_rows(replicate_documents(docs, sample_source_mix(docs)))
        for docs in input_dfs
    )
    assert rows[0] in forward_result and len(set(forward_result)) == 2
    assert_same_rows(forward_result, reversed_result)

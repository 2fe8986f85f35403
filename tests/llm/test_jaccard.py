from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pantrylens.llm import jaccard, shingles
from pantrylens.llm.queries import near_duplicates
from pantrylens.sources.scratch import materialize
from tests.llm.support import (
    ascii_lower,
    documents,
    generate_words,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    """Return (doc_id, shingle count, component, degree) by comparing all document pairs that share a shingle."""
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    adjacency = {}
    min_similarity = Fraction(str(threshold))
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other
            for shingle in doc_shingles
            for other in inverted_index[shingle]
            if other != doc_id
        )
        union_sizes = {
            other: len(doc_shingles) + len(shingle_sets[other]) - overlap
            for other, overlap in overlaps.items()
        }
        adjacency[doc_id] = {
            other
            for other in overlaps
            if overlaps[other] * min_similarity.denominator
            >= union_sizes[other] * min_similarity.numerator
        }
    components = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += adjacency[doc_id]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], len(adjacency[doc_id]))
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(rng: Random) -> list[tuple[int, str]]:
    """Generate chains of lightly edited copies from a small vocabulary, so many pairs fall near any threshold."""
    vocabulary = generate_words(rng, 40)
    texts = [
        rng.choices(vocabulary, k=length) for length in (1, 3, 8, 20, 40, 40, 70, 120)
    ]
    while len(texts) < 700:
        words = list(rng.choice(texts if rng.random() < 0.7 else texts[7:8]))
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        texts.append(words)
    return list(zip(rng.sample(range(-100, 10**6), len(texts)), map(" ".join, texts)))


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("abAZz@[ \t\x0b\x00\x1féÉ", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    values, offsets = shingles.build_shingle_sets(
        pa.array(["sliced off", *texts], pa.string())[1:], width
    )
    hashed = [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    expected = [shingle_set(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert [len(set(a) & set(b)) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "count_links"),
    [(4, 0.85, True), (1, 0.6, True), (5, 0.8, False)],
)
def test_near_duplicates_match_brute_force_with_small_buckets_and_cells(
    spark, monkeypatch, width, threshold, count_links
):
    monkeypatch.setattr(shingles, "_SHINGLES_PER_BUCKET", 4000)
    monkeypatch.setattr(jaccard, "_BLOCK_ENTRIES", 3)
    monkeypatch.setattr(jaccard, "_CROWDED_LIST", 64 if width == 5 else 2)
    rows = generate_near_duplicates(Random(width))
    result = jaccard.jaccard_join(
        documents(spark, rows), width, threshold, count_links, cell_members=32
    )
    assert_same_rows(
        result,
        [
            row[: 3 + count_links]
            for row in brute_force_components(rows, width, threshold)
        ],
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(24)]
    long_doc_words = generate_words(Random(1), 100_000)
    texts = [None, "", " \n", "Two Words", "two\twords", "two words more", "É", "é"]
    texts += map(
        " ".join,
        [
            words,
            words[:20],
            words[5:],
            long_doc_words,
            long_doc_words[:90_000],
            long_doc_words[:60_000],
        ],
    )
    rows = list(enumerate(texts))
    docs = documents(spark, [*rows, rows[3], (5, "another text"), (None, "two words")])
    expected = brute_force_components(rows, 5, 0.8)
    assert [row[2] for row in expected] == [
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
        11,
        11,
        13,
    ]
    assert_same_rows(jaccard.jaccard_join(docs), expected)

    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        {rows[row[2]] for row in expected} | {(None, "two words")},
    )


@pytest.fixture
def tile_counts(monkeypatch) -> list[int]:
    original_compare, counts = jaccard._compare, []

    def spy_compare(tiles, threshold):
        counts.append(tiles.count())
        return original_compare(tiles, threshold)

    monkeypatch.setattr(jaccard, "_compare", spy_compare)
    return counts


def test_counts_links_in_large_near_duplicate_cluster_without_comparisons(
    spark, tile_counts
):
    text = " ".join(generate_words(Random(2), 100))
    docs = spark.range(20_000).selectExpr(
        "id as doc_id", f"concat('page', id % 5000, ' {text} visitor', id) as text"
    )
    assert collect_rows(jaccard.jaccard_join(docs).drop("doc_id").distinct()) == [
        (98, 0, 19_999)
    ]
    assert tile_counts == [0]


def test_near_duplicates_above_and_below_threshold_need_no_tile_comparisons(
    spark, tile_counts
):
    rng = Random(3)
    original = [f"w{i}" for i in range(150)]
    rows = []
    for doc_id in range(12_000):
        edit_positions = rng.sample(range(5, 145, 5), doc_id % 6)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{word}-{doc_id}" if pos in edit_positions else word
                    for pos, word in enumerate(original)
                ),
            )
        )
    result = jaccard.jaccard_join(
        documents(spark, rows), count_links=False, cell_members=64
    )
    assert_same_rows(
        result, [(doc_id, 146, 0 if doc_id % 6 <= 3 else doc_id) for doc_id, _ in rows]
    )
    assert tile_counts == [0]


def generate_templated_pages(count: int) -> tuple[np.ndarray, list[tuple[int, str]]]:
    """Return slot values and pages generated from a 200-word template with 12 slots of four possible values each."""
    slot_values = np.random.default_rng(count).integers(4, size=(count, 12))
    template = " ".join(
        f"slot{pos}-{{}}" if pos % 16 == 10 else f"word{pos}" for pos in range(200)
    )
    return slot_values, [
        (doc_id, template.format(*row)) for doc_id, row in enumerate(slot_values)
    ]


def test_edited_templated_pages_match_brute_force_when_posting_lists_are_split(spark):
    rng, rows = Random(4), []
    for doc_id, text in generate_templated_pages(700)[1]:
        words = [word for word in text.split() if rng.random() > 0.003]
        rows.append((doc_id, " ".join(words[: rng.choice([120, 120, 120, 110])])))
    rows += [(1000 + doc_id, text) for doc_id, text in rows[:40]]
    assert_same_rows(
        jaccard.jaccard_join(documents(spark, rows), 4, 0.85, cell_members=12),
        brute_force_components(rows, 4, 0.85),
    )


@pytest.mark.parametrize("count", [1000, 4000, 16_000])
def test_comparisons_scale_linearly_with_templated_pages_and_links(
    spark, monkeypatch, count
):
    original_compare = jaccard._compare
    original_crowd_answers = jaccard.crowd_answers
    pair_counts = []

    def spy_compare(tiles, threshold):
        pair_counts.append(
            tiles.selectExpr("sum(size(left.members) * size(right.members))").first()[0]
            or 0
        )
        return original_compare(tiles, threshold)

    def spy_crowd_answers(*args):
        output = materialize(original_crowd_answers(*args))
        pair_counts.append(output.selectExpr("sum(compared)").first()[0])
        return output

    monkeypatch.setattr(jaccard, "_compare", spy_compare)
    monkeypatch.setattr(jaccard, "crowd_answers", spy_crowd_answers)
    slot_values, rows = generate_templated_pages(count)
    result = np.array(
        sorted(collect_rows(jaccard.jaccard_join(documents(spark, rows), 4, 0.85)))
    )

    # Each slot appears in 4 of the 197 shingles, so two pages are linked if they differ in at most three slots.
    adjacency = [
        np.flatnonzero((slot_values != page).sum(axis=1) <= 3) for page in slot_values
    ]
    components = np.arange(count)
    while (
        min_labels := np.array([components[pages].min() for pages in adjacency])
    ).sum() < components.sum():
        components = min_labels[min_labels]
    assert result[:, 2].tolist() == components.tolist()
    assert result[:, 3].tolist() == [len(pages) - 1 for pages in adjacency]
    assert sum(pair_counts) < 15 * (count + result[:, 3].sum() / 2)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.jaccard_join(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample):
    expected = brute_force_components(
        read_table_rows(sample, "documents", "doc_id", "text"), 4, 0.85
    )
    assert_same_rows(near_duplicates(spark, sample), [row[:3] for row in expected])

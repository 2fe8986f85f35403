from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pantrylens.llm.packing import (
    SEQUENCE_LENGTHS,
    pack_best_fit,
    get_cheapest_length,
    plan_packing,
    pack_tokens,
)
from pantrylens.llm.queries import packed_sequences
from pantrylens.llm.tokens import Vocabulary
from tests.llm.support import (
    documents,
    generate_words,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

SIZES_SCHEMA = "doc_id long, size long"
TOKENS_SCHEMA = "doc_id long, tokens array<int>"


def assert_valid_packing(chunks: list, sizes: list[tuple], lengths) -> None:
    """Assert that each token is packed once, with no gaps or overlaps, using the smallest capacity that fits."""
    sequences = defaultdict(list)
    spans_by_copy = defaultdict(list)
    for chunk in chunks:
        spans_by_copy[chunk.doc_id, chunk.copy].append((chunk.start, chunk.length))
        if chunk.length:
            sequences[chunk.sequence_id].append(chunk)
        else:
            assert chunk.sequence_id is None
    for sequence in sequences.values():
        filled = get_covered_length(
            [(chunk.offset, chunk.length) for chunk in sequence]
        )
        assert {(chunk.filled, chunk.capacity) for chunk in sequence} == {
            (filled, min(n for n in lengths if n >= filled))
        }
    packed_sizes = Counter(
        (doc_id, get_covered_length(spans))
        for (doc_id, _), spans in spans_by_copy.items()
    )
    assert packed_sizes == Counter(
        (doc_id, max(size or 0, 0)) for doc_id, size in sizes
    )
    assert all(
        len(spans) == 1
        for spans in spans_by_copy.values()
        if get_covered_length(spans) <= max(lengths)
    )


def get_covered_length(spans: list[tuple[int, int]]) -> int:
    end = 0
    for start, length in sorted(spans):
        assert start == end
        end += length
    return end


def naive_best_fit(lengths: list[int], costs: dict[int, float]) -> list[list[int]]:
    """Return the chunk indices per sequence using a linear scan. Ties go to the most recently used sequence."""
    sequences, capacities = [], []
    for chunk_id, length in enumerate(lengths):
        remaining = [
            capacity - sum(lengths[i] for i in chunk_ids)
            for capacity, chunk_ids in zip(capacities, sequences)
        ]
        candidates = [
            i for i, free_space in enumerate(remaining) if free_space >= length
        ]
        if candidates:
            sequences[
                min(candidates, key=lambda i: (remaining[i], -sequences[i][-1]))
            ].append(chunk_id)
        else:
            capacities.append(
                min((n for n in costs if n >= length), key=lambda n: (costs[n] / n, -n))
            )
            sequences.append([chunk_id])
    return sequences


def unpack_sequences(sequences: list) -> list[tuple]:
    """Reconstruct (doc_id, tokens) for each input row from the packed sequences."""
    chunks_by_doc = defaultdict(dict)
    for row in sequences:
        assert row.offsets[0] == 0 and len(row.tokens) <= row.capacity
        bounds = pairwise([*row.offsets, len(row.tokens)])
        for doc_id, instance, start, (offset, end) in zip(
            row.doc_ids, row.instances, row.starts, bounds, strict=True
        ):
            assert start not in chunks_by_doc[doc_id, instance]
            chunks_by_doc[doc_id, instance][start] = row.tokens[offset:end]
    return [
        (key[0], [token for start in sorted(chunks) for token in chunks[start]])
        for key, chunks in chunks_by_doc.items()
    ]


def decode_sequences(sequences: list) -> list[tuple]:
    vocabulary = Vocabulary.read()
    return [
        (doc_id, vocabulary.decode(tokens))
        for doc_id, tokens in unpack_sequences(sequences)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 20), max_size=60),
    st.dictionaries(st.integers(1, 19), st.integers(1, 30), max_size=3),
)
def test_best_fit_matches_naive_packing(lengths, costs):
    assignments, _, filled = pack_best_fit(lengths, costs | {20: 22})
    actual = [
        [i for i, assigned_id in enumerate(assignments) if assigned_id == seq_id]
        for seq_id in range(len(filled))
    ]
    assert actual == naive_best_fit(lengths, costs | {20: 22})


def test_single_shard_matches_naive_packing(spark):
    lengths = sorted(Random(2).choices(range(1, 65), k=300), reverse=True)
    costs = {16: 20, 32: 34, 64: 70}
    docs = create_df(
        spark,
        TOKENS_SCHEMA,
        [(doc_id, [doc_id] * length) for doc_id, length in enumerate(lengths)],
    )
    expected = [
        [lengths[i] for i in chunk_ids] for chunk_ids in naive_best_fit(lengths, costs)
    ]
    rows = sorted(pack_tokens(docs, costs).collect())
    assert [
        [end - start for start, end in pairwise([*row.offsets, len(row.tokens)])]
        for row in rows
    ] == expected
    assert [row.capacity for row in rows] == [
        min(n for n in costs if n >= sum(sizes)) for sizes in expected
    ]


def test_chooses_best_fit_over_first_fit():
    assert pack_best_fit([6, 7, 3, 4], {10: 10}) == (
        [0, 1, 1, 0],
        [0, 0, 7, 6],
        [10, 10],
    )


def test_new_sequence_uses_length_with_lowest_cost_per_token():
    assert pack_best_fit([4, 4], {4: 4, 8: 6})[2] == [8]
    assert pack_best_fit([4, 4], {4: 4, 8: 12})[2] == [4, 4]
    assert pack_best_fit([5, 3, 3], {4: 4, 8: 12})[2] == [8, 3]


def test_downsizing_selects_cheapest_length_that_fits():
    costs = {4: 5, 8: 4, 16: 9}
    assert [get_cheapest_length(num_tokens, costs) for num_tokens in (3, 8, 9)] == [
        8,
        8,
        16,
    ]


def test_packs_edge_case_rows_regardless_of_input_order(spark):
    rng = Random(1)
    edge_cases = [
        (-1, None),
        (-2, 0),
        (-3, -5),
        (None, 9),
        (None, 9),
        (-4, 64),
        (-5, 65),
        (-6, 10_000),
        *5000 * [(-7, 3)],
    ]
    sizes = edge_cases + [(doc_id, rng.randrange(1, 100)) for doc_id in range(500)]
    costs = {16: 20, 32: 34, 64: 70}
    chunks = plan_packing(
        add_conflicting_columns(create_df(spark, SIZES_SCHEMA, sizes)),
        costs,
        shard_pieces=700,
    ).collect()
    assert_valid_packing(chunks, sizes, costs)
    assert_same_rows(
        plan_packing(
            create_df(spark, SIZES_SCHEMA, sizes[::-1]).repartition(3),
            costs,
            shard_pieces=700,
        ),
        chunks,
    )


def test_tokenized_documents_round_trip(spark):
    rng = Random(1)
    docs = [
        (doc_id, rng.choices(range(50_000), k=rng.randrange(1, 100)))
        for doc_id in range(200)
    ]
    docs += [
        (-1, None),
        (-2, []),
        (None, [1, 2]),
        (None, [2, 1]),
        (-3, [5, 6]),
        (-3, [7, 8]),
        (-3, [7, 8, None]),
    ]
    docs += [(-4, list(range(10_000))), *300 * [(-5, [9, 9, 9])]]
    costs = {16: 20, 32: 34, 64: 70}

    sequences = pack_tokens(
        add_conflicting_columns(create_df(spark, TOKENS_SCHEMA, docs)),
        costs,
        shard_size=5000,
    ).collect()
    assert all(
        row.capacity == get_cheapest_length(len(row.tokens), costs) for row in sequences
    )
    assert Counter(map(repr, unpack_sequences(sequences))) == Counter(
        repr(row) for row in docs if row[1]
    )
    assert len({row.sequence_id % 8 for row in sequences if -5 in row.doc_ids}) > 4
    assert_same_rows(
        pack_tokens(
            create_df(spark, TOKENS_SCHEMA, docs[::-1]).repartition(3),
            costs,
            shard_size=5000,
        ),
        sequences,
    )


def test_edge_case_texts_round_trip(spark):
    long_text = " ".join(generate_words(Random(3), 30_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|> é\U0001f345\r\n"),
        (3, long_text),
        (3, long_text),
        (3, "same id"),
    ]
    rows += [(4, "x" * 100_000 + " " * 50_000)]
    sequences = pack_tokens(
        documents(spark, rows), vocabulary=Vocabulary.read()
    ).collect()
    assert_same_rows(
        decode_sequences(sequences), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_long_text_encoding_matches_unchunked_encoding():
    vocabulary = Vocabulary.read()
    text = "  \n ".join(
        " ".join(generate_words(Random(seed), 3)) for seed in range(9000)
    )
    assert vocabulary.encode(pa.array([text]))[0].as_py()[
        :-1
    ] == vocabulary._encoding.encode_ordinary(text)


def test_empty_input_returns_no_rows(spark):
    assert plan_packing(create_df(spark, SIZES_SCHEMA, [])).isEmpty()
    assert pack_tokens(create_df(spark, TOKENS_SCHEMA, [])).isEmpty()


def test_query_packs_all_documents_with_low_padding(spark, sample):
    sequences = packed_sequences(spark, sample).collect()
    assert_same_rows(
        decode_sequences(sequences),
        read_table_rows(sample, "documents", "doc_id", "text"),
    )
    assert {row.capacity for row in sequences} <= set(SEQUENCE_LENGTHS)
    assert sum(row.capacity for row in sequences) < 1.01 * sum(
        len(row.tokens) for row in sequences
    )

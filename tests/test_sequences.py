"""Test frequent path mining against a recursive reference implementation."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from random import Random

import pytest

from pantrylens.operators import sequences
from pantrylens.plans.activity.journeys import frequent_session_paths
from tests.support import (
    assert_same_rows,
    create_df,
    count_scanned_rows,
    measure_shuffle_megabytes,
    run_sql,
)

STEPS_SQL = """
    SELECT list(
        CASE
            WHEN is_view THEN 'view_recipe'
            WHEN lower(event) = 'pageview' THEN coalesce('pageview:' || (payload ->> 'page'), 'pageview')
            ELSE lower(event)
        END ORDER BY event_no
    )
    FROM ordered_events WHERE event IS NOT NULL GROUP BY session_id
"""


def reference_frequent_paths(
    suffixes: list[list[str]], min_support: int, prefix: tuple = ()
) -> Iterator[tuple[list[str], int]]:
    suffixes_by_step = defaultdict(list)
    for suffix in suffixes:
        for step in set(suffix):
            suffixes_by_step[step].append(suffix[suffix.index(step) + 1 :])
    for step, projected_suffixes in suffixes_by_step.items():
        if len(projected_suffixes) >= min_support:
            yield [*prefix, step], len(projected_suffixes)
            yield from reference_frequent_paths(
                projected_suffixes, min_support, (*prefix, step)
            )


def test_paths_span_block_boundaries_and_large_gaps(spark, monkeypatch):
    monkeypatch.setattr(sequences, "_BLOCK_STEPS", 3)
    monkeypatch.setattr(sequences, "_BLOCKS_PER_SLICE", 4)
    rng = Random(0)
    step_lists = [rng.choices("aaabbcdé", k=rng.randint(1, 8)) for _ in range(120)]
    step_lists += [[*"a" * 100, "d", *"ab" * 50, "rare", "é", "c"], ["rare"]]
    rows = [
        (seq_id, position, step)
        for seq_id, steps in enumerate(step_lists)
        for position, step in enumerate(steps)
    ]
    steps_df = create_df(
        spark, "sequence int, turn int, step string", rng.sample(rows, len(rows))
    )
    assert_same_rows(
        sequences.find_frequent_paths(steps_df, ["turn"], 6),
        reference_frequent_paths(step_lists, 6),
    )


def generate_sequences(spark, num_sequences, length):
    rng = Random(1)
    step_lists = [rng.choices("abc", k=length) for _ in range(num_sequences)]
    rows = [
        (seq_id, position, step)
        for seq_id, steps in enumerate(step_lists)
        for position, step in enumerate(steps)
    ]
    return step_lists, create_df(spark, "sequence int, turn int, step string", rows)


def test_sequences_are_not_shuffled_per_matching_path(spark):
    _, steps_df = generate_sequences(spark, 400, 24)
    assert (
        measure_shuffle_megabytes(
            lambda: sequences.find_frequent_paths(steps_df, ["turn"], 388)
        )
        < 1.5
    )


def test_finds_all_paths_when_prefix_tree_exceeds_traversal_limit(spark, monkeypatch):
    monkeypatch.setattr(sequences, "_WALKED_PATHS", 5)
    step_lists, steps_df = generate_sequences(spark, 50, 6)
    assert_same_rows(
        sequences.find_frequent_paths(steps_df, ["turn"], 15),
        reference_frequent_paths(step_lists, 15),
    )


def test_input_steps_are_scanned_only_for_sorting(spark, tmp_path):
    step_expr = "if(id % 100 = 0, 'start', string(id)) as step"
    spark.range(10_000).selectExpr(
        "id div 100 as sequence", "id as turn", step_expr
    ).write.parquet(str(tmp_path / "steps"))
    steps_df = spark.read.parquet(str(tmp_path / "steps"))
    assert (
        10_000
        <= count_scanned_rows(
            lambda: sequences.find_frequent_paths(steps_df, ["turn"], 50)
        )
        < 25_000
    )


def test_prune_tree_removes_exhausted_branches():
    tree = {
        (0, 0): [(1, 0), (2, 1)],
        (1, 0): [(1, 0), (2, 1)],
        (1, 1): [(1, 2)],
        (2, 1): [(1, 0), (2, 1)],
    }
    assert sequences._prune_tree(tree, 3) == {
        (0, 0): [(1, 0)],
        (1, 0): [(2, 1)],
        (2, 1): [(1, 0), (2, 1)],
    }


def test_paths_with_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, 1, "a"),
        (1, 1, "a"),
        (1, 2, None),
        (1, 3, ""),
        (2, None, "a"),
        (2, 1, "a"),
        (2, 2, ""),
        (2, 3, "x"),
    ]
    rows += [(3, 1, None), (None, 1, "a"), (None, 2, "x")]
    steps_df = create_df(spark, "sequence int, turn int, step string", rows)
    expected = [
        (["a"], 3),
        ([""], 2),
        (["a", "a"], 2),
        (["a", ""], 2),
        (["a", "a", ""], 2),
    ]
    assert_same_rows(sequences.find_frequent_paths(steps_df, ["turn"], 2), expected)
    assert_same_rows(sequences.find_frequent_paths(steps_df.limit(0), ["turn"], 2), [])


@pytest.mark.parametrize("source", ["awkward", "sample"])
def test_session_paths_match_reference(spark, request, source):
    source_dir = request.getfixturevalue(source)
    sessions = [steps for (steps,) in run_sql(source_dir, STEPS_SQL, "ordered_events")]
    paths = reference_frequent_paths(sessions, max(20, math.ceil(len(sessions) / 50)))
    expected = [
        (path, len(path), count, count / len(sessions)) for path, count in paths
    ]
    assert_same_rows(frequent_session_paths(spark, source_dir), expected)

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pantrylens.llm import sharding
from pantrylens.llm.queries import document_shards
from pantrylens.llm.sharding import shard_rows, write_shards
from tests.llm.support import documents, read_table_rows
from tests.support import assert_same_rows, create_df, physical_plan


def assert_balanced_and_contiguous(
    rows: list[Row], num_shards: int, tolerance: float = 0.01
) -> None:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    mean_size = shard_sizes.total() / num_shards
    assert set(shard_sizes) <= set(range(num_shards))
    max_deviation = max(tolerance * mean_size, *(row.size for row in rows))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= max_deviation
        for shard in range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def generate_corpus_with_duplicates(rng: Random) -> list[tuple[int, str]]:
    """Generate a skewed corpus: a third of the rows share one text and the rest form small duplicate groups."""
    texts = [f"{i} " * rng.randint(1, 12) for i in range(8000)]
    return [
        (doc_id, "the hot text, made up" if doc_id % 3 == 0 else rng.choice(texts))
        for doc_id in range(24_000)
    ]


def test_splits_hot_key_and_colocates_small_groups(spark):
    rows = generate_corpus_with_duplicates(Random(0))
    result = shard_rows(documents(spark, rows), 8, tolerance=0.02)
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )
    sharded = result.select("row.doc_id", "row.text", "size", "shard", "slot").collect()
    assert_same_rows([row[:2] for row in sharded], rows)
    assert_balanced_and_contiguous(sharded, 8, tolerance=0.02)
    shard_count_by_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded}
    )
    assert [text for text, count in shard_count_by_text.items() if count > 1] == [
        rows[0][1]
    ]

    reordered_result = shard_rows(
        documents(spark, rows[::-1]).repartition(3), 8, tolerance=0.02
    )
    assert_same_rows(
        reordered_result.select("row.doc_id", "row.text", "size", "shard", "slot"),
        sharded,
    )


def test_multilevel_range_partitioning_by_custom_key_bounds_part_size(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_SEARCH_STEPS", 4)
    rng = Random(1)
    hosts = [None, *(f"host-{i}" for i in range(3000))]
    rows = [
        (rng.choice(hosts[: rng.choice([3, 3000])]), rng.randint(1, 40), i)
        for i in range(9000)
    ]
    df = create_df(spark, "host string, tokens int, number int", rows)
    sharded = shard_rows(
        df, 5, F.col("host"), F.col("tokens"), tolerance=0.05, part_size=1000
    ).collect()
    assert_balanced_and_contiguous(sharded, 5, tolerance=0.05)
    keys = [
        row.row.host or ""
        for row in sorted(sharded, key=lambda row: (row.shard, row.slot))
    ]
    assert keys == sorted(host or "" for host, _, _ in rows)
    part_sizes = Counter()
    for row in sharded:
        part_sizes[row.part] += row.size
    assert max(part_sizes.values()) <= 2000


def test_splits_identical_rows_across_shards(spark):
    sharded = shard_rows(
        documents(spark, [(None, "again")] * 3000 + [(1, "once")]), 4
    ).collect()
    assert len(sharded) == 3001
    assert_balanced_and_contiguous(sharded, 4)


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "x" * 2_000_000),
        (4, "twice"),
        (4, "twice"),
        (4, "other"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.create_map(F.lit(1), "doc_id") for name in ("shard", "size")}
    )
    written = write_shards(shard_rows(docs, 8), tmp_path / "shards")
    assert written.select("row.*").dtypes == docs.dtypes
    expected = [(doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert_same_rows(written.select("row.doc_id", "row.text", "size"), expected)
    assert_balanced_and_contiguous(written.collect(), 8)
    for part_dir in tmp_path.glob("shards/shard=*/part=*"):
        (file,) = part_dir.glob("*.parquet")
        slots = pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))
    with pytest.raises(FileExistsError):
        write_shards(written, tmp_path / "shards")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_shards(
        shard_rows(documents(spark, []), 8), tmp_path / "shards"
    ).isEmpty()


def test_query_round_trips_all_documents(spark, large_sample):
    sharded = document_shards(spark, large_sample).collect()
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in read_table_rows(large_sample, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in sharded], expected)
    assert_balanced_and_contiguous(sharded, 8)

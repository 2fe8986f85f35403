"""Best-fit packing of documents into training sequences of several allowed lengths.

Documents are split into chunks only if they exceed the maximum sequence length. Chunks are hash-partitioned into
shards of bounded size, and each shard is packed independently using best-fit decreasing: a chunk goes into the
open sequence, of any length, with the least free space that fits it. If none fits, a new sequence is opened at
the length with the lowest cost per token that can hold the chunk. Finally, each sequence is downsized to the
cheapest length that fits its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pantrylens.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    get_list_positions,
    run_offsets,
)
from pantrylens.llm.corpus import number_duplicate_rows, text_or_empty
from pantrylens.llm.tokens import Vocabulary
from pantrylens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

# Fixed overhead added to each row's size, which limits the number of very short rows per shard.
_ROW_OVERHEAD = 32
_ROWS_PER_BATCH = 512


def compute_training_costs(
    lengths: Iterable[int], overhead: int = 64, attention_parity: int = 65536
) -> dict[int, float]:
    """Return the cost, in tokens, of one sequence of each length: overhead plus tokens plus quadratic attention.

    ``attention_parity`` is the length at which the attention cost equals the token cost.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def plan_packing(
    sizes: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Build a packing plan from rows of ``doc_id`` and ``size``; ``costs`` maps each allowed length to its cost.

    Returns one row per chunk: ``length`` tokens from position ``start`` of a ``copy`` of ``doc_id`` are placed at
    ``offset`` in sequence ``sequence_id``, which uses ``filled`` of its ``capacity`` slots. Sizes may count any
    kind of token. The result is independent of row order and partitioning.

    Duplicate rows are separate copies, numbered from 0, and null ids are treated as ordinary values. Rows without
    tokens (null, zero or negative size) are returned with length 0 and no sequence. Other columns are ignored, and
    empty input returns no rows.
    """
    costs = _validate_costs(costs)
    max_length = max(costs)

    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    starts = F.sequence(
        F.lit(0).cast("long"),
        F.greatest(F.col("size") - 1, F.lit(0)),
        F.lit(max_length),
    )
    chunks, num_chunks = materialize_with_count(
        number_duplicate_rows(sizes.select("doc_id", size.alias("size")))
        .withColumn("start", F.explode(starts))
        .select(
            "doc_id",
            "copy",
            "start",
            F.least(F.col("size") - F.col("start"), F.lit(max_length)).alias("length"),
        )
    )
    num_shards = max(1, math.ceil(num_chunks / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "copy", "start")),
        ]
        shard = shard.drop_columns("shard").sort_by(sort_keys)
        sequence_ids, offsets, token_counts = (
            np.array(values)
            for values in pack_best_fit(shard["length"].to_pylist(), costs)
        )
        capacities = np.array(
            [get_cheapest_length(num_tokens, costs) for num_tokens in token_counts]
        )
        placement_columns = {
            "sequence_id": sequence_ids * num_shards + key[0].as_py(),
            "offset": offsets,
            "capacity": capacities[sequence_ids],
            "filled": token_counts[sequence_ids],
        }
        return pa.table(
            dict(zip(shard.column_names, shard.columns, strict=True))
            | placement_columns
        )

    placement_schema = StructType.fromDDL(
        "sequence_id long, offset long, capacity long, filled long"
    )
    packed = (
        chunks.where("length > 0")
        .withColumn("shard", F.pmod(F.xxhash64(*chunks.columns), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            pack_shard, StructType(chunks.schema.fields + placement_schema.fields)
        )
    )
    return packed.unionByName(chunks.where("length = 0"), allowMissingColumns=True)


def pack_tokens(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    vocabulary: Vocabulary | None = None,
    shard_size: int = 6_000_000,
) -> DataFrame:
    """Build training sequences from rows of ``doc_id`` and ``tokens``, an array of ids or words.

    If ``vocabulary`` is given, the ``text`` column is read and tokenized instead. Tokens are shuffled once, into
    shards of about ``shard_size`` tokens or bytes of text, and packed as in :func:`plan_packing`.

    Returns one row per sequence with ``sequence_id``, ``capacity`` and unpadded ``tokens``. ``offsets`` marks where
    each chunk begins, so a trainer can mask cross-document attention. ``doc_ids`` and ``starts`` give each chunk's
    source document and position within it, and ``instances`` distinguishes rows that share an id.

    Every row is packed without truncation, even if its id is null or duplicated. Null or empty arrays contribute
    nothing; null or empty text yields only the end-of-document token. The result is independent of row order and
    partitioning. Other columns are ignored, and empty input returns no rows. ``docs`` is read twice.
    """
    costs = _validate_costs(costs)
    content = F.make_valid_utf8(text_or_empty()) if vocabulary else F.col("tokens")
    row_size = (
        F.octet_length(content)
        if vocabulary
        else F.coalesce(F.array_size(content), F.lit(0))
    ) + _ROW_OVERHEAD
    instance = F.xxhash64("doc_id", row_size, content).alias("instance")
    df = docs.select(
        "doc_id", instance, content.alias("tokens"), row_size.alias("load")
    )
    df, total_size = _salt_skewed_duplicates(df, shard_size // 4)
    num_shards = max(1, math.ceil(total_size / shard_size))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        ):
            yield _chunk_tokens(
                sub_batch,
                (
                    vocabulary.encode(sub_batch["tokens"])
                    if vocabulary
                    else sub_batch["tokens"]
                ),
                max(costs),
            )

    def pack_shard(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
        return _pack_shard(chunks, costs, key[0].as_py(), num_shards).cast(arrow_schema)

    types = dict(df.dtypes) | ({"tokens": "array<int>"} if vocabulary else {})
    schema = StructType.fromDDL(
        f"sequence_id long, capacity long, tokens {types['tokens']}, doc_ids array<{types['doc_id']}>, "
        "offsets array<long>, starts array<long>, instances array<long>"
    )
    arrow_schema = to_arrow_schema(schema)
    return (
        df.mapInArrow(
            chunk_batches,
            f"doc_id {types['doc_id']}, instance long, start long, tokens {types['tokens']}",
        )
        .withColumn("shard", F.pmod(F.xxhash64("instance", "start"), F.lit(num_shards)))
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks in the given order. Return each chunk's sequence id and offset, and each sequence's token count."""
    capacities_by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    free_spaces: list[int] = []
    sequences_by_free_space: dict[int, list[int]] = defaultdict(list)
    sequence_ids, offsets, token_counts = [], [], []
    for length in lengths:
        best_fit_index = bisect_left(free_spaces, length)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            sequence_id = sequences_by_free_space[free_space].pop()
            if not sequences_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            free_space = next(
                capacity for capacity in capacities_by_unit_cost if capacity >= length
            )
            sequence_id = len(token_counts)
            token_counts.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(token_counts[sequence_id])
        token_counts[sequence_id] += length
        if not sequences_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        sequences_by_free_space[free_space - length].append(sequence_id)
    return sequence_ids, offsets, token_counts


def get_cheapest_length(num_tokens: int, costs: Mapping[int, float]) -> int:
    """Return the lowest-cost allowed length that fits ``num_tokens``, preferring the shorter length on ties."""
    return min(
        (cost, length) for length, cost in costs.items() if length >= num_tokens
    )[1]


def _validate_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    costs = dict(compute_training_costs(SEQUENCE_LENGTHS) if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "there must be at least one sequence length, and all must be positive"
        )
    return costs


def _salt_skewed_duplicates(df: DataFrame, max_load: int) -> tuple[DataFrame, int]:
    """Salt ``instance`` for duplicate rows whose combined ``load`` would skew a shard. Also return the total load."""
    key_stats = df.groupBy("instance").agg(
        F.sum("load").alias("load"), F.count("*").alias("rows")
    )
    is_skewed = (F.col("rows") > 1) & (F.col("load") > max_load)
    key_stats, metrics = materialize_with_metrics(
        key_stats, total=F.sum("load"), masses=F.count_if(is_skewed)
    )
    if not metrics["masses"]:
        release(key_stats)
        return df, metrics["total"] or 0
    skewed = df.join(key_stats.where(is_skewed), "instance", "semi")
    copies = number_duplicate_rows(skewed.select("instance")).join(
        materialize(skewed.distinct()), "instance"
    )
    salted = copies.withColumn("instance", F.xxhash64("instance", "copy")).drop("copy")
    return (
        df.join(key_stats.where(is_skewed), "instance", "anti").unionByName(salted),
        metrics["total"],
    )


def _chunk_tokens(
    batch: pa.RecordBatch, tokens: pa.Array, max_length: int
) -> pa.RecordBatch:
    """Split each row's ``tokens`` into chunks of at most ``max_length``, each with its ``start`` position."""
    lengths = pc.list_value_length(tokens).fill_null(0).to_numpy()
    chunk_offsets = lengths_to_offsets(-(-lengths // max_length))
    token_offsets = lengths_to_offsets(lengths)
    row_indices = get_parent_indices(chunk_offsets)
    starts = get_list_positions(chunk_offsets) * max_length
    boundaries = pa.array(
        np.append(token_offsets[row_indices] + starts, token_offsets[-1]), pa.int32()
    )
    chunks = (
        batch.select(["doc_id", "instance"])
        .take(row_indices)
        .append_column("start", pa.array(starts))
    )
    return chunks.append_column(
        "tokens", pa.ListArray.from_arrays(boundaries, tokens.flatten())
    )


def _pack_shard(
    chunks: pa.Table, costs: Mapping[int, float], shard_id: int, num_shards: int
) -> pa.Table:
    """Pack one shard's chunks, longest first, and concatenate the tokens of each sequence."""
    lengths = pc.list_value_length(chunks["tokens"]).to_numpy()
    starts = chunks["start"].to_numpy()
    instances = chunks["instance"].to_numpy().copy()
    order = np.lexsort((starts, instances, -lengths))
    sequence_ids, offsets, token_counts = (
        np.array(values) for values in pack_best_fit(lengths[order].tolist(), costs)
    )

    # Duplicate rows produce identical chunks, which hash to the same shard and are numbered consistently across shards.
    instances[order] += get_list_positions(
        run_offsets(instances[order] ^ starts[order])
    )
    packed_order = np.lexsort((offsets, sequence_ids))
    order, chunk_offsets = order[packed_order], pa.array(
        run_offsets(sequence_ids[packed_order]), pa.int32()
    )
    sorted_chunks = chunks.take(order).combine_chunks()
    return pa.table(
        {
            "sequence_id": np.arange(len(token_counts)) * num_shards + shard_id,
            "capacity": [
                get_cheapest_length(num_tokens, costs) for num_tokens in token_counts
            ],
            "tokens": pa.ListArray.from_arrays(
                lengths_to_offsets(token_counts),
                sorted_chunks["tokens"].chunk(0).flatten(),
            ),
            "doc_ids": pa.ListArray.from_arrays(
                chunk_offsets, sorted_chunks["doc_id"].chunk(0)
            ),
            "offsets": pa.ListArray.from_arrays(chunk_offsets, offsets[packed_order]),
            "starts": pa.ListArray.from_arrays(chunk_offsets, starts[order]),
            "instances": pa.ListArray.from_arrays(chunk_offsets, instances[order]),
        }
    )

"""Top-N weighted vote totals per group, computed without exploding to one row per vote."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pantrylens.sources.scratch import materialize, materialize_with_metrics

_VOTERS_PER_ROW = 1024
_MEMBERS_PER_TASK = 2**18
_VOTES_AT_ONCE = 2**21


def compute_top_vote_sums(
    members: DataFrame,
    votes: DataFrame,
    num_codes: int,
    n: int,
    also: Sequence[int] = (),
) -> DataFrame:
    """Return ``group``, ``code`` and partial ``score`` rows that, once summed, include each group's top ``n`` totals.

    ``members`` has one row per ``group`` and ``voter``. ``votes`` has one row per ``voter`` with its ``codes`` in
    ``[0, num_codes)``, their positive ``votes``, and a ``divisor`` applied to those. Sums are compared at nine decimal
    places, and ties go to the lowest code. Sums for the codes in ``also`` are returned regardless of rank.

    Groups are hash-partitioned into tiles, and a voter's row is shuffled once to each tile that needs it. Large groups
    are salted into parts, each of which returns all of its partial sums.
    """
    part_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / _VOTERS_PER_ROW).alias("parts")
    )
    packed, metrics = materialize_with_metrics(
        members.join(materialize(part_counts.filter("parts > 1")), "group", "left")
        .groupBy("group", F.pmod(F.xxhash64("voter"), "parts").alias("part"))
        .agg(F.sort_array(F.collect_list("voter")).alias("voters")),
        members=F.sum(F.size("voters")),
    )
    num_tiles = math.ceil((metrics["members"] or 1) / _MEMBERS_PER_TASK)
    voters_per_batch = max(1, _VOTES_AT_ONCE // max(num_codes, 1))
    schema = (
        StructType([members.schema["group"]])
        .toNullable()
        .add("code", "long")
        .add("score", "double")
    )

    def sum_votes(groups: pa.Table, tile_votes: pa.Table) -> pa.Table:
        counts = pc.list_value_length(groups["voters"]).to_numpy()
        offsets = np.append(0, np.cumsum(counts))
        voter_idx = pc.index_in(pc.list_flatten(groups["voters"]), tile_votes["voter"])
        tile_votes = tile_votes.select(["codes", "votes", "divisor"]).combine_chunks()
        results = []
        for rows in np.split(
            np.arange(len(groups)),
            np.flatnonzero(np.diff(offsets[:-1] // voters_per_batch)) + 1,
        ):
            batch_voter_idx = voter_idx[offsets[rows[0]] : offsets[rows[-1] + 1]]
            batch = tile_votes.take(batch_voter_idx.drop_null())
            lengths = pc.list_value_length(batch["codes"]).to_numpy()
            row = np.repeat(rows - rows[0], counts[rows])[
                batch_voter_idx.is_valid().to_numpy()
            ]
            flat_idx = (
                np.repeat(row * num_codes, lengths)
                + pc.list_flatten(batch["codes"]).to_numpy()
            )
            weights = pc.list_flatten(batch["votes"]).to_numpy() / np.repeat(
                batch["divisor"].to_numpy(), lengths
            )
            sums = (
                np.bincount(flat_idx, weights, len(rows) * num_codes)
                .astype(float)
                .reshape(len(rows), num_codes)
            )

            emit_mask = np.zeros(sums.shape, bool)
            np.put_along_axis(
                emit_mask,
                np.argsort(-np.rint(sums * 1e9), axis=1, kind="stable")[:, :n],
                True,
                axis=1,
            )
            emit_mask[:, list(also)] = emit_mask[
                groups["part"].take(rows).is_valid().to_numpy()
            ] = True
            row, code = np.nonzero(emit_mask & (sums > 0))
            results.append(
                pa.table(
                    [groups["group"].take(rows[row]), code, sums[row, code]],
                    schema.names,
                )
            )
        return pa.concat_tables(results)

    tiled = packed.withColumn(
        "tile", F.pmod(F.xxhash64("group", "part"), F.lit(num_tiles))
    )
    votes_by_tile = materialize(
        tiled.select("tile", F.explode("voters").alias("voter")).distinct()
    ).join(votes, "voter")
    left, right = (
        df.repartition(4 * num_tiles, "tile").groupBy("tile")
        for df in (tiled, votes_by_tile)
    )
    return left.cogroup(right).applyInArrow(sum_votes, schema)

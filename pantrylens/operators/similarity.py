"""An exact self-join of tag sets by Jaccard similarity.

Identical sets are deduplicated first, so duplicate recipes add no work until the final pairs are expanded.

With tags sorted by ascending frequency, two sets with an overlap of o have their first k shared tags in
the prefix that excludes their last o - k tags. The k-tag combinations of that prefix are a set's signatures,
and only sets that share a signature are compared (the k-wise prefix filter; Wang et al., 2016). Unlike
single tags, these combinations stay selective even if a few hundred tags describe millions of recipes.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.operators.sliced import spread, with_group_totals
from pantrylens.sources.scratch import materialize

# Tags per signature, keyed by the maximum size of a pair's smaller set; larger sets use a single tag.
# Longer signatures are more selective, but a large set generates too many of them.
_SIGNATURE_LENGTHS = {16: 4, 32: 3, 160: 2}

_COPIES_PER_BLOCK = 512


def find_similar_pairs(tag_sets: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs of rows (``id``, sorted distinct ``tags``) with a Jaccard similarity of at least ``threshold``.

    The result has ``id_a``, ``id_b``, ``shared_tags`` and ``similarity``, with ``id_a`` less than ``id_b``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1000)

    non_empty = tag_sets.select("id", "tags").filter(F.size("tags") > 0)
    members = materialize(
        with_group_totals(non_empty, ["tags"], set_id=F.min("id"), copies=F.count("*"))
    )
    sets = materialize(_encode_tags_by_frequency(members.filter("id = set_id")))

    self_pairs = sets.filter("copies > 1").selectExpr(
        "number as number_a", "number as number_b"
    )
    union_size = F.size("tags_a") + F.size("tags_b") - F.col("shared_tags")
    similar_sets = (
        _candidates(sets, ratio)
        .unionByName(self_pairs)
        .join(_suffix_columns(sets, "a"), "number_a")
        .join(_suffix_columns(sets, "b"), "number_b")
        .withColumn("shared_tags", F.size(F.array_intersect("tags_a", "tags_b")))
        .filter(F.col("shared_tags") >= _min_overlap(union_size, ratio))
        .withColumn("similarity", F.col("shared_tags") / union_size)
    )
    pairs = _expand_set_members(
        _expand_set_members(similar_sets, members, "a"), members, "b"
    )
    return pairs.filter("set_id_a != set_id_b or id_a < id_b").selectExpr(
        "least(id_a, id_b) as id_a",
        "greatest(id_a, id_b) as id_b",
        "shared_tags",
        "similarity",
    )


def _suffix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(*(f"{name}_{side}" for name in df.columns))


def _min_overlap(size: Column, share: Fraction) -> Column:
    """Return the minimum number of tags needed to reach the fraction ``share`` of ``size``."""
    return F.ceil(size * share.numerator / share.denominator).cast("int")


def _encode_tags_by_frequency(sets: DataFrame) -> DataFrame:
    """Assign each set a unique ``number`` and replace its ``tags`` with codes sorted by ascending frequency."""
    exploded = sets.select("set_id", "copies", F.explode("tags").alias("tag"))
    vocabulary = materialize(
        exploded.groupBy("tag")
        .count()
        .withColumn("code", F.monotonically_increasing_id())
    )
    encoded = (
        exploded.join(vocabulary, "tag")
        .groupBy("set_id", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "code")))["code"].alias(
                "tags"
            )
        )
    )
    return spread(encoded, "set_id").withColumn(
        "number", F.monotonically_increasing_id()
    )


def _candidates(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the distinct pairs of set numbers that share a signature early enough to reach the required overlap.

    Both join inputs are plain shuffles, so Spark can split a frequent signature's skewed partition on either side.
    """

    def get_signature_length(smaller_size: Column) -> Column:
        length_cases = (
            F.when(smaller_size <= size, length)
            for size, length in _SIGNATURE_LENGTHS.items()
        )
        return F.least(
            F.coalesce(*length_cases, F.lit(1)), _min_overlap(smaller_size, ratio)
        )

    # At threshold t, a set must share a fraction t of its tags with a smaller set, and 2t / (1 + t) with a larger one.
    size = F.col("size")
    sized_sets = sets.select("number", "tags", F.size("tags").alias("size"))
    smaller_side = sized_sets.withColumns(
        {
            "overlap": _min_overlap(size, 2 * ratio / (1 + ratio)),
            "length": get_signature_length(size),
        }
    )
    signature_lengths = F.array_distinct(
        F.transform(F.sequence("overlap", size), get_signature_length)
    )
    larger_side = sized_sets.withColumn(
        "overlap", _min_overlap(size, ratio)
    ).withColumn("length", F.explode(signature_lengths))
    return (
        _generate_signatures(smaller_side, "a")
        .join(_generate_signatures(larger_side, "b"), "signature")
        .filter("size_a < size_b or (size_a = size_b and number_a < number_b)")
        .filter(
            F.least("left_a", "left_b")
            >= _min_overlap(F.col("size_a") + F.col("size_b"), ratio / (1 + ratio))
        )
        .select("number_a", "number_b")
        .distinct()
    )


def _generate_signatures(sets: DataFrame, side: str) -> DataFrame:
    """Hash every combination of ``length`` tags that skips at most ``size - overlap`` tags."""
    signatures = sets.withColumns(
        {"signature": F.xxhash64("length"), "skipped": F.lit(0)}
    )
    for step in range(max(_SIGNATURE_LENGTHS.values())):
        is_incomplete = F.col("length") > step
        max_skipped = F.when(is_incomplete, F.col("size") - F.col("overlap")).otherwise(
            F.col("skipped")
        )
        tag = F.when(is_incomplete, F.get("tags", F.col("skipped") + step))
        signatures = signatures.withColumn(
            "skipped", F.explode(F.sequence("skipped", max_skipped))
        )
        signatures = signatures.withColumn("signature", F.xxhash64("signature", tag))
    # Force a sort-merge join: Spark estimates exploded rows at their input size and might otherwise broadcast them.
    columns = (
        f"number as number_{side}",
        f"size as size_{side}",
        f"size - skipped as left_{side}",
    )
    return signatures.selectExpr("signature", *columns).hint("merge")


def _expand_set_members(pairs: DataFrame, members: DataFrame, side: str) -> DataFrame:
    """Expand one side's sets into their members, salting the join to spread heavily duplicated sets across tasks."""
    join_keys = [f"set_id_{side}", "block"]
    block_count = F.ceil(F.col(f"copies_{side}") / _COPIES_PER_BLOCK)
    salted_members = _suffix_columns(members, side).withColumn(
        "block", F.pmod(F.xxhash64(f"id_{side}"), block_count)
    )
    salted_pairs = pairs.withColumn(
        "block", F.explode(F.sequence(F.lit(0), block_count - 1))
    )
    return (
        spread(salted_pairs, *join_keys)
        .join(salted_members.select(*join_keys, f"id_{side}"), join_keys)
        .drop("block")
    )

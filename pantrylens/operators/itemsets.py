"""Level-wise frequent itemset mining over tag sets, extending subsets one tag at a time.

Each row holds a ``subset`` and ``rest``, the tags that follow it in its sorted set. Infrequent subsets
are pruned at each level, which avoids enumerating every subset of a large tag set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.sources.scratch import materialize, materialize_with_count


def count_tag_sets(tag_sets: DataFrame) -> DataFrame:
    """Return each distinct set of ``tags`` with its row count as ``weight``."""
    return tag_sets.groupBy("tags").agg(F.count("*").alias("weight"))


def init_subsets(tag_sets: DataFrame) -> DataFrame:
    """Initialize each row with an empty ``subset`` and all its sorted ``tags`` as ``rest``."""
    return tag_sets.withColumn("subset", F.slice("tags", 1, 0)).withColumnRenamed(
        "tags", "rest"
    )


def extend_subsets(subsets: DataFrame, allowed: DataFrame | None = None) -> DataFrame:
    """Extend each ``subset`` by each tag in its ``rest``, keeping only the subsets in ``allowed``, if given."""
    extended = subsets.select("*", F.posexplode("rest").alias("_at", "_tag"))
    extended = extended.withColumn("subset", F.array_append("subset", F.col("_tag")))
    if allowed is not None:
        extended = extended.join(allowed.select("subset"), "subset", "left_semi")
    return extended.withColumn(
        "rest", F.expr("slice(rest, _at + 2, size(rest))")
    ).select(*subsets.columns)


def sum_subset_weights(subsets: DataFrame, min_support: int = 1) -> DataFrame:
    """Sum ``weight`` per ``subset``, keeping totals of at least ``min_support``."""
    totals = subsets.groupBy("subset").agg(F.sum("weight").alias("weight"))
    return totals.filter(F.col("weight") >= min_support)


def find_frequent_subsets(tag_sets: DataFrame, min_support: int) -> DataFrame:
    """Return every ``subset`` of the weighted ``tag_sets`` whose total ``weight`` is at least ``min_support``.

    Levels are counted by plain aggregations. Unlike FP-growth, no task holds a tree of all tag sets.
    """
    subsets = init_subsets(tag_sets)
    levels = []
    while True:
        level, subset_count = materialize_with_count(
            sum_subset_weights(extend_subsets(subsets), min_support)
        )
        levels.append(level)
        # A frequent (k + 1)-itemset needs k + 1 frequent k-itemsets, so stop if level k has at most k.
        if subset_count <= len(levels):
            return reduce(DataFrame.unionByName, levels)
        subsets = materialize(extend_subsets(subsets, level).filter(F.size("rest") > 0))

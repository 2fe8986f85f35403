"""An exact edit-distance join that avoids comparing all pairs of names.

Two names within e edits become equal after deleting at most e characters from each. These deletion
neighbourhoods are the join key (Bocek, Hunt and Stiller, 2007). A key covers nearly the whole name, so names that
only share a prefix or suffix do not become candidate pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.operators.ranking import top_per_group

# Long names are keyed on a prefix and suffix of this length. This bounds the key count without losing matches.
_END_LENGTH = 16


def find_closest_spellings(
    queries: DataFrame,
    reference: DataFrame,
    name: str,
    blocking_keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Return the closest reference name as ``suggestion``, with its distance ``edits``, per distinct query ``name``.

    Only names with equal ``blocking_keys`` are compared, and ties go to the suggestion that sorts first.
    Names with no match within ``max_edits`` insertions, deletions or substitutions are dropped.
    """
    matches = (
        find_spelling_candidates(queries, reference, name, blocking_keys, max_edits)
        .withColumn("edits", F.levenshtein(name, "suggestion", max_edits))
        .filter(F.col("edits") >= 0)
    )
    return top_per_group(matches, [*blocking_keys, name], ["edits", "suggestion"])


def find_spelling_candidates(
    queries: DataFrame,
    reference: DataFrame,
    name: str,
    blocking_keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Return candidate pairs of a query ``name`` and a reference ``suggestion``, one row per shared deletion key."""
    query_keys = _with_deletion_keys(
        queries.select(*blocking_keys, name), name, max_edits
    )
    ref_keys = _with_deletion_keys(
        reference.select(*blocking_keys, F.col(name).alias("suggestion")),
        "suggestion",
        max_edits,
    )
    # Force a sort-merge join: Spark estimates exploded rows at their input size and could wrongly broadcast them.
    return query_keys.join(ref_keys.hint("merge"), [*blocking_keys, "key"]).drop("key")


def _with_deletion_keys(names: DataFrame, name: str, max_edits: int) -> DataFrame:
    """Add a hashed ``key`` for each way to delete up to ``max_edits`` characters.

    Deletions are applied left to right, and each step tries only one position per run of repeated characters.
    """
    affixes = F.concat(
        F.substring(name, 1, _END_LENGTH), F.substring(name, -_END_LENGTH, _END_LENGTH)
    )
    key_text = F.when(F.length(name) > 2 * _END_LENGTH, affixes).otherwise(F.col(name))
    variants = names.distinct().withColumns({"rest": key_text, "place": F.lit(1)})
    for _ in range(max_edits):
        # The position after the last character means no deletion.
        variants = (
            variants.withColumn(
                "cut", F.expr("explode(sequence(place, length(rest) + 1))")
            )
            .filter("cut = place or substr(rest, cut, 1) != substr(rest, cut - 1, 1)")
            .withColumns(
                {
                    "rest": F.expr("overlay(rest placing '' from cut for 1)"),
                    "place": F.col("cut"),
                }
            )
        )
    return variants.select(*names.columns, F.xxhash64("rest").alias("key"))

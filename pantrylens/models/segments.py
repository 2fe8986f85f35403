"""Taste segments: k-means over customers' tag sets.

A set of n tags is encoded as a unit vector with 1/sqrt(n) for each tag. Centroids are stored in a table with
one row per tag, so each iteration takes one join and two aggregations, regardless of the number of tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.operators.itemsets import count_tag_sets
from pantrylens.operators.preferences import get_customer_tag_sets
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize, materialize_with_metrics, release

# Compare squared distances at this many decimal places, so that summation order cannot affect assignments.
_DECIMALS = 10


def taste_segments(
    spark: SparkSession, source: Source, *, segments: int = 8, tolerance: float = 0.01
) -> DataFrame:
    """Cluster customers by their stated preferences, returning each one's segment and distance to its centroid.

    Centroids are initialized from the most common tag sets, so the result is deterministic. Iteration stops once
    no segment is empty and the fraction of customers closer to another centroid is at most ``tolerance``.
    """
    tables = Tables(spark, source)
    customers = materialize(
        get_customer_tag_sets(tables["customer_survey"], tables["recipe_tags"])
    )
    clustered = _cluster_tag_sets(
        materialize(count_tag_sets(customers)), segments, tolerance
    )
    return customers.join(clustered, "tags").select(
        "customer_id",
        F.size("tags").alias("tag_count"),
        "segment",
        F.sqrt("misfit").alias("distance"),
    )


def _cluster_tag_sets(
    tag_sets: DataFrame, segment_count: int, tolerance: float
) -> DataFrame:
    """Assign each distinct set of ``tags`` a ``segment``, with its squared distance to the centroid as ``misfit``."""
    seeds = [
        row.tags
        for row in tag_sets.orderBy(F.desc("weight"), "tags").take(segment_count)
    ]
    if not seeds:
        return tag_sets.withColumns({"segment": F.lit(1), "misfit": F.lit(0.0)})
    segment_ids = range(1, len(seeds) + 1)
    assignments = tag_sets.withColumn(
        "segment", F.array_position(F.lit(seeds), F.col("tags")).cast("int")
    )
    assignments, counts = materialize_with_metrics(
        assignments, **_segment_size_exprs("segment", segment_ids)
    )
    scored = assignments
    while True:
        distances, centroids = _compute_centroid_distances(
            assignments, [counts[f"size_{segment_id}"] for segment_id in segment_ids]
        )
        to_release = assignments, scored, centroids
        scored, counts = materialize_with_metrics(
            distances,
            misplaced=F.sum(
                F.when(F.col("closest") != F.col("segment"), F.col("weight")).otherwise(
                    0
                )
            ),
            unplaced=F.count_if(F.col("segment") == 0),
            total=F.sum("weight"),
            **_segment_size_exprs("closest", segment_ids),
        )
        release(*to_release)
        if (
            not counts["unplaced"]
            and counts["misplaced"] <= tolerance * counts["total"]
        ):
            return scored
        assignments = scored.withColumn("segment", F.col("closest"))
        for segment_id in segment_ids:
            if not counts[f"size_{segment_id}"]:
                assignments, counts = materialize_with_metrics(
                    _reseed_empty_segment(assignments, segment_id),
                    **_segment_size_exprs("segment", segment_ids),
                )


def _segment_size_exprs(segment_col: str, segment_ids: range) -> dict[str, Column]:
    return {
        f"size_{segment_id}": F.sum(
            F.when(F.col(segment_col) == segment_id, F.col("weight"))
        )
        for segment_id in segment_ids
    }


def _compute_centroid_distances(
    assignments: DataFrame, sizes: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Add each tag set's squared distance to its own centroid (``misfit``) and its ``closest`` segment.

    Ties keep the current segment. Also returns the centroid table, to be released once the result is materialized.
    """
    entries = assignments.select(
        "tags", "weight", "segment", F.explode("tags").alias("tag")
    )
    centroid_exprs = {
        f"mean_{segment_id}": f"sum(if(segment = {segment_id}, weight / sqrt(size(tags)), 0)) / {size}"
        for segment_id, size in enumerate(sizes, start=1)
    }
    centroids, squared_norms = materialize_with_metrics(
        entries.groupBy("tag").agg(
            *(F.expr(expr).alias(name) for name, expr in centroid_exprs.items())
        ),
        **{name: F.expr(f"sum({name} * {name})") for name in centroid_exprs},
    )
    distance_exprs = (
        f"greatest(1 - 2 * sum({name}) / sqrt(count(*)) + {squared_norms[name]!r}d, 0)"
        for name in centroid_exprs
    )
    distances = (
        entries.join(centroids, "tag")
        .groupBy("tags", "weight", "segment")
        .agg(F.expr(f"array({', '.join(distance_exprs)})").alias("gaps"))
        .withColumn(
            "coarse", F.expr(f"transform(gaps, gap -> rint(gap * 1e{_DECIMALS}))")
        )
        .selectExpr(
            "tags",
            "weight",
            "segment",
            "get(gaps, segment - 1) as misfit",
            """if(get(coarse, segment - 1) = array_min(coarse), segment,
                  int(array_position(coarse, array_min(coarse)))) as closest""",
        )
    )
    return distances, centroids


def _reseed_empty_segment(assignments: DataFrame, segment_id: int) -> DataFrame:
    """Reseed an empty segment with the tag set farthest from its centroid, among segments with multiple tag sets."""
    donor_segments = assignments.groupBy("segment").count().filter("count > 1")
    farthest_first = F.desc(F.round("misfit", _DECIMALS)), "tags"
    farthest = (
        assignments.join(donor_segments, "segment", "left_semi")
        .orderBy(*farthest_first)
        .first()
    )
    return assignments.withColumn(
        "segment",
        F.when(F.col("tags") == F.lit(farthest.tags), segment_id).otherwise(
            F.col("segment")
        ),
    )

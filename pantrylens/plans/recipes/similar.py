"""Recipes with similar tags, measured by the Jaccard similarity (intersection over union) of their tag sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantrylens.operators.preferences import get_recipe_tag_sets
from pantrylens.operators.similarity import find_similar_pairs
from pantrylens.sources import Source, Tables


def similar_recipes(
    spark: SparkSession, source: Source, *, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of recipes with nearly identical tags, which are likely variants of the same dish."""
    tag_sets = get_recipe_tag_sets(Tables(spark, source)["recipe"]).withColumnRenamed(
        "recipe_id", "id"
    )
    return find_similar_pairs(tag_sets, threshold).withColumnsRenamed(
        {"id_a": "recipe_id_a", "id_b": "recipe_id_b"}
    )


def approx_similar_recipes(
    spark: SparkSession, source: Source, *, threshold: float = 0.6
) -> DataFrame:
    """Find pairs of recipes with broadly similar tags, for use as substitutes.

    An approximate result would be acceptable, but all pairs are returned: with around a dozen tags
    per recipe, the exact signature join is cheaper than MinHash LSH banding.
    """
    return similar_recipes(spark, source, threshold=threshold).drop("shared_tags")

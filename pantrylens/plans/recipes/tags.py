"""Tag catalogue analysis: recipe tags, customer demand and preference co-occurrence."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.operators.itemsets import (
    init_subsets,
    find_frequent_subsets,
    extend_subsets,
    sum_subset_weights,
    count_tag_sets,
)
from pantrylens.operators.places import PLACE_KEYS, get_customer_places, get_place_names
from pantrylens.operators.preferences import (
    get_active_tags,
    get_customer_tag_sets,
    get_recipe_tag_sets,
)
from pantrylens.operators.ranking import top_per_group
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize_with_metrics


def normalize_tag_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the tag lists of recipes with the same name, sorting tags by their raw text before trimming them.

    Duplicates are kept but shuffled as counts, so even a very common name needs only one entry per distinct tag.
    """
    tag_with_count = F.when(
        F.col("entry").isNotNull(),
        F.struct("entry", F.col("count").cast("int").alias("times")),
    )
    sorted_tag_counts = F.sort_array(F.collect_list(tag_with_count))
    repeated_tags = F.transform(
        sorted_tag_counts,
        lambda tag: F.array_repeat(F.trim(tag["entry"]), tag["times"]),
    )
    return (
        Tables(spark, source)["recipe"]
        .select("recipe_name", F.explode("tag_list").alias("entry"))
        .groupBy("recipe_name", "entry")
        .count()
        .groupBy("recipe_name")
        .agg(F.flatten(repeated_tags).alias("sorted_tags"))
    )


def tag_supply_and_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare customer and recipe counts per tag to find gaps in the catalogue."""
    tables = Tables(spark, source)
    demand = (
        get_active_tags(tables["customer_survey"], tables["recipe_tags"])
        .groupBy("tag")
        .agg(F.count_distinct("customer_id").alias("customer_count"))
    )
    supply = (
        get_recipe_tag_sets(tables["recipe"])
        .select("recipe_name", F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(
            F.count("*").alias("recipe_count"),
            F.min("recipe_name").alias("first_recipe_name"),
        )
    )
    tag_counts = demand.join(supply, "tag", "full").fillna(0)
    return tag_counts.withColumn(
        "customers_per_recipe", F.try_divide("customer_count", "recipe_count")
    )


def tag_affinity_pairs(
    spark: SparkSession, source: Source, *, min_customers: int = 3
) -> DataFrame:
    """Find pairs of preferences that customers choose together and compute their lift.

    Pairs are generated once per distinct tag set, and set size is bounded by the number of available tags.
    """
    weighted_tag_sets, num_customers = _count_customer_tag_sets(Tables(spark, source))
    singletons = extend_subsets(init_subsets(weighted_tag_sets))
    frequent_tags = sum_subset_weights(singletons, min_customers)
    frequent_pairs = sum_subset_weights(extend_subsets(singletons), min_customers)
    lift = (
        F.col("both_count").cast("double")
        * num_customers
        / (F.col("a_count").cast("double") * F.col("b_count"))
    )
    return (
        frequent_pairs.selectExpr(
            "subset[0] as tag_a", "subset[1] as tag_b", "weight as both_count"
        )
        .join(
            frequent_tags.selectExpr("subset[0] as tag_a", "weight as a_count"), "tag_a"
        )
        .join(
            frequent_tags.selectExpr("subset[0] as tag_b", "weight as b_count"), "tag_b"
        )
        .select(
            "tag_a", "tag_b", "both_count", "a_count", "b_count", lift.alias("lift")
        )
    )


def frequent_preference_sets(
    spark: SparkSession,
    source: Source,
    *,
    min_support: float = 0.005,
    min_customers: int = 3,
) -> DataFrame:
    """Find all frequent itemsets of customer preferences, as candidates for themed boxes."""
    weighted_tag_sets, num_customers = _count_customer_tag_sets(Tables(spark, source))
    min_count = max(
        min_customers, math.ceil(Fraction(str(min_support)) * num_customers)
    )
    return find_frequent_subsets(weighted_tag_sets, min_count).select(
        F.col("subset").alias("tags"),
        F.size("subset").alias("set_size"),
        F.col("weight").alias("customer_count"),
        F.try_divide("weight", F.lit(num_customers)).alias("support"),
    )


def regional_tastes(
    spark: SparkSession, source: Source, *, n: int = 5, min_customers: int = 5
) -> DataFrame:
    """Find the tags that are more popular in each state than overall, for regional menu planning.

    Customers are counted in every state where they have a known address. ``lift`` is the tag's share of
    the state's preferences divided by its share of all preferences.
    """
    tables = Tables(spark, source)
    residents = get_customer_places(tables["customer_address"]).join(
        get_place_names(tables["us_cities"]), PLACE_KEYS
    )
    tag_counts, metrics = materialize_with_metrics(
        residents.select("customer_id", "state")
        .distinct()
        .join(
            get_customer_tag_sets(tables["customer_survey"], tables["recipe_tags"]),
            "customer_id",
        )
        .select("state", F.explode("tags").alias("tag"))
        .groupBy("state", "tag")
        .agg(F.count("*").alias("customer_count")),
        total=F.sum("customer_count"),
    )
    state_total, tag_total = (
        F.sum("customer_count").over(Window.partitionBy(key))
        for key in ("state", "tag")
    )
    lift = (
        F.col("customer_count").cast("double")
        * metrics["total"]
        / (state_total.cast("double") * tag_total)
    )
    candidates = tag_counts.withColumn("lift", lift).filter(
        (F.col("lift") > 1) & (F.col("customer_count") >= min_customers)
    )
    return top_per_group(
        candidates, ["state"], [F.desc("lift"), "tag"], n, "taste_rank"
    )


def _count_customer_tag_sets(tables: Tables) -> tuple[DataFrame, int]:
    """Return the distinct customer tag sets with their weights, and the number of customers with at least one tag."""
    tag_sets = get_customer_tag_sets(tables["customer_survey"], tables["recipe_tags"])
    weighted_tag_sets, metrics = materialize_with_metrics(
        count_tag_sets(tag_sets), customers=F.sum("weight")
    )
    return weighted_tag_sets, metrics["customers"] or 0

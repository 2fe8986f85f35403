"""Recipe suggestions based on each customer's stated preferences."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.operators.events import recipe_views
from pantrylens.operators.itemsets import init_subsets, extend_subsets
from pantrylens.operators.places import PLACE_KEYS, get_address_places, get_place_names
from pantrylens.operators.preferences import (
    count_active_answers,
    answers,
    get_customer_tag_sets,
    get_first_recipe_by_tag,
    collect_top_answers,
    preference_columns,
    get_recipe_tag_sets,
    with_first_recipe,
)
from pantrylens.operators.ranking import top_per_group, with_sort_key
from pantrylens.operators.sliced import Fold, sliced_window
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize

_RECIPES_PER_SLICE = 10_000


def report_recipe_suggestion(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Return the top preferences and a recipe for each surveyed customer with a known location, sorted by email.

    Preferences are ranked as in :func:`ranked_preferences`, except that every answer counts once per
    match between the customer's addresses and the city lookup, so a second match makes ``pref_2`` null.
    The suggested recipe is the alphabetically first one tagged with ``pref_1``.
    """
    tables = Tables(spark, source)
    address_matches = (
        get_address_places(tables["customer_address"])
        .join(get_place_names(tables["us_cities"]), PLACE_KEYS)
        .groupBy("customer_id")
        .agg(F.sum("spellings").alias("matches"))
    )
    preferences = (
        collect_top_answers(
            answers(tables["customer_survey"], tables["recipe_tags"]), n
        )
        .join(address_matches, "customer_id")
        .join(tables["customer_data"], "customer_id")
        .select(
            "customer_id",
            "email",
            "first_name",
            *preference_columns(n, F.col("matches")),
        )
    )
    suggestions = with_first_recipe(
        preferences, get_first_recipe_by_tag(tables["recipe"])
    )
    return suggestions.orderBy(F.asc_nulls_last("email"), "customer_id")


def ranked_preferences(spark: SparkSession, source: Source, *, n: int = 3) -> DataFrame:
    """Pivot each surveyed customer's first ``n`` tags into columns and add their active preference count.

    All answers, including inactive ones, are ranked by their untrimmed text. Tied tags share a rank and
    leave a gap, so apple, apple, bean becomes apple, null, bean.
    """
    tables = Tables(spark, source)
    return (
        collect_top_answers(
            answers(tables["customer_survey"], tables["recipe_tags"]), n
        )
        .select("customer_id", *preference_columns(n))
        .join(count_active_answers(tables["customer_survey"]), "customer_id", "left")
        .fillna(0, ["food_pref_count"])
    )


def active_preference_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each customer's active answers, including duplicates. Customers with none are omitted."""
    return count_active_answers(Tables(spark, source)["customer_survey"])


def first_tag_match(spark: SparkSession, source: Source) -> DataFrame:
    """Return each surveyed customer's first tag and the alphabetically first recipe with that tag."""
    tables = Tables(spark, source)
    top_answers = collect_top_answers(
        answers(tables["customer_survey"], tables["recipe_tags"]), 1
    )
    first_tags = top_answers.select("customer_id", *preference_columns(1))
    return with_first_recipe(first_tags, get_first_recipe_by_tag(tables["recipe"]))


def best_recipe_for_preferences(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Suggest to each customer the recipe that matches the most of their first ``n`` active tags.

    Ties are broken by recipe name, then id. To avoid joining customers to recipes on tag, the best
    recipe is computed once per distinct preference subset and then looked up for each customer's subsets.
    """
    tables = Tables(spark, source)
    customers = materialize(
        get_customer_tag_sets(tables["customer_survey"], tables["recipe_tags"]).select(
            "customer_id", F.slice("tags", 1, n).alias("preferences")
        )
    )
    preference_subsets = (
        customers.select("preferences")
        .distinct()
        .withColumn("subset", _explode_preference_subsets(n))
    )
    distinct_subsets = materialize(preference_subsets.select("subset").distinct())

    name_order = [F.asc_nulls_last("recipe_name"), "recipe_id"]
    recipes = with_sort_key(
        get_recipe_tag_sets(tables["recipe"]), name_order, "precedence"
    )
    levels = [init_subsets(recipes.select("precedence", "tags"))]
    for _ in range(n):
        levels.append(extend_subsets(levels[-1], distinct_subsets))
    recipe_subsets = reduce(
        DataFrame.union, (level.select("subset", "precedence") for level in levels[1:])
    )
    best_per_subset = materialize(
        recipe_subsets.groupBy("subset").agg(F.min("precedence").alias("precedence"))
    )

    candidates = preference_subsets.join(best_per_subset, "subset").withColumn(
        "matched_count", F.size("subset")
    )
    best_matches = top_per_group(
        candidates, ["preferences"], [F.desc("matched_count"), "precedence"]
    )
    suggestions = materialize(
        best_matches.join(recipes, "precedence").drop("subset", "tags")
    )
    return customers.join(suggestions, "preferences", "left").select(
        "customer_id",
        F.size("preferences").alias("preference_count"),
        "recipe_id",
        "recipe_name",
        F.coalesce("matched_count", F.lit(0)).alias("matched_count"),
    )


def unseen_recipe_suggestion(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest to each customer the most viewed recipe that matches one of their tags and that they have not seen.

    When a tag's recipes are ranked by views, the first unseen one either ranks first or directly follows a seen
    one. Only those are candidates, so the cost scales with a customer's view history rather than catalogue size.
    """
    tables = Tables(spark, source)
    grouped_views = recipe_views(tables["website_activity"]).groupBy(
        "customer_id", "recipe_id"
    )
    view_counts = materialize(
        grouped_views.agg(F.count_distinct("event_id").alias("views"))
    )
    popularity = view_counts.groupBy("recipe_id").agg(
        F.sum("views").alias("view_count")
    )
    recipes = with_sort_key(
        get_recipe_tag_sets(tables["recipe"].drop("recipe_name"))
        .join(popularity, "recipe_id", "left")
        .fillna(0),
        [F.desc("view_count"), "recipe_id"],
        "recipe",
    )
    rankings = materialize(
        sliced_window(
            recipes.select("recipe", F.explode("tags").alias("tag")),
            ["tag"],
            F.floor(F.col("recipe") / _RECIPES_PER_SLICE),
            ["recipe"],
            before={"follows": Fold(F.max, "recipe")},
        )
    )
    customers = materialize(
        get_customer_tag_sets(tables["customer_survey"], tables["recipe_tags"])
    )
    seen = view_counts.join(
        customers.toDF("customer_id", "wishes"), "customer_id"
    ).join(recipes, "recipe_id")

    top_ranked = customers.withColumn("tag", F.explode("tags")).join(
        rankings.filter("follows is null"), "tag"
    )
    next_after_seen = seen.selectExpr(
        "customer_id",
        "recipe as follows",
        "explode(array_intersect(tags, wishes)) as tag",
    ).join(rankings, ["follows", "tag"])
    join_keys = ["customer_id", "recipe"]
    best_unseen = (
        top_ranked.select(*join_keys)
        .union(next_after_seen.select(*join_keys))
        .join(seen.select(*join_keys), join_keys, "left_anti")
        .unionByName(customers.select("customer_id"), allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(F.min("recipe").alias("recipe"))
    )
    return best_unseen.join(recipes, "recipe", "left").select(
        "customer_id", "recipe_id", "view_count"
    )


def _explode_preference_subsets(n: int) -> Column:
    """Explode ``preferences``, an array of up to ``n`` tags, into one row per non-empty subset."""
    subsets = [
        F.when(
            F.size("preferences") > indices[-1],
            F.array(*(F.get("preferences", index) for index in indices)),
        )
        for size in range(1, n + 1)
        for indices in combinations(range(n), size)
    ]
    return F.explode(F.array_compact(F.array(*subsets)))

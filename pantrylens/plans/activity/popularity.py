"""Recipe popularity, co-view and preference match metrics. Duplicate view events are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.operators.cooccurrence import find_top_cooccurring_items
from pantrylens.operators.events import count_recipe_transitions, recipe_views
from pantrylens.operators.graphs import pagerank
from pantrylens.operators.preferences import get_active_tags, get_recipe_tag_sets
from pantrylens.operators.ranking import with_row_number, top_per_group
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize, materialize_with_metrics


def daily_top_recipes(spark: SparkSession, source: Source, *, n: int = 10) -> DataFrame:
    """Return each day's ``n`` most viewed recipes with their name, session count and share of views."""
    tables = Tables(spark, source)
    view_counts = materialize(
        _get_dated_views(tables, "session_id")
        .groupBy("day", "recipe_id")
        .agg(
            F.count("*").alias("view_count"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )
    return (
        top_per_group(
            view_counts, ["day"], [F.desc("view_count"), "recipe_id"], n, "view_rank"
        )
        .join(
            view_counts.groupBy("day").agg(F.sum("view_count").alias("all_views")),
            "day",
        )
        .join(tables["recipe"], "recipe_id", "left")
        .withColumn("view_share", F.col("view_count") / F.col("all_views"))
        .select(
            "day",
            "view_rank",
            "recipe_id",
            "recipe_name",
            "view_count",
            "session_count",
            "view_share",
        )
    )


def trending_recipes(
    spark: SparkSession, source: Source, *, n: int = 5, days: int = 7
) -> DataFrame:
    """Return each day's top ``n`` recipes by view growth in the trailing ``days`` versus the preceding period.

    Output starts on the first day with two full periods of history.
    """
    daily_views, date_bounds = materialize_with_metrics(
        _get_dated_views(Tables(spark, source))
        .groupBy(F.unix_date("day").alias("viewed_on"), "recipe_id")
        .count(),
        first=F.min("viewed_on") + (2 * days - 1),
        last=F.max("viewed_on"),
    )
    is_recent = F.col("age") < days
    view_gains = (
        daily_views.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1)))
        )
        .withColumn("day", F.col("viewed_on") + F.col("age"))
        .filter(F.col("day").between(date_bounds["first"], date_bounds["last"]))
        .groupBy(F.date_from_unix_date("day").alias("day"), "recipe_id")
        .agg(
            F.sum(F.when(is_recent, F.col("count")).otherwise(0)).alias("recent_views"),
            F.sum(F.when(~is_recent, F.col("count")).otherwise(0)).alias(
                "earlier_views"
            ),
        )
        .withColumn("gain", F.col("recent_views") - F.col("earlier_views"))
        .filter("gain > 0")
    )
    top_recipes = top_per_group(
        view_gains, ["day"], [F.desc("gain"), "recipe_id"], n, "trend_rank"
    )
    return top_recipes.select(
        "day", "trend_rank", "recipe_id", "recent_views", "earlier_views", "gain"
    )


def recipe_coviews(spark: SparkSession, source: Source, *, n: int = 5) -> DataFrame:
    """Return the top ``n`` co-viewed recipes for each recipe. A pair must share at least two sessions."""
    views = recipe_views(Tables(spark, source)["website_activity"])
    coviews = find_top_cooccurring_items(
        views.selectExpr("session_id as `group`", "recipe_id as item").dropna(), n
    )
    return coviews.selectExpr(
        "item as recipe_id",
        "rank as coview_rank",
        "partner as other_recipe_id",
        "shared as shared_sessions",
    )


def recipe_pagerank(
    spark: SparkSession, source: Source, *, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the graph of transitions between consecutively viewed recipes."""
    edges = count_recipe_transitions(Tables(spark, source)["website_activity"])
    return pagerank(edges, damping).withColumnRenamed("node", "recipe_id")


def preference_view_match(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily share of views in which the recipe has a tag matching the customer's stated preferences.

    Views are pre-aggregated by day, customer and recipe before the tag joins. Recipe tags are limited to those some
    customer prefers and encoded as integers. Customer tags are joined last, so they are never shuffled with the counts.
    """
    tables = Tables(spark, source)
    preferences = materialize(
        get_active_tags(tables["customer_survey"], tables["recipe_tags"])
    )
    tag_codes = with_row_number(
        preferences.select("tag").distinct(), ["tag"], "code"
    ).selectExpr("tag", "int(code) as code")
    customer_tag_codes = materialize(
        preferences.join(tag_codes, "tag")
        .groupBy("customer_id")
        .agg(F.collect_set("code").alias("wishes"))
    )
    recipe_tags = get_recipe_tag_sets(tables["recipe"]).select(
        "recipe_id", F.explode_outer("tags").alias("tag")
    )
    recipe_tag_codes = (
        recipe_tags.join(tag_codes, "tag", "left")
        .groupBy("recipe_id")
        .agg(F.collect_set("code").alias("tags"))
    )
    view_counts = (
        _get_dated_views(tables, "customer_id")
        .groupBy("day", "customer_id", "recipe_id")
        .count()
    )
    return (
        view_counts.join(materialize(recipe_tag_codes), "recipe_id")
        .join(customer_tag_codes, "customer_id")
        .groupBy("day")
        .agg(
            F.sum("count").alias("view_count"),
            F.sum(
                F.when(F.arrays_overlap("wishes", "tags"), F.col("count")).otherwise(0)
            ).alias("matching_views"),
        )
        .withColumn("match_rate", F.col("matching_views") / F.col("view_count"))
    )


def _get_dated_views(tables: Tables, *columns: str) -> DataFrame:
    """Return deduplicated views with a non-null day and recipe ID."""
    views = recipe_views(tables["website_activity"]).filter(
        "day is not null and recipe_id is not null"
    )
    return views.select("event_id", "day", "recipe_id", *columns).distinct()

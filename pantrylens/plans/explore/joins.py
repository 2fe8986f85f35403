"""Exploratory joins. None of them builds a Cartesian product of a growing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.times import day_of, seconds_between
from pantrylens.operators.daily_metrics import classify_events, aggregate_events
from pantrylens.operators.events import is_view, with_payload_fields
from pantrylens.operators.order_lines import get_order_headers, join_line_items
from pantrylens.operators.places import (
    PLACE_KEYS,
    Place,
    get_address_places,
    get_place_rows,
    get_supplier_places,
)
from pantrylens.operators.preferences import get_recipe_tag_sets
from pantrylens.operators.ranking import top_per_group
from pantrylens.operators.suppliers import find_nearest_listing_pairs
from pantrylens.plans.activity.daily import daily_unique_sessions
from pantrylens.plans.delivery.regions import MAIN_HUB, distance_to_anchors
from pantrylens.plans.orders import URGENT_PRIORITY
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize


def addresses_with_email(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join addresses to customer accounts, returning all address columns plus the email."""
    tables = Tables(spark, source)
    addresses = tables["customer_address"]
    return addresses.join(tables["customer_data"], "customer_id").select(
        addresses["*"], "email"
    )


def urgent_lines(
    spark: SparkSession, source: Source, *, priority: str = URGENT_PRIORITY
) -> DataFrame:
    """Return the line items of urgent orders with the order's customer and date."""
    tables = Tables(spark, source)
    return join_line_items(
        get_order_headers(tables["orders"], priority), tables["lineitem"]
    ).drop("priority")


def answers_with_tag_text(spark: SparkSession, source: Source) -> DataFrame:
    """Add the tag text to each survey answer, or null if the tag is unknown."""
    tables = Tables(spark, source)
    return tables["customer_survey"].join(tables["recipe_tags"], "tag_id", "left")


def addresses_with_any_point(spark: SparkSession, source: Source) -> DataFrame:
    """Left join each address to every lookup row for its city and state; unmatched addresses get null coordinates."""
    tables = Tables(spark, source)
    return get_address_places(tables["customer_address"]).join(
        get_place_rows(tables["us_cities"]), PLACE_KEYS, "left"
    )


def addresses_in_supplier_towns(spark: SparkSession, source: Source) -> DataFrame:
    """Return addresses in towns with suppliers, plus the supplier count, joining on normalized city and state."""
    tables = Tables(spark, source)
    towns = (
        get_supplier_places(tables["supplier_info"])
        .groupBy(*PLACE_KEYS)
        .agg(F.count("*").alias("supplier_count"))
    )
    return get_address_places(tables["customer_address"]).join(
        materialize(towns), PLACE_KEYS
    )


def scored_supplier_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest suppliers for each address in a known place, with no distance limit.

    Ties are kept. If no distance can be computed, all suppliers tie. Suppliers are ranked once per place.
    """
    tables = Tables(spark, source)
    nearest = (
        find_nearest_listing_pairs(tables["supplier_info"], tables["us_cities"])
        .drop("supplier_name")
        .distinct()
    )
    pairs = get_address_places(tables["customer_address"]).join(
        materialize(nearest), PLACE_KEYS
    )
    return pairs.select("address_id", "supplier_id", "distance_miles")


def miles_to_main_hub(
    spark: SparkSession, source: Source, *, hub: Place = MAIN_HUB
) -> DataFrame:
    """Return the distance to ``hub`` in whole miles for each address in a known place, once per hub lookup row."""
    return distance_to_anchors(spark, source, hubs={"hub": hub}).drop("customer_id")


def recipe_tag_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each recipe's raw tag list; recipes with a null or empty list are dropped."""
    return Tables(spark, source)["recipe"].select(
        "recipe_id", F.explode("tag_list").alias("entry")
    )


def recipes_of_offered_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Join each customer-selectable tag to its recipes; unmatched tags get a null ``recipe_id``."""
    tables = Tables(spark, source)
    exploded_tags = get_recipe_tag_sets(tables["recipe"]).select(
        "recipe_id", F.explode("tags").alias("tag")
    )
    offered_tags = tables["recipe_tags"].select(
        "tag_id", F.trim("tag_property").alias("tag")
    )
    # The anti join and inner join can each broadcast the tags; a single outer join would shuffle all recipes by tag.
    unmatched_tags = offered_tags.join(
        exploded_tags.select("tag").distinct(), "tag", "left_anti"
    )
    pairs = exploded_tags.join(offered_tags, "tag").unionByName(
        unmatched_tags, allowMissingColumns=True
    )
    return pairs.select("tag_id", "recipe_id")


def events_weighted_by_views(spark: SparkSession, source: Source) -> DataFrame:
    """Return event rows from sessions with at least one view, weighted by the session's number of view rows.

    The weighting is equivalent to joining each row to every view in its session, but has linear cost.
    """
    activity = Tables(spark, source)["website_activity"]
    view_counts = (
        with_payload_fields(activity, "event")
        .filter(is_view())
        .groupBy("session_id")
        .agg(F.count("*").alias("weight"))
    )
    return activity.join(materialize(view_counts), "session_id").select(
        "event_id", "session_id", "weight"
    )


def daily_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Return the session count, average session duration and top recipe per day with events; missing metrics are null.

    The event log is scanned once, and all three metrics are derived from the same materialized aggregate.
    """
    aggregates = materialize(
        aggregate_events(
            classify_events(Tables(spark, source)["website_activity"])
        ).drop("searches")
    )
    sessions = aggregates.filter("recipe_id is null")
    session_counts = sessions.groupBy("day").agg(
        F.count("session_id").alias("session_count")
    )
    durations = (
        sessions.groupBy("session_id")
        .agg(F.min("first_seen").alias("start"), F.max("last_seen").alias("end"))
        .groupBy(day_of("start").alias("day"))
        .agg(F.avg(seconds_between("start", "end")).alias("avg_session_duration"))
    )
    # Session-level rows act as zero-count placeholders for days on which no view has a recipe_id.
    view_counts = aggregates.filter("views > 0").selectExpr(
        "day", "recipe_id", "if(recipe_id is null, 0, views) as view_count"
    )
    top_recipes = top_per_group(
        view_counts, ["day"], [F.desc("view_count"), "recipe_id"]
    )
    return session_counts.join(durations, "day", "left").join(
        top_recipes, "day", "left"
    )


def day_over_day_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the day-over-day change in session count. Spark reuses the counts for both sides of the self-join."""
    daily = daily_unique_sessions(spark, source).filter("day is not null")
    previous_day = daily.select(
        F.date_add("day", 1).alias("day"), F.col("session_count").alias("before")
    )
    return daily.join(previous_day, "day", "left").selectExpr(
        "day", "session_count", "session_count - before as change"
    )

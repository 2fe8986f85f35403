"""Customer profiles (supplier, preferences and activity) and duplicate account detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.numbers import TOTAL_TYPE
from pantrylens.functions.text import upper_key
from pantrylens.operators.events import is_view, with_payload_fields
from pantrylens.operators.graphs import connected_components
from pantrylens.operators.places import PLACE_KEYS, get_customer_places
from pantrylens.operators.preferences import count_active_answers
from pantrylens.operators.sliced import with_group_totals
from pantrylens.plans.delivery.nearest import nearest_three_suppliers
from pantrylens.plans.recipes.suggestions import report_recipe_suggestion
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize


def customer_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per customer with their nearest supplier, active preferences and site activity."""
    tables = Tables(spark, source)
    activity = (
        with_payload_fields(
            tables["website_activity"].filter("customer_id is not null"), "event"
        )
        .groupBy("customer_id")
        .agg(
            F.count_distinct("session_id").alias("session_count"),
            F.count_distinct(F.when(is_view(), F.col("event_id"))).alias("view_count"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    return (
        tables["customer_data"]
        .select("customer_id")
        .join(
            nearest_three_suppliers(spark, source, k=1).drop("supplier_rank"),
            "customer_id",
            "left",
        )
        .join(count_active_answers(tables["customer_survey"]), "customer_id", "left")
        .join(activity, "customer_id", "left")
        .fillna(0, ["food_pref_count", "session_count", "view_count"])
    )


def supplier_recipe_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate customer count and total miles by nearest supplier and suggested recipe, for stock planning."""
    return (
        nearest_three_suppliers(spark, source, k=1)
        .join(report_recipe_suggestion(spark, source, n=1), "customer_id")
        .groupBy("supplier_id", "recipe_name")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("distance_miles").cast(TOTAL_TYPE).alias("total_miles"),
        )
    )


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that belong to the same person, so that nobody is counted or mailed twice.

    Accounts match on email, or on name, city and state, and matches are transitive.
    Each account links only to the lowest id with the same match key, which avoids a pairwise explosion on common keys.
    """
    tables = Tables(spark, source)
    accounts = tables["customer_data"]
    customer_places = (
        get_customer_places(tables["customer_address"])
        .select("customer_id", *PLACE_KEYS)
        .distinct()
    )
    email_keys = accounts.select("customer_id", _match_key("email"))
    name_keys = customer_places.join(accounts, "customer_id").select(
        "customer_id", _match_key("first_name", "last_name", *PLACE_KEYS)
    )
    match_keys = materialize(
        email_keys.union(name_keys).filter(F.forall("trait", lambda part: part != ""))
    )
    key_stats = match_keys.groupBy("trait").agg(
        F.min("customer_id").alias("first"), F.count("*").alias("holders")
    )
    matches = match_keys.join(materialize(key_stats.filter("holders > 1")), "trait")

    components = connected_components(
        matches.selectExpr("customer_id as a", "first as b")
    )
    groups = with_group_totals(
        components, ["component"], smallest=F.min("node"), size=F.count("*")
    )
    return accounts.join(
        groups, F.col("customer_id") == F.col("node"), "left"
    ).selectExpr(
        "customer_id",
        "coalesce(smallest, customer_id) as group_id",
        "coalesce(size, 1) as group_size",
    )


def _match_key(*columns: str) -> Column:
    return F.array(*map(upper_key, columns)).alias("trait")

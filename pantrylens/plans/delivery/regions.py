"""Customers in selected towns, and their distance to the distribution hubs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.text import full_name, title_key
from pantrylens.operators.places import (
    PLACE_KEYS,
    POINT,
    Place,
    get_address_places,
    compute_hub_distances,
    in_places,
    get_place_rows,
)
from pantrylens.operators.preferences import count_active_answers
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize

# Towns covered by the regional report. Brownsville matches in any state.
REGIONAL_TOWNS = (
    Place("Concord", "KY"),
    Place("Georgetown", "KY"),
    Place("Ashland", "KY"),
    Place("Oakland", "CA"),
    Place("Pleasant Hill", "CA"),
    Place("Arlington", "TX"),
    Place("Brownsville"),
)

# Hubs to report distances to, keyed by output column prefix.
HUBS = {"chicago": Place("Chicago", "IL"), "gary": Place("Gary", "IN")}
MAIN_HUB = HUBS["chicago"]


def report_regional_customers(
    spark: SparkSession,
    source: Source,
    *,
    towns: Sequence[Place] = REGIONAL_TOWNS,
    hubs: Mapping[str, Place] = HUBS,
) -> DataFrame:
    """List customers in the given towns with their active preference count and distance in miles to each hub.

    Returns one row per address and matching lookup row. Customers without an active preference are
    excluded.
    """
    tables = Tables(spark, source)
    lookup = get_place_rows(tables["us_cities"], title_key)
    distances = compute_hub_distances(
        lookup.filter(in_places(towns, title_key)), lookup, hubs, title_key
    )
    regional_addresses = get_address_places(tables["customer_address"], title_key).join(
        distances, PLACE_KEYS
    )
    # Do the one-to-one customer joins first, so that a customer with many addresses is a hot key in only one join.
    customers = materialize(
        regional_addresses.select("customer_id")
        .distinct()
        .join(count_active_answers(tables["customer_survey"]), "customer_id")
        .join(tables["customer_data"], "customer_id")
        .select(
            "customer_id",
            full_name("first_name", "last_name").alias("customer_name"),
            "food_pref_count",
        )
    )
    return regional_addresses.join(customers, "customer_id").select(
        "customer_name",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        "food_pref_count",
        *distances.drop(*PLACE_KEYS).columns,
    )


def addresses_in_towns(
    spark: SparkSession, source: Source, *, towns: Sequence[Place] = REGIONAL_TOWNS
) -> DataFrame:
    """Return title-cased addresses in the given towns with their coordinates, once per matching lookup row."""
    tables = Tables(spark, source)
    selected_places = get_place_rows(tables["us_cities"], title_key).filter(
        in_places(towns, title_key)
    )
    addresses = get_address_places(tables["customer_address"], title_key)
    return addresses.join(selected_places, PLACE_KEYS).select(
        *addresses.columns, *POINT
    )


def distance_to_anchors(
    spark: SparkSession, source: Source, *, hubs: Mapping[str, Place] = HUBS
) -> DataFrame:
    """Compute whole-mile distances from each address in a known place to each hub, once per matching lookup row."""
    tables = Tables(spark, source)
    lookup = get_place_rows(tables["us_cities"])
    return (
        get_address_places(tables["customer_address"])
        .join(compute_hub_distances(lookup, lookup, hubs), PLACE_KEYS)
        .drop(*PLACE_KEYS)
    )

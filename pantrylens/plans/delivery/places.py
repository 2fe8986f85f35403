"""Geocode addresses against the place lookup, and report data quality issues in both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.geo import to_wkt_point
from pantrylens.operators.places import (
    PLACE_KEYS,
    POINT,
    get_address_places,
    geocode,
    get_place_names,
    get_place_rows,
    with_coordinates,
)
from pantrylens.operators.spatial import compute_max_spread
from pantrylens.operators.spelling import find_closest_spellings
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize


def geo_render_wkt(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the lookup's locations into coordinates, and format them as normalized WKT points."""
    cities = with_coordinates(Tables(spark, source)["us_cities"])
    return cities.select(
        "city_name", "state_abbr", *POINT, to_wkt_point(("lon", "lat")).alias("wkt")
    )


def geocode_by_place(spark: SparkSession, source: Source) -> DataFrame:
    """Add coordinates to every address in a known place; a place with two distinct lookup entries yields two rows."""
    tables = Tables(spark, source)
    return geocode(get_address_places(tables["customer_address"]), tables["us_cities"])


def customer_eligibility(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's status: eligible if they have an address in a known place, otherwise the reason why not."""
    tables = Tables(spark, source)
    address_counts = (
        get_address_places(tables["customer_address"])
        .join(get_place_names(tables["us_cities"]), PLACE_KEYS, "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("address_count"),
            F.count("spellings").alias("known_address_count"),
        )
    )
    status = (
        F.when(F.col("address_count") == 0, "no_address")
        .when(F.col("known_address_count") > 0, "eligible")
        .otherwise("unknown_place")
    )
    customers = tables["customer_data"].select("customer_id")
    return (
        customers.join(address_counts, "customer_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def eligible_customers(spark: SparkSession, source: Source) -> DataFrame:
    """List customer addresses in known places, with one row per whitespace variant of the place in the lookup."""
    tables = Tables(spark, source)
    return (
        get_address_places(tables["customer_address"])
        .join(get_place_names(tables["us_cities"]), PLACE_KEYS)
        .join(tables["customer_data"], "customer_id")
        .withColumn("spelling", F.explode(F.sequence(F.lit(1), "spellings")))
        .select(
            "customer_id", "first_name", "last_name", "email", "address_id", *PLACE_KEYS
        )
    )


def ambiguous_places(spark: SparkSession, source: Source) -> DataFrame:
    """Find places with multiple lookup rows, with the spread of their points and the number of affected addresses."""
    tables = Tables(spark, source)
    lookup = get_place_rows(tables["us_cities"]).dropna(subset=PLACE_KEYS)
    point = F.when(F.col("lon").isNotNull(), F.struct(*POINT))
    duplicate_places = materialize(
        lookup.groupBy(*PLACE_KEYS)
        .agg(
            F.count("*").alias("lookup_rows"),
            F.count_distinct(point).alias("point_count"),
        )
        .filter(F.col("lookup_rows") > 1)
    )
    spreads = compute_max_spread(
        lookup.join(duplicate_places, PLACE_KEYS, "left_semi").dropna().distinct(),
        PLACE_KEYS,
    )
    address_counts = (
        get_address_places(tables["customer_address"])
        .groupBy(*PLACE_KEYS)
        .agg(F.count("*").alias("address_count"))
    )
    return (
        duplicate_places.join(spreads, PLACE_KEYS, "left")
        .join(address_counts, PLACE_KEYS, "left")
        .fillna(0, ["address_count"])
    )


def repair_unknown_places(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Suggest a city for addresses with no match in the lookup, by fuzzy matching within the same state.

    Each distinct misspelling is looked up once. The suggestion is null if no name is within ``max_edits`` edits.
    """
    tables = Tables(spark, source)
    known_places = get_place_names(tables["us_cities"]).select(*PLACE_KEYS)
    addresses = get_address_places(tables["customer_address"]).filter(
        "city != '' and state != ''"
    )
    unmatched = addresses.join(known_places, PLACE_KEYS, "left_anti")
    suggestions = find_closest_spellings(
        unmatched.select(*PLACE_KEYS).distinct(),
        known_places,
        "city",
        ["state"],
        max_edits,
    )
    return unmatched.join(materialize(suggestions), PLACE_KEYS, "left").select(
        "address_id", *PLACE_KEYS, F.col("suggestion").alias("suggested_city"), "edits"
    )

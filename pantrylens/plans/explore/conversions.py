"""Row-level results of each cleaning step and type conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.geo import (
    METRES_PER_HUB_MILE,
    MILES_PER_METRE,
    metres_between,
)
from pantrylens.functions.payload import STRING_MAP_SCHEMA
from pantrylens.functions.text import full_name, title_key
from pantrylens.functions.times import day_of
from pantrylens.operators.events import (
    get_session_spans,
    with_payload_fields,
    with_payload,
)
from pantrylens.operators.order_lines import get_order_headers, get_line_items
from pantrylens.operators.places import (
    PLACE_KEYS,
    POINT,
    Place,
    get_address_places,
    get_place_points,
    get_place_rows,
    with_hub_coordinates,
)
from pantrylens.operators.preferences import get_recipe_tag_sets
from pantrylens.plans.delivery.regions import MAIN_HUB
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize


def upper_case_places(spark: SparkSession, source: Source) -> DataFrame:
    """Upper-case each address's city and state without trimming whitespace."""
    addresses = Tables(spark, source)["customer_address"]
    return addresses.selectExpr(
        "address_id", "upper(customer_city) as city", "upper(customer_state) as state"
    )


def title_case_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Title-case each address's city, matching the format of the regional report."""
    addresses = Tables(spark, source)["customer_address"]
    return addresses.select("address_id", title_key("customer_city").alias("city"))


def trimmed_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Trim leading and trailing spaces from each customer's email."""
    return Tables(spark, source)["customer_data"].select(
        "customer_id", F.trim("email").alias("email")
    )


def customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's full name, or null if the first or last name is missing."""
    customers = Tables(spark, source)["customer_data"]
    return customers.select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name")
    )


def event_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the event date for each row of the event log."""
    return Tables(spark, source)["website_activity"].select(
        "event_id", day_of("event_timestamp").alias("day")
    )


def session_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session's start time, end time and duration in whole seconds."""
    return get_session_spans(Tables(spark, source)["website_activity"])


def order_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date of each order."""
    return get_order_headers(Tables(spark, source)["orders"]).select(
        "order_key", "order_date"
    )


def line_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line item's quantity, rounded to a whole number."""
    return get_line_items(Tables(spark, source)["lineitem"]).drop("price")


def line_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line item's price, rounded to the cent."""
    return get_line_items(Tables(spark, source)["lineitem"]).drop("quantity")


def sorted_recipe_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Sort each recipe's tags by their raw value, then trim them. Duplicates are kept."""
    tagged_recipes = Tables(spark, source)["recipe"].filter(F.size("tag_list") > 0)
    tags = F.transform(
        F.sort_array(F.array_compact("tag_list")), lambda tag: F.trim(tag)
    )
    return tagged_recipes.select("recipe_id", tags.alias("sorted_tags"))


def recipes_flagged_by_tag(
    spark: SparkSession, source: Source, *, tag: str = "onion"
) -> DataFrame:
    """Flag whether each recipe has the given tag, such as an ingredient to avoid."""
    recipes = get_recipe_tag_sets(Tables(spark, source)["recipe"])
    return recipes.select("recipe_id", F.array_contains("tags", tag).alias("has_tag"))


def payload_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each event row's payload parses as a JSON object, and count its fields."""
    events = with_payload(Tables(spark, source)["website_activity"], STRING_MAP_SCHEMA)
    return events.selectExpr(
        "event_id",
        "payload is not null as is_readable",
        "array_size(map_keys(payload)) as field_count",
    )


def event_origins(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the device and referrer from each event payload."""
    events = with_payload_fields(
        Tables(spark, source)["website_activity"], "device", "referrer"
    )
    return events.select("event_id", "device", "referrer")


def address_points(spark: SparkSession, source: Source) -> DataFrame:
    """Join each address to every distinct valid coordinate pair for its city and state."""
    tables = Tables(spark, source)
    geocoded = get_address_places(tables["customer_address"]).join(
        get_place_points(tables["us_cities"]), PLACE_KEYS
    )
    return geocoded.select("address_id", *POINT)


def metres_to_hub(
    spark: SparkSession, source: Source, *, hub: Place = MAIN_HUB
) -> DataFrame:
    """Return the great-circle distance to ``hub`` for each address in a known place, rounded to the centimetre."""
    tables = Tables(spark, source)
    lookup = get_place_rows(tables["us_cities"])
    metres = F.round(metres_between(("lon", "lat"), ("hub_lon", "hub_lat")), 2)
    distances = materialize(
        with_hub_coordinates(lookup, lookup, hub).select(
            *PLACE_KEYS, metres.alias("metres")
        )
    )
    return (
        get_address_places(tables["customer_address"])
        .join(distances, PLACE_KEYS)
        .select("address_id", "metres")
    )


def mile_conversions(
    spark: SparkSession, source: Source, *, hub: Place = MAIN_HUB
) -> DataFrame:
    """Convert each address's distance to ``hub`` to miles with both conversion factors used by the reports."""
    return metres_to_hub(spark, source, hub=hub).select(
        "address_id",
        (F.col("metres") * MILES_PER_METRE).alias("supplier_miles"),
        (F.col("metres") / METRES_PER_HUB_MILE).alias("hub_miles"),
    )

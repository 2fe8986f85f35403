"""Single-table reads, projections and filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.operators.events import is_search, recipe_views, with_payload_fields
from pantrylens.operators.order_lines import get_order_headers, get_line_items
from pantrylens.operators.places import Place, get_address_places, in_places
from pantrylens.plans.delivery.regions import MAIN_HUB, REGIONAL_TOWNS
from pantrylens.sources import Source, Tables


def all_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return all addresses with their raw values."""
    return Tables(spark, source)["customer_address"]


def first_customers(spark: SparkSession, source: Source, *, n: int = 100) -> DataFrame:
    """Return the ``n`` customers with the lowest IDs as a deterministic preview."""
    return Tables(spark, source)["customer_data"].orderBy("customer_id").limit(n)


def typed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with the column names and types used by the reports."""
    return get_order_headers(Tables(spark, source)["orders"])


def unit_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each line item's unit price from its rounded price and quantity."""
    line_items = get_line_items(Tables(spark, source)["lineitem"])
    return line_items.withColumn(
        "unit_price", F.try_divide(F.col("price").cast("double"), "quantity")
    )


def addresses_at_hub(
    spark: SparkSession, source: Source, *, hub: Place = MAIN_HUB
) -> DataFrame:
    """Filter addresses to the hub's city and state."""
    return addresses_naming_towns(spark, source, towns=[hub])


def addresses_in_states(
    spark: SparkSession, source: Source, *, states: Sequence[str] = ("KY", "CA", "TX")
) -> DataFrame:
    """Filter addresses to the given states."""
    addresses = get_address_places(Tables(spark, source)["customer_address"])
    return addresses.filter(F.col("state").isin([state.upper() for state in states]))


def addresses_naming_towns(
    spark: SparkSession, source: Source, *, towns: Sequence[Place] = REGIONAL_TOWNS
) -> DataFrame:
    """Filter addresses to the given towns, including towns missing from the lookup table."""
    return get_address_places(Tables(spark, source)["customer_address"]).filter(
        in_places(towns)
    )


def active_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return active survey answers, excluding rows where ``is_active`` is false or null."""
    return (
        Tables(spark, source)["customer_survey"].filter("is_active").drop("is_active")
    )


def distinct_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return survey answers with exact duplicates removed."""
    return Tables(spark, source)["customer_survey"].distinct()


def view_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Return recipe view rows, preserving the original spelling of the event name."""
    return recipe_views(Tables(spark, source)["website_activity"]).select(
        "event_id", "event", "recipe_id"
    )


def search_markers(spark: SparkSession, source: Source) -> DataFrame:
    """Add a ``search_id`` to each event row: the event ID for searches, otherwise null."""
    events = with_payload_fields(Tables(spark, source)["website_activity"], "event")
    return events.select(
        "event_id",
        "session_id",
        F.when(is_search(), F.col("event_id")).alias("search_id"),
    )

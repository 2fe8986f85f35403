"""Normalize the place lookup table and match user-entered addresses against it.

A place is a city and a state, trimmed and upper-cased; nulls never match. The lookup has no unique key,
and jobs handle its duplicates differently, so it is exposed at four grains: all rows, distinct
listings, distinct valid points and distinct names.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions import ColumnOrName, prevent_filter_pushdown
from pantrylens.functions.geo import decode_point, hub_miles_between
from pantrylens.functions.text import upper_key
from pantrylens.sources.scratch import materialize

PLACE_KEYS = ["city", "state"]
POINT = ["lon", "lat"]

CityKey = Callable[[ColumnOrName], Column]


class Place(NamedTuple):
    """A case-insensitive city and state. In a filter, omitting the state matches the city in any state."""

    city: str
    state: str | None = None


def get_address_places(
    addresses: DataFrame, city_key: CityKey = upper_key
) -> DataFrame:
    """Select ``address_id``, ``customer_id`` and normalized ``city`` and ``state`` from addresses."""
    return addresses.select(
        "address_id",
        "customer_id",
        *_place_key_columns("customer_city", "customer_state", city_key),
    )


def get_customer_places(addresses: DataFrame) -> DataFrame:
    """Return the :func:`get_address_places` rows with a non-null ``customer_id``."""
    return get_address_places(addresses).filter(F.col("customer_id").isNotNull())


def get_supplier_places(suppliers: DataFrame) -> DataFrame:
    """Select ``supplier_id``, ``supplier_name`` and normalized ``city`` and ``state`` from suppliers."""
    return suppliers.select(
        "supplier_id",
        "supplier_name",
        *_place_key_columns("supplier_city", "supplier_state"),
    )


def with_coordinates(cities: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` from ``geo_location``; both are null if it cannot be parsed."""
    decoded = cities.withColumn(
        "point", prevent_filter_pushdown(decode_point("geo_location"))
    )
    return decoded.select(*cities.columns, "point.lon", "point.lat")


def get_place_rows(cities: DataFrame, city_key: CityKey = upper_key) -> DataFrame:
    """Return ``city``, ``state``, ``lon`` and ``lat`` for every lookup row."""
    return with_coordinates(cities).select(
        *_place_key_columns("city_name", "state_abbr", city_key), *POINT
    )


def get_place_listings(cities: DataFrame) -> DataFrame:
    """Like :func:`get_place_rows`, but deduplicate rows that differ only in the case of their names.

    Rows that differ in whitespace padding or raw ``geo_location`` stay distinct, identified by ``listing``.
    """
    listing = F.struct(*_spelling_columns(), "geo_location").alias("listing")
    deduplicated = with_coordinates(
        cities.select(*_spelling_columns(), "geo_location").distinct()
    )
    return deduplicated.select(
        listing, *_place_key_columns("city_name", "state_abbr"), *POINT
    ).dropna(subset=PLACE_KEYS)


def get_place_points(cities: DataFrame) -> DataFrame:
    """Return the distinct valid points of each place."""
    return get_place_rows(cities).dropna().distinct()


def get_distinct_points(cities: DataFrame) -> DataFrame:
    """Return the distinct valid points in the lookup, including those with a null city or state."""
    return get_place_rows(cities).select(*POINT).dropna().distinct()


def get_place_names(cities: DataFrame) -> DataFrame:
    """Return one row per place with ``spellings``, the number of its whitespace variants in the lookup."""
    spellings = cities.select(*_spelling_columns()).dropna().distinct()
    return materialize(
        spellings.groupBy(*_place_key_columns("city_name", "state_abbr")).agg(
            F.count("*").alias("spellings")
        )
    )


def geocode(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add coordinates by joining on ``city`` and ``state``, producing one row per matching listing."""
    return df.join(get_place_listings(cities), PLACE_KEYS).select(*df.columns, *POINT)


def in_places(places: Sequence[Place], city_key: CityKey = upper_key) -> Column:
    """Build a predicate that checks whether a row's ``city`` and ``state`` match any of ``places``."""

    def matches(place: Place) -> Column:
        in_state = (
            F.col("state") == upper_key(F.lit(place.state))
            if place.state
            else F.lit(True)
        )
        return (F.col("city") == city_key(F.lit(place.city))) & in_state

    return reduce(
        operator.or_, (matches(Place(*place)) for place in places), F.lit(False)
    )


def with_hub_coordinates(
    places: DataFrame, lookup: DataFrame, hub: Place, city_key: CityKey = upper_key
) -> DataFrame:
    """Add a hub's ``hub_lon`` and ``hub_lat`` to ``places``; both inputs come from :func:`get_place_rows`.

    Each place is repeated for every ``lookup`` row that matches the hub, so a hub listed twice doubles
    the rows, and a missing hub gives an empty result. Call this before joining places to addresses.
    """
    hub_rows = lookup.filter(in_places([hub], city_key)).selectExpr(
        "city as hub", "lon as hub_lon", "lat as hub_lat"
    )
    keyed_places = places.withColumn(
        "hub", prevent_filter_pushdown(city_key(F.lit(Place(*hub).city)))
    )
    return keyed_places.join(hub_rows, "hub").drop("hub")


def compute_hub_distances(
    places: DataFrame,
    lookup: DataFrame,
    hubs: Mapping[str, Place],
    city_key: CityKey = upper_key,
) -> DataFrame:
    """Replace the coordinates of ``places`` with a ``<name>_distance_miles`` column for each hub."""
    distance = hub_miles_between(("lon", "lat"), ("hub_lon", "hub_lat"))
    for name, hub in hubs.items():
        places_with_hub = with_hub_coordinates(places, lookup, hub, city_key)
        places = places_with_hub.select(
            *places.columns, distance.alias(f"{name}_distance_miles")
        )
    return materialize(places.drop(*POINT))


def _place_key_columns(
    city_col: str, state_col: str, city_key: CityKey = upper_key
) -> list[Column]:
    return [city_key(city_col).alias("city"), upper_key(state_col).alias("state")]


def _spelling_columns() -> list[Column]:
    return [F.upper(name).alias(name) for name in ("city_name", "state_abbr")]

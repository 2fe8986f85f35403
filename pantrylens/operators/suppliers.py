"""Distances from customers to suppliers.

Customers and suppliers are treated as located at every point of their place. The search therefore runs once per
place, on tables whose size is independent of the customer count, and addresses are joined to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.operators.places import (
    PLACE_KEYS,
    POINT,
    get_customer_places,
    geocode,
    get_place_listings,
    get_place_points,
    get_supplier_places,
)
from pantrylens.operators.ranking import top_with_ties, top_per_group
from pantrylens.operators.spatial import find_nearest_candidates, join_within_distance
from pantrylens.sources.scratch import materialize

SUPPLIER_SORT_KEYS = ["distance_miles", "supplier_id"]


def get_supplier_points(suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each ``supplier_id`` with every valid ``lon`` and ``lat`` of its place."""
    return (
        get_supplier_places(suppliers)
        .join(get_place_points(cities), PLACE_KEYS)
        .select("supplier_id", *POINT)
    )


def find_nearest_sites(
    place_points: DataFrame, supplier_points: DataFrame, k: int = 1
) -> DataFrame:
    """Return the ``k`` nearest suppliers in ``supplier_points`` for each place in ``place_points``."""
    candidates = find_nearest_candidates(
        place_points, supplier_points, k, "supplier_id"
    ).dropna(subset="supplier_id")
    return materialize(_rank_nearest_suppliers(candidates, PLACE_KEYS, k))


def find_nearest_by_place(
    suppliers: DataFrame, cities: DataFrame, k: int = 1
) -> DataFrame:
    """Return the ``k`` nearest suppliers per place, with ``supplier_rank`` and ``distance_miles``."""
    return find_nearest_sites(
        get_place_points(cities), get_supplier_points(suppliers, cities), k
    )


def find_nearest_by_customer(
    addresses: DataFrame, suppliers: DataFrame, cities: DataFrame, k: int = 1
) -> DataFrame:
    """Return each customer's ``k`` nearest suppliers across all their addresses, breaking ties by lowest id.

    A supplier in a customer's top ``k`` is also in the top ``k`` of the address that is
    nearest to it, so ``k`` suppliers per place are enough.
    """
    candidates = get_customer_places(addresses).join(
        find_nearest_by_place(suppliers, cities, k), PLACE_KEYS
    )
    return _rank_nearest_suppliers(candidates, ["customer_id"], k)


def find_suppliers_within_radius(
    suppliers: DataFrame, cities: DataFrame, radius_miles: float
) -> DataFrame:
    """Pair each place with every supplier at most ``radius_miles`` from any of its points."""
    pairs = join_within_distance(
        get_place_points(cities), get_supplier_points(suppliers, cities), radius_miles
    )
    return materialize(get_min_distance_per_supplier(pairs, PLACE_KEYS))


def get_min_distance_per_supplier(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Return the minimum ``distance_miles`` grouped by ``keys`` and supplier."""
    return candidates.groupBy(*keys, "supplier_id").agg(
        F.min("distance_miles").alias("distance_miles")
    )


def find_nearest_with_ties(
    addresses: DataFrame, suppliers: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return all (address listing, supplier listing) pairs at each customer's minimum distance.

    Ties and duplicate listings are preserved. An unparseable point gives a null distance, which sorts last,
    so a customer with only null distances keeps all suppliers.
    """
    pairs = find_nearest_listing_pairs(suppliers, cities)
    distances = get_customer_places(addresses).join(
        pairs.select(*PLACE_KEYS, "distance_miles").distinct(), PLACE_KEYS
    )
    nearest = top_with_ties(
        distances, ["customer_id"], [F.asc_nulls_last("distance_miles")]
    )
    return nearest.drop("distance_miles").join(pairs, PLACE_KEYS).drop(*PLACE_KEYS)


def find_nearest_listing_pairs(suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    """Return all (place listing, supplier listing) pairs at each place's minimum distance."""
    geocoded = geocode(get_supplier_places(suppliers), cities)
    candidates = find_nearest_candidates(
        get_place_listings(cities), geocoded.select(*POINT).distinct()
    )
    nearest = top_with_ties(
        candidates, PLACE_KEYS, [F.asc_nulls_last("distance_miles")]
    )

    # Key each supplier by its own point and by a null point, so listings with no distance match every supplier.
    null_point = F.struct(*(F.lit(None).cast("double").alias(name) for name in POINT))
    site_key = F.explode(F.array_distinct(F.array(F.struct(*POINT), null_point)))
    return materialize(
        nearest.withColumn(
            "site", F.struct(*(F.col(f"site_{name}").alias(name) for name in POINT))
        )
        .join(
            geocoded.select("supplier_id", "supplier_name", site_key.alias("site")),
            "site",
        )
        .select(*PLACE_KEYS, "supplier_id", "supplier_name", "distance_miles")
    )


def _rank_nearest_suppliers(pairs: DataFrame, keys: list[str], k: int) -> DataFrame:
    pairs = (
        pairs.select(*keys, *SUPPLIER_SORT_KEYS)
        if k == 1
        else get_min_distance_per_supplier(pairs, keys)
    )
    ranked = top_per_group(pairs, keys, SUPPLIER_SORT_KEYS, k, "supplier_rank")
    return ranked.select(*keys, "supplier_rank", "supplier_id", "distance_miles")

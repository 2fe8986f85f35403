"""Match customers to nearby suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.numbers import TOTAL_TYPE
from pantrylens.operators.assignment import compute_stable_assignment
from pantrylens.operators.places import (
    PLACE_KEYS,
    POINT,
    get_address_places,
    get_customer_places,
    get_place_points,
)
from pantrylens.operators.ranking import value_at_rank, top_per_group
from pantrylens.operators.spatial import find_nearest_candidates
from pantrylens.operators.suppliers import (
    SUPPLIER_SORT_KEYS,
    find_nearest_by_place,
    find_nearest_by_customer,
    find_nearest_with_ties,
    get_min_distance_per_supplier,
    get_supplier_points,
    find_suppliers_within_radius,
)
from pantrylens.operators.tours import DEPOT_POINT_COLUMNS, plan_tours
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize


def report_nearest_supplier(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest suppliers and their distance for each customer in a known place, sorted by name.

    All suppliers tied at two decimal places are listed, once per address and lookup entry. A customer
    whose distances cannot be computed is listed with every supplier and a null distance.
    """
    customers = Tables(spark, source)["customer_data"]
    # Including the address id reduces skew: one customer's rows, or a common name, can be sorted across several tasks.
    sort_keys = [
        F.asc_nulls_last("last_name"),
        F.asc_nulls_last("first_name"),
        "address_id",
    ]
    return (
        nearest_suppliers_by_address(spark, source)
        .join(customers, "customer_id")
        .orderBy(*sort_keys)
        .select(*customers.columns, "supplier_id", "supplier_name", "distance_miles")
    )


def nearest_suppliers_by_address(spark: SparkSession, source: Source) -> DataFrame:
    """Return the address-supplier pairs with the minimum distance for each customer, including ties."""
    tables = Tables(spark, source)
    nearest = find_nearest_with_ties(
        tables["customer_address"], tables["supplier_info"], tables["us_cities"]
    )
    return nearest.select(
        "customer_id", "address_id", "supplier_id", "supplier_name", "distance_miles"
    )


def nearest_three_suppliers(
    spark: SparkSession, source: Source, *, k: int = 3
) -> DataFrame:
    """Return the ``k`` nearest suppliers for each customer, ranked by distance and then by supplier id."""
    tables = Tables(spark, source)
    return find_nearest_by_customer(
        tables["customer_address"], tables["supplier_info"], tables["us_cities"], k
    )


def suppliers_within_radius(
    spark: SparkSession, source: Source, *, miles: float = 50
) -> DataFrame:
    """List all suppliers within the delivery radius of each customer."""
    tables = Tables(spark, source)
    nearby_suppliers = find_suppliers_within_radius(
        tables["supplier_info"], tables["us_cities"], miles
    )
    candidates = get_customer_places(tables["customer_address"]).join(
        nearby_suppliers, PLACE_KEYS
    )
    return get_min_distance_per_supplier(candidates, ["customer_id"])


def supplier_catchment(spark: SparkSession, source: Source) -> DataFrame:
    """Count the customers for whom each supplier is the nearest, and summarize their distances.

    The median is exact. It is computed from a count per distinct distance rather than from individual customer rows.
    """
    distance = F.col("distance_miles").cast("double")
    catchments = (
        nearest_three_suppliers(spark, source, k=1)
        .groupBy("supplier_id", "distance_miles")
        .agg(F.count("*").alias("customers"))
        .groupBy("supplier_id")
        .agg(
            F.sum("customers").alias("customer_count"),
            F.expr("double(sum(distance_miles * customers)) / sum(customers)").alias(
                "avg_miles"
            ),
            F.percentile(distance, 0.5, F.col("customers")).alias("median_miles"),
            F.max("distance_miles").alias("max_miles"),
        )
    )
    suppliers = Tables(spark, source)["supplier_info"].select(
        "supplier_id", "supplier_name"
    )
    return suppliers.join(catchments, "supplier_id", "left").fillna(
        0, ["customer_count"]
    )


def supplier_outage_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fallback suppliers for each supplier's customers if it closed, with customer counts and extra miles."""
    primary_miles, fallback_miles = (
        value_at_rank("supplier_rank", rank, "distance_miles") for rank in (1, 2)
    )
    return (
        nearest_three_suppliers(spark, source, k=2)
        .groupBy("customer_id")
        .agg(
            value_at_rank("supplier_rank", 1, "supplier_id").alias("supplier_id"),
            value_at_rank("supplier_rank", 2, "supplier_id").alias(
                "fallback_supplier_id"
            ),
            (fallback_miles - primary_miles).alias("detour"),
        )
        .groupBy("supplier_id", "fallback_supplier_id")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("detour").cast(TOTAL_TYPE).alias("extra_miles"),
        )
    )


def coverage_by_state(
    spark: SparkSession, source: Source, *, near: int = 25, far: int = 100
) -> DataFrame:
    """Count addresses by distance to the nearest supplier, rolled up by city, by state and overall.

    This highlights gaps in delivery coverage. Only addresses with valid coordinates are counted.
    """
    tables = Tables(spark, source)
    distance = F.col("distance_miles")
    distance_bands = {
        "address_count": F.lit(True),
        f"within_{near}": distance <= near,
        f"within_{far}": distance <= far,
        f"beyond_{far}": distance.isNull() | (distance > far),
    }
    places = (
        get_address_places(tables["customer_address"])
        .groupBy(*PLACE_KEYS)
        .agg(F.count("*").alias("addresses"))
        .join(
            get_place_points(tables["us_cities"]).select(*PLACE_KEYS).distinct(),
            PLACE_KEYS,
        )
        .join(
            find_nearest_by_place(tables["supplier_info"], tables["us_cities"]),
            PLACE_KEYS,
            "left",
        )
    )
    # A rollup of empty input has no grand total, so add a zero-count row and filter it out of the other levels.
    placeholder_row = spark.range(1).select(F.col("id").alias("addresses"))
    level = (
        F.when(F.grouping("state") == 1, "all")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    return (
        places.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("state", "city")
        .agg(
            level.alias("level"),
            *(
                F.sum(F.when(condition, F.col("addresses")).otherwise(0)).alias(name)
                for name, condition in distance_bands.items()
            ),
        )
        .filter("level = 'all' or address_count > 0")
        .select("level", "state", "city", *distance_bands)
    )


def capacity_assignment(
    spark: SparkSession, source: Source, *, headroom: float = 2
) -> DataFrame:
    """Assign customers to nearby suppliers, capping each supplier at ``headroom`` times the mean load.

    The result is a stable matching: no customer has a closer supplier that has spare capacity, or that serves
    a more distant customer.
    """
    tables = Tables(spark, source)
    return compute_stable_assignment(
        get_customer_places(tables["customer_address"]),
        get_place_points(tables["us_cities"]),
        get_supplier_points(tables["supplier_info"], tables["us_cities"]),
        headroom,
    )


def plan_delivery_tours(
    spark: SparkSession, source: Source, *, van_capacity: int = 40
) -> DataFrame:
    """Group customers into van loads by nearest supplier, and order each tour's stops to keep the route short.

    The closest pair of customer point and supplier point determines the stop and its depot, with ties broken by the
    smallest coordinates. Tours are numbered from 1 per depot, and stops from 1 per tour. ``leg_miles`` is the
    distance from the previous stop, or from the depot for the first stop.
    """
    tables = Tables(spark, source)
    supplier_points = get_supplier_points(tables["supplier_info"], tables["us_cities"])
    pairs = find_nearest_candidates(
        get_place_points(tables["us_cities"]), supplier_points, 1, "supplier_id"
    ).dropna(subset="supplier_id")
    pairs = pairs.withColumnsRenamed(
        dict(zip(("site_lon", "site_lat"), DEPOT_POINT_COLUMNS))
    )
    sort_keys = [*SUPPLIER_SORT_KEYS, *POINT, *DEPOT_POINT_COLUMNS]
    nearest_by_place = materialize(top_per_group(pairs, PLACE_KEYS, sort_keys))
    candidates = get_customer_places(tables["customer_address"]).join(
        nearest_by_place, PLACE_KEYS
    )
    assignments = top_per_group(candidates, ["customer_id"], sort_keys)
    return plan_tours(
        assignments.select("customer_id", "supplier_id", *POINT, *DEPOT_POINT_COLUMNS),
        van_capacity,
    )

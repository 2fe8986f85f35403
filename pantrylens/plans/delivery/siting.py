"""Delivery network planning: market sizing, zones, depots and site selection for new suppliers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.geo import to_unit_vector
from pantrylens.operators.cohorts import (
    find_cohorts_within_radius,
    build_customer_cohorts,
)
from pantrylens.operators.graphs import connected_components
from pantrylens.operators.places import (
    PLACE_KEYS,
    POINT,
    get_address_places,
    get_distinct_points,
    get_place_points,
)
from pantrylens.operators.spatial import join_within_distance
from pantrylens.operators.suppliers import get_supplier_points
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize, create_small_table

Vector = list[float]

# A sum of unit vectors with a norm this small, relative to their total weight, is zero within floating-point error.
_MIN_VECTOR_NORM = 1e-14


def customers_near_place(
    spark: SparkSession, source: Source, *, miles: float = 25
) -> DataFrame:
    """Count the distinct customers within ``miles`` of each lookup point, as a measure of market size."""
    tables = Tables(spark, source)
    points = get_distinct_points(tables["us_cities"])
    cohorts = build_customer_cohorts(
        tables["customer_address"], tables["us_cities"], split_beyond=2 * miles
    )
    return (
        find_cohorts_within_radius(cohorts, points, miles)
        .unionByName(points.withColumn("customers", F.lit(0)), allowMissingColumns=True)
        .groupBy(*POINT)
        .agg(F.sum("customers").alias("customer_count"))
    )


def delivery_zones(
    spark: SparkSession, source: Source, *, miles: float = 10
) -> DataFrame:
    """Cluster the points that have addresses into zones: connected components of neighbours within ``miles``.

    A zone is identified by its westernmost point, and counts each address once.
    """
    populated_points = materialize(_get_populated_points(Tables(spark, source)))
    points = materialize(
        populated_points.select(*POINT)
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = join_within_distance(
        points.toDF(*POINT, "a"), points.toDF(*POINT, "b"), miles
    ).filter("a < b")
    point_zones = materialize(
        points.join(connected_components(edges), "node", "left").select(
            *POINT, F.coalesce("component", "node").alias("zone")
        )
    )
    zone_stats = point_zones.groupBy("zone").agg(
        F.min(F.struct(*POINT)).alias("corner"), F.count("*").alias("zone_points")
    )
    address_counts = (
        populated_points.join(point_zones, POINT)
        .select("zone", *PLACE_KEYS, "addresses")
        .distinct()
        .groupBy("zone")
        .agg(F.sum("addresses").alias("zone_addresses"))
    )
    return point_zones.join(zone_stats.join(address_counts, "zone"), "zone").selectExpr(
        *POINT,
        "corner.lon as zone_lon",
        "corner.lat as zone_lat",
        "zone_points",
        "zone_addresses",
    )


def depot_centres(
    spark: SparkSession, source: Source, *, depots: int = 12, iterations: int = 20
) -> DataFrame:
    """Place regional depots at the centroids of customer locations, using spherical k-means.

    Points are weighted by address count, and centroids are initialized at the highest-weight points. Each iteration
    is one aggregation that returns a row per depot.
    """
    points = materialize(
        _get_populated_points(Tables(spark, source))
        .groupBy(*POINT)
        .agg(F.sum("addresses").alias("weight"))
        .withColumns(dict(zip("xyz", to_unit_vector(("lon", "lat")))))
    )
    seed_points = points.orderBy(F.desc("weight"), *POINT).take(depots)
    centroids = [[point.x, point.y, point.z] for point in seed_points]
    weights = [0] * len(centroids)
    for _ in range(iterations if centroids else 0):
        previous_centroids, (centroids, weights) = centroids, _update_centroids(
            points, centroids
        )
        if centroids == previous_centroids:
            break
    rows = [
        (
            depot_no,
            math.degrees(math.atan2(y, x)),
            math.degrees(math.atan2(z, math.hypot(x, y))),
            weight,
        )
        for depot_no, ((x, y, z), weight) in enumerate(zip(centroids, weights), start=1)
    ]
    return create_small_table(
        spark, rows, "depot_no int, lon double, lat double, weight bigint"
    )


def new_supplier_sites(
    spark: SparkSession, source: Source, *, sites: int = 10, miles: float = 50
) -> DataFrame:
    """Greedily select new supplier sites, each covering the most remaining unserved customers within ``miles``.

    Candidate coverage is computed once. Selection stops early when no more customers can be covered.
    """
    tables = Tables(spark, source)
    cities = tables["us_cities"]
    cohorts = materialize(build_customer_cohorts(tables["customer_address"], cities))
    served = join_within_distance(
        cohorts, get_supplier_points(tables["supplier_info"], cities), miles
    )
    unserved = cohorts.join(served.select("cohort"), "cohort", "left_anti")
    coverage = materialize(
        find_cohorts_within_radius(unserved, get_distinct_points(cities), miles)
    )

    selected_sites: list[tuple[int, float, float, int]] = []
    is_selected = F.lit(False)
    for pick_no in range(1, sites + 1):
        best_site = (
            coverage.join(
                coverage.filter(is_selected).select("cohort"), "cohort", "left_anti"
            )
            .groupBy(*POINT)
            .agg(F.sum("customers").alias("gain"))
            .orderBy(F.desc("gain"), *POINT)
            .first()
        )
        if best_site is None:
            break
        selected_sites.append((pick_no, best_site.lon, best_site.lat, best_site.gain))
        is_selected |= (F.col("lon") == best_site.lon) & (F.col("lat") == best_site.lat)
    return create_small_table(
        spark,
        selected_sites,
        "pick_no int, lon double, lat double, new_customers bigint",
    )


def _get_populated_points(tables: Tables) -> DataFrame:
    """Return the valid points of each place that has addresses, with the place's address count in ``addresses``."""
    address_counts = (
        get_address_places(tables["customer_address"])
        .groupBy(*PLACE_KEYS)
        .agg(F.count("*").alias("addresses"))
    )
    return address_counts.join(get_place_points(tables["us_cities"]), PLACE_KEYS)


def _update_centroids(
    points: DataFrame, centroids: list[Vector]
) -> tuple[list[Vector], list[int]]:
    """Assign each point to its nearest centroid, and return the updated unit-vector centroids and cluster weights."""
    squared_distances = F.expr(
        "transform(centres, c -> pow(x - c[0], 2) + pow(y - c[1], 2) + pow(z - c[2], 2))"
    )
    centroids_sql = ", ".join(f"array({x!r}d, {y!r}d, {z!r}d)" for x, y, z in centroids)
    cluster_sums = (
        points.withColumn("centres", F.expr(f"array({centroids_sql})"))
        .withColumn("gaps", squared_distances)
        .groupBy(F.expr("array_position(gaps, array_min(gaps)) - 1"))
        .agg(F.sum("weight"), *(F.sum(F.col(axis) * F.col("weight")) for axis in "xyz"))
    )
    new_centroids = list(centroids)
    weights = [0] * len(centroids)
    for cluster_index, weight, *vector_sum in cluster_sums.collect():
        weights[cluster_index] = weight
        norm = math.hypot(*vector_sum)
        if norm > _MIN_VECTOR_NORM * weight:
            new_centroids[cluster_index] = [
                component / norm for component in vector_sum
            ]
    return new_centroids, weights

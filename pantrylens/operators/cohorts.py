"""Group customers with identical sets of location points into weighted cohorts.

Whether a site is within range of a customer depends only on their points. Spatial joins therefore run
on cohorts, which avoids skew: a town with a third of all customers costs no more than any other. A
customer's point set is bounded by the size of the place lookup, however many addresses they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.geo import miles_between
from pantrylens.operators.places import (
    PLACE_KEYS,
    POINT,
    get_customer_places,
    get_place_points,
)
from pantrylens.operators.spatial import join_within_distance

_MAX_POINTS_COMPARED = 6


def build_customer_cohorts(
    addresses: DataFrame, cities: DataFrame, split_beyond: float | None = None
) -> DataFrame:
    """Return one row per ``cohort`` and point, with the cohort's size as ``customers``.

    A site cannot cover two points that are more than twice its radius apart. Jobs that only count per
    site can pass that distance as ``split_beyond``: a customer whose points are all that far apart is then
    counted in each point's single-point cohort, which greatly reduces the number of cohorts.
    """
    customer_points = (
        get_customer_places(addresses)
        .join(get_place_points(cities), PLACE_KEYS)
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set(F.struct(*POINT))).alias("points"))
    )
    point_sets = F.array("points")
    if split_beyond is not None:
        singletons = F.transform("points", lambda point: F.array(point))
        point_sets = F.when(
            _all_points_far_apart(F.col("points"), split_beyond), singletons
        ).otherwise(point_sets)
    return (
        customer_points.select("customer_id", F.explode(point_sets).alias("points"))
        .groupBy("points")
        .agg(F.min("customer_id").alias("cohort"), F.count("*").alias("customers"))
        .select("cohort", "customers", F.inline("points"))
    )


def find_cohorts_within_radius(
    cohorts: DataFrame, sites: DataFrame, radius_miles: float
) -> DataFrame:
    """Return distinct pairs of a site (``lon``, ``lat``) and a cohort with a point within ``radius_miles`` of it."""
    pairs = join_within_distance(cohorts, sites, radius_miles)
    return pairs.selectExpr(
        "site_lon as lon", "site_lat as lat", "cohort", "customers"
    ).distinct()


def _all_points_far_apart(points: Column, min_miles: float) -> Column:
    def is_far_apart(a: Column, b: Column) -> Column:
        return (a >= b) | (
            miles_between((a.lon, a.lat), (b.lon, b.lat)) > min_miles + 1
        )

    all_far_apart = F.forall(
        points, lambda a: F.forall(points, lambda b: is_far_apart(a, b))
    )
    return F.size(points).between(2, _MAX_POINTS_COMPARED) & all_far_apart

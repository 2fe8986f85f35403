"""Exact radius and nearest-neighbour joins on the sphere, implemented as equi-joins on grid cells.

Points are converted to unit vectors, and space is divided into cubic cells. For a search radius r the cells
are 2r wide, so everything within r of a site lies in a block of eight cells. Each site is indexed under those
eight, and each point probes only its own cell, so every nearby pair matches exactly once.

Both inputs have ``lon`` and ``lat``. Results have the points' columns, the sites' columns with their
coordinates renamed to ``site_lon`` and ``site_lat``, and ``distance_miles``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.geo import chord_length, miles_between, to_unit_vector
from pantrylens.operators.ranking import top_per_group
from pantrylens.sources.scratch import materialize

_AXES = ("x", "y", "z")

# Search radii are the Earth's radius times a power of two: from about one mile to the full diameter.
_FINEST_LEVEL = -12
_COARSEST_LEVEL = 1

# Distances are compared at two decimals, so the search radius is padded by this many miles to include all ties.
_TIE_TOLERANCE_MILES = 0.011


def join_within_distance(
    points: DataFrame, sites: DataFrame, max_miles: float
) -> DataFrame:
    """Join each point to every site whose distance, rounded to two decimals, is at most ``max_miles``."""
    radius = F.lit(chord_length(max_miles + _TIE_TOLERANCE_MILES))
    probes = _with_unit_vector(points, "_").withColumns(
        {"_reach": radius, "_cell": _grid_cell_id(radius)}
    )
    pairs = _join_grid_index(probes, _build_grid_index(sites, F.array(radius)), "inner")
    return _with_distance(pairs).filter(F.col("distance_miles") <= max_miles)


def find_nearest_candidates(
    points: DataFrame, sites: DataFrame, k: int = 1, site_key: str | None = None
) -> DataFrame:
    """Join distinct points to a small set of candidate sites that includes their ``k`` nearest and all ties.

    Sites with the same ``site_key`` count as one. A point with no coordinates or no candidate sites
    keeps one row with null site columns.

    The first join finds a radius for each point that is guaranteed to contain ``k`` sites, and the second
    searches the grid level for that radius. Cost scales with local site density rather than total site count.
    """
    radii = F.lit([2.0**level for level in range(_FINEST_LEVEL, _COARSEST_LEVEL + 1)])
    index = materialize(_build_grid_index(sites, radii))

    max_box_distance = _euclidean_norm(
        f"greatest(_{axis} - _low_{axis}, _high_{axis} - _{axis})" for axis in _AXES
    )
    search_radius = F.coalesce(F.min(max_box_distance), F.lit(2.0)) + chord_length(
        _TIE_TOLERANCE_MILES
    )
    points_with_radius = (
        _with_unit_vector(points, "_")
        .withColumn("_radius", F.explode(radii))
        .withColumn("_cell", _grid_cell_id(F.col("_radius")))
        .join(_build_bounding_boxes(index, k, site_key), "_cell", "left")
        .groupBy(*points.columns, "_x", "_y", "_z")
        .agg(search_radius.alias("_reach"))
    )

    level = F.least(
        F.greatest(F.ceil(F.log2("_reach")), F.lit(_FINEST_LEVEL)),
        F.lit(_COARSEST_LEVEL),
    )
    probes = points_with_radius.withColumn("_cell", _grid_cell_id(F.pow(2.0, level)))
    return _with_distance(_join_grid_index(probes, index, "left"))


def compute_max_spread(points: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the maximum pairwise distance between each group's distinct points as ``spread_miles``.

    Distances from the point farthest from the group's centroid give a lower bound. By the triangle
    inequality, only points far enough from the centroid can exceed it, so only those are self-joined.
    """
    points = _with_unit_vector(points, "_")
    centroids = points.groupBy(*keys).agg(
        *(F.avg(f"_{axis}").alias(f"_mid_{axis}") for axis in _AXES)
    )
    centroid_distance = _euclidean_norm(f"_{axis} - _mid_{axis}" for axis in _AXES)
    points = materialize(
        points.join(centroids, keys).withColumn("_off_centre", centroid_distance)
    )

    outermost = F.max(F.struct("_off_centre", "_x", "_y", "_z")).alias("_outermost")
    distance_to_outermost = _euclidean_norm(
        f"_{axis} - _outermost._{axis}" for axis in _AXES
    )
    min_radii = (
        points.join(points.groupBy(*keys).agg(outermost), keys)
        .groupBy(*keys)
        .agg(
            F.max(distance_to_outermost - F.col("_outermost._off_centre")).alias("_rim")
        )
    )
    candidates = points.join(min_radii, keys).filter(
        F.col("_off_centre") + chord_length(_TIE_TOLERANCE_MILES) >= F.col("_rim")
    )
    endpoints = candidates.select(*keys, "lon", "lat")
    pairs = _with_distance(
        endpoints.join(endpoints.toDF(*keys, "site_lon", "site_lat"), keys)
    )
    return pairs.groupBy(*keys).agg(F.max("distance_miles").alias("spread_miles"))


def _with_unit_vector(points: DataFrame, prefix: str) -> DataFrame:
    return points.withColumns(
        dict(zip((prefix + axis for axis in _AXES), to_unit_vector(("lon", "lat"))))
    )


def _euclidean_norm(components: Iterable[str]) -> Column:
    return F.expr(
        "sqrt("
        + " + ".join(f"({component}) * ({component})" for component in components)
        + ")"
    )


def _grid_cell_id(radius: Column) -> Column:
    return F.xxhash64(
        radius, *(F.floor(F.col(f"_{axis}") / (2 * radius)) for axis in _AXES)
    )


def _build_grid_index(sites: DataFrame, radii: Column) -> DataFrame:
    """Index each site under its eight cells at every grid level, with its distance from each cell's centre."""
    cell_coords = {
        f"_cube_{axis}": F.expr(
            f"floor((_site_{axis} - _radius) / (2 * _radius)) + getbit(_corner, {bit})"
        )
        for bit, axis in enumerate(_AXES)
    }
    centre_distance = _euclidean_norm(
        f"_site_{axis} - (2 * _cube_{axis} + 1) * _radius" for axis in _AXES
    )
    return (
        _with_unit_vector(sites.filter(F.col("lon").isNotNull()), "_site_")
        .withColumnsRenamed({"lon": "site_lon", "lat": "site_lat"})
        .withColumn("_radius", F.explode(radii))
        .withColumn("_corner", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .withColumns(cell_coords)
        .withColumns(
            {
                "_site_cell": F.xxhash64("_radius", *cell_coords),
                "_off_centre": centre_distance,
            }
        )
        .drop("_radius", "_corner", *cell_coords)
    )


def _build_bounding_boxes(index: DataFrame, k: int, site_key: str | None) -> DataFrame:
    """For each cell with at least ``k`` distinct sites, compute the bounding box of the ``k`` nearest its centre."""
    if site_key and k > 1:
        index = top_per_group(index, ["_site_cell", site_key], ["_off_centre"])
    return (
        top_per_group(index, ["_site_cell"], ["_off_centre"], k)
        .groupBy(F.col("_site_cell").alias("_cell"))
        .agg(
            F.count("*").alias("_witnesses"),
            *(F.min(f"_site_{axis}").alias(f"_low_{axis}") for axis in _AXES),
            *(F.max(f"_site_{axis}").alias(f"_high_{axis}") for axis in _AXES),
        )
        .filter(F.col("_witnesses") == k)
    )


def _join_grid_index(probes: DataFrame, index: DataFrame, how: str) -> DataFrame:
    within_radius = _euclidean_norm(
        f"_{axis} - _site_{axis}" for axis in _AXES
    ) <= F.col("_reach")
    return probes.join(
        index, (F.col("_cell") == F.col("_site_cell")) & within_radius, how
    )


def _with_distance(pairs: DataFrame) -> DataFrame:
    distance = miles_between(("lon", "lat"), ("site_lon", "site_lat"))
    output_cols = (name for name in pairs.columns if not name.startswith("_"))
    return pairs.select(*output_cols, distance.alias("distance_miles"))

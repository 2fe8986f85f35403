"""WKT point parsing and formatting, and distance calculations on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantrylens.functions import ColumnOrName, as_column
from pantrylens.functions.numbers import whole_number

EARTH_RADIUS_METRES = 6371008.8

# Reports use two mile conversion factors: the first for supplier distances, the second for hub distances.
MILES_PER_METRE = 0.000621371
METRES_PER_HUB_MILE = 1609

MILES_TYPE = "decimal(7,2)"

_NUMBER_PATTERN = r"(-?[0-9]+(?:\.[0-9]+)?)"
_WKT_POINT_PATTERN = rf"(?i)\A *POINT *\( *{_NUMBER_PATTERN} +{_NUMBER_PATTERN} *\) *\z"

LonLat = tuple[ColumnOrName, ColumnOrName]


def decode_point(text: ColumnOrName) -> Column:
    """Parse WKT ``POINT(lon lat)`` into a struct, ignoring case and extra spaces; null if malformed or out of range."""
    lon, lat = (
        F.regexp_extract(text, _WKT_POINT_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return F.when(
        (F.abs(lon) <= 180) & (F.abs(lat) <= 90),
        F.struct(lon.alias("lon"), lat.alias("lat")),
    )


def to_wkt_point(point: LonLat) -> Column:
    """Format a point as WKT ``POINT(lon lat)`` with six decimal places; null if either coordinate is null."""
    lon, lat = (
        as_column(degrees).cast("decimal(9,6)").cast("string") for degrees in point
    )
    return F.concat(F.lit("POINT("), lon, F.lit(" "), lat, F.lit(")"))


def metres_between(start: LonLat, end: LonLat) -> Column:
    """Return the great-circle (haversine) distance in metres; null if any coordinate is null."""
    lon_1, lat_1, lon_2, lat_2 = (F.radians(degrees) for degrees in (*start, *end))
    lat_term = F.pow(F.sin((lat_2 - lat_1) / 2), 2)
    lon_term = F.pow(F.sin((lon_2 - lon_1) / 2), 2)
    haversine = F.least(lat_term + F.cos(lat_1) * F.cos(lat_2) * lon_term, F.lit(1.0))
    has_coordinates = (lon_1 + lat_1 + lon_2 + lat_2).isNotNull()
    return F.when(has_coordinates, 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(haversine)))


def miles_between(start: LonLat, end: LonLat) -> Column:
    """Return the distance in miles to two decimal places. Suppliers are ranked on this value, so ties can occur."""
    return (MILES_PER_METRE * metres_between(start, end)).cast(MILES_TYPE)


def hub_miles_between(start: LonLat, end: LonLat) -> Column:
    """Return the distance rounded to the nearest mile, as used in hub reports."""
    return whole_number(metres_between(start, end) / METRES_PER_HUB_MILE)


def to_unit_vector(point: LonLat) -> list[Column]:
    """Convert a point to x, y, z on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    lon, lat = (F.radians(degrees) for degrees in point)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def chord_length(miles: float) -> float:
    """Return the Euclidean distance between the unit vectors of two points that are ``miles`` apart."""
    angle = miles / MILES_PER_METRE / EARTH_RADIUS_METRES
    return 2 * math.sin(min(angle, math.pi) / 2)

"""Coordinate and distance calculations on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0


def metres_between(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance with the haversine formula, to the nearest metre."""
    lat_term = F.pow(sin(radians(other_lat - lat) / 2), 2)
    lon_term = F.pow(sin(radians(other_lon - lon) / 2), 2)
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    half_angle = asin(sqrt(least(haversine, lit(1.0))))
    return floor(half_angle * (2 * EARTH_RADIUS_M) + 0.5).cast("int")


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred x, y and z coordinates in metres.

    A grid on these coordinates has no discontinuities at the poles or the antimeridian.
    """
    axis_distance = cos(radians(lat)) * EARTH_RADIUS_M
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": sin(radians(lat)) * EARTH_RADIUS_M,
    }

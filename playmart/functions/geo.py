"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin

EARTH_RADIUS_M = 6_371_000


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def to_cartesian(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in metres, avoiding edge cases at the poles and the antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": EARTH_RADIUS_M * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_M * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_M * sin(lat_rad),
    }


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a straight-line chord length to great-circle distance, both in metres."""
    return 2 * EARTH_RADIUS_M * asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0)))

"""Geospatial coordinate and distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return whether latitude and longitude are in range, rejecting sentinel values such as 999."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian_km(latitude: Column, longitude: Column) -> list[Column]:
    """Convert degrees to Earth-centered x, y and z in km, avoiding discontinuities at the poles and antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    return [
        EARTH_RADIUS_KM * coord
        for coord in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    ]


def great_circle_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute the great-circle distance in km using the haversine formula."""
    lat_term = sin(radians(other_latitude - latitude) / 2) ** 2
    lon_term = sin(radians(other_longitude - longitude) / 2) ** 2
    haversine = (
        lat_term + cos(radians(latitude)) * cos(radians(other_latitude)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))

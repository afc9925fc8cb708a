"""Geospatial functions for a spherical Earth model. Latitudes and longitudes are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Return whether the latitude is in [-90, 90] and the longitude is in [-180, 180]."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in km, which is accurate for nearby points and handles antimeridian crossings."""
    lat_term = sin(radians(lat2 - lat1) / 2) ** 2
    lon_term = (
        cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ** 2
    )
    haversine = lat_term + lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred ``x``, ``y`` and ``z``, avoiding edge cases at the poles and antimeridian."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }

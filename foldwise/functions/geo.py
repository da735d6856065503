"""Distances and bearings on a spherical Earth. Coordinates are in degrees; nulls propagate."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in kilometres."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    squared_half_chord = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(
        sin_half_dlon, 2
    )
    # For antipodal points, rounding can push the value outside [0, 1] and make asin undefined.
    clipped = least(greatest(squared_half_chord, lit(0.0)), lit(1.0))
    has_coordinates = (lat1 + lon1 + lat2 + lon2).isNotNull()
    return when(has_coordinates, 2 * EARTH_RADIUS_KM * asin(sqrt(clipped)))


def bearing_degrees(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the initial bearing, clockwise from north in ``[0, 360)``; 0 for identical points."""
    phi1 = radians(lat1)
    phi2 = radians(lat2)
    dlon = radians(lon2 - lon1)
    east = sin(dlon) * cos(phi2)
    north = cos(phi1) * sin(phi2) - sin(phi1) * cos(phi2) * cos(dlon)
    return (degrees(atan2(east, north)) + 360) % 360

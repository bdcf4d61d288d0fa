"""Great-circle distance calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Return the haversine distance in miles between two points given in degrees; null if any input is null."""
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # Clamp to [0, 1]: rounding error can push the value outside the domain of sqrt or asin.
    clamped = F.when(haversine < 0, 0.0).when(haversine > 1, 1.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(clamped))

"""Great-circle distance calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, greatest, least, lit, sqrt, when

EARTH_RADIUS_KM = 6371


def great_circle_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> Column:
    """Return the haversine distance in km for coordinates in degrees, or null unless all four are finite."""
    haversine = expr(
        f"""pow(sin(radians({to_lat} - {from_lat}) / 2), 2)
        + cos(radians({from_lat})) * cos(radians({to_lat})) * pow(sin(radians({to_lon} - {from_lon}) / 2), 2)"""
    )
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return when(haversine < float("inf"), 2 * EARTH_RADIUS_KM * asin(sqrt(clamped)))

"""Geometry on a spherical Earth. Coordinates are in degrees and distances are in kilometres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

_DECIMAL_PATTERN = r"\A-?[0-9]+([.,][0-9]+)?\z"


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Return true for valid coordinates, and false (never null) for null, NaN or out-of-range ones."""
    return F.expr(
        f"{lat} IS NOT NULL AND {lon} IS NOT NULL"
        f" AND {lat} >= -90D AND {lat} <= 90D AND {lon} >= -180D AND {lon} <= 180D"
    )


def parse_degrees(text: str) -> Column:
    """Parse a number with a decimal comma or point, ignoring surrounding spaces. Return null if it is malformed."""
    trimmed = F.expr(f"trim({text})")
    return F.when(
        trimmed.rlike(_DECIMAL_PATTERN),
        F.expr(f"try_cast(replace({text}, ',', '.') AS double)"),
    )


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance between two positions, or null if any coordinate is null."""
    half_chord = (
        f"sqrt(pow(sin(radians({lat_a} - ({lat_b})) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_a} - ({lon_b})) / 2), 2))"
    )
    # Rounding can push the half chord above 1 for antipodes, so clamp it. Check nulls first, as `least` skips them.
    return F.expr(
        f"if({lat_a} + {lon_a} + {lat_b} + {lon_b} IS NULL, NULL,"
        f" {2 * EARTH_RADIUS_KM}D * asin(least({half_chord}, 1D)))"
    )


def to_cartesian(
    lat: str = "lat", lon: str = "lon", radius: float = 1.0
) -> list[Column]:
    """Convert a position to Cartesian columns x, y and z, which are continuous at the antimeridian and the poles."""
    return [
        F.expr(f"{radius!r}D * cos(radians({lat})) * cos(radians({lon})) AS x"),
        F.expr(f"{radius!r}D * cos(radians({lat})) * sin(radians({lon})) AS y"),
        F.expr(f"{radius!r}D * sin(radians({lat})) AS z"),
    ]


def to_lat_lon(x: str, y: str, z: str) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any length to latitude and longitude."""
    return F.expr(f"degrees(atan2({z}, hypot({x}, {y})))"), F.expr(
        f"degrees(atan2({y}, {x}))"
    )


def unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
    """Return the unit vector of a single position. This is the scalar equivalent of `to_cartesian`."""
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )

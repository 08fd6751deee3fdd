"""Geospatial functions for a spherical Earth. Coordinates are ``latitude`` and ``longitude`` columns in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    asinh,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    tan,
)

COORDINATE_COLUMNS = ("latitude", "longitude")

EARTH_RADIUS_M = 6_371_000.0
HALF_CIRCUMFERENCE_M = math.pi * EARTH_RADIUS_M


def has_valid_coordinates() -> Column:
    """Check that both coordinates are in range. A missing coordinate evaluates to null."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def to_cartesian() -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in metres, continuous across the poles and the antimeridian."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = cos(latitude) * EARTH_RADIUS_M
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": sin(latitude) * EARTH_RADIUS_M,
    }


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(arc_m, HALF_CIRCUMFERENCE_M) / (2 * EARTH_RADIUS_M))
    )


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return asin(sqrt(least(haversine, lit(1.0)))) * (2 * EARTH_RADIUS_M)


def mercator_tile(zoom: int) -> dict[str, Column]:
    """Return the Web Mercator tile's ``x`` and ``y``, clamping the poles and longitude 180 to edge tiles."""
    n = 2**zoom
    x = n * (col("longitude") + 180) / 360
    # Clamp latitude: Web Mercator ends near 85.05 degrees, and Spark's asinh loses all precision at the south pole.
    latitude = greatest(col("latitude"), lit(-89.0))
    y = n * (1 - asinh(tan(radians(latitude))) / math.pi) / 2
    return {
        name: least(greatest(floor(value), lit(0)), lit(n - 1)).cast("int")
        for name, value in (("x", x), ("y", y))
    }

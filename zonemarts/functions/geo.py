"""Positions and distances on the sphere.

Joins compare *squared chord lengths* between unit vectors. They rank pairs exactly as great-circle
distance does, but cost three multiplications per pair instead of five trigonometric calls.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonemarts.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
MM_PER_KM = 1_000_000
AXES = ("x", "y", "z")


def is_located(lat: str = "lat", lon: str = "lon") -> Column:
    """Check for valid coordinates. NaN and out-of-range values yield false; nulls yield null."""
    return F.expr(f"{lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180")


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance between positions in degrees; null if any input is null."""
    lat_term = F.sin(F.radians(as_column(lat2) - as_column(lat1)) / 2)
    lon_term = F.sin(F.radians(as_column(lon2) - as_column(lon1)) / 2)
    cos_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    return chord_to_km(4 * (lat_term * lat_term + cos_product * lon_term * lon_term))


def unit_vector(
    prefix: str = "", lat: str = "lat", lon: str = "lon"
) -> dict[str, Column]:
    """Return a valid position's unit vector as ``{prefix}x``, ``{prefix}y`` and ``{prefix}z``.

    The columns are non-nullable, which avoids null checks in the generated comparison code.
    """
    phi, lam = f"radians({lat})", f"radians({lon})"
    components = (f"cos({phi}) * cos({lam})", f"cos({phi}) * sin({lam})", f"sin({phi})")
    return {
        prefix + axis: F.expr(f"coalesce({expr}, 0)")
        for axis, expr in zip(AXES, components)
    }


def squared_chord(left: str, right: str) -> Column:
    """Return the squared Euclidean distance between the unit vectors with the given prefixes."""
    return F.expr(
        " + ".join(f"({left}{a} - {right}{a}) * ({left}{a} - {right}{a})" for a in AXES)
    )


def chord_to_km(squared_length: ColumnOrName) -> Column:
    """Convert a squared chord length to a great-circle distance."""
    half_chord = F.sqrt(squared_length) / 2
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance to a squared chord length; infinite beyond the antipode."""
    if km > HALF_CIRCUMFERENCE_KM:
        return math.inf
    return (2 * math.sin(km / (2 * EARTH_RADIUS_KM))) ** 2


def km_to_millimetres(km: ColumnOrName) -> Column:
    """Round a distance to whole millimetres, the precision used for ranking.

    This way, ties between equidistant candidates are broken by id, not by floating-point error.
    """
    return F.floor(as_column(km) * MM_PER_KM + 0.5)


def position_to_vector(lat: float, lon: float) -> tuple[float, float, float]:
    phi, lam = math.radians(lat), math.radians(lon)
    return math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)


def vector_to_position(x: float, y: float, z: float) -> tuple[float, float]:
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))

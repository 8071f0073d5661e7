"""A global spatial grid that turns distance predicates into equi-joins."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.geo import EARTH_RADIUS_KM

# Search radius padding in degrees (about 0.1 mm), so that rounding errors can't exclude a cell.
_EPSILON = 1e-9


class Grid:
    """A grid of latitude bands, each divided into roughly square cells about ``cell_km`` wide.

    Cells keep their size up to the poles, and each band wraps around, so neither the poles nor the
    antimeridian need special handling.
    """

    def __init__(self, cell_km: float) -> None:
        self._height = math.degrees(cell_km / EARTH_RADIUS_KM)
        self._stride = math.ceil(360 / self._height) + 1

    def _band(self, lat: str) -> str:
        return f"floor(({lat} + 90) * {1 / self._height}D)"

    def _width(self, band: str) -> str:
        centre_lat = f"radians(({band} + 0.5D) * {self._height}D - 90)"
        return f"greatest(floor(cos({centre_lat}) * {360 / self._height}D), 1)"

    @staticmethod
    def _step(lon: str, width: str) -> str:
        """Return SQL for a longitude's cell index within its band, counted from the antimeridian."""
        return f"floor(({lon} + 180) * {1 / 360}D * {width})"

    def _cell(self, band: str, lon_index: str, width: str) -> str:
        # Make the expression non-nullable, or joins would evaluate it again in an IS NOT NULL filter.
        return f"coalesce({band} * {self._stride} + pmod({lon_index}, {width}), -1)"

    def cell(self) -> Column:
        """Return the id of the cell that contains ``lat`` and ``lon``."""
        band = self._band("lat")
        width = self._width(band)
        return F.expr(self._cell(band, self._step("lon", width), width))

    def cells_in_reach(self, points: DataFrame, radius_km: float) -> DataFrame:
        """Explode each point into one row per ``cell`` that may lie within ``radius_km`` of it."""
        radius_deg = min(math.degrees(radius_km / EARTH_RADIUS_KM), 180) + _EPSILON
        sin_half_span = (
            f"least({math.sin(math.radians(radius_deg))}D / cos(radians(lat)), 1)"
        )
        # A circle that contains a pole spans all longitudes.
        half_span = (
            f"IF(abs(lat) + {radius_deg}D >= 90, 180, degrees(asin({sin_half_span})))"
        )
        south = self._band(f"greatest(lat - {radius_deg}D, -90)")
        north = self._band(f"least(lat + {radius_deg}D, 90)")
        west = self._step("lon - half_span", "width")
        east = self._step("lon + half_span", "width")
        return (
            points.selectExpr("*", f"{half_span} AS half_span")
            .selectExpr("*", f"explode(sequence({south}, {north})) AS band")
            .selectExpr("*", f"{self._width('band')} AS width")
            .selectExpr(
                "*",
                f"explode(sequence({west}, least({east}, {west} + width - 1))) step",
            )
            .selectExpr(
                *points.columns, f"{self._cell('band', 'step', 'width')} AS cell"
            )
        )

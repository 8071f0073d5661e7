"""Assign events to the nearest city.

Cities are numbered from 1 in id order (``city_no``), and jobs use that surrogate key until they
need a name. Tagging also adds ``city_key``, which packs the distance in millimetres and the city
number into one ``bigint``. Keys sort by distance and then by city number, so picking the event
closest to its city, with ties going to the lowest number, is a plain ``min`` in a hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.columns import ColumnOrName, as_column, constant_array, span
from zonemarts.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    MM_PER_KM,
    chord_to_km,
    km_to_millimetres,
    position_to_vector,
    unit_vector,
)
from zonemarts.operators.events import filter_located
from zonemarts.operators.joins import broadcast_if_small
from zonemarts.operators.proximity import POSITION, nearest_sites, sites_within
from zonemarts.operators.ranking import number_rows
from zonemarts.sources.literals import create_dataframe
from zonemarts.sources.scratch import materialize, materialize_and_count

# Maximum number of cities to inline as literals. Above this, a grid search is cheaper.
INLINE_CITIES = 128

# At these list lengths the generated method is too long for the JVM to compile, but the row is too
# narrow for Spark to split the method. Such lists are padded with duplicates, which are never
# selected.
_AWKWARD_LENGTHS = range(27, 34)

# The maximum (antipodal) distance is under 2**35 mm, leaving 28 bits of a key for the city number.
_NUMBER_BITS = 28


def city_no_from_key(key: ColumnOrName = "city_key") -> Column:
    """Extract ``city_no`` from a packed city key."""
    return (
        as_column(key).bitwiseAND((1 << _NUMBER_BITS) - 1).cast("int").alias("city_no")
    )


def _with_city_key(points: DataFrame) -> DataFrame:
    key = F.shiftleft(km_to_millimetres("distance_km"), _NUMBER_BITS) + F.col("city_no")
    return points.withColumn("city_key", key)


def tag_by_centres(
    points: DataFrame, centres: Sequence[tuple[float, float]]
) -> DataFrame:
    """Tag points with the nearest of a short list of ``(lat, lon)``, without a join or a shuffle.

    The centres are inlined as literals in the generated code. Each row computes one squared chord
    per centre, and the great-circle distance only for the nearest.
    """
    vectors = [position_to_vector(*centre) for centre in centres]
    if len(vectors) in _AWKWARD_LENGTHS:
        vectors += vectors[: _AWKWARD_LENGTHS.stop - len(vectors)]
    city_numbers = range(1, len(vectors) + 1)
    offset_exprs = (
        f"{axis} - ({value}D) AS {axis}{n}"
        for n, vector in zip(city_numbers, vectors)
        for axis, value in zip(AXES, vector)
    )
    chord_exprs = (
        f"x{n} * x{n} + y{n} * y{n} + z{n} * z{n} AS chord{n}" for n in city_numbers
    )
    min_chord_expr = f"least(double('inf'), {', '.join(f'chord{n}' for n in city_numbers)}) AS least_chord"
    # Centres whose distance rounds to the same millimetre as the nearest are tied; pick the first.
    half_angle = f"(mm + 0.5D) / {2 * EARTH_RADIUS_KM * MM_PER_KM}D"
    tie_chord_expr = (
        f"greatest(least_chord, 4 * sin({half_angle}) * sin({half_angle})) AS tie_chord"
    )
    when_clauses = " ".join(
        f"WHEN chord{n} <= tie_chord THEN {n}" for n in city_numbers
    )
    # Emit the tag through a generator to block predicate pushdown. A filter on it would otherwise
    # be pushed below these projections, duplicating each chord expression at every reference.
    tag_expr = (
        f"inline(array(struct(CASE {when_clauses} ELSE 1 END AS city_no, distance_km)))"
    )
    return _with_city_key(
        points.withColumns(unit_vector())
        .selectExpr(*points.columns, *offset_exprs)
        .selectExpr(*points.columns, *chord_exprs)
        .selectExpr("*", min_chord_expr)
        .select("*", chord_to_km("least_chord").alias("distance_km"))
        .select("*", km_to_millimetres("distance_km").alias("mm"))
        .selectExpr("*", tie_chord_expr)
        .selectExpr(*points.columns, tag_expr)
    )


def tag_by_search(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Tag points with the nearest of any number of centres (``city_no, lat, lon``) using a grid."""
    positions = materialize(points.select(POSITION).distinct())
    nearest = nearest_sites(positions, centres.withColumnRenamed("city_no", "site_id"))
    nearest = materialize(
        nearest.selectExpr(*POSITION, "site_id AS city_no", "distance_km")
    )
    return _with_city_key(points.join(nearest, POSITION))


def tag_by_positions(
    points: DataFrame, centres: Sequence[tuple[float, float]]
) -> DataFrame:
    """Tag points with the nearest ``(lat, lon)`` centre, choosing the strategy by list length."""
    if len(centres) <= INLINE_CITIES:
        return tag_by_centres(points, centres)
    rows = [(city_no, *centre) for city_no, centre in enumerate(centres, start=1)]
    schema = "city_no int, lat double, lon double"
    return tag_by_search(points, create_dataframe(points.sparkSession, rows, schema))


class CityIndex:
    """The city dimension (``id, city, lat_geo, lon_geo, timezone``), prepared for lookups.

    Up to ``INLINE_CITIES`` cities are collected once and inlined in the query plan. A larger
    dimension stays a table and uses grid searches and joins, with identical results. Streams are
    tagged per micro-batch.
    """

    def __init__(self, cities: DataFrame) -> None:
        self.spark = cities.sparkSession
        self._types = dict(cities.dtypes)
        rows = cities.limit(INLINE_CITIES + 1).collect()
        if not rows:
            raise ValueError("the city list is empty")
        if len(rows) <= INLINE_CITIES:
            self._rows = sorted(rows, key=lambda row: row["id"])
            self._table = None
            self.count = len(rows)
        else:
            numbered = number_rows(cities, [F.shiftright("id", 16)], ["id"], "city_no")
            self._rows = None
            self._table, self.count = materialize_and_count(numbered)

    def tag(self, events: DataFrame) -> DataFrame:
        """Return geolocated events with the nearest city's ``city_no, distance_km, city_key``."""
        if self._rows:
            centres = [(row["lat_geo"], row["lon_geo"]) for row in self._rows]
            return tag_by_centres(filter_located(events), centres)
        return tag_by_search(filter_located(events), self.centres())

    def within(self, events: DataFrame, radius_km: float) -> DataFrame:
        """Join geolocated events to cities under ``radius_km`` away, adding ``city_no, distance_km``."""
        if self._rows:
            return sites_within(
                filter_located(events), self.centres(), radius_km, few=True
            )
        positions = materialize(filter_located(events).select(POSITION).distinct())
        return events.join(
            materialize(sites_within(positions, self.centres(), radius_km)), POSITION
        )

    def _listed(self, field: str) -> Column:
        return constant_array([row[field] for row in self._rows], self._types[field])

    def describe(
        self, rows: DataFrame, city_no_col: str = "city_no", **fields: str
    ) -> DataFrame:
        """Look up city fields by ``city_no_col``, e.g. ``act_city="city"``. Null keys yield nulls."""
        if self._rows:
            index = F.expr(f"{city_no_col} - 1")
            columns = {
                name: F.get(self._listed(field), index)
                for name, field in fields.items()
            }
            return rows.withColumns(columns)
        lookup_df = self._table.select(
            F.col("city_no").alias(city_no_col),
            *(F.col(f).alias(name) for name, f in fields.items()),
        )
        return rows.join(broadcast_if_small(lookup_df, self.count), city_no_col, "left")

    def named(self, rows: DataFrame, **city_no_cols: str) -> DataFrame:
        """Add city name columns, e.g. ``from_city="previous_no"``. Defaults to ``city="city_no"``."""
        for output_col, city_no_col in (city_no_cols or {"city": "city_no"}).items():
            rows = self.describe(rows, city_no_col, **{output_col: "city"})
        return rows

    def numbers(self) -> DataFrame:
        """Return one row per city with its ``city_no``."""
        return self.spark.range(1, self.count + 1).selectExpr("int(id) AS city_no")

    def centres(self) -> DataFrame:
        """Return one row per city with its ``city_no, lat, lon``."""
        return self.describe(self.numbers(), lat="lat_geo", lon="lon_geo")

    def for_each(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every ``city_no``, without a join."""
        return rows.withColumn("city_no", F.explode(span(F.lit(1), F.lit(self.count))))

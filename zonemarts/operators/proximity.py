"""Exact distance joins.

One side is assigned to its grid cell, the other is replicated to every cell within the radius, and
the two are matched with a tiled equi-join. The cost scales with the number of nearby point pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.columns import canonical_pair
from zonemarts.functions.geo import (
    AXES,
    HALF_CIRCUMFERENCE_KM,
    MM_PER_KM,
    chord_to_km,
    km_to_chord,
    km_to_millimetres,
    squared_chord,
    unit_vector,
)
from zonemarts.functions.times import minutes, slot_of
from zonemarts.operators.grid import Grid
from zonemarts.operators.joins import (
    with_salt,
    hash_repartition,
    tiled_join,
    tiled_self_join,
)
from zonemarts.operators.ranking import top_per_group
from zonemarts.sources.scratch import materialize

POSITION = ["lat", "lon"]

# Cell and time slot size, as a multiple of the threshold, when a second key already makes the join
# selective. Larger values mean less replication per point but more candidate pairs.
_SPARSE_CELL = 8
# A user's points are compared in chunks of this size, and distant chunk pairs are pruned.
PIECE_POINTS = 32

# A nearest-site search starts at a radius where no cell has more than ``CROWDED_SITES`` sites, and
# the average site's cell has at most ``_SITES_PER_ANSWER`` per requested neighbour. The radius then
# expands in steps.
CROWDED_SITES = 512
_SITES_PER_ANSWER = 32
_RADIUS_STEP = 5
_SMALLEST_RADIUS_KM = 0.001


def _explode_to_nearby_cells(
    points: DataFrame, grid: Grid, radius_km: float
) -> DataFrame:
    return grid.cells_in_reach(points.withColumns(unit_vector("from_")), radius_km)


def _with_grid_cell(points: DataFrame, grid: Grid) -> DataFrame:
    return points.withColumns({**unit_vector("to_"), "cell": grid.cell()})


def _filter_within_distance(candidates: DataFrame, radius_km: float) -> DataFrame:
    """Keep pairs strictly under ``radius_km`` apart and add their squared ``chord``."""
    vector_cols = [prefix + axis for prefix in ("from_", "to_") for axis in AXES]
    with_chord = candidates.withColumn("chord", squared_chord("from_", "to_")).drop(
        "cell", *vector_cols
    )
    return with_chord.filter(F.col("chord") < km_to_chord(radius_km))


def _min_distance_km() -> Column:
    return chord_to_km(F.min("chord")).alias("min_km")


def _salted_points(points: DataFrame) -> DataFrame:
    return with_salt(points.select("user_id", *POSITION))


def _join_other_users(probes: DataFrame, points: DataFrame, grid: Grid) -> DataFrame:
    """Join probes to the points of other users (``other_id``) in the same cell."""
    other_points = _with_grid_cell(_salted_points(points), grid).withColumnRenamed(
        "user_id", "other_id"
    )
    owner_cols = ("user_id", "other_id")
    return tiled_join(
        probes.drop(*POSITION), other_points.drop(*POSITION), ["cell"], owner_cols
    )


def near_user_pairs(points: DataFrame, radius_km: float) -> DataFrame:
    """Return pairs of users with points strictly under ``radius_km`` apart, and their ``min_km``.

    ``points`` must be distinct, materialized rows of ``user_id, lat, lon``.
    """
    grid = Grid(radius_km)
    # Distance is symmetric, so it is enough to probe from the cell with the lower id.
    probes = (
        _explode_to_nearby_cells(
            _salted_points(points).withColumn("own_cell", grid.cell()), grid, radius_km
        )
        .filter("cell >= own_cell")
        .withColumn("own_cell", F.expr("cell = own_cell"))
    )
    candidates = _join_other_users(probes, points, grid).filter(
        "NOT own_cell OR user_id > other_id"
    )
    matches = _filter_within_distance(candidates, radius_km)
    return matches.groupBy(*canonical_pair("user_id", "other_id")).agg(
        _min_distance_km()
    )


def find_nearby_users(
    query_points: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Return ``user_id, other_id, min_km`` for users under ``radius_km`` from a user's query points."""
    grid = Grid(radius_km)
    candidates = _join_other_users(
        _explode_to_nearby_cells(_salted_points(query_points), grid, radius_km),
        points,
        grid,
    )
    return (
        _filter_within_distance(candidates, radius_km)
        .groupBy("user_id", "other_id")
        .agg(_min_distance_km())
    )


def points_around(points: DataFrame, focus: str, radius_km: float) -> DataFrame:
    """Return the points matching the ``focus`` predicate and at least all within ``radius_km`` of them."""
    grid = Grid(radius_km * _SPARSE_CELL)
    cells = materialize(
        grid.cells_in_reach(points.filter(focus), radius_km).select("cell").distinct()
    )
    return (
        points.withColumn("cell", grid.cell())
        .join(cells, "cell", "left_semi")
        .drop("cell")
    )


def near_member_pairs(
    points: DataFrame,
    memberships: DataFrame,
    radius_km: float,
    focus: str | None = None,
) -> DataFrame:
    """Like ``near_user_pairs``, for users with a common group. Adds the ``shared`` group count.

    ``memberships`` must be distinct, materialized (user, group) rows. The join is on cell and
    group, so co-located users with no common group produce no candidates. Candidates are matched on
    bounding boxes first, and their points are compared once, however many groups they share.

    A user's points near a cell are collected into one row, so the caller must exclude users with
    very many points. If the ``focus`` predicate is given, matches in which neither point satisfies
    it may be omitted.
    """
    user_cells = materialize(_group_points_by_cell(points, radius_km, focus))
    member_cells = user_cells.drop("pieces").join(
        memberships.toDF("user_id", "group_id"), "user_id"
    )
    candidates = (
        tiled_self_join(
            with_salt(member_cells, "user_id"), ["cell", "group_id"], "user_id"
        )
        .filter(
            F.expr("in_focus OR other_in_focus")
            & _boxes_within("box", "other_box", radius_km)
        )
        .select("user_id", "other_user_id", "cell")
    )
    chunks = user_cells.select("user_id", "cell", "pieces")
    point_pairs = (
        hash_repartition(candidates, *candidates.columns)
        .groupBy(candidates.columns)
        .count()
        .join(chunks, ["user_id", "cell"])
        .join(
            chunks.toDF("other_user_id", "cell", "other_pieces"),
            ["other_user_id", "cell"],
        )
        .selectExpr("*", "inline(pieces) AS (points, box)")
        .selectExpr("*", "inline(other_pieces) AS (other_points, other_box)")
        .filter(_boxes_within("box", "other_box", radius_km))
        .selectExpr("*", "inline(points) AS (from_spot, from_x, from_y, from_z)")
        .selectExpr("*", "inline(other_points) AS (to_spot, to_x, to_y, to_z)")
    )
    return (
        _filter_within_distance(point_pairs, radius_km)
        .groupBy(*canonical_pair("user_id", "other_user_id"))
        .agg(F.expr("max(count) AS shared"), _min_distance_km())
    )


def _group_points_by_cell(
    points: DataFrame, radius_km: float, focus: str | None
) -> DataFrame:
    """Group each user's points near a cell into spatial chunks (``pieces``) with a bounding ``box``."""

    def bounding_box_expr(points_col: str) -> str:
        bounds = (
            f"array_{bound}({points_col}.{a}) AS {bound}_{a}"
            for bound in ("min", "max")
            for a in AXES
        )
        return f"struct({', '.join(bounds)}) AS box"

    chunks_expr = f"""transform(
        sequence(1, size(points), {PIECE_POINTS}), first -> slice(points, first, {PIECE_POINTS})
    )"""
    indexed_points = points.withColumns(
        {**unit_vector(), "spot": Grid(radius_km).cell()}
    )
    # Both points of a match are within half the radius of the cell that contains their midpoint.
    return (
        Grid(radius_km * _SPARSE_CELL)
        .cells_in_reach(hash_repartition(indexed_points, "user_id"), radius_km / 2)
        .groupBy("user_id", "cell")
        .agg(
            F.expr("sort_array(collect_list(struct(spot, x, y, z))) AS points"),
            F.expr(f"bool_or({focus or 'true'}) AS in_focus"),
        )
        .withColumn(
            "pieces",
            F.expr(
                f"transform({chunks_expr}, s -> (s AS points, {bounding_box_expr('s')}))"
            ),
        )
        .selectExpr("*", bounding_box_expr("points"))
        .drop("points")
    )


def _boxes_within(left_box: str, right_box: str, radius_km: float) -> Column:
    """Check whether two unit-vector bounding boxes can contain points under ``radius_km`` apart."""
    gaps = (
        f"greatest({left_box}.min_{a} - {right_box}.max_{a}, {right_box}.min_{a} - {left_box}.max_{a}, 0)"
        for a in AXES
    )
    return F.expr(" + ".join(f"{gap} * {gap}" for gap in gaps)) < km_to_chord(radius_km)


def spatiotemporal_self_join(
    events: DataFrame,
    radius_km: float,
    max_minutes: int,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return pairs of distinct rows (``user_id, datetime, lat, lon``) close in space and time.

    The two rows have different users, match on ``extra_keys``, and are strictly under ``radius_km``
    and at most ``max_minutes`` apart. Each pair appears once: the later row's columns keep their
    names, and the earlier row's get the prefix ``earlier_``. Coordinates are dropped.
    """
    grid = Grid(radius_km * _SPARSE_CELL)
    slot_minutes = _SPARSE_CELL * max(max_minutes, 1)
    renames = {
        name: f"earlier_{name}"
        for name in events.columns
        if name not in (*extra_keys, "salt")
    }
    event_slot = slot_of("datetime", slot_minutes)
    first_slot = slot_of("datetime", slot_minutes, minutes_before=max_minutes)
    events = with_salt(events)
    slotted = events.withColumn("slot", F.explode(F.sequence(first_slot, event_slot)))
    later = _explode_to_nearby_cells(slotted, grid, radius_km).drop(*POSITION)
    earlier = _with_grid_cell(events.withColumn("slot", event_slot), grid)
    earlier = earlier.drop(*POSITION).withColumnsRenamed(renames)
    joined = tiled_join(
        later, earlier, ["cell", "slot", *extra_keys], ("user_id", "earlier_user_id")
    )
    ordered_pairs = joined.filter(
        "earlier_datetime < datetime OR (earlier_datetime = datetime AND earlier_user_id < user_id)"
    )
    return _filter_within_distance(ordered_pairs, radius_km).filter(
        F.col("datetime") - F.col("earlier_datetime") <= minutes(max_minutes)
    )


def sites_within(
    points: DataFrame, sites: DataFrame, radius_km: float, few: bool = False
) -> DataFrame:
    """Join each point to every site strictly under ``radius_km`` away, adding ``distance_km``.

    Both sides have ``lat`` and ``lon``; the result keeps the point's. The sites, normally the
    smaller side, are replicated to neighbouring cells. Set ``few`` only when the site count is
    known to be small: the sites are then broadcast to avoid shuffling the points.
    """
    grid = Grid(radius_km)
    point_cells = _with_grid_cell(with_salt(points), grid)
    site_cells = _explode_to_nearby_cells(with_salt(sites), grid, radius_km).drop(
        *POSITION
    )
    if few:
        joined = point_cells.join(F.broadcast(site_cells), "cell").drop("salt")
    else:
        joined = tiled_join(point_cells, site_cells, ["cell"])
    return (
        _filter_within_distance(joined, radius_km)
        .withColumn("distance_km", chord_to_km("chord"))
        .drop("chord")
    )


def nearest_sites(
    positions: DataFrame, sites: DataFrame, count: int = 1, max_km: float | None = None
) -> DataFrame:
    """Find the ``count`` nearest sites (``site_id, lat, lon``) for distinct ``lat, lon`` positions.

    Returns ``lat, lon, site_id, distance_km, rank``, ranked by distance in millimetres and then by
    id. If ``max_km`` is given, only sites strictly closer than that are considered.

    Where sites are dense, comparing all of them within the limit would be quadratic. The search
    then starts with a small radius, which resolves positions in dense areas, and expands for the
    rest.
    """
    # Among sites with identical coordinates, only the lowest ids can be selected.
    sites = materialize(top_per_group(sites, POSITION, ["site_id"], count).drop("rank"))
    unresolved = positions.select(POSITION)
    order_by = [km_to_millimetres("distance_km"), "site_id"]

    def find_nearest(radius_km: float) -> DataFrame:
        return top_per_group(
            sites_within(unresolved, sites, radius_km), POSITION, order_by, count
        )

    *smaller_radii, max_radius = _search_radii(
        sites, count, max_km or HALF_CIRCUMFERENCE_KM + 1
    )
    results = []
    for radius_km in smaller_radii:
        matches = materialize(find_nearest(radius_km))
        # Leave a margin: at millimetre precision, a site just outside the radius could still tie.
        resolved = matches.filter(
            f"rank = {count} AND distance_km < {radius_km - 2 / MM_PER_KM}D"
        )
        results.append(matches.join(resolved, POSITION, "left_semi"))
        unresolved = materialize(unresolved.join(resolved, POSITION, "left_anti"))
    return reduce(DataFrame.unionByName, results, find_nearest(max_radius))


def _search_radii(sites: DataFrame, count: int, max_km: float) -> list[float]:
    weighted_avg_count = "sum(double(count) * count) / sum(count)"
    is_too_dense = F.expr(
        f"max(count) > {CROWDED_SITES} OR {weighted_avg_count} > {_SITES_PER_ANSWER * count}"
    )
    radii = [max_km]
    while radii[0] / _RADIUS_STEP >= _SMALLEST_RADIUS_KM:
        if (
            not sites.groupBy(Grid(radii[0]).cell())
            .count()
            .agg(is_too_dense)
            .first()[0]
        ):
            break
        radii.insert(0, radii[0] / _RADIUS_STEP)
    return radii

"""Named queries over a snapshot directory for the marts, their components and maintenance jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.functions.columns import PAIR
from zonemarts.ingest.places import validate_place_lines, select_valid_places
from zonemarts.operators import stays, tracks
from zonemarts.operators.events import MESSAGE, REACTION, SUBSCRIPTION
from zonemarts.operators.friends import recommended_pairs
from zonemarts.plans import audit, backfill, erasure, incremental, publishing
from zonemarts.plans import friend_recommendations as friends
from zonemarts.plans import user_locations as users
from zonemarts.plans import zone_statistics as zones
from zonemarts.plans.late_refresh import DerivedTables
from zonemarts.plans.place_footfall import publish_footfall
from zonemarts.sources.event_log import write_log
from zonemarts.sources.scratch import new_scratch_path, scratch_scope
from zonemarts.sources.snapshot import NEXT_RUN_WINDOW, RUN_DATE, RUN_WINDOW, Snapshot


def _run_on_restored_log(snapshot: Snapshot, out_path: str) -> publishing.MartRun:
    input_paths = run_in_parallel(
        snapshot.spark,
        lambda: snapshot.restore_log(RUN_WINDOW),
        snapshot.restore_city_file,
    )
    return publishing.MartRun(RUN_WINDOW, *input_paths, out_path)


def _publish(snapshot: Snapshot, marts: Sequence[publishing.Mart]) -> str:
    out_path = new_scratch_path(snapshot.spark, "marts")
    with scratch_scope(snapshot.spark):
        publishing.publish_marts(
            snapshot.spark, _run_on_restored_log(snapshot, out_path), marts
        )
    return out_path


def _publish_from_text(snapshot: Snapshot, marts: Sequence[publishing.Mart]) -> str:
    """Write the raw deliveries to a separate date-partitioned log and publish the marts from it."""
    out_path = new_scratch_path(snapshot.spark, "marts")
    with scratch_scope(snapshot.spark):
        write_log(
            snapshot.landing, log_path := new_scratch_path(snapshot.spark, "text-log")
        )
        cities_path = snapshot.restore_city_file()
        run = publishing.MartRun(
            RUN_WINDOW, log_path, cities_path, out_path, as_text=True
        )
        publishing.publish_marts(snapshot.spark, run, marts)
    return out_path


def _run_on_whole_log(snapshot: Snapshot) -> publishing.MartRun:
    input_paths = run_in_parallel(
        snapshot.spark, snapshot.restore_log, snapshot.restore_city_file
    )
    return publishing.MartRun(
        RUN_WINDOW, *input_paths, new_scratch_path(snapshot.spark, "marts")
    )


def _publish_and_read(
    spark: SparkSession, data_dir: str, mart: publishing.Mart
) -> DataFrame:
    return mart.read(spark, _publish(Snapshot(spark, data_dir), [mart]), RUN_DATE)


def _load_incrementally(
    snapshot: Snapshot, table: incremental.IncrementalLogTable
) -> None:
    """Build the table as of the run date, and merge all later days into it as one batch."""
    with scratch_scope(snapshot.spark):
        log_path = snapshot.restore_log()
        for end_date in (RUN_DATE, dt.date.max):
            table.merge(log_path, snapshot.cities, end_date)


def user_locations_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user mart from daily partitions and the city file, and read it back."""
    return _publish_and_read(spark, data_dir, publishing.USER_LOCATIONS)


def zone_statistics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone mart from daily partitions and the city file, and read it back."""
    return _publish_and_read(spark, data_dir, publishing.ZONE_STATISTICS)


def friend_recommendations_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the friend mart from daily partitions and the city file, and read it back."""
    return _publish_and_read(spark, data_dir, publishing.FRIEND_RECOMMENDATIONS)


def zone_statistics_from_text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone mart from a log with string-typed IDs and timestamps, and read it back."""
    out_path = _publish_from_text(
        Snapshot(spark, data_dir), [publishing.ZONE_STATISTICS]
    )
    return publishing.ZONE_STATISTICS.read(spark, out_path, RUN_DATE)


def marts_from_text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three marts from a string-typed log, and join them into one row per user."""
    out_path = _publish_from_text(Snapshot(spark, data_dir), publishing.MARTS)
    return publishing.user_overview(spark, out_path, RUN_DATE)


def zone_statistics_instant_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone mart from events deduplicated by type and timestamp, and read it back."""
    return _publish_and_read(spark, data_dir, publishing.ZONE_STATISTICS_INSTANT)


def place_footfall_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish weekly visits, visitors and mean visit duration per place, and read them back."""
    snapshot = Snapshot(spark, data_dir)
    places = select_valid_places(validate_place_lines(snapshot.place_lines))
    return publish_footfall(snapshot.events, places, new_scratch_path(spark, "marts"))


def late_delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries received by the run date, then late ones, and count changes per batch."""
    snapshot = Snapshot(spark, data_dir)
    tables = DerivedTables(
        spark, _run_on_whole_log(snapshot), new_scratch_path(spark, "tables")
    )
    tables.refresh()
    is_on_time = F.col("arrived_at").cast("date") <= RUN_DATE
    on_time_changes = tables.take_in(snapshot.landing.filter(is_on_time)).selectExpr(
        "1 AS batch", "*"
    )
    late_changes = tables.take_in(snapshot.landing.filter(~is_on_time)).selectExpr(
        "2 AS batch", "*"
    )
    return on_time_changes.union(late_changes)


def dormant_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase dormant users from a copy of the log and its marts, and count the affected rows."""
    run = _run_on_whole_log(Snapshot(spark, data_dir))
    publishing.publish_marts(spark, run)
    return erasure.erase_dormant_users(spark, run, new_scratch_path(spark, "erasure"))


def refresh_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first mart, resume the same run for the others, and count the published rows."""
    out_path = new_scratch_path(spark, "marts")
    with scratch_scope(spark):
        run = _run_on_restored_log(Snapshot(spark, data_dir), out_path)
        publishing.publish_marts(spark, run, publishing.MARTS[:1], run_id="refresh")
        publishing.publish_marts(spark, run, publishing.MARTS, run_id="refresh")
    return publishing.published_counts(spark, out_path, RUN_DATE)


def city_overview_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three marts, and aggregate them into one summary row per city."""
    snapshot = Snapshot(spark, data_dir)
    return publishing.city_overview(
        snapshot.cities, _publish(snapshot, publishing.MARTS), RUN_DATE
    )


def mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three marts, run data quality checks and reconcile them with the log."""
    snapshot = Snapshot(spark, data_dir)
    return audit.audit_marts(
        snapshot.events_in(RUN_WINDOW), _publish(snapshot, publishing.MARTS), RUN_DATE
    )


def run_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run request's validation status, window, input size and missing day count."""
    snapshot = Snapshot(spark, data_dir)
    return backfill.request_windows(snapshot.run_requests, snapshot.events)


def zone_statistics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the zone mart for every requested run date, and read the runs back."""
    snapshot = Snapshot(spark, data_dir)
    out_path = new_scratch_path(spark, "marts")
    run_dates = backfill.backfill_zone_statistics(
        snapshot.run_requests, snapshot.events, snapshot.cities, out_path
    )
    return publishing.ZONE_STATISTICS.read_runs(spark, out_path, run_dates)


def user_locations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the user mart, merge the next week's run into it, and return the changes."""
    snapshot = Snapshot(spark, data_dir)
    table = incremental.UserLocationTable(
        spark, new_scratch_path(spark, "user-locations")
    )
    table.merge(
        users.user_locations(snapshot.events_in(RUN_WINDOW), snapshot.cities), RUN_DATE
    )
    next_run = users.user_locations(
        snapshot.events_in(NEXT_RUN_WINDOW), snapshot.cities
    )
    return table.merge(next_run, NEXT_RUN_WINDOW.last_day)


def friend_recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify how each recommendation changed between this run and the next week's."""
    snapshot = Snapshot(spark, data_dir)
    old_events = snapshot.events_in(RUN_WINDOW)
    new_events = snapshot.events_in(NEXT_RUN_WINDOW)
    return friends.recommendation_changes(old_events, new_events)


def zone_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the weekly zone counts as of the run date, and load later days incrementally."""
    snapshot = Snapshot(spark, data_dir)
    counts = incremental.ZoneCountTable(spark, new_scratch_path(spark, "zone-counts"))
    _load_incrementally(snapshot, counts)
    return counts.table.read()


def user_city_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each user's city history as of the run date, and load later days incrementally."""
    snapshot = Snapshot(spark, data_dir)
    history = incremental.CityHistoryTable(
        spark, new_scratch_path(spark, "city-history")
    )
    _load_incrementally(snapshot, history)
    return history.read()


def user_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user mart from the full log."""
    snapshot = Snapshot(spark, data_dir)
    return users.user_locations(snapshot.events, snapshot.cities)


def _current_cities(snapshot: Snapshot) -> DataFrame:
    last_seen = tracks.last_sighting(
        tracks.message_sightings(snapshot.events, snapshot.cities)
    )
    return users.current_cities(last_seen, snapshot.cities)


def act_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city of each user's latest message."""
    return _current_cities(Snapshot(spark, data_dir)).select("user_id", "act_city")


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each user's latest message in its city's time zone."""
    return _current_cities(Snapshot(spark, data_dir)).select("user_id", "local_time")


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home city and its qualifying date range for each user who has one."""
    snapshot = Snapshot(spark, data_dir)
    homes = stays.find_home_cities(
        tracks.message_track(snapshot.events, snapshot.cities)
    )
    with_city_names = snapshot.cities.named(homes, home_city="home_no")
    return with_city_names.select("user_id", "home_city", "first_day", "last_day")


def city_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's city visits with the arrival time and previous city."""
    snapshot = Snapshot(spark, data_dir)
    visits = tracks.visits(tracks.message_track(snapshot.events, snapshot.cities))
    with_city_names = snapshot.cities.named(
        visits, city="city_no", came_from="previous_no"
    )
    return with_city_names.selectExpr(
        "user_id", "datetime AS arrived_at", "city", "came_from"
    )


def travel_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities each user visited, in chronological order."""
    return user_locations(spark, data_dir).select("user_id", "travel_array")


def travel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's visits without collecting them into an array."""
    return (
        city_visits(spark, data_dir)
        .groupBy("user_id")
        .agg(F.count("*").alias("travel_count"))
    )


def zone_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart from the full log."""
    snapshot = Snapshot(spark, data_dir)
    return zones.zone_statistics(snapshot.events, snapshot.cities)


def zone_statistics_all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone counts for every city and period, zero-filled where there are no events."""
    snapshot = Snapshot(spark, data_dir)
    return zones.compute_zone_statistics(snapshot.events, snapshot.cities)


def zone_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event counted by the zone mart, with its period and city."""
    snapshot = Snapshot(spark, data_dir)
    with_city_names = snapshot.cities.named(
        zones.zone_events(snapshot.events, snapshot.cities)
    )
    return with_city_names.select("month", "week", "city", "event_type", "message_from")


def zone_events_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per type and timestamp, with its period and city."""
    snapshot = Snapshot(spark, data_dir)
    with_city_names = snapshot.cities.named(
        zones.deduplicate_events_by_timestamp(snapshot.events, snapshot.cities)
    )
    return with_city_names.select("month", "week", "city", "event_type", "datetime")


def zone_statistics_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart's event and sender counts after deduplicating by type and timestamp."""
    snapshot = Snapshot(spark, data_dir)
    return zones.instant_zone_statistics(snapshot.events, snapshot.cities)


def zone_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per city, week and month."""
    snapshot = Snapshot(spark, data_dir)
    return zones.type_counts(snapshot.events, snapshot.cities, MESSAGE)


def zone_reaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactions per city, week and month."""
    snapshot = Snapshot(spark, data_dir)
    return zones.type_counts(snapshot.events, snapshot.cities, REACTION)


def zone_subscription_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions per city, week and month."""
    snapshot = Snapshot(spark, data_dir)
    return zones.type_counts(snapshot.events, snapshot.cities, SUBSCRIPTION)


def zone_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct senders per city, week and month."""
    snapshot = Snapshot(spark, data_dir)
    return zones.sender_counts(snapshot.events, snapshot.cities)


def zone_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time senders per city, week and month."""
    snapshot = Snapshot(spark, data_dir)
    return zones.zone_registrations(snapshot.events, snapshot.cities)


def zone_counts_per_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zone events before and after deduplicating by type and timestamp."""
    snapshot = Snapshot(spark, data_dir)
    return zones.count_total_and_deduplicated_events(snapshot.events, snapshot.cities)


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the friend mart from the full log."""
    snapshot = Snapshot(spark, data_dir)
    return friends.friend_recommendations(snapshot.events, snapshot.cities)


def friend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user pairs that meet the recommendation criteria over the full log."""
    return recommended_pairs(Snapshot(spark, data_dir).events).select(PAIR)


def pair_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommended pair's zone and the UTC time of the event that determines it."""
    snapshot = Snapshot(spark, data_dir)
    return friends.zoned_recommendations(snapshot.events, snapshot.cities)

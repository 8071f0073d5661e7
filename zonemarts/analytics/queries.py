"""Named queries that run the analyses against a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.analytics import audiences, estimates, maps, mobility, nearness, network
from zonemarts.functions import columns
from zonemarts.ingest.places import validate_place_lines, select_valid_places
from zonemarts.operators import social
from zonemarts.sources.scratch import new_scratch_path
from zonemarts.sources.snapshot import RUN_DATE, Snapshot


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geolocated event with its nearest city, the distance to it and the local time."""
    snapshot = Snapshot(spark, data_dir)
    return maps.tag_events(snapshot.events, snapshot.cities)


def event_city_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each geolocated event to every city."""
    snapshot = Snapshot(spark, data_dir)
    return maps.city_distances(snapshot.events, snapshot.cities)


def city_radius_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users within 5, 25 and 100 km of each city's centre."""
    snapshot = Snapshot(spark, data_dir)
    return maps.radius_audience(snapshot.events, snapshot.cities)


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest small place within 5 km of each position in the event log."""
    snapshot = Snapshot(spark, data_dir)
    return maps.nearest_places(
        snapshot.events, select_valid_places(validate_place_lines(snapshot.place_lines))
    )


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users per grid cell at three zoom levels."""
    return maps.heatmap(Snapshot(spark, data_dir).events)


def activity_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense grid cells into hotspots, as candidates for new zones."""
    return maps.hotspots(Snapshot(spark, data_dir).events)


def fill_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events without valid coordinates, forward-filled with the user's last known city."""
    snapshot = Snapshot(spark, data_dir)
    return mobility.fill_missing_cities(snapshot.events, snapshot.cities)


def city_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive days on which a user sent messages from the same city."""
    snapshot = Snapshot(spark, data_dir)
    return mobility.city_day_runs(snapshot.events, snapshot.cities)


def distinct_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the distinct cities each user sent messages from, in first-visit order."""
    snapshot = Snapshot(spark, data_dir)
    return mobility.distinct_cities(snapshot.events, snapshot.cities)


def home_city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in a user's home city."""
    snapshot = Snapshot(spark, data_dir)
    return mobility.home_moves(snapshot.events, snapshot.cities)


def overnight_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top city by local nights spent, a home proxy for infrequent senders."""
    snapshot = Snapshot(spark, data_dir)
    return mobility.overnight_cities(snapshot.events, snapshot.cities)


def trips_from_base_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's trips away from their base city, with route and return time."""
    snapshot = Snapshot(spark, data_dir)
    return mobility.trips(snapshot.events, snapshot.cities)


def city_travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly moves and travellers between cities, with the median time gap."""
    snapshot = Snapshot(spark, data_dir)
    return mobility.travel_flows(snapshot.events, snapshot.cities)


def top_travel_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 three-stop routes by traveller count."""
    snapshot = Snapshot(spark, data_dir)
    return mobility.top_routes(snapshot.events, snapshot.cities)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive positions of a user that imply an impossible travel speed."""
    return mobility.detect_impossible_travel(Snapshot(spark, data_dir).events)


def user_mobility_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent position and their maximum and RMS distance from it."""
    return mobility.mobility_range(Snapshot(spark, data_dir).events)


def zone_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 31-day distinct sender counts for every city and day."""
    snapshot = Snapshot(spark, data_dir)
    return audiences.rolling_active_users(snapshot.events, snapshot.cities)


def zone_audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lost senders per city and week."""
    snapshot = Snapshot(spark, data_dir)
    return audiences.audience_growth(snapshot.events, snapshot.cities)


def zone_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sender retention for cohorts defined by registration city and week."""
    snapshot = Snapshot(spark, data_dir)
    return audiences.cohort_retention(snapshot.events, snapshot.cities)


def zone_local_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's activity by local weekday and hour."""
    snapshot = Snapshot(spark, data_dir)
    return audiences.local_hour_activity(snapshot.events, snapshot.cities)


def zone_residents_and_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's monthly senders as residents, visitors or users without a home city."""
    snapshot = Snapshot(spark, data_dir)
    return audiences.residents_and_visitors(snapshot.events, snapshot.cities)


def zone_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 channels by subscribers acquired in each city."""
    snapshot = Snapshot(spark, data_dir)
    return audiences.top_channels(snapshot.events, snapshot.cities)


def intercity_message_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by the sender's city and the recipient's last known city."""
    snapshot = Snapshot(spark, data_dir)
    return audiences.message_flows(snapshot.events, snapshot.cities)


def pairs_within_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs with any recorded positions within 1 km of each other."""
    return nearness.pairs_within(Snapshot(spark, data_dir).events)


def nearby_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs with events within 1 km and 30 minutes of each other."""
    return nearness.encounters(Snapshot(spark, data_dir).events)


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five nearest neighbours by last known position."""
    return nearness.nearest_neighbours(Snapshot(spark, data_dir).events)


def top_friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 friend recommendations for each user."""
    return nearness.top_recommendations(Snapshot(spark, data_dir).events)


def correspondent_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket pairs who have messaged by the distance between their most frequent positions."""
    return nearness.correspondent_distances(Snapshot(spark, data_dir).events)


def recommendation_radius_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs that pass each friend recommendation filter at four distance thresholds."""
    return nearness.radius_funnel(Snapshot(spark, data_dir).events)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how often nearby pairs with no prior messages connect, by shared channel count."""
    return nearness.backtest(Snapshot(spark, data_dir).events, RUN_DATE)


def canonical_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each direct message keyed by its canonical user pair, with direction and timestamp."""
    return social.direct_messages(Snapshot(spark, data_dir).events).select(
        *columns.canonical_pair("message_from", "message_to"),
        F.expr("message_from > message_to AS from_left"),
        "datetime",
    )


def messaged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user pair's message counts by direction and first and last message times."""
    return social.messaged_pairs(Snapshot(spark, data_dir).events)


def co_subscribed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs who share a channel, flagging those who never exchanged a message."""
    return network.co_subscribers(Snapshot(spark, data_dir).events)


def pairs_never_messaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs with positions within 1 km of each other who never exchanged a message."""
    events = Snapshot(spark, data_dir).events
    return social.never_messaged(
        nearness.pairs_within(events).select(columns.PAIR), events
    )


def friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs who have contacts in common but never exchanged a message."""
    return network.friends_of_friends(Snapshot(spark, data_dir).events)


def related_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top five related channels by subscriber Jaccard similarity."""
    return network.related_channels(Snapshot(spark, data_dir).events)


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient in the contact graph."""
    return network.contact_triangles(Snapshot(spark, data_dir).events)


def city_from_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a city for users with no geolocated events, based on their contacts' cities."""
    snapshot = Snapshot(spark, data_dir)
    return network.infer_cities_from_contacts(snapshot.events, snapshot.cities)


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the contact graph."""
    return network.contact_components(Snapshot(spark, data_dir).events)


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the contact graph."""
    return network.contact_communities(Snapshot(spark, data_dir).events)


def contact_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's k-core number in the contact graph."""
    return network.contact_cores(Snapshot(spark, data_dir).events)


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score user influence with PageRank over the sender-to-recipient graph."""
    return network.influence_rank(Snapshot(spark, data_dir).events)


def recommendation_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommended pair's shortest path length in the contact graph."""
    return network.recommendation_hops(Snapshot(spark, data_dir).events)


def channel_word_of_mouth_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contact graph hops from the largest channel's subscribers to each reachable user."""
    return network.hops_from_largest_channel(Snapshot(spark, data_dir).events)


def zone_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per city, week and month."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.estimate_zone_users(snapshot.events, snapshot.cities)


def rolling_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an audience sketch per city and day, and estimate rolling 31-day reach from them."""
    snapshot = Snapshot(spark, data_dir)
    sketch_table = estimates.ReachSketchTable(spark, new_scratch_path(spark, "reach"))
    sketch_table.add_days(snapshot.events, snapshot.cities)
    return sketch_table.reach()


def city_audience_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of cities."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.audience_overlap(snapshot.events, snapshot.cities)


def city_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the distance from each zone's events to its centre."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.distance_quantiles(snapshot.events, snapshot.cities)


def heavy_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that send a large share of each week's messages."""
    return estimates.heavy_hitter_senders(Snapshot(spark, data_dir).events)


def similar_subscribers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with nearly identical channel subscriptions."""
    return estimates.similar_subscribers(Snapshot(spark, data_dir).events)

"""Registry of the analyses and streaming jobs available from the CLI, keyed by name."""

from __future__ import annotations

from zonemarts.analytics import audiences, estimates, maps, mobility, nearness, network
from zonemarts.ingest import reports
from zonemarts.models import channels, churn, clusters, forecast, links, next_city
from zonemarts.operators import social
from zonemarts.plans import zone_statistics
from zonemarts.streaming import landing, pairs, users, zones

# Analyses that take the events DataFrame.
EVENT_ANALYSES = {
    "activity_heatmap": maps.heatmap,
    "activity_hotspots": maps.hotspots,
    "channel_recommendations": channels.suggest_channels,
    "channel_word_of_mouth_reach": network.hops_from_largest_channel,
    "co_subscribed_pairs": network.co_subscribers,
    "contact_communities": network.contact_communities,
    "contact_components": network.contact_components,
    "contact_core_numbers": network.contact_cores,
    "contact_triangles": network.contact_triangles,
    "correspondent_distances": nearness.correspondent_distances,
    "event_quality_report": reports.event_quality,
    "friends_of_friends": network.friends_of_friends,
    "heavy_senders_approx": estimates.heavy_hitter_senders,
    "impossible_travel": mobility.detect_impossible_travel,
    "messaged_pairs": social.messaged_pairs,
    "nearby_encounters": nearness.encounters,
    "nearest_users": nearness.nearest_neighbours,
    "pairs_within_km": nearness.pairs_within,
    "recommendation_hops": network.recommendation_hops,
    "recommendation_radius_funnel": nearness.radius_funnel,
    "related_channels": network.related_channels,
    "similar_subscribers_approx": estimates.similar_subscribers,
    "top_friend_recommendations": nearness.top_recommendations,
    "user_influence_rank": network.influence_rank,
    "user_mobility_range": mobility.mobility_range,
}

# Analyses that take the events DataFrame and the city index.
CITY_ANALYSES = {
    "audience_segments": clusters.segment_users,
    "city_audience_overlap_approx": estimates.audience_overlap,
    "city_day_runs": mobility.city_day_runs,
    "city_distance_quantiles": estimates.distance_quantiles,
    "city_from_contacts": network.infer_cities_from_contacts,
    "city_radius_audience": maps.radius_audience,
    "city_travel_flows": mobility.travel_flows,
    "distinct_city_count": mobility.distinct_cities,
    "event_city_distance": maps.city_distances,
    "fill_missing_city": mobility.fill_missing_cities,
    "home_city_moves": mobility.home_moves,
    "intercity_message_flows": audiences.message_flows,
    "learned_zone_centres": clusters.fit_centres,
    "nearest_city": maps.tag_events,
    "overnight_city": mobility.overnight_cities,
    "top_travel_routes": mobility.top_routes,
    "trips_from_base_city": mobility.trips,
    "zone_audience_growth": audiences.audience_growth,
    "zone_cohort_retention": audiences.cohort_retention,
    "zone_counts_per_instant": zone_statistics.count_total_and_deduplicated_events,
    "zone_local_hour_activity": audiences.local_hour_activity,
    "zone_registrations": zone_statistics.zone_registrations,
    "zone_residents_and_visitors": audiences.residents_and_visitors,
    "zone_rolling_active_users": audiences.rolling_active_users,
    "zone_statistics_all_zones": zone_statistics.compute_zone_statistics,
    "zone_statistics_instant": zone_statistics.instant_zone_statistics,
    "zone_top_channels": audiences.top_channels,
    "zone_users_approx": estimates.estimate_zone_users,
}

# Predictions that take the events DataFrame and an inclusive training cutoff date.
EVENT_PREDICTIONS = {
    "friend_link_prediction": links.contact_scores,
    "recommendation_backtest": nearness.backtest,
    "user_churn_prediction": churn.churn_scores,
}

# Predictions that take the events DataFrame, the city index and an inclusive training cutoff date.
CITY_PREDICTIONS = {
    "next_city_prediction": next_city.next_cities,
    "zone_message_forecast": forecast.forecast_messages,
}

# Streaming jobs constructed with a SparkSession and a dedicated directory.
EVENT_STREAMS = {
    "friend_recommendations": pairs.FriendRecommendations,
    "landing_ingest": landing.LandingIngest,
    "nearby_subscribers": pairs.NearbySubscribers,
    "user_sessions": users.UserSessions,
}

# Streaming jobs constructed with a SparkSession, a dedicated directory and the city index.
CITY_STREAMS = {
    "city_arrivals": users.CityArrivals,
    "current_city": users.CurrentCity,
    "home_city": users.HomeCity,
    "registrations": users.Registrations,
    "zone_sliding_load": zones.SlidingLoad,
    "zone_statistics": zones.ZoneStatistics,
}

"""Channel and contact graph analyses. Contacts are users who have both messaged each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.functions.columns import PAIR
from zonemarts.operators import graph_groups, graph_walks, social
from zonemarts.operators.events import key_by_user
from zonemarts.operators.friends import recommended_pairs
from zonemarts.operators.item_sets import overlapping_pairs
from zonemarts.operators.joins import skew_lookup_join
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.operators.similarity import related_items
from zonemarts.sources.scratch import materialize, materialize_all


def _materialize_contacts(events: DataFrame) -> DataFrame:
    return materialize(social.contacts(events))


def co_subscribers(events: DataFrame) -> DataFrame:
    """Return all co-subscriber pairs with their shared channel count and ``never_messaged`` flag.

    The output is quadratic in the size of the largest channel. The friend mart does not use it.
    """
    pairs = overlapping_pairs(
        materialize(social.subscriptions(events)), "shared_channels"
    )
    flagged_pairs = social.with_messaged(pairs, events, "wrote")
    return flagged_pairs.selectExpr(*pairs.columns, "NOT wrote AS never_messaged")


def friends_of_friends(events: DataFrame) -> DataFrame:
    """Compute common contact counts and Jaccard similarity for pairs who never messaged."""
    edges = _materialize_contacts(events)
    degrees = materialize(graph_walks.degrees(edges))
    return (
        social.never_messaged(overlapping_pairs(edges, "common_contacts"), events)
        .join(degrees.toDF("user_left", "left_size"), "user_left")
        .join(degrees.toDF("user_right", "right_size"), "user_right")
        .selectExpr(
            *PAIR,
            "common_contacts",
            "common_contacts / (left_size + right_size - common_contacts) AS jaccard",
        )
    )


def related_channels(events: DataFrame, count: int = 5) -> DataFrame:
    """Return each channel's top ``count`` related channels by subscriber Jaccard similarity."""
    return related_items(social.subscriptions(events), count).selectExpr(
        "item AS channel_id",
        "rank AS related_rank",
        "other AS related_id",
        "shared AS shared_users",
        "jaccard",
    )


def contact_triangles(events: DataFrame) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient in the contact graph."""
    return graph_walks.triangle_counts(_materialize_contacts(events)).selectExpr(
        "node AS user_id",
        "degree AS contacts",
        "triangles",
        "try_divide(2 * triangles, double(degree) * (degree - 1)) AS clustering",
    )


def contact_components(events: DataFrame) -> DataFrame:
    """Find the contact graph's connected components, each labelled with its lowest user id."""
    components = graph_groups.connected_components(social.contacts(events))
    return components.toDF("user_id", "component_id", "component_size")


def contact_communities(events: DataFrame) -> DataFrame:
    """Detect communities in the contact graph, each labelled with its lowest user id."""
    communities = graph_groups.communities(social.contacts(events))
    return communities.toDF("user_id", "community_id", "community_size")


def contact_cores(events: DataFrame) -> DataFrame:
    """Compute each user's core number: the largest k for which the user belongs to a k-core."""
    cores = graph_walks.core_numbers(_materialize_contacts(events))
    return cores.toDF("user_id", "contacts", "core_number")


def influence_rank(events: DataFrame, steps: int = 20) -> DataFrame:
    """Compute PageRank over the directed sender-to-recipient graph."""
    ranks = graph_walks.page_rank(social.message_links(events), steps)
    return ranks.withColumnRenamed("node", "user_id")


def recommendation_hops(events: DataFrame, max_hops: int = 4) -> DataFrame:
    """Return each recommended pair's shortest contact path length, or null beyond ``max_hops``."""
    pairs, edges = run_in_parallel(
        events.sparkSession,
        lambda: recommended_pairs(events),
        lambda: _materialize_contacts(events),
    )
    return graph_walks.pair_hops(pairs, edges, max_hops)


def hops_from_largest_channel(events: DataFrame) -> DataFrame:
    """Count contact graph hops from the largest channel's subscribers to each reachable user."""
    subscriptions = materialize(social.subscriptions(events))
    channel_sizes = subscriptions.groupBy("channel_id").count()
    largest_channel = channel_sizes.orderBy(F.desc("count"), "channel_id").first()
    channel_id = F.lit(largest_channel.channel_id if largest_channel else None).cast(
        "long"
    )
    subscribers = subscriptions.filter(F.col("channel_id") == channel_id).select(
        "user_id"
    )
    reachable_users = graph_walks.nearest_source(
        _materialize_contacts(events), subscribers
    )
    return reachable_users.withColumn("channel_id", channel_id).selectExpr(
        "node AS user_id", "channel_id", "hops", "source AS via_subscriber"
    )


def infer_cities_from_contacts(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Infer a ``city`` by label propagation for users with contacts but no geolocated events.

    Geolocated users are seeded with the city where they appear on the most partition dates. In
    each round, unlabelled users take the most frequent city among their labelled contacts, and
    ``votes`` holds that frequency. Ties go to the lowest city id. Unreachable users get nulls.
    """
    city_days = cities.tag(key_by_user(events)).groupBy("user_id", "city_no")
    city_days = city_days.agg(F.count_distinct("date").alias("days"))
    top_cities = city_days.groupBy("user_id").agg(
        F.expr("min(struct(-days, city_no)).city_no")
    )
    edges, seeds = materialize_all(
        social.contacts(events), top_cities.toDF("node", "label")
    )
    unlabelled = graph_walks.degrees(edges).join(
        seeds, F.expr("src = node"), "left_anti"
    )
    unlabelled = materialize(unlabelled)
    out_edges = skew_lookup_join(
        edges, unlabelled, "src", F.col("degree") > graph_walks.HUB_DEGREE
    )
    in_edges = materialize(out_edges.selectExpr("dst AS src", "src AS dst"))
    inferred = cities.named(
        graph_walks.propagate_labels(in_edges, seeds).filter("hops > 0"), city="label"
    )
    return unlabelled.join(inferred, F.expr("src = node"), "left").selectExpr(
        "src AS user_id", "city", "hops AS round_no", "votes"
    )

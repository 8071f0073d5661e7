"""Named queries that run the models on a snapshot directory, predicting as of the run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonemarts.models import channels, churn, clusters, forecast, links, next_city
from zonemarts.sources.snapshot import RUN_DATE, Snapshot


def friend_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recommended pairs by how likely they are to start messaging."""
    return links.contact_scores(Snapshot(spark, data_dir).events, RUN_DATE)


def channel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new channels for each subscriber."""
    return channels.suggest_channels(Snapshot(spark, data_dir).history)


def next_city_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the city that each user is most likely to visit next."""
    snapshot = Snapshot(spark, data_dir)
    return next_city.next_cities(snapshot.events, snapshot.cities, RUN_DATE)


def user_churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each user active in the run window then goes two weeks inactive."""
    return churn.churn_scores(Snapshot(spark, data_dir).events, RUN_DATE)


def zone_message_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily message counts per city for the next two weeks."""
    snapshot = Snapshot(spark, data_dir)
    return forecast.forecast_messages(snapshot.events, snapshot.cities, RUN_DATE)


def learned_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit zone centres to the observed event locations."""
    snapshot = Snapshot(spark, data_dir)
    return clusters.fit_centres(snapshot.events, snapshot.cities)


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by activity and travel."""
    snapshot = Snapshot(spark, data_dir)
    return clusters.segment_users(snapshot.events, snapshot.cities)

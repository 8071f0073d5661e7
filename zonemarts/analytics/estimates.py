"""Approximate aggregations using mergeable sketches.

Each task shuffles one small sketch per group instead of individual user IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemarts.functions.columns import span
from zonemarts.functions.times import period_of, week_of
from zonemarts.operators.events import key_by_user, partition_date_range, sent_messages
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.operators.similarity import similar_owners
from zonemarts.operators.social import subscriptions
from zonemarts.sources.scratch import materialize
from zonemarts.sources.tables import VersionedTable

ALL_CITIES = "(all)"

# 2**14 registers (HLL) or entries (theta) give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def _theta_sketch() -> Column:
    return F.theta_sketch_agg("user_id", SKETCH_BITS)


def estimate_zone_users(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Return exact message counts and approximate distinct senders per city and week.

    Monthly estimates merge the weekly sketches. Theta sketches retain the smallest hashes, so
    duplicates and row order do not affect the result.
    """
    weekly_sketches = (
        cities.tag(sent_messages(events))
        .groupBy(*period_of(), "city_no")
        .agg(F.count("*").alias("messages"), _theta_sketch().alias("senders"))
    )
    monthly_sketch = F.theta_union_agg("senders", SKETCH_BITS).over(
        Window.partitionBy("month", "city_no")
    )
    return cities.named(weekly_sketches).select(
        "month",
        "week",
        "city",
        F.col("messages").alias("week_message"),
        F.theta_sketch_estimate("senders").alias("week_user"),
        F.theta_sketch_estimate(monthly_sketch).alias("month_user"),
    )


class ReachSketchTable:
    """A table of HLL audience sketches, one of at most 16 KB per city and partition date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, "date date, city string, audience binary"
        )

    def add_days(self, events: DataFrame, cities: CityIndex) -> None:
        """Upsert daily sketches. ``events`` must cover a contiguous range of full partitions."""
        audience_sketch = F.hll_sketch_agg("user_id", SKETCH_BITS).alias("audience")
        sketches = (
            cities.tag(key_by_user(events))
            .groupBy("date", "city_no")
            .agg(audience_sketch)
        )
        date_spine = cities.for_each(partition_date_range(events, "date"))
        daily_sketches = cities.named(
            date_spine.join(sketches, ["date", "city_no"], "left")
        )
        batch_id = max(self.table.batches(), default=0) + 1
        updates = materialize(daily_sketches.drop("city_no"))
        unchanged = self.table.read().join(updates, ["date", "city"], "left_anti")
        self.table.replace(unchanged.unionByName(updates), batch_id)

    def reach(self, depth: int = 31) -> DataFrame:
        """Estimate distinct users over a trailing ``depth``-day window, per city and overall."""
        sketches = self.table.read()
        daily_sketches = (
            sketches.withColumn("city", F.explode(F.array("city", F.lit(ALL_CITIES))))
            .groupBy("date", "city")
            .agg(
                F.when(F.count("audience") > 0, F.hll_union_agg("audience")).alias(
                    "audience"
                )
            )
        )
        max_date = sketches.select(F.max("date")).scalar()
        return (
            daily_sketches.selectExpr(
                "*", f"explode(sequence(date, date + {depth - 1})) AS run_date"
            )
            .filter(F.col("run_date") <= max_date)
            .groupBy("run_date", "city")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("reach"))
            .fillna(0)
        )


def audience_overlap(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Estimate audience union and intersection sizes for each city pair using theta sketches."""
    tagged_events = cities.tag(key_by_user(events))
    sketches = materialize(
        tagged_events.groupBy("city_no").agg(_theta_sketch().alias("a"))
    )
    higher_city_numbers = span(F.col("city_no") + 1, F.lit(cities.count))
    pairs = sketches.withColumn("other_no", F.explode(higher_city_numbers)).join(
        sketches.toDF("other_no", "b").hint("merge"), "other_no"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return cities.named(pairs, city_a="city_no", city_b="other_no").select(
        "city_a",
        "city_b",
        union_size.alias("either_users"),
        F.least(intersection_size, union_size).alias("both_users"),
    )


def distance_quantiles(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Return the approximate p50, p90, p99 and exact maximum event distance to each city centre."""
    city_stats = (
        cities.tag(events)
        .groupBy("city_no")
        .agg(
            F.count("*").alias("event_rows"),
            F.percentile_approx(
                "distance_km", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("km"),
            F.max("distance_km").alias("max_km"),
        )
    )
    return cities.named(city_stats).selectExpr(
        "city",
        "event_rows",
        "km[0] AS p50_km",
        "km[1] AS p90_km",
        "km[2] AS p99_km",
        "max_km",
    )


def heavy_hitter_senders(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all senders with at least ``share`` of a week's messages, and none below half that.

    The frequent-items sketch is sized for an error below ``share / 10``, and the filter threshold
    is the midpoint of the two bounds.
    """
    top_k = round(2 / share)
    max_items_tracked = round(40 / share)
    weekly_top_senders = (
        sent_messages(events)
        .groupBy(week_of().alias("week"))
        .agg(
            F.expr(f"approx_top_k(user_id, {top_k}, {max_items_tracked}) AS top"),
            F.count("*").alias("total"),
        )
    )
    return (
        weekly_top_senders.selectExpr("week", "inline(top)", "total")
        .filter(F.col("count") >= 0.75 * share * F.col("total"))
        .toDF("week", "user_id", "messages", "week_messages")
    )


def similar_subscribers(events: DataFrame) -> DataFrame:
    """Use hashing to pair users who have three or more channels and share at least half of them."""
    return similar_owners(subscriptions(events)).withColumnRenamed(
        "shared", "shared_channels"
    )

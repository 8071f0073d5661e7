"""Restate stored tables after a change to the city list.

Adding or moving a city reassigns events from its neighbours, which can change visits, home cities
and local times anywhere. The tables do not store coordinates, so they are rebuilt from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.plans.incremental import CityHistoryTable
from zonemarts.plans.publishing import MartRun, city_overview, publish_marts
from zonemarts.sources import files
from zonemarts.sources.cities import read_cities

CITY_METRICS = ["current_users", "home_users", "messages", "recommendations", "periods"]


def city_changes(old_cities: DataFrame, new_cities: DataFrame) -> DataFrame:
    """Return ``city_id, city, change`` for each ID in either list, using its latest name.

    ``change`` is the first match among ``added``, ``removed``, ``moved``, ``renamed``,
    ``new_timezone`` and ``same``.
    """
    change_expr = """
        CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
             WHEN was.lat_geo <> now.lat_geo OR was.lon_geo <> now.lon_geo THEN 'moved'
             WHEN was.city <> now.city THEN 'renamed'
             WHEN was.timezone <> now.timezone THEN 'new_timezone' ELSE 'same' END AS change
    """
    return (
        old_cities.selectExpr("id AS city_id", "struct(*) AS was")
        .join(
            new_cities.selectExpr("id AS city_id", "struct(*) AS now"),
            "city_id",
            "full",
        )
        .selectExpr("city_id", "coalesce(now.city, was.city) AS city", change_expr)
    )


def restate(
    run: MartRun, old_cities_path: str, history: CityHistoryTable, report_path: str
) -> DataFrame:
    """Rebuild a published run and the city history using the new city list from ``run``.

    Returns ``city_changes`` with before and after values for ``CITY_METRICS``, as written to
    ``report_path/effect``. Baseline metrics are saved to ``report_path/before`` ahead of any
    overwrite, so a rerun produces the same report, even after an interruption. Use a separate
    ``report_path`` for each restatement.
    """
    spark = history.spark
    old_cities = read_cities(spark, old_cities_path)
    new_cities = read_cities(spark, run.cities_path)
    before_path = f"{report_path}/before"
    effect_path = f"{report_path}/effect"
    if not files.is_complete(spark, before_path):
        files.write_folder(
            _compute_city_metrics(old_cities, run, history, "before"), before_path
        )
    run_in_parallel(
        spark,
        lambda: publish_marts(spark, run),
        lambda: history.restate(run.events_path, new_cities),
    )
    metric_cols = [
        f"{name}_{suffix}" for name in CITY_METRICS for suffix in ("before", "after")
    ]
    report = (
        city_changes(old_cities, new_cities)
        .join(spark.read.parquet(before_path), "city_id", "left")
        .join(
            _compute_city_metrics(new_cities, run, history, "after"), "city_id", "left"
        )
        .select("city_id", "city", "change", *metric_cols)
    )
    files.write_folder(report.fillna(0), effect_path)
    return spark.read.parquet(effect_path)


def _compute_city_metrics(
    cities: DataFrame, run: MartRun, history: CityHistoryTable, suffix: str
) -> DataFrame:
    """Compute per-city metrics from the stored tables, which must be built with ``cities``."""
    period_counts = history.read().groupBy("city").agg(F.count("*").alias("periods"))
    return (
        city_overview(CityIndex(cities), run.out_path, run.window.last_day)
        .join(period_counts, "city", "left")
        .join(cities, "city")
        .selectExpr(
            "id AS city_id", *(f"{name} AS {name}_{suffix}" for name in CITY_METRICS)
        )
    )

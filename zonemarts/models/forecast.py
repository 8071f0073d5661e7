"""Forecast daily message counts per city.

Weekly seasonality and trend are estimated across all cities. Each city's level is an exponentially
weighted mean of its daily counts, which the forecast blends with its latest count on the same
weekday. The half-life and blend weight are selected by backtesting on the last two weeks.
"""

from __future__ import annotations

import datetime as dt
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.operators.events import MESSAGE, filter_partitions_until, is_type
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.sources.scratch import materialize

_HALF_LIVES = [2.0, 4.0, 8.0]
_LAST_WEEK_WEIGHTS = [0.2, 0.5, 0.8]
_BACKTEST_LAGS = [7, 14]
# The historical daily growth rate is damped and capped before it is extrapolated.
_GROWTH_DAMPING, _MAX_DAILY_GROWTH = 0.5, 0.02


def _daily_series(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Return a daily ``city_no, date, messages`` series for cities with at least one message.

    A partition that follows missing dates holds their rows, so its count is spread over the gap.
    """
    counts = (
        cities.tag(events.filter(is_type(MESSAGE))).groupBy("city_no", "date").count()
    )
    counts = materialize(counts)
    period_start = F.date_add(F.lag("date").over(Window.orderBy("date")), 1)
    days = (
        counts.select("date")
        .distinct()
        .withColumn("first", F.coalesce(period_start, "date"))
    )
    return (
        cities.for_each(days)
        .join(counts, "city_no", "left_semi")
        .join(counts, ["city_no", "date"], "left")
        .selectExpr(
            "city_no",
            "coalesce(count, 0) / (datediff(date, first) + 1) AS messages",
            "explode(sequence(first, date)) AS date",
        )
    )


def _seasonal_factor(series: DataFrame, cutoff: dt.date) -> Column:
    """Return the weekday and trend factor of ``date``, relative to an average day at the cutoff."""
    totals = series.groupBy("date").agg(F.sum("messages").alias("total"))
    weekday_stats = (
        totals.groupBy(F.weekday("date").alias("weekday"))
        .agg(
            F.expr("avg(total) AS mean"),
            F.expr("regr_slope(log(total), unix_date(date)) AS slope"),
        )
        .collect()
    )
    means = {row.weekday: row.mean for row in weekday_stats}
    factors = [
        means[day] / fmean(means.values()) if day in means else 1.0 for day in range(7)
    ]
    growth = _GROWTH_DAMPING * fmean(
        [row.slope for row in weekday_stats if row.slope] or [0]
    )
    growth = min(max(growth, -_MAX_DAILY_GROWTH), _MAX_DAILY_GROWTH)
    trend = F.exp(growth * F.datediff("date", F.lit(cutoff)))
    return F.get(F.lit(factors), F.weekday("date")) * trend


def _candidate_forecasts(series: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """Compute a ``forecast`` per half-life and blend, from the cutoff and each backtest origin."""
    seasonality = _seasonal_factor(series, cutoff)
    origins = [cutoff - dt.timedelta(days=lag) for lag in (0, *_BACKTEST_LAGS)]
    history = series.withColumn("origin", F.explode(F.lit(origins))).filter(
        "date <= origin"
    )
    weight = F.expr("pow(0.5, datediff(origin, date) / half_life)")
    level = F.try_divide(F.sum(weight * F.col("messages")), F.sum(weight * seasonality))
    last_week = history.groupBy(
        "city_no", "origin", F.weekday("date").alias("weekday")
    ).agg(F.max_by("messages", "date").alias("last"))
    return (
        history.withColumn("half_life", F.explode(F.lit(_HALF_LIVES)))
        .groupBy("city_no", "origin", "half_life")
        .agg(F.coalesce(level, F.lit(0.0)).alias("level"))
        .selectExpr("*", f"explode(sequence(origin + 1, origin + {days})) AS date")
        .withColumns(
            {"smooth": F.col("level") * seasonality, "weekday": F.weekday("date")}
        )
        .join(last_week, ["city_no", "origin", "weekday"], "left")
        .withColumn("blend", F.explode(F.lit(_LAST_WEEK_WEIGHTS)))
        .withColumn(
            "forecast", F.expr("(1 - blend) * smooth + blend * coalesce(last, smooth)")
        )
    )


def forecast_messages(
    events: DataFrame, cities: CityIndex, cutoff: dt.date, days: int = 14
) -> DataFrame:
    """Return ``city, day, forecast`` for partition dates after ``cutoff``, using data up to it."""
    series = materialize(_daily_series(filter_partitions_until(events, cutoff), cities))
    candidates = materialize(_candidate_forecasts(series, cutoff, days))
    errors = (
        candidates.join(series, ["city_no", "date"])
        .groupBy("half_life", "blend")
        .agg(F.expr("sum(abs(forecast - messages)) AS error"))
    )
    best_params = errors.orderBy("error", "half_life", "blend").drop("error").first()
    half_life, blend = best_params or (_HALF_LIVES[0], _LAST_WEEK_WEIGHTS[0])
    best_forecast = candidates.filter(
        (F.col("origin") == cutoff)
        & (F.col("half_life") == half_life)
        & (F.col("blend") == blend)
    )
    return cities.named(best_forecast).selectExpr("city", "date AS day", "forecast")

"""Forecast each station's daily workload for staff planning."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Grossing, processing, sectioning, staining and scanning.
FORECAST_STATIONS = ("934", "FREM", "SECT", "FARG", "SKAN")

# Use a long half-life for the weekly weights so that low summer volume does not dominate the forecast.
HALF_LIFE_WEEKS = 26
WEEKLY_DECAY = 0.5 ** (1 / HALF_LIFE_WEEKS)


def forecast(
    events: DataFrame,
    start_date: date,
    days: int,
    stations: Sequence[str] = FORECAST_STATIONS,
) -> DataFrame:
    """Return daily ``actual`` and ``forecast`` audit row counts per station for ``days`` days from ``start_date``.

    The forecast is an exponentially weighted mean over the same weekday in all weeks from the
    station's first event up to ``start_date``. Days without events count as zero.
    """
    day, weekday = F.col("day"), F.pmod("day", 7)
    station_window = Window.partitionBy("eventcategory")
    weekday_window = Window.partitionBy("eventcategory", weekday)

    weight = F.when(day < 0, F.pow(WEEKLY_DECAY, F.floor((-day - 1) / 7))).otherwise(0)
    weighted_load = F.sum(weight * F.col("actual")).over(weekday_window)
    # Past days without events have no row, so compute the total weight as a geometric series.
    past_weeks = F.floor((weekday - F.min("day").over(station_window)) / 7)
    total_weight = (1 - F.pow(WEEKLY_DECAY, past_weeks)) / (1 - WEEKLY_DECAY)
    return (
        _count_daily_events(events, start_date, days, stations)
        .withColumn(
            "forecast",
            F.coalesce(F.try_divide(weighted_load, total_weight), F.lit(0.0)),
        )
        .filter(day >= 0)
        .select(
            "eventcategory",
            F.date_add(F.lit(start_date), day).alias("work_date"),
            "actual",
            "forecast",
        )
    )


def _count_daily_events(
    events: DataFrame, start_date: date, days: int, stations: Sequence[str]
) -> DataFrame:
    """Count events per station and ``day`` offset from ``start_date``, zero-filling the forecast horizon."""
    observed = events.filter(F.col("eventcategory").isin(list(stations))).select(
        "eventcategory",
        F.datediff("eventdate", F.lit(start_date)).alias("day"),
        F.lit(1).alias("load"),
    )
    horizon = events.sparkSession.range(0, days, 1, 1).select(
        F.explode(F.lit(list(stations))).alias("eventcategory"),
        F.col("id").cast("int").alias("day"),
        F.lit(0).alias("load"),
    )
    loads = observed.filter(F.col("day") < days).unionByName(horizon)
    return loads.groupBy("eventcategory", "day").agg(F.sum("load").alias("actual"))

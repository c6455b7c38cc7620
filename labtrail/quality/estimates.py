"""Measure the accuracy of estimated timestamps against recorded ones, where available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.functions.times import MINUTE_US, seconds_between
from labtrail.operators.sequences import as_of_join
from labtrail.rules import processing, sectioning


def compute_sectioning_errors(events: DataFrame) -> DataFrame:
    """Compute the start time error (estimated minus recorded) per technician, over blocks that have both."""
    estimated = sectioning.estimate_stop_intervals(events).select(
        "username", "tokenid", "route", "begins_at"
    )
    recorded = events.filter(sectioning.STARTED).selectExpr(
        "username", "tokenid", "happened_at AS recorded_at"
    )
    return (
        estimated.unionByName(recorded, allowMissingColumns=True)
        .filter("username IS NOT NULL AND tokenid IS NOT NULL")
        .groupBy("username", "tokenid")
        .agg(
            F.expr("max(route) AS route"),
            seconds_between("min(recorded_at)", "min(begins_at)").alias("error"),
        )
        .filter("error IS NOT NULL")
        .groupBy("username", "route")
        .agg(
            F.expr("count(*) AS blocks"),
            F.expr("avg(error) AS mean_error_s"),
            F.expr("avg(abs(error)) AS mean_abs_error_s"),
        )
    )


def compute_processing_overruns(events: DataFrame) -> DataFrame:
    """Compute overruns per planned duration: the first recorded stop after each start minus the computed end."""
    join_keys = ["requisitionid", "tokenid"]
    stops = events.filter(processing.STOPPED).selectExpr(
        *join_keys, "happened_at AS stopped_at"
    )
    return (
        as_of_join(
            processing.runs(events).dropna(),
            stops,
            join_keys,
            "started_at",
            "stopped_at",
            forward=True,
        )
        .withColumn("overrun", seconds_between("ends_at", "stopped_at"))
        .groupBy(
            F.expr(
                f"(unix_micros(ends_at) - unix_micros(started_at)) div {MINUTE_US} AS planned_minutes"
            )
        )
        .agg(
            F.expr("count(*) AS blocks"),
            F.expr("count(overrun) AS stopped"),
            F.expr("avg(overrun) AS mean_overrun_s"),
            F.expr("max(overrun) AS max_overrun_s"),
        )
    )

"""Staff shifts inferred from the audit trail."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.functions.times import MINUTE_US, hours_between
from labtrail.operators.sessions import (
    assign_session_numbers,
    aggregate_time_buckets,
    with_time_bucket,
)


def infer_shifts(events: DataFrame, rest: timedelta = timedelta(hours=6)) -> DataFrame:
    """Sessionize each user's events across all stations into shifts, splitting on gaps longer than ``rest``.

    The result provides work calendars for simulation or staff planning. ``busy_minutes`` counts
    one-minute buckets with at least one event. A shift that never ends indicates a machine account.
    """
    if rest < timedelta(minutes=1):
        raise ValueError("the rest between two shifts must be at least a minute")
    bucketed_events = with_time_bucket(
        events.dropna(subset=["username", "happened_at"]), MINUTE_US
    )
    minute_buckets = aggregate_time_buckets(
        bucketed_events, ["username"], F.count("*").alias("bookings")
    )
    return (
        assign_session_numbers(
            minute_buckets, ["username"], rest // timedelta(microseconds=1)
        )
        .groupBy("username", F.col("session_no").alias("shift_no"))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("bookings").alias("bookings"),
            F.count("*").alias("busy_minutes"),
        )
        .withColumn("hours", hours_between("first_at", "last_at"))
    )

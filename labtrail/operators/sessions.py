"""Sessionization: split each key's rows into sessions at gaps of inactivity.

Rows in a time bucket no longer than the session gap always share a session. They are therefore
pre-aggregated to one row per key and bucket (``cell``) before any shuffle, and only buckets are sorted.
The number of buckets per key is bounded by the time range, regardless of the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from labtrail.functions.times import period_index


def with_time_bucket(df: DataFrame, min_gap_us: int) -> DataFrame:
    """Add ``cell``, the index of the time bucket containing ``happened_at``."""
    return df.withColumn("cell", period_index("happened_at", max(1, min_gap_us)))


def aggregate_time_buckets(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key and time bucket, with ``first_at``, ``last_at`` and any additional aggregates."""
    return df.groupBy(*keys, "cell").agg(
        F.expr("min(happened_at) AS first_at"),
        F.expr("max(happened_at) AS last_at"),
        *aggregates,
    )


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return the window used by `assign_session_numbers`. Reusing it avoids an extra sort."""
    return Window.partitionBy(*keys).orderBy("first_at")


def assign_session_numbers(
    intervals: DataFrame, keys: Sequence[str], gap_us: int | str
) -> DataFrame:
    """Add a zero-based ``session_no`` to time buckets or other intervals from ``first_at`` to ``last_at``.

    An interval starts a new session if it begins strictly more than ``gap_us`` (a number or column name)
    after the end of all earlier intervals. Intervals may overlap.
    """
    window = time_ordered_window(keys)
    gap_count = F.expr(
        f"count_if(unix_micros(first_at) - unix_micros(_reached) > {gap_us})"
    )
    return (
        intervals.withColumn(
            "_reached",
            F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("session_no", gap_count.over(window))
        .drop("_reached")
    )

"""Process performance metrics: activity durations, waiting times and throughput."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtrail.codes import LAB_TIMEZONE, Lifecycle
from labtrail.functions.times import to_local_month, seconds_between
from labtrail.mining.traces import COMPLETED_CONDITION
from labtrail.operators import copies
from labtrail.operators.joins import lookup
from labtrail.operators.quantiles import describe


def build_activity_instances(log: DataFrame) -> DataFrame:
    """Return one activity instance per case, item and activity, from its earliest start to its latest end."""
    is_start = f"event_type = {Lifecycle.START}"
    is_end = f"event_type = {Lifecycle.END}"
    return (
        log.filter(f"{is_start} OR {is_end}")
        .filter(
            "requisitionid IS NOT NULL AND token_id IS NOT NULL AND happened_at IS NOT NULL"
        )
        .groupBy("requisitionid", "token_id", "event_name")
        .agg(
            F.expr(f"count_if({is_start}) AS starts"),
            F.expr(f"count_if({is_end}) AS ends"),
            F.expr(f"min(IF({is_start}, happened_at, NULL)) AS started_at"),
            F.expr(f"max(IF({is_end}, happened_at, NULL)) AS ended_at"),
        )
        .withColumn(
            "duration_s",
            F.when(
                F.expr("ended_at >= started_at"),
                seconds_between("started_at", "ended_at"),
            ),
        )
    )


def summarize_durations(log: DataFrame, activity_codes: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum duration of each activity."""
    summary = describe(
        build_activity_instances(log),
        ["event_name"],
        "duration_s",
        {"median_s": 50, "p90_s": 90},
    )
    return lookup(summary, activity_codes, ["event_name"], "left").selectExpr(
        *("event_name", "activity", "row_count AS instances", "value_count AS timed"),
        *("mean AS mean_s", "median_s", "p90_s", "max AS max_s"),
    )


def compute_idle_intervals(log: DataFrame) -> DataFrame:
    """Return the idle interval between each pair of consecutive activity instances of an item.

    An item has at most one instance per activity, so the partitions of a per-item window stay small.
    """
    item_window = Window.partitionBy("requisitionid", "token_id").orderBy(
        "ended_at", "event_name"
    )
    return (
        build_activity_instances(log)
        .filter("duration_s IS NOT NULL")
        .select(
            F.lag("event_name").over(item_window).alias("from_name"),
            F.col("event_name").alias("to_name"),
            F.lag("ended_at").over(item_window).alias("idle_since"),
            F.col("started_at").alias("idle_until"),
        )
        .filter("from_name IS NOT NULL")
    )


def summarize_waiting_times(log: DataFrame) -> DataFrame:
    """Summarize waiting times between consecutive activities. Where the two overlap, the wait counts as 0."""
    intervals = compute_idle_intervals(log).withColumn(
        "wait", F.greatest(seconds_between("idle_since", "idle_until"), F.lit(0.0))
    )
    percentiles = {"median_wait_s": 50, "p90_wait_s": 90}
    count_conditions = {"overlapping": F.expr("idle_until < idle_since")}
    return describe(
        intervals, ["from_name", "to_name"], "wait", percentiles, count_conditions
    ).selectExpr(
        "from_name",
        "to_name",
        "row_count AS pairs",
        "overlapping",
        "mean AS mean_wait_s",
        *percentiles,
    )


def compute_throughput(log: DataFrame, timezone: str = LAB_TIMEZONE) -> DataFrame:
    """Count completed work by month, activity and laboratory, with subtotals and a grand total.

    The rollup expands its input for every level and distinct count, so the input is pre-aggregated.
    """
    rollup_cols = ["month_start", "event_name", "lab_ref"]
    completed_events = log.filter(COMPLETED_CONDITION).withColumn(
        "month_start", to_local_month("happened_at", timezone)
    )
    return (
        copies.collapse_duplicates(
            completed_events.select(*rollup_cols, "requisitionid", "username")
        )
        .rollup(*rollup_cols)
        .agg(
            F.expr("bit_count(grouping_id()) AS rollup_level"),
            F.expr("sum(copies) AS events"),
            F.expr("count(DISTINCT requisitionid) AS cases"),
            F.expr("count(DISTINCT username) AS users"),
        )
        .select("rollup_level", *rollup_cols, "events", "cases", "users")
    )

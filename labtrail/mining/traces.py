"""Case-level traces: steps, routes and numbered event histories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtrail.codes import Activity, Lifecycle
from labtrail.functions.times import hours_between, seconds_between
from labtrail.operators import copies
from labtrail.operators.joins import lookup
from labtrail.operators.sequences import with_running_aggregates
from labtrail.sources.tables import get_case_attributes
from labtrail.workspace import MaterializedStage

# An activity is completed at its end event, or at its only event if it is instantaneous.
COMPLETED_CONDITION = (
    f"event_type IN ({Lifecycle.INSTANT}, {Lifecycle.END}) AND happened_at IS NOT NULL"
)


def activity_bit(activity_sql: str) -> str:
    """Return a SQL expression that maps an activity code to its bit in an activity bitmask."""
    return f"CASE {activity_sql} {' '.join(f'WHEN {activity} THEN {1 << index}L' for index, activity in enumerate(Activity))} END"


def steps(log: DataFrame) -> DataFrame:
    """Filter the log to completion events that have a case ID and a timestamp."""
    return log.filter(f"{COMPLETED_CONDITION} AND requisitionid IS NOT NULL")


def aggregate_visits(log: DataFrame) -> DataFrame:
    """Return one row per case and activity, with the timestamps of its first and last step.

    This bounds the rows per case, however large, by the number of activities.
    """
    return (
        steps(log)
        .groupBy("requisitionid", "event_name")
        .agg(
            F.expr("min(happened_at) AS first_at"),
            F.expr("max(happened_at) AS last_at"),
        )
    )


def build_routes(log: DataFrame) -> DataFrame:
    """Return each case's ``route`` (its distinct activities, ordered by first completion) and ``last_at``."""
    return (
        aggregate_visits(log)
        .groupBy("requisitionid")
        .agg(
            F.expr("sort_array(collect_list(struct(first_at, event_name))) AS route"),
            F.expr("max(last_at) last_at"),
        )
    )


def build_route_steps(log: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Return one row per case and route position ``seq_no``, with the state at that point and the next step.

    ``visited`` is a bitmask of the activities up to that position. The next-step columns are null at the last position.
    """
    case_window = Window.partitionBy("requisitionid").orderBy("first_at", "event_name")
    numbered_steps = aggregate_visits(log).select(
        *("requisitionid", "event_name", "first_at"),
        F.row_number().over(case_window).alias("seq_no"),
        F.min("first_at").over(case_window).alias("began_at"),
        F.expr(f"bit_or({activity_bit('event_name')})")
        .over(case_window)
        .alias("visited"),
        F.lead("event_name").over(case_window).alias("next_name"),
        F.lead("first_at").over(case_window).alias("next_at"),
    )
    timed_steps = numbered_steps.withColumn(
        "hours_to_next", hours_between("first_at", "next_at")
    )
    return timed_steps.join(get_case_attributes(requisitions), "requisitionid", "left")


def variants(log: DataFrame) -> DataFrame:
    """Return each distinct route with its case count, share of cases and mean duration."""
    variant_stats = (
        build_routes(log)
        .groupBy(
            F.expr(
                "array_join(CAST(route.event_name AS array<string>), '>') AS variant"
            )
        )
        .agg(
            F.expr("count(*) AS cases"),
            F.avg(hours_between("route[0].first_at", "last_at")).alias(
                "mean_span_hours"
            ),
        )
    )
    stage = MaterializedStage(variant_stats, "variants", F.expr("sum(cases) AS cases"))
    share = F.col("cases") / F.lit(stage.measures["cases"])
    return stage.rows.select(
        "variant", "cases", share.alias("share"), "mean_span_hours"
    )


def numbered_histories(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """Number the timestamped events of each case in ``cohort`` from 1, and add the seconds since its first event."""
    order_cols = ["happened_at", "event_name", "event_type", "token_id", "username"]
    timestamped_events = log.filter("happened_at IS NOT NULL").select(
        "requisitionid", *order_cols
    )
    running_totals = with_running_aggregates(
        copies.collapse_duplicates(
            lookup(
                timestamped_events,
                cohort.select("requisitionid"),
                ["requisitionid"],
                "left_semi",
            )
        ),
        ["requisitionid"],
        order_cols,
        {"reached": ("sum", "copies"), "began_at": ("min", "happened_at")},
    )
    return copies.expand_duplicates(running_totals).select(
        "requisitionid",
        F.expr("reached - copy_no AS seq_no"),
        *("event_name", "event_type", "happened_at", "token_id", "username"),
        seconds_between("began_at", "happened_at").alias("elapsed_s"),
    )

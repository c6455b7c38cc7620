"""Conformance checking of cases against the laboratory's activity ordering and time limit rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.functions.times import HOUR_US
from labtrail.mining.traces import aggregate_visits


def find_violations(log: DataFrame, activity_rules: DataFrame) -> DataFrame:
    """Return one row per case and violated rule: missing prerequisite, wrong order or exceeded time limit."""
    first_occurrences = (
        aggregate_visits(log)
        .groupBy("requisitionid")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(event_name, first_at))) AS first_steps"
            )
        )
        .selectExpr("*", "explode(first_steps) AS (later_name, later_at)")
    )
    return (
        first_occurrences.join(activity_rules, "later_name")
        .withColumn("earlier_at", F.expr("first_steps[earlier_name]"))
        .selectExpr(
            "requisitionid",
            "rule_id",
            f"""CASE WHEN earlier_at IS NULL THEN 'missing'
                     WHEN later_at < earlier_at THEN 'order'
                     WHEN unix_micros(later_at) - unix_micros(earlier_at) > max_wait_hours * {HOUR_US} THEN 'overdue'
                END AS violation""",
            "earlier_at",
            "later_at",
        )
        .filter("violation IS NOT NULL")
    )

"""Source-to-target reconciliation of row counts between the audit trail and the event log."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.codes import Activity
from labtrail.plans.translation import BLOCK_PICK_RULES, CASE_PICK_RULES, ROW_RULES
from labtrail.rules import grossing, sectioning
from labtrail.rules.forms import count_groups

_PICK_RULES = CASE_PICK_RULES + BLOCK_PICK_RULES


def reconcile(
    events: DataFrame, log: DataFrame, activity_codes: DataFrame
) -> DataFrame:
    """Compare each activity's matched audit rows (``picked``) with its ``events`` count in the log.

    A matched row is ``dropped`` if the rule cannot use it, ``superseded`` if another row in its group
    was selected, and otherwise ``used``. These counts come from the audit trail alone, so a stale
    or incomplete log shows up as a mismatch with ``events``.
    """
    pick_activities = [int(rule.events[0].activity) for rule in _PICK_RULES]
    translated_routes = sectioning.compute_technician_pace(events).filter(
        sectioning.IS_TRANSLATED_ROUTE
    )
    count_dfs = [
        _count_matched_rows(events),
        count_groups(events, _PICK_RULES).select(
            F.lit(pick_activities)[F.col("rule")].alias("event_name"), "groups"
        ),
        translated_routes.selectExpr(f"{Activity.SECTIONING} AS event_name", "stops"),
        log.groupBy("event_name").agg(F.expr("count(*) AS events")),
    ]
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    totals = all_counts.groupBy("event_name").agg(
        *(F.sum(name).alias(name) for name in all_counts.columns[1:])
    )
    return (
        activity_codes.selectExpr("int(event_name) AS event_name")
        .join(totals, "event_name", "left")
        .fillna(0)
        .selectExpr(
            "event_name",
            "picked",
            f"IF(event_name = {Activity.SECTIONING}, picked - stops, unusable) AS dropped",
            f"IF(event_name IN {tuple(pick_activities)}, picked - groups, 0) AS superseded",
            "picked - dropped - superseded AS used",
            "events",
        )
    )


def _count_matched_rows(events: DataFrame) -> DataFrame:
    """Count the rows matching any of each activity's rules, and the ``unusable`` ones, in a single scan."""
    conditions_by_activity = defaultdict(list)
    conditions_by_activity[Activity.GROSSING].append(grossing.DESCRIBED_AGAIN)
    conditions_by_activity[Activity.SECTIONING].append(sectioning.STOPPED)
    for rule in ROW_RULES + _PICK_RULES:
        conditions_by_activity[rule.events[0].activity].append(rule.where)
    unusable_conditions = {
        Activity.GROSSING: f"{grossing.DESCRIBED_AGAIN} AND (requisitionid IS NULL OR username IS NULL)"
    }
    count_exprs = [
        f"{activity}, count_if(({') OR ('.join(conditions)})), count_if({unusable_conditions.get(activity, 'false')})"
        for activity, conditions in conditions_by_activity.items()
    ]
    return events.selectExpr(
        f"stack({len(count_exprs)}, {', '.join(count_exprs)}) AS (event_name, picked, unusable)"
    )

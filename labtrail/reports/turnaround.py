"""Laboratory turnaround: the time from a case's accessioning to its first assignment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtrail.codes import LAB_TIMEZONE
from labtrail.functions.times import hours_between
from labtrail.operators.balances import compute_daily_balance
from labtrail.operators.quantiles import describe
from labtrail.rules import accessioning, assignment, grossing, sectioning, slides
from labtrail.sources.tables import get_case_attributes

# Each milestone is the timestamp of the case's earliest audit row matching the predicate.
MILESTONES = {
    "accessioned_at": accessioning.REGISTERED,
    "grossed_at": grossing.DESCRIBED,
    "sectioned_at": sectioning.STOPPED,
    "scanned_at": slides.SCANNING.where,
    "assigned_at": assignment.ASSIGNED,
}


def milestone(name: str) -> Column:
    """Return the aggregate expression that computes one of the `MILESTONES` from a case's audit rows."""
    return F.expr(f"min(IF({MILESTONES[name]}, happened_at, NULL)) AS {name}")


def compute_case_turnaround(events: DataFrame) -> DataFrame:
    """Compute milestones and turnaround for each accessioned case. Unknown or negative turnaround is null."""
    hours = hours_between("accessioned_at", "assigned_at")
    return (
        events.filter("requisitionid IS NOT NULL")
        .filter(" OR ".join(f"({condition})" for condition in MILESTONES.values()))
        .groupBy("requisitionid")
        .agg(*map(milestone, MILESTONES))
        .filter("accessioned_at IS NOT NULL")
        .withColumn(
            "turnaround_hours", F.when(F.expr("assigned_at >= accessioned_at"), hours)
        )
    )


def summarise_by_specimen(cases: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Aggregate `compute_case_turnaround` output into mean and exact percentiles by specimen type and priority."""
    enriched_cases = cases.join(
        get_case_attributes(requisitions), "requisitionid", "left"
    )
    group_keys = ["specimen_type", "priority"]
    percentiles = {"median_hours": 50, "p90_hours": 90}
    return describe(
        enriched_cases, group_keys, "turnaround_hours", percentiles
    ).selectExpr(
        *group_keys,
        "row_count AS cases",
        "value_count AS finished",
        "mean AS mean_hours",
        *percentiles,
    )


def compute_work_in_progress(
    cases: DataFrame, timezone: str = LAB_TIMEZONE
) -> DataFrame:
    """Count accessioned, assigned and open cases per day from `compute_case_turnaround`, including inactive days."""
    valid_cases = cases.filter("assigned_at IS NULL OR assigned_at >= accessioned_at")
    daily_balance = compute_daily_balance(
        valid_cases, [], "accessioned_at", "assigned_at", timezone
    )
    return daily_balance.selectExpr(
        "work_date", "came AS accessioned", "went AS assigned", "stayed AS open_cases"
    )


def estimate_survival(
    cases: DataFrame, requisitions: DataFrame, observed_until: Column
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction of cases ``still_waiting`` after each day, by priority.

    Percentiles over completed cases underestimate turnaround because the slowest cases are still
    open. Here an open case counts as waiting until ``observed_until`` and is then ``censored``.
    Only days with assigned or censored cases have a row, so the window functions process only those rows.
    """
    daily_counts = (
        cases.withColumn("left_at", F.coalesce("assigned_at", observed_until))
        .filter("left_at >= accessioned_at")
        .join(get_case_attributes(requisitions), "requisitionid", "left")
        .groupBy(
            "priority",
            (F.floor(hours_between("accessioned_at", "left_at") / 24) + 1).alias(
                "day_no"
            ),
        )
        .agg(
            F.expr("count(assigned_at) AS assigned"),
            F.expr("count_if(assigned_at IS NULL) AS censored"),
        )
    )
    priority_window = Window.partitionBy("priority")
    at_risk = F.sum(F.col("assigned") + F.col("censored")).over(
        priority_window.orderBy(F.desc("day_no"))
    )
    survival_probability = F.product(1 - F.col("assigned") / F.col("at_risk")).over(
        priority_window.orderBy("day_no")
    )
    risk_table = daily_counts.select(
        "priority", "day_no", at_risk.alias("at_risk"), "assigned", "censored"
    )
    return risk_table.withColumn("still_waiting", survival_probability)

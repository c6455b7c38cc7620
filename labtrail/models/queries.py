"""Query entry points for the models, each taking a Spark session and a `LabData` directory.

Predictions are backtests: they train on data before a cutoff, and return later actuals alongside the estimates.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.mining.traces import build_route_steps
from labtrail.models import (
    anomalies,
    clusters,
    ihc_need,
    remaining_time,
    simulation,
    turnaround,
    workload,
)
from labtrail.models.next_activity import NextActivityModel
from labtrail.plans.translation import read_or_build_log
from labtrail.reports.critical_path import materialize_completed_work
from labtrail.reports.turnaround import compute_case_turnaround
from labtrail.sources.tables import LabData
from labtrail.workspace import materialize

CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)


def turnaround_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict, as of accessioning, how many hours each case will take to reach a pathologist."""
    data = LabData(spark, data_dir)
    milestones = compute_case_turnaround(data.events()).drop(
        "grossed_at", "sectioned_at", "scanned_at"
    )
    cases = materialize(
        turnaround.add_case_features(milestones, data.table("requisitions")), "cases"
    )
    model = turnaround.fit(
        cases.filter("turnaround_hours IS NOT NULL").filter(
            F.col("assigned_at") < cutoff
        )
    )
    predictions = model.predict(
        cases.filter(F.col("accessioned_at") >= cutoff), "predicted_hours"
    )
    return predictions.selectExpr(
        "requisitionid", "turnaround_hours AS actual_hours", "predicted_hours"
    )


def laboratory_simulation(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[simulation.Scenario] = simulation.SCENARIOS,
    seed: int = 0,
    log_path: str | None = None,
) -> DataFrame:
    """Simulate the laboratory's turnaround and waiting times with different volumes, staff or instruments."""
    data = LabData(spark, data_dir)
    cases, completed_work = materialize_completed_work(
        data.events(), read_or_build_log(data, log_path)
    )
    simulator = simulation.LaboratorySimulator(
        cases, completed_work, data.table("specimen_tokens")
    )
    return simulation.compare_scenarios(
        simulator.run(scenarios, seed), data.table("requisitions")
    )


def ihc_need_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 9, 1)
) -> DataFrame:
    """Predict, as of arrival, the probability that each case will need immunohistochemistry."""
    data = LabData(spark, data_dir)
    cases = ihc_need.label_cases(data.table("requisitions"), data.events())
    model = ihc_need.fit(cases.filter(F.col("received_on") < cutoff))
    predictions = model.predict(
        cases.filter(F.col("received_on") >= cutoff), "probability"
    )
    return predictions.select("requisitionid", "needs_ihc", "probability")


def next_activity_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    log_path: str | None = None,
) -> DataFrame:
    """Predict the next activity at each step of a case's route."""
    data = LabData(spark, data_dir)
    steps = build_route_steps(
        read_or_build_log(data, log_path), data.table("requisitions")
    )
    transitions = materialize(steps.filter("next_name IS NOT NULL"), "moves")
    model = NextActivityModel.fit(transitions.filter(F.col("next_at") < cutoff))
    predictions = model.predict(transitions.filter(F.col("began_at") >= cutoff))
    return predictions.selectExpr(
        "requisitionid",
        "seq_no",
        "event_name",
        "next_name AS actual_next",
        "predicted_next",
    )


def daily_workload_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 11, 4),
    days: int = 28,
) -> DataFrame:
    """Forecast each main station's daily workload, for four weeks by default."""
    return workload.forecast(LabData(spark, data_dir).events(), first_day, days)


def expected_remaining_time(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Estimate the hours until a case's route ends, for each activity and specimen type."""
    data = LabData(spark, data_dir)
    return remaining_time.estimate_remaining_hours(
        build_route_steps(read_or_build_log(data, log_path), data.table("requisitions"))
    )


def staff_role_clusters(
    spark: SparkSession, data_dir: str, roles: int = 6, log_path: str | None = None
) -> DataFrame:
    """Cluster pseudonymous users into roles with a similar mix of activities."""
    return clusters.cluster_staff_roles(
        read_or_build_log(LabData(spark, data_dir), log_path), roles
    )


def case_profile_clusters(
    spark: SparkSession, data_dir: str, groups: int = 8, log_path: str | None = None
) -> DataFrame:
    """Cluster cases by their set of activities."""
    return clusters.cluster_cases(
        read_or_build_log(LabData(spark, data_dir), log_path), groups
    )


def case_anomaly_scores(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Score each case's route, waiting times and staffing for anomalies, and flag outliers for review."""
    data = LabData(spark, data_dir)
    return anomalies.score_cases(
        read_or_build_log(data, log_path), data.table("requisitions")
    )

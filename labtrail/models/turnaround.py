"""Predict, at accessioning, how many hours a case will take to reach a pathologist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.codes import LAB_TIMEZONE
from labtrail.functions.times import to_local_date
from labtrail.models.contexts import ShrinkageEstimator
from labtrail.sources.tables import get_case_attributes

FEATURE_LEVELS = (
    ("priority",),
    ("priority", "specimen_type"),
    ("priority", "specimen_type", "weekday"),
    ("priority", "specimen_type", "weekday", "afternoon"),
)


def add_case_features(
    cases: DataFrame, requisitions: DataFrame, zone: str = LAB_TIMEZONE
) -> DataFrame:
    """Add the features available at ``accessioned_at``. Weekday and time of day capture weekend delays."""
    second_of_day = F.pmod(
        F.unix_seconds(F.from_utc_timestamp("accessioned_at", zone)), 86_400
    )
    return cases.join(
        get_case_attributes(requisitions), "requisitionid", "left"
    ).withColumns(
        {
            "weekday": F.weekday(to_local_date("accessioned_at", zone)),
            "afternoon": second_of_day >= 43_200,
        }
    )


def fit(training_df: DataFrame) -> ShrinkageEstimator:
    """Fit on cases with features and ``turnaround_hours``, using the median to minimise absolute error."""
    median_sql = "percentile_approx(turnaround_hours, 0.5, 1000)"
    return ShrinkageEstimator.fit(
        training_df, FEATURE_LEVELS, "turnaround_hours", median_sql, prior=2
    )

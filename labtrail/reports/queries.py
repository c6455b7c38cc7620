"""Report query entry points that take a SparkSession and a `LabData` directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.plans.translation import read_or_build_log
from labtrail.reports import (
    access,
    ancestry,
    critical_path,
    custody,
    delays,
    staff,
    stations,
    turnaround,
)
from labtrail.sources.tables import LabData


def case_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's milestones and its turnaround from accessioning to first assignment."""
    return turnaround.compute_case_turnaround(LabData(spark, data_dir).events())


def turnaround_by_specimen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnaround percentiles by specimen type and priority."""
    data = LabData(spark, data_dir)
    return turnaround.summarise_by_specimen(
        turnaround.compute_case_turnaround(data.events()), data.table("requisitions")
    )


def turnaround_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of cases still awaiting a pathologist after each day, including open cases."""
    data = LabData(spark, data_dir)
    max_loaded_at = data.table("lab_events").agg(F.max("loaded_at")).scalar()
    return turnaround.estimate_survival(
        turnaround.compute_case_turnaround(data.events()),
        data.table("requisitions"),
        max_loaded_at,
    )


def case_critical_path(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Break down each case's turnaround by stage, following the last slide scanned before assignment."""
    data = LabData(spark, data_dir)
    cases, completed_work = critical_path.materialize_completed_work(
        data.events(), read_or_build_log(data, log_path)
    )
    return critical_path.build_critical_path_stages(
        cases, completed_work, data.table("specimen_tokens")
    ).drop("ready_at")


def slow_case_traits(
    spark: SparkSession,
    data_dir: str,
    slow_percentile: int = 90,
    support_percent: int = 1,
    log_path: str | None = None,
) -> DataFrame:
    """Find frequent itemsets of case features and their lift for slow turnaround."""
    data = LabData(spark, data_dir)
    features = delays.build_case_features(
        turnaround.compute_case_turnaround(data.events()),
        read_or_build_log(data, log_path),
        data.table("requisitions"),
    )
    return delays.find_frequent_itemsets(features, slow_percentile, support_percent)


def case_custody_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's custody periods by pathologist, up to report sign-off."""
    return custody.build_custody_periods(LabData(spark, data_dir).events())


def work_in_progress_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accessioned, assigned and open cases per day."""
    return turnaround.compute_work_in_progress(case_turnaround(spark, data_dir))


def rework_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often blocks and slides pass through a station more than once."""
    return stations.compute_rework_rates(LabData(spark, data_dir).events())


def instrument_runs(
    spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Infer the batches in which blocks were loaded into each tissue processor."""
    return stations.infer_processor_runs(LabData(spark, data_dir).events(), max_gap)


def processing_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of blocks processed concurrently."""
    return stations.compute_peak_processing_load(LabData(spark, data_dir).events())


def block_to_slide_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stained slide's wait time from the sectioning of its block to staining."""
    data = LabData(spark, data_dir)
    return stations.compute_cut_to_stain_waits(
        data.events(), data.table("specimen_tokens")
    )


def approx_step_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the time items take to reach each station."""
    return stations.estimate_arrival_gap_quantiles(LabData(spark, data_dir).events())


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct case and item counts per station, by month and overall."""
    return stations.estimate_station_volumes(LabData(spark, data_dir).events())


def staff_shifts(
    spark: SparkSession, data_dir: str, rest: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Infer each user's shifts from their audit events across all stations."""
    return staff.infer_shifts(LabData(spark, data_dir).events(), rest)


def access_without_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how often each user opens cases on which they never record any work."""
    data = LabData(spark, data_dir)
    return access.count_openings_without_work(data.events(), data.access())


def access_before_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hands-on time for registration, dictation and signing."""
    data = LabData(spark, data_dir)
    return access.compute_hands_on_times(data.events(), data.access())


def token_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each block and slide back to its root item."""
    return ancestry.find_root_items(LabData(spark, data_dir).table("specimen_tokens"))


def linked_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requisitions linked by follow-ups into episodes, a broader case notion."""
    return ancestry.group_cases_into_episodes(
        LabData(spark, data_dir).table("requisitions")
    )

"""Query wrappers for the streaming jobs that take a Spark session and a `LabData` directory.

Each replays the source tables through its job in a new scratch directory and returns the final result.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from labtrail.rules import sectioning
from labtrail.sources.tables import LabData
from labtrail.streaming.inputs import replay_as_stream, estimate_state_partitions
from labtrail.streaming.job import StreamJob
from labtrail.streaming.monitoring import HourlyStationLoad, IhcRuns, OverdueCases
from labtrail.streaming.translation import (
    AccessioningStarts,
    DirectEvents,
    ProcessingEvents,
    SectioningSessions,
)
from labtrail.workspace import allocate_scratch_path


def stream_direct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate incoming audit rows with the stateless, row-level rules."""
    return _run_replay(
        DirectEvents(spark, allocate_scratch_path(spark, "direct")), data_dir
    )


def stream_processing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's processing start and expected end, updated when processing restarts."""
    return _run_replay(
        ProcessingEvents(spark, allocate_scratch_path(spark, "processing")), data_dir
    )


def stream_accessioning_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive accessioning starts by matching the registration and case access streams."""
    job = AccessioningStarts(spark, allocate_scratch_path(spark, "accessioning"))
    return _run_replay(job, data_dir, ["lab_events", "case_access"])


def stream_sectioning_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize technician activity using gap thresholds from a batch run."""
    job = SectioningSessions(
        spark,
        allocate_scratch_path(spark, "sessions"),
        sectioning.compute_technician_pace(LabData(spark, data_dir).events()),
    )
    return _run_replay(job, data_dir)


def stream_hourly_station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly events per station, deduplicating redelivered rows."""
    return _run_replay(
        HourlyStationLoad(spark, allocate_scratch_path(spark, "hourly")), data_dir
    )


def stream_overdue_cases(
    spark: SparkSession, data_dir: str, allowed: timedelta = timedelta(hours=240)
) -> DataFrame:
    """Return an alert for each case not assigned to a pathologist within the allowed time."""
    return _run_replay(
        OverdueCases(spark, allocate_scratch_path(spark, "overdue"), allowed), data_dir
    )


def stream_ihc_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return immunohistochemical staining runs, including unfinished ones."""
    return _run_replay(IhcRuns(spark, allocate_scratch_path(spark, "ihc")), data_dir)


def _run_replay(
    job: StreamJob, data_dir: str, tables: Sequence[str] = ("lab_events",)
) -> DataFrame:
    data = LabData(job.spark, data_dir)
    return job.catch_up(
        *(replay_as_stream(data, name) for name in tables),
        partitions=estimate_state_partitions(data, *tables)
    )

"""Query entry points for the jobs, each taking a Spark session and a `LabData` directory.

Jobs that persist a result write it to a new scratch directory and return a DataFrame read from there.
"""

import logging
import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.operators import copies
from labtrail.plans import translation
from labtrail.plans.incremental import IncrementalLog, compute_log_changes
from labtrail.plans.loads import (
    CaseProgress,
    DeduplicatedAuditTrail,
    build_load_filters,
)
from labtrail.plans.single_case import translate_case
from labtrail.plans.translation import read_or_build_log
from labtrail.schemas import RULE_INPUT_COLUMNS
from labtrail.sinks.log import get_case_history, head, read_log
from labtrail.sinks.lookups import get_benchmark_case_ids, look_up_cases
from labtrail.sources.feed import parse_valid_lines
from labtrail.sources.tables import LabData
from labtrail.workspace import materialize, allocate_scratch_path

logger = logging.getLogger(__name__)

LOAD_CUTOFFS = (datetime(2024, 7, 1, tzinfo=UTC), datetime(2024, 12, 1, tzinfo=UTC))


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full event log and write it clustered by case."""
    data = LabData(spark, data_dir)
    output_path = allocate_scratch_path(spark, "log")
    translation.run_translation(
        spark, data.path("lab_events"), data.path("case_access"), output_path
    )
    return read_log(spark, output_path)


def event_log_case_tokens(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Return the full event log in the legacy format expected by existing consumers."""
    return translation.with_case_tokens(
        read_or_build_log(LabData(spark, data_dir), log_path)
    )


def feed_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the satellite laboratory's event log from the valid lines of its feed.

    The feed does not record case openings, so start events that depend on them are omitted.
    """
    events = parse_valid_lines(LabData(spark, data_dir).table("site_feed"))
    rule_inputs = materialize(events.select(*RULE_INPUT_COLUMNS), "feed")
    return translation.translate(rule_inputs, rule_inputs.limit(0))


def accessioning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration start and end events of each case, sorted by time."""
    data = LabData(spark, data_dir)
    return translation.run_accessioning(
        spark, data.path("lab_events"), data.path("case_access")
    )


def case_trace(
    spark: SparkSession,
    data_dir: str,
    case_id: int | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Return one case's events sorted by time. Defaults to the lowest case ID with a PAT_DAN row.

    Reads the log at ``log_path`` if given. Otherwise, translates only the rows the case depends on.
    """
    data = LabData(spark, data_dir)
    if case_id is None:
        case_id = (
            data.events()
            .filter("eventid = 'PAT_DAN'")
            .agg(F.min("requisitionid"))
            .first()[0]
        )
    log = (
        read_log(spark, log_path)
        if log_path
        else translate_case(data.events(), data.access(), case_id)
    )
    return get_case_history(log, case_id)


def stored_log_lookup(
    spark: SparkSession,
    data_dir: str,
    case_ids: Sequence[int] | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Benchmark case lookups in a stored log. Defaults to the first, last and largest case, plus an unknown ID."""
    if not log_path:
        data = LabData(spark, data_dir)
        log_path = allocate_scratch_path(spark, "log")
        start_time = time.perf_counter()
        translation.run_translation(
            spark, data.path("lab_events"), data.path("case_access"), log_path
        )
        logger.info(
            "translated and stored the log in %.3f s", time.perf_counter() - start_time
        )
    if case_ids is None:
        case_ids = get_benchmark_case_ids(read_log(spark, log_path))
    results, _ = look_up_cases(spark, log_path, case_ids)
    return results


def event_log_preview(
    spark: SparkSession, data_dir: str, limit: int = 20, log_path: str | None = None
) -> DataFrame:
    """Return the first ``limit`` events of the time-ordered event log."""
    return head(read_or_build_log(LabData(spark, data_dir), log_path), limit)


def event_log_in_time_order(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Return the full event log sorted by timestamp with nulls first, e.g. for replay."""
    return copies.sort(
        read_or_build_log(LabData(spark, data_dir), log_path), "happened_at"
    )


def event_log_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Build the event log incrementally, with each load correcting the events it invalidates."""
    data = LabData(spark, data_dir)
    log = IncrementalLog(spark, allocate_scratch_path(spark, "incremental"))
    events = data.deliveries("lab_events")
    access = data.deliveries("case_access")
    for label, load_filter in build_load_filters(cutoffs).items():
        log.apply(label, events.filter(load_filter), access.filter(load_filter))
    return log.read()


def event_log_changes(
    spark: SparkSession, data_dir: str, since: datetime = LOAD_CUTOFFS[-1]
) -> DataFrame:
    """Return the log insertions and retractions caused by rows loaded at or after ``since``."""
    data = LabData(spark, data_dir)
    return compute_log_changes(
        data.deliveries("lab_events"),
        data.deliveries("case_access"),
        F.col("loaded_at") >= since,
    )


def redelivery_dedup(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Merge overlapping extracts into a single deduplicated audit trail table."""
    return _apply_loads(
        DeduplicatedAuditTrail(spark, allocate_scratch_path(spark, "trail")),
        LabData(spark, data_dir),
        cutoffs,
    )


def case_progress_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Upsert each extract in order and return the latest state of each case."""
    return _apply_loads(
        CaseProgress(spark, allocate_scratch_path(spark, "progress")),
        LabData(spark, data_dir),
        cutoffs,
    )


def _apply_loads(
    table: DeduplicatedAuditTrail | CaseProgress,
    data: LabData,
    cutoffs: Sequence[datetime],
) -> DataFrame:
    events = data.deliveries("lab_events")
    for label, load_filter in build_load_filters(cutoffs).items():
        table.apply(label, events.filter(load_filter))
    return table.read()

"""Resumable pipeline from the source system's export files to a stored event log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail import schemas
from labtrail.codes import LAB_TIMEZONE, REVISION
from labtrail.outputs import notes_of
from labtrail.plans.translation import run_translation
from labtrail.sources.convert import convert_file, has_unsigned_ids, list_files
from labtrail.sources.tables import read_validated

logger = logging.getLogger(__name__)


def run_end_to_end(
    spark: SparkSession,
    events_source: str,
    access_source: str,
    output_path: str,
    zone: str = LAB_TIMEZONE,
) -> str:
    """Convert both exports to ``events`` and ``access`` under ``output_path``, and translate them into ``log``.

    Each stage stores an input fingerprint with its output. A rerun skips stages that completed with
    the same fingerprint, and recomputes those that were interrupted or whose input has changed.
    Returns the path of the log.
    """
    events_path, access_path, log_path = (
        f"{output_path}/{stage}" for stage in ("events", "access", "log")
    )
    fingerprint = {
        "events": _convert_if_stale(
            spark, events_source, events_path, schemas.AUDIT_TRAIL
        ),
        "access": _convert_if_stale(
            spark, access_source, access_path, schemas.CASE_ACCESS
        ),
        "zone": zone,
        "revision": REVISION,
    }
    if _is_stale(spark, log_path, fingerprint):
        unsigned_ids = all(
            has_unsigned_ids(spark, source) for source in (events_source, access_source)
        )
        run_translation(
            spark,
            events_path,
            access_path,
            log_path,
            zone=zone,
            notes=fingerprint,
            unsigned_ids=unsigned_ids,
        )
    return log_path


def summarise_log(log: DataFrame) -> DataFrame:
    """Return the event count, case count, time range and maximum case ID per event name and type."""
    return log.groupBy("event_name", "event_type").agg(
        F.expr("count(*) AS events"),
        F.expr("count(DISTINCT requisitionid) AS cases"),
        F.expr("min(happened_at) AS first_at"),
        F.expr("max(happened_at) AS last_at"),
        F.expr("max(requisitionid) AS max_requisitionid"),
    )


def _convert_if_stale(
    spark: SparkSession, source: str, target: str, layout: schemas.Layout
) -> dict:
    """Convert the source if the target is stale, validate the schema and return the input fingerprint."""
    digest_sql = (
        "string(sum(CAST(xxhash64(path, length, modificationTime) AS decimal(38,0))))"
    )
    fingerprint = {
        "source_files": list_files(spark, source).selectExpr(digest_sql).first()[0]
    }
    if _is_stale(spark, target, fingerprint):
        convert_file(spark, source, target, fingerprint)
    read_validated(spark, target, schemas.converted(layout))
    return fingerprint


def _is_stale(spark: SparkSession, path: str, fingerprint: dict) -> bool:
    if notes_of(spark, path) != fingerprint:
        return True
    logger.info("%s is up to date", path)
    return False

"""Data quality query entry points that take a SparkSession and a `LabData` directory."""

from pyspark.sql import DataFrame, SparkSession

from labtrail.plans.translation import read_or_build_log, translate
from labtrail.quality import estimates, inputs, repairs
from labtrail.quality.log import count_defects
from labtrail.quality.reconciliation import reconcile
from labtrail.schemas import RULE_INPUT_COLUMNS
from labtrail.sources.tables import LabData
from labtrail.workspace import materialize


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of both sources for null, empty and padded values and its most frequent key."""
    data = LabData(spark, data_dir)
    return _union_with_source(
        *(
            inputs.profile_columns(df.drop("happened_at"))
            for df in (data.events(), data.access())
        )
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source arrival delays, to help decide when a period of the log can be considered final."""
    data = LabData(spark, data_dir)
    return _union_with_source(
        *(
            inputs.compute_arrival_delays(data.deliveries(table_name))
            for table_name in ("lab_events", "case_access")
        )
    )


def untranslated_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audit rows that match no rule, to detect misspelt codes and new instruments."""
    return inputs.find_unknown_codes(LabData(spark, data_dir).events())


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actions recorded at the same timestamp under more than one username."""
    return inputs.find_multi_user_duplicates(LabData(spark, data_dir).events())


def misbooked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with audit rows whose case ID is null or differs from the case the item was labelled for."""
    data = LabData(spark, data_dir)
    return repairs.find_case_mismatches(data.events(), data.table("specimen_tokens"))


def repaired_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event log after normalising codes, correcting case IDs and deduplicating redelivered rows."""
    data = LabData(spark, data_dir)
    repaired = repairs.repair_audit_trail(data.events(), data.table("specimen_tokens"))
    return translate(
        materialize(repaired.select(*RULE_INPUT_COLUMNS), "repaired"), data.access()
    )


def event_log_checks(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Count event log defects for each kind of event."""
    data = LabData(spark, data_dir)
    return count_defects(read_or_build_log(data, log_path), data.table("requisitions"))


def translation_reconciliation(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Count used, superseded and dropped audit rows per activity."""
    data = LabData(spark, data_dir)
    return reconcile(
        data.events(), read_or_build_log(data, log_path), data.table("activity_codes")
    )


def sectioning_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated sectioning start times with those recorded by technicians, where available."""
    return estimates.compute_sectioning_errors(LabData(spark, data_dir).events())


def processing_timer_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare processing end times derived from programme text with recorded processor stops, where available."""
    return estimates.compute_processing_overruns(LabData(spark, data_dir).events())


def _union_with_source(events: DataFrame, access: DataFrame) -> DataFrame:
    return events.selectExpr("'events' AS source", "*").union(
        access.selectExpr("'access'", "*")
    )

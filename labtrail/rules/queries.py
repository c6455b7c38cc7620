"""Standalone queries for the translation rules. Each takes a Spark session and a `LabData` directory."""

from pyspark.sql import DataFrame, SparkSession

from labtrail.rules import (
    accessioning,
    assignment,
    containers,
    embedding,
    grossing,
    processing,
    sectioning,
    slides,
)
from labtrail.rules.forms import apply_pick_rules, apply_row_rules
from labtrail.sources.tables import LabData


def accessioning_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accessioning end events for electronic and manual requisitions."""
    return apply_row_rules(LabData(spark, data_dir).events(), [accessioning.END_RULE])


def accessioning_opened_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accessioning start events for electronic requisitions, using the first access before registration."""
    data = LabData(spark, data_dir)
    return accessioning.opened_starts(data.events(), data.access())


def accessioning_manual_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accessioning start events for manual requisitions, using the clerk's previous registration step."""
    data = LabData(spark, data_dir)
    return accessioning.build_manual_starts(
        accessioning.build_recorded_entries(data.events(), data.access())
    )


def accessioning_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accessioning source records, tagged A to D, to trace the lineage of a start or end event."""
    data = LabData(spark, data_dir)
    return accessioning.build_timeline(data.events(), data.access())


def accessioning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each step of the accessioning job."""
    data = LabData(spark, data_dir)
    return accessioning.count_rows_per_step(data.events(), data.access())


def grossing_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end events for initial grossing and regrossing."""
    return grossing.ends(LabData(spark, data_dir).events())


def grossing_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grossing start events, using the first access to each case by a user who later grossed it."""
    data = LabData(spark, data_dir)
    return grossing.starts(data.events(), data.access())


def container_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archival of residual material per case and user."""
    return apply_pick_rules(
        LabData(spark, data_dir).events(), [containers.ARCHIVED_RULE]
    )


def container_retrieved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first container retrieval from the archive per case and user."""
    return apply_pick_rules(
        LabData(spark, data_dir).events(), [containers.RETRIEVED_RULE]
    )


def first_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's first assignment to a pathologist, with its timestamp and dispatcher."""
    return apply_pick_rules(
        LabData(spark, data_dir).events(), [assignment.FIRST_ASSIGNMENT_RULE]
    )


def recipient_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first assignment per case and recipient, with its timestamp and dispatcher."""
    return assignment.get_recipient_assignments(LabData(spark, data_dir).events())


def later_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipients who first received a case after its initial assignment."""
    return assignment.find_reassignments(LabData(spark, data_dir).events())


def processing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and computed end events of each block's latest processing run."""
    return apply_pick_rules(
        LabData(spark, data_dir).events(), [processing.LAST_RUN_RULE]
    )


def decalcification_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return start and end events for decalcification."""
    return apply_row_rules(
        LabData(spark, data_dir).events(), processing.DECALCIFICATION
    )


def embedding_coordination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest post-embedding coordination event per block."""
    return apply_pick_rules(LabData(spark, data_dir).events(), [embedding.COORDINATION])


def embedding_manual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return start and end events for manual embedding."""
    return apply_row_rules(LabData(spark, data_dir).events(), [embedding.MANUAL_RULE])


def embedding_automatic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first start and last stop of automatic embedding per block."""
    return apply_pick_rules(
        LabData(spark, data_dir).events(), embedding.AUTOMATIC_RULES
    )


def staining_automatic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return computed start and recorded end events for routine automatic staining."""
    return apply_row_rules(
        LabData(spark, data_dir).events(), [slides.AUTOMATIC_STAINING]
    )


def staining_manual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end events for manual staining."""
    return apply_row_rules(LabData(spark, data_dir).events(), [slides.MANUAL_STAINING])


def staining_ihc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return start and end events for immunohistochemical staining."""
    return apply_row_rules(LabData(spark, data_dir).events(), [slides.IHC_STAINING])


def scanning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return computed start and recorded end events for slide scanning."""
    return apply_row_rules(LabData(spark, data_dir).events(), [slides.SCANNING])


def sectioning_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technician's mean time between blocks, department, session threshold and route."""
    return sectioning.compute_technician_pace(LabData(spark, data_dir).events())


def sectioning_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technician's work sessions, split at inactivity gaps longer than their threshold."""
    return sectioning.sessions(LabData(spark, data_dir).events()).drop("route", "cells")


def sectioning_item_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technician's median seconds per block."""
    return sectioning.estimate_item_times(LabData(spark, data_dir).events())


def approx_sectioning_item_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technician's approximate median seconds per block."""
    return sectioning.estimate_item_times(
        LabData(spark, data_dir).events(), approximate=True
    )


def sectioning_open_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sectioning events for histology technicians."""
    return sectioning.build_estimated_events(
        LabData(spark, data_dir).events(), "route = 'open'"
    )


def sectioning_closed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sectioning events for technicians outside histology."""
    return sectioning.build_estimated_events(
        LabData(spark, data_dir).events(), "route = 'closed'"
    )


def sectioning_quick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sectioning start events for technicians who scan all their blocks before cutting them."""
    return sectioning.build_quick_starts(LabData(spark, data_dir).events())

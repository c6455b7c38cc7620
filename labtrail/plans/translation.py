"""Translate the audit trail and case openings into a single event log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.codes import LAB_TIMEZONE, Activity
from labtrail.functions.ids import with_signed_ids
from labtrail.outputs import check_apart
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
from labtrail.rules.forms import matches_any_rule, apply_pick_rules, apply_row_rules
from labtrail.schemas import RULE_INPUT_COLUMNS
from labtrail.sinks.log import read_log, write_log
from labtrail.sinks.timeline import write_timeline
from labtrail.sources.tables import LabData, read_access, read_events
from labtrail.workspace import cleaning_up, materialize

# Activities whose recorded events never depend on other rows and can therefore be streamed.
DIRECT_RULES = (
    accessioning.END_RULE,
    *processing.DECALCIFICATION,
    embedding.MANUAL_RULE,
    slides.AUTOMATIC_STAINING,
    slides.MANUAL_STAINING,
    slides.IHC_STAINING,
    slides.SCANNING,
)
ROW_RULES = (*DIRECT_RULES, grossing.FIRST_END_RULE)

CASE_PICK_RULES = (
    containers.ARCHIVED_RULE,
    containers.RETRIEVED_RULE,
    assignment.FIRST_ASSIGNMENT_RULE,
    assignment.PER_RECIPIENT_RULE,
)
BLOCK_PICK_RULES = (
    processing.LAST_RUN_RULE,
    *embedding.AUTOMATIC_RULES,
    embedding.COORDINATION,
)

# Predicate for audit rows that can produce an event.
MATCHES_ANY_RULE = f"{matches_any_rule(ROW_RULES + CASE_PICK_RULES + BLOCK_PICK_RULES)} OR ({grossing.DESCRIBED_AGAIN}) OR ({sectioning.STOPPED})"

# Predicate for audit rows whose rules need multiple passes (about one seventh of all rows).
NEEDS_MULTIPLE_PASSES = (
    f"{accessioning.REGISTERED} OR ({grossing.AT_STATION}) OR ({sectioning.STOPPED})"
)


def build_stateless_events(events: DataFrame) -> DataFrame:
    """Build the events that depend on a single audit row. Rows that arrive later never change them."""
    return apply_row_rules(events, ROW_RULES)


def translate(
    events: DataFrame, access: DataFrame, revisited: DataFrame | None = None
) -> DataFrame:
    """Build the full event log as a single lazy plan.

    ``revisited`` is a materialized copy of the rows matching `NEEDS_MULTIPLE_PASSES`. It can be omitted
    if ``events`` is already an intermediate table containing only the rule inputs.
    """
    revisited = events if revisited is None else revisited
    event_dfs = [
        build_stateless_events(events),
        apply_pick_rules(events, CASE_PICK_RULES + BLOCK_PICK_RULES),
        accessioning.starts(revisited, access),
        grossing.starts(revisited, access),
        grossing.build_regrossing_ends(revisited),
        sectioning.build_estimated_events(revisited),
    ]
    return reduce(DataFrame.unionByName, event_dfs)


def translate_files(
    spark: SparkSession,
    events_path: str,
    access_path: str,
    zone: str = LAB_TIMEZONE,
    *,
    as_signed: bool = False,
) -> DataFrame:
    """Build the event log from the source paths, applying `with_signed_ids` first if ``as_signed`` is set.

    The audit trail is scanned three times: to materialize the `NEEDS_MULTIPLE_PASSES` rows, to apply
    the row rules and to apply the pick rules.
    """
    events = read_events(spark, events_path, zone)
    access = read_access(spark, access_path, zone)
    if as_signed:
        events = with_signed_ids(events)
        access = with_signed_ids(access)
    return translate(
        events,
        access,
        materialize(
            events.filter(NEEDS_MULTIPLE_PASSES).select(*RULE_INPUT_COLUMNS),
            "revisited",
        ),
    )


def read_or_build_log(data: LabData, log_path: str | None = None) -> DataFrame:
    """Read the log at ``log_path``, or build it from the sources in ``data`` if no path is given."""
    if log_path:
        return read_log(data.spark, log_path)
    return translate_files(
        data.spark, data.path("lab_events"), data.path("case_access"), data.zone
    )


def get_materialized_log(
    data: LabData, log_path: str | None, *columns: str
) -> DataFrame:
    """Return the result of `read_or_build_log`, materialized for reuse and optionally limited to ``columns``."""
    log = read_or_build_log(data, log_path).select(*(columns or ["*"]))
    return log if log_path else materialize(log, "log")


def with_case_tokens(log: DataFrame) -> DataFrame:
    """Convert the log to the legacy format: set ``token_id`` to the case ID and duplicate recipient assignments."""
    repeat_index = F.expr(
        f"explode(IF(event_name = {Activity.RECIPIENT_ASSIGNMENT}, array(1, 2), array(1)))"
    )
    return log.withColumns(
        {"token_id": F.col("requisitionid"), "_repeat": repeat_index}
    ).drop("_repeat")


def run_translation(
    spark: SparkSession,
    events_path: str,
    access_path: str,
    output_path: str,
    *,
    zone: str = LAB_TIMEZONE,
    case_tokens: bool = False,
    notes: dict | None = None,
    unsigned_ids: bool = False,
) -> str:
    """Translate both sources and write the log, overwriting existing output. Returns the output directory.

    Set ``unsigned_ids`` only if all IDs are decimals from 0 to 2^64 - 1. It produces the same log faster.
    """
    check_apart(spark, output_path, [events_path, access_path])
    with cleaning_up(spark):
        log = translate_files(
            spark, events_path, access_path, zone, as_signed=unsigned_ids
        )
        return write_log(
            with_case_tokens(log) if case_tokens else log,
            output_path,
            notes,
            unsigned_ids=unsigned_ids,
        )


def publish_timeline(
    spark: SparkSession,
    events_path: str,
    access_path: str,
    output_path: str,
    zone: str = LAB_TIMEZONE,
) -> str:
    """Translate both sources and write the log sorted by time, overwriting existing output. Returns its directory."""
    check_apart(spark, output_path, [events_path, access_path])
    with cleaning_up(spark):
        return write_timeline(
            translate_files(spark, events_path, access_path, zone), output_path
        )


def run_accessioning(
    spark: SparkSession, events_path: str, access_path: str, zone: str = LAB_TIMEZONE
) -> DataFrame:
    """Build only the accessioning events and return them sorted by time."""
    return accessioning.log(
        read_events(spark, events_path, zone), read_access(spark, access_path, zone)
    )

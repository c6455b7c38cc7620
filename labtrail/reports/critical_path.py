"""Critical path analysis of case turnaround, following the last slide scanned before assignment."""

from enum import IntEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtrail.codes import Activity, Lifecycle, Token
from labtrail.functions.times import hours_between
from labtrail.operators.chains import resolve_roots
from labtrail.operators.joins import lookup
from labtrail.reports.turnaround import compute_case_turnaround
from labtrail.rules import sectioning
from labtrail.workspace import materialize


class Station(IntEnum):
    """Values of ``stage_no``: the stations from accessioning to assignment, in workflow order."""

    GROSSING = 1
    PROCESSING = 2
    EMBEDDING = 3
    SECTIONING = 4
    STAINING = 5
    SCANNING = 6
    ASSIGNMENT = 7


# Sectioning is excluded: its log timestamps are estimates, so the recorded stops are used instead.
_ACTIVITY_TO_STATION = {
    Activity.GROSSING: Station.GROSSING,
    Activity.PROCESSING: Station.PROCESSING,
    Activity.MANUAL_EMBEDDING: Station.EMBEDDING,
    Activity.AUTOMATIC_EMBEDDING: Station.EMBEDDING,
    Activity.AUTOMATIC_STAINING: Station.STAINING,
    Activity.MANUAL_STAINING: Station.STAINING,
    Activity.IHC_STAINING: Station.STAINING,
    Activity.SCANNING: Station.SCANNING,
}

_CASE_KEYS = ["requisitionid"]


def materialize_completed_work(
    events: DataFrame, log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return two tables: cases with a known turnaround, and the work completed during it.

    The work table has one row per case, station and item. ``reached_at`` is the earliest end time
    between accessioning and assignment, inclusive.
    """
    completed_cases = compute_case_turnaround(events).filter(
        "turnaround_hours IS NOT NULL"
    )
    cases = materialize(
        completed_cases.select(
            *_CASE_KEYS, "accessioned_at", "assigned_at", "turnaround_hours"
        ),
        "cases",
    )
    station_expr = f"CASE event_name {' '.join(f'WHEN {activity} THEN {station}' for activity, station in _ACTIVITY_TO_STATION.items())} END"
    log_end_events = log.filter(
        f"event_type = {Lifecycle.END} AND event_name IN {tuple(map(int, _ACTIVITY_TO_STATION))}"
    )
    end_events = log_end_events.selectExpr(
        *_CASE_KEYS, f"{station_expr} AS stage_no", "token_id", "happened_at"
    ).union(
        events.filter(sectioning.STOPPED).selectExpr(
            *_CASE_KEYS, f"{Station.SECTIONING}", "tokenid", "happened_at"
        )
    )
    completed_work = (
        lookup(end_events, cases, _CASE_KEYS)
        .filter("happened_at BETWEEN accessioned_at AND assigned_at")
        .groupBy(*_CASE_KEYS, "stage_no", "token_id")
        .agg(F.expr("min(happened_at) AS reached_at"))
    )
    assignments = cases.selectExpr(
        *_CASE_KEYS, f"{Station.ASSIGNMENT}", "requisitionid AS token_id", "assigned_at"
    )
    return cases, materialize(completed_work.union(assignments), "work")


def build_critical_path_stages(
    cases: DataFrame, completed_work: DataFrame, specimen_tokens: DataFrame
) -> DataFrame:
    """Return one row per case and station reached by the case, its last slide or that slide's block.

    ``cases`` and ``completed_work`` come from `materialize_completed_work`. ``ready_at`` is when
    accessioning and all earlier stages were complete, and ``hours`` is the time from then to
    ``reached_at``. It is 0 for a stage reached out of order, so a case's hours sum to its turnaround.
    """
    last_slides = (
        completed_work.filter(f"stage_no = {Station.SCANNING} AND token_id IS NOT NULL")
        .groupBy(*_CASE_KEYS)
        .agg(
            F.expr(
                "min(struct(-unix_micros(reached_at), token_id)).token_id AS slide_id"
            )
        )
    )
    paths = cases.join(
        _with_ancestor_block(last_slides, specimen_tokens), _CASE_KEYS, "left"
    )
    is_on_path = f"""stage_no IN ({Station.GROSSING}, {Station.ASSIGNMENT})
                  OR token_id = IF(stage_no <= {Station.SECTIONING}, block_id, slide_id)"""
    prior_stages_window = (
        Window.partitionBy(*_CASE_KEYS)
        .orderBy("stage_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lookup(completed_work, paths, _CASE_KEYS)
        .filter(is_on_path)
        .withColumn(
            "ready_at",
            F.greatest("accessioned_at", F.max("reached_at").over(prior_stages_window)),
        )
        .withColumn(
            "hours", F.greatest(hours_between("ready_at", "reached_at"), F.lit(0.0))
        )
        .select(
            *_CASE_KEYS,
            "stage_no",
            "slide_id",
            "block_id",
            "ready_at",
            "reached_at",
            "hours",
        )
    )


def _with_ancestor_block(slides: DataFrame, specimen_tokens: DataFrame) -> DataFrame:
    """Add ``block_id``: the nearest ancestor block of ``slide_id``, or null if there is none."""
    is_block = f"token_type = {Token.BLOCK}"
    edges = specimen_tokens.selectExpr(
        "tokenid AS node", f"IF({is_block}, NULL, parent_tokenid) AS parent"
    )
    roots = resolve_roots(edges).selectExpr("node AS parent_tokenid", "anchor")
    blocks = specimen_tokens.filter(is_block).selectExpr(
        "tokenid AS anchor", "tokenid AS block_id"
    )
    joined = lookup(
        slides,
        specimen_tokens.selectExpr("tokenid AS slide_id", "parent_tokenid"),
        ["slide_id"],
        "left",
    )
    joined = lookup(
        lookup(joined, roots, ["parent_tokenid"], "left"), blocks, ["anchor"], "left"
    )
    return joined.selectExpr(*slides.columns, "nullif(block_id, slide_id) AS block_id")

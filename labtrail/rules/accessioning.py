"""Accessioning: the registration of a case on arrival.

The audit trail records only the end time. For an electronic requisition, the start is inferred as
the first time any user opened the case. A manual requisition cannot be opened before it exists, so
its start is inferred from the same clerk's previous registration step.

Entries are tagged with a ``type``: A for the opening that starts an electronic requisition, B
for its end, C for the end of a manual requisition and D for its inferred start.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.codes import Activity, Lifecycle, Token
from labtrail.operators import copies
from labtrail.operators.sequences import with_previous
from labtrail.rules.forms import Event, RowRule, apply_row_rules, to_events

ELECTRONIC = "eventid = 'AO'"
MANUAL = "eventid = 'ERF' AND eventcategory = '2'"
REGISTERED = f"({ELECTRONIC}) OR ({MANUAL})"

END_RULE = RowRule(
    REGISTERED, [Event(Activity.ACCESSIONING, Lifecycle.END, Token.CASE)]
)
START = Event(Activity.ACCESSIONING, Lifecycle.START, Token.CASE, workstation="NULL")


def summarise_case_openings(events: DataFrame, access: DataFrame) -> DataFrame:
    """Return each case's ``first_opening`` and latest electronic registration time, ``registered_at``.

    Some opening precedes a registration if and only if the first opening precedes the last registration,
    so one aggregation replaces a many-to-many join of the two. Inputs may be streaming DataFrames.
    """
    registrations = events.filter(ELECTRONIC).selectExpr(
        "requisitionid", "happened_at AS registered_at"
    )
    case_openings = access.filter("happened_at IS NOT NULL").selectExpr(
        "requisitionid", "struct(happened_at, username) AS opening"
    )
    return (
        registrations.unionByName(case_openings, allowMissingColumns=True)
        .filter("requisitionid IS NOT NULL")
        .groupBy("requisitionid")
        .agg(
            F.expr("min(opening) AS first_opening"),
            F.expr("max(registered_at) AS registered_at"),
        )
    )


def openings(opening_summary: DataFrame) -> DataFrame:
    """Build the electronic start (A) entries from the output of `summarise_case_openings`."""
    return opening_summary.filter(
        "first_opening.happened_at < registered_at"
    ).selectExpr(
        "requisitionid",
        "first_opening.happened_at",
        "first_opening.username",
        "'A' AS type",
    )


def build_registration_entries(events: DataFrame) -> DataFrame:
    """Build the electronic (B) and manual (C) registration entries."""
    return events.filter(REGISTERED).selectExpr(
        "requisitionid",
        "happened_at",
        "username",
        f"IF({ELECTRONIC}, 'B', 'C') AS type",
    )


def build_recorded_entries(events: DataFrame, access: DataFrame) -> DataFrame:
    """Build the A, B and C entries that make up each clerk's timeline."""
    return openings(summarise_case_openings(events, access)).unionByName(
        build_registration_entries(events)
    )


def build_start_entries(recorded_entries: DataFrame) -> DataFrame:
    """Return the A entries in ``recorded_entries``, plus a D entry for each C entry with a predecessor.

    For duplicate C entries, each copy after the first follows an identical row, so it starts at its own timestamp.
    """
    valid_entries = recorded_entries.filter(
        "happened_at IS NOT NULL AND (username IS NOT NULL OR type = 'A')"
    )
    entries_with_previous = with_previous(
        copies.collapse_duplicates(valid_entries),
        ["username"],
        ["happened_at", "type", "requisitionid"],
    )
    return (
        copies.expand_duplicates(entries_with_previous.filter("type != 'B'"))
        .selectExpr(
            "requisitionid",
            "IF(type = 'C' AND copy_no = 0, previous.happened_at, happened_at) AS happened_at",
            "username",
            "IF(type = 'C', 'D', type) AS type",
        )
        .filter("happened_at IS NOT NULL")
    )


def build_timeline(events: DataFrame, access: DataFrame) -> DataFrame:
    """Build the full timeline of A, B, C and D entries."""
    return build_start_entries(build_recorded_entries(events, access)).unionByName(
        build_registration_entries(events)
    )


def opened_starts(events: DataFrame, access: DataFrame) -> DataFrame:
    """Build start events for electronic requisitions."""
    return to_events(openings(summarise_case_openings(events, access)), START)


def build_manual_starts(recorded_entries: DataFrame) -> DataFrame:
    """Build start events for manual requisitions from the output of `build_recorded_entries`."""
    return to_events(build_start_entries(recorded_entries).filter("type = 'D'"), START)


def starts(events: DataFrame, access: DataFrame) -> DataFrame:
    """Build start events for both electronic and manual requisitions."""
    return to_events(build_start_entries(build_recorded_entries(events, access)), START)


def log(events: DataFrame, access: DataFrame) -> DataFrame:
    """Return all accessioning events sorted by timestamp."""
    return copies.sort(
        apply_row_rules(events, [END_RULE]).unionByName(starts(events, access)),
        "happened_at",
    )


def count_rows_per_step(events: DataFrame, access: DataFrame) -> DataFrame:
    """Count the rows after each step of the job in a single query."""
    types_by_step = {
        "events": ["events"],
        "access": ["access"],
        "ends": ["B", "C"],
        "abc": ["A", "B", "C"],
        "abcd": ["A", "B", "C", "D"],
        "starts": ["A", "D"],
        "log": ["A", "B", "C", "D"],
    }
    return (
        build_timeline(events, access)
        .select("type")
        .union(events.selectExpr("'events'"))
        .union(access.selectExpr("'access'"))
        .agg(
            *(
                F.count_if(F.col("type").isin(types)).alias(step)
                for step, types in types_by_step.items()
            )
        )
        .unpivot([], list(types_by_step), "step", "row_count")
    )

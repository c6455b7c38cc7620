"""Rules for sectioning (cutting blocks into slides), where technicians record only stop events.

Many technicians record their work in batches, so timestamps are estimated per technician:

1. The mean gap between stops determines a *threshold* and, together with the department, a *route*.
2. Stops are grouped into work *sessions*, split at inactivity gaps longer than the threshold.
3. The technician's median seconds per block is computed from those sessions.
4. Each stop inherits its session's start and end. On the ``open`` route (histology), a session is
   assumed to start when the previous one stopped. On the ``closed`` route, it is assumed to end when
   the next one stops. Without that adjacent session, the duration is the median time multiplied by the block count.

Technicians on the ``quick`` route scan all their blocks before cutting them, so their stops are
treated as starts. Molecular pathology is on the ``skip`` route and emits no events.

Window functions never run over raw stops. Any threshold used for sessionization is at least a minute,
so stops are pre-aggregated to one row per technician and minute. This bounds skew at 527,040 rows a
year, even for an account that records a third of all blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtrail.codes import Activity, Lab, Lifecycle, Token
from labtrail.functions.times import MINUTE_US, SECOND_US
from labtrail.operators.joins import lookup
from labtrail.operators.sessions import (
    time_ordered_window,
    assign_session_numbers,
    aggregate_time_buckets,
    with_time_bucket,
)
from labtrail.rules.forms import Event, RowRule, apply_row_rules, to_events

STARTED = "eventcategory = 'SECT' AND eventid = 'START'"
STOPPED = "eventcategory = 'SECT' AND eventid = 'STOP'"

# Mean gaps in [QUICK_GAP_US, SLOW_GAP_US) are doubled to get the session threshold.
QUICK_GAP_US = 30 * SECOND_US
SLOW_GAP_US = 15 * MINUTE_US
MIN_SESSION_THRESHOLD_US = 2 * QUICK_GAP_US

MAX_ITEM_SECONDS = 1800
DEFAULT_ITEM_SECONDS = 60

# Department codes, as found in the status column of stop events.
HISTOLOGY_DEPARTMENTS = ("SNHIST", "SNHISTSTOR")
SKIPPED_DEPARTMENT = "SNMOLP"
DEPARTMENT_LABS = {
    "SNIMM": Lab.IMMUNOHISTOCHEMISTRY,
    "SNNYRE": Lab.KIDNEY,
    "SNNEVRO": Lab.NEUROPATHOLOGY,
    "SNMOLP": Lab.MOLECULAR,
}

IS_SESSION_ROUTE = "route IN ('open', 'closed')"
IS_TRANSLATED_ROUTE = "route != 'skip'"

_FIRST_STOP = "min(struct(happened_at, tokenid, status))"
_EXACT_MEDIAN = "percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds_per_item)"
_APPROXIMATE_MEDIAN = "percentile_approx(seconds_per_item, 0.5, 1000)"
_LAB = "CASE status {} ELSE {} END".format(
    " ".join(
        f"WHEN '{department}' THEN {lab}" for department, lab in DEPARTMENT_LABS.items()
    ),
    Lab.HISTOLOGY,
)


def stops(events: DataFrame) -> DataFrame:
    """Return stop events with a non-null user and timestamp, adding their one-minute bucket as ``cell``."""
    valid_stops = events.filter(
        f"{STOPPED} AND username IS NOT NULL AND happened_at IS NOT NULL"
    )
    return with_time_bucket(valid_stops, MIN_SESSION_THRESHOLD_US)


def busy_minutes(stop_rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `stops` per technician and minute. ``items`` counts stops with a non-null case ID."""
    counts = F.expr("count(*) AS stops"), F.expr("count(requisitionid) AS items")
    return aggregate_time_buckets(stop_rows, ["username"], *counts, *extra_aggs)


def compute_technician_pace(events: DataFrame) -> DataFrame:
    """Compute the mean gap, department, threshold and route of each technician with at least two stops."""
    technician_stats = (
        stops(events)
        .groupBy("username")
        .agg(
            F.expr("count(*) AS all_stops"),
            F.expr(f"{_FIRST_STOP} AS earliest"),
            F.expr("max(happened_at) AS latest_at"),
        )
    )
    return _with_route(technician_stats).selectExpr(
        "username",
        "all_stops AS stops",
        "mean_gap_us",
        "department",
        "threshold_us",
        "route",
    )


def sessions(events: DataFrame, route_filter: str = IS_SESSION_ROUTE) -> DataFrame:
    """Sessionize the stops of technicians whose route matches the SQL predicate ``route_filter``.

    ``cells`` lists the minute buckets in which a session has stops.
    """
    technician_window = time_ordered_window(["username"]).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    minute_buckets = busy_minutes(
        stops(events), F.expr(f"{_FIRST_STOP} AS first_stop")
    ).withColumns(
        {
            "all_stops": F.sum("stops").over(technician_window),
            "earliest": F.min("first_stop").over(technician_window),
            "latest_at": F.max("last_at").over(technician_window),
        }
    )
    return (
        assign_session_numbers(
            _with_route(minute_buckets).filter(route_filter),
            ["username"],
            "threshold_us",
        )
        .groupBy("username", "route", "session_no")
        .agg(
            F.expr("min(first_at) AS started_at"),
            F.expr("max(last_at) AS stopped_at"),
            F.expr("sum(stops) AS stops"),
            F.expr("sum(items) AS items"),
            F.expr("collect_list(cell) AS cells"),
        )
    )


def estimate_item_times(events: DataFrame, approximate: bool = False) -> DataFrame:
    """Return the lower median of seconds per block for each technician with at least two sessions."""
    median_expr = _APPROXIMATE_MEDIAN if approximate else _EXACT_MEDIAN
    return (
        _with_adjacent_sessions(sessions(events))
        .groupBy("username", "route")
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr(
                f"int(coalesce({median_expr}, {DEFAULT_ITEM_SECONDS})) AS item_seconds"
            ),
        )
        .filter("sessions >= 2")
    )


def estimate_stop_intervals(
    events: DataFrame, route_filter: str = IS_TRANSLATED_ROUTE
) -> DataFrame:
    """Return each stop with its technician's ``route`` and the estimated ``begins_at`` and ``ends_at``."""
    median_seconds = F.coalesce(
        F.expr(_EXACT_MEDIAN).over(Window.partitionBy("username")),
        F.lit(DEFAULT_ITEM_SECONDS),
    )
    session_times = (
        _with_adjacent_sessions(sessions(events, route_filter))
        .withColumn("item_seconds", median_seconds)
        .selectExpr("*", f"bigint(item_seconds) * items * {SECOND_US} AS typical_us")
        .selectExpr(
            "username",
            "route",
            """CASE WHEN route = 'closed' OR coalesce(previous_stop, next_stop) IS NULL THEN started_at
                    ELSE coalesce(previous_stop, timestamp_micros(unix_micros(stopped_at) - typical_us))
               END AS session_begins_at""",
            """CASE WHEN route = 'open' OR coalesce(previous_stop, next_stop) IS NULL THEN stopped_at
                    ELSE coalesce(next_stop, timestamp_micros(unix_micros(started_at) + typical_us))
               END AS session_ends_at""",
            "explode(cells) AS cell",
        )
    )
    return lookup(stops(events), session_times, ["username", "cell"]).selectExpr(
        *("requisitionid", "tokenid", "username", "workstation", "status", "route"),
        "IF(route = 'quick', happened_at, session_begins_at) AS begins_at",
        "IF(route = 'quick', NULL, session_ends_at) AS ends_at",
    )


def build_estimated_events(
    events: DataFrame, route_filter: str = IS_TRANSLATED_ROUTE
) -> DataFrame:
    """Build sectioning events for technicians whose route matches the SQL predicate ``route_filter``."""
    start = Event(
        Activity.SECTIONING, Lifecycle.START, Token.BLOCK, _LAB, at="begins_at"
    )
    end = Event(Activity.SECTIONING, Lifecycle.END, Token.BLOCK, _LAB, at="ends_at")
    return apply_row_rules(
        estimate_stop_intervals(events, route_filter),
        [RowRule(IS_TRANSLATED_ROUTE, [start]), RowRule(IS_SESSION_ROUTE, [end])],
    )


def build_quick_starts(events: DataFrame) -> DataFrame:
    """Build start events for the ``quick`` route only, which needs no sessionization."""
    quick_stops = lookup(
        stops(events),
        compute_technician_pace(events).filter("route = 'quick'"),
        ["username"],
        "left_semi",
    )
    return to_events(
        quick_stops, Event(Activity.SECTIONING, Lifecycle.START, Token.BLOCK, _LAB)
    )


def _with_route(technician_stats: DataFrame) -> DataFrame:
    """Derive the mean gap, department, threshold and route from ``all_stops``, ``earliest`` and ``latest_at``."""
    return technician_stats.filter("all_stops >= 2").selectExpr(
        "*",
        "(unix_micros(latest_at) - unix_micros(earliest.happened_at)) div nullif(all_stops - 1, 0) AS mean_gap_us",
        "earliest.status AS department",
        f"mean_gap_us * IF(mean_gap_us >= {QUICK_GAP_US} AND mean_gap_us < {SLOW_GAP_US}, 2, 1) AS threshold_us",
        f"""CASE WHEN department = '{SKIPPED_DEPARTMENT}' THEN 'skip'
                 WHEN threshold_us < {QUICK_GAP_US} THEN 'quick'
                 WHEN department IN {HISTOLOGY_DEPARTMENTS} THEN 'open'
                 ELSE 'closed' END AS route""",
    )


def _with_adjacent_sessions(work_sessions: DataFrame) -> DataFrame:
    """Add the previous and next sessions' timestamps, and ``seconds_per_item`` including the adjacent gap.

    Rounding and capping are monotonic, so they can be applied before the median. This limits its
    input to 1,801 distinct values per technician.
    """
    technician_window = Window.partitionBy("username").orderBy("session_no")
    duration_us = """IF(route = 'open', unix_micros(stopped_at) - unix_micros(previous_stop),
                                      unix_micros(next_start) - unix_micros(started_at))"""
    return work_sessions.withColumns(
        {
            "previous_stop": F.lag("stopped_at").over(technician_window),
            "next_start": F.lead("started_at").over(technician_window),
            "next_stop": F.lead("stopped_at").over(technician_window),
        }
    ).selectExpr(
        "*",
        f"bround(try_divide({duration_us}, items * {SECOND_US})) AS uncapped",
        f"int(IF(uncapped > {MAX_ITEM_SECONDS}, {MAX_ITEM_SECONDS}, uncapped)) AS seconds_per_item",
    )

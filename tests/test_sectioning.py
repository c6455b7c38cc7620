"""Tests for sectioning time estimation, using synthetic technician events and hand-computed expected results."""

import pytest

from labtrail.rules import sectioning
from tests.lab import make_audit_row, rows_of, trail, utc_after

# Three sessions with two, three and one STOP events. The mean gap is 600 s, so the session gap threshold is 1200 s.
TECHNICIAN_EVENT_OFFSETS = [0, 100, 1400, 1500, 1600, 3000]


def stops(offsets, department="SNHIST", user=1, **overrides):
    return [
        make_audit_row(
            "STOP", "SECT", offset, token=i, user=user, status=department, **overrides
        )
        for i, offset in enumerate(offsets)
    ]


def get_times_per_block(spark, rows):
    events_df = sectioning.build_estimated_events(trail(spark, *rows))
    return rows_of(
        events_df.groupBy("token_id")
        .pivot("event_type", [1, 2])
        .agg({"happened_at": "max"}),
        "1",
        "2",
    )


def test_pace_and_department_determine_route(spark):
    technicians = [
        (29.999999, "SNHIST", 29_999_999, "quick"),
        (30, "SNHIST", 60_000_000, "open"),
        (899, "SNHISTSTOR", 1_798_000_000, "open"),
        (900, "SNIMM", 900_000_000, "closed"),
        (100, None, 200_000_000, "closed"),
        (5, "SNMOLP", 5_000_000, "skip"),
    ]
    rows = [
        row
        for user, (gap, dept, _, _) in enumerate(technicians)
        for row in stops([0, gap], dept, user)
    ]
    ignored_rows = (
        stops([0], user=50) + stops([0, 60], user=None) + stops([None, 0], user=51)
    )
    actual = rows_of(
        sectioning.compute_technician_pace(trail(spark, *rows, *ignored_rows)),
        "username",
        "threshold_us",
        "route",
    )
    assert actual == [
        (user, threshold, route)
        for user, (_, _, threshold, route) in enumerate(technicians)
    ]


def test_department_comes_from_earliest_stop_event_even_if_null(spark):
    rows = [
        make_audit_row("STOP", "SECT", 0, token=1),
        make_audit_row("STOP", "SECT", 0, token=2, status="SNMOLP"),
        *stops([500]),
    ]
    assert rows_of(
        sectioning.compute_technician_pace(trail(spark, *rows)), "department", "route"
    ) == [(None, "closed")]


def test_gap_equal_to_threshold_does_not_split_session(spark):
    sessions_df = sectioning.sessions(
        trail(spark, *stops([0, 200, 200, 401, 401, 500]))
    )
    assert rows_of(sessions_df, "session_no", "started_at", "stopped_at", "stops") == [
        (0, utc_after(0), utc_after(200), 3),
        (1, utc_after(401), utc_after(500), 3),
    ]


def test_open_sessions_start_at_previous_session_end(spark):
    # Per-block durations are 1500 / 3 and 1400 / 1, so the lower median is 500 s.
    intervals = [(100 - 2 * 500, 100)] * 2 + [(100, 1600)] * 3 + [(1600, 3000)]
    assert get_times_per_block(spark, stops(TECHNICIAN_EVENT_OFFSETS)) == [
        (utc_after(start), utc_after(end)) for start, end in intervals
    ]


def test_closed_sessions_extend_to_next_session_end(spark):
    # Per-block durations are 1400 / 2 and 1600 / 3, so the lower median rounds to 533 s.
    intervals = [(0, 1600)] * 2 + [(1400, 3000)] * 3 + [(3000, 3533)]
    assert get_times_per_block(spark, stops(TECHNICIAN_EVENT_OFFSETS, "SNNYRE")) == [
        (utc_after(start), utc_after(end)) for start, end in intervals
    ]


@pytest.mark.parametrize("department", ["SNHIST", "SNIMM"])
def test_single_session_keeps_original_boundaries(spark, department):
    assert (
        get_times_per_block(spark, stops([0, 100], department))
        == [(utc_after(0), utc_after(100))] * 2
    )


def test_quick_route_emits_only_starts_and_molecular_pathology_is_skipped(spark):
    assert get_times_per_block(
        spark, stops([0, 10]) + stops(TECHNICIAN_EVENT_OFFSETS, "SNMOLP", user=2)
    ) == [(utc_after(0), None), (utc_after(10), None)]


@pytest.mark.parametrize("approximate", [False, True])
def test_item_time_applies_half_even_rounding_cap_and_default(spark, approximate):
    offsets_by_user = [[0, 0, 0, 1001, 1001], [0, 0, 0, 1003, 1003], [0, 0, 9000]]
    rows = [
        row
        for user, offsets in enumerate(offsets_by_user)
        for row in stops(offsets, user=user)
    ]
    rows += stops([0, 0, 0, 1000], user=3, case=None) + stops([0, 100], user=4)
    result_df = sectioning.estimate_item_times(trail(spark, *rows), approximate)
    assert rows_of(result_df, "username", "item_seconds") == [
        (0, 500),
        (1, 502),
        (2, 1800),
        (3, 60),
    ]


def test_lab_ref_is_derived_from_status_of_each_stop_event(spark):
    statuses = ["SNHIST", "SNIMM", "SNNYRE", "SNNEVRO", "SNMOLP", "snimm", None]
    rows = [
        make_audit_row("STOP", "SECT", i, token=i, status=status)
        for i, status in enumerate(statuses)
    ]
    actual = rows_of(
        sectioning.build_estimated_events(trail(spark, *rows)), "token_id", "lab_ref"
    )
    assert [lab_ref for _, lab_ref in actual] == [0, 2, 3, 4, 5, 0, 0]

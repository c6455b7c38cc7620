"""Tests for custody, critical paths, delay causes and translation reconciliation against hand-computed results."""

from labtrail.quality.queries import translation_reconciliation
from labtrail.reports import queries
from labtrail.reports.custody import build_custody_periods
from tests.lab import (
    activity_codes,
    make_audit_row,
    rows_of,
    trail,
    utc_after,
    write_lab_tables,
)

SECONDS_PER_HOUR = 3600


def test_custody_transfers_between_recipients_until_signed(spark):
    entries = [
        ("SIGN", 0, None),
        *[("PAT_DAN", 1, "A")] * 2,
        ("PAT_EAN", 2, "A"),
        ("PAT_EAN", 3, "a"),
        ("PAT_EAN", 3, None),
        ("SIGN", 5, "B"),
        ("PAT_EAN", 5, "C"),
        ("SIGN", 6, None),
        ("PAT_DAN", 7, "C"),
        ("SIGN", None, None),
        ("sign", 8, None),
    ]
    events = trail(
        spark,
        *(
            make_audit_row(
                action, None, hour and hour * SECONDS_PER_HOUR, info=recipient
            )
            for action, hour, recipient in entries
        )
    )
    assert rows_of(
        build_custody_periods(events),
        "period_no",
        "recipient",
        "held_from",
        "outcome",
        "hours",
    ) == [
        (1, "A", utc_after(SECONDS_PER_HOUR), "passed", 2),
        (2, None, utc_after(3 * SECONDS_PER_HOUR), "passed", 0),
        (3, "a", utc_after(3 * SECONDS_PER_HOUR), "passed", 2),
        (4, "C", utc_after(5 * SECONDS_PER_HOUR), "signed", 0),
        (5, "C", utc_after(7 * SECONDS_PER_HOUR), "open", None),
    ]


def test_critical_path_traces_last_slide_to_nearest_ancestor_block(spark, tmp_path):
    events = [
        *(make_audit_row("AO", "1", 0, case=case) for case in (1, 2, 3)),
        *(
            make_audit_row("PAT_DAN", None, 10 * SECONDS_PER_HOUR, case=case)
            for case in (1, 2)
        ),
        make_audit_row("RE", "934", SECONDS_PER_HOUR, info="MAKRO"),
        make_audit_row(
            "START", "FREM", 2 * SECONDS_PER_HOUR, token=21, status="4 timer"
        ),
        make_audit_row("STOP", "SECT", 5 * SECONDS_PER_HOUR, token=21),
        make_audit_row("STOP", "SECT", 7 * SECONDS_PER_HOUR, token=20),
        # Slide 30 has the earliest first scan, slides 32 and 33 tie, and slide 34 was scanned after the assignment.
        *(
            make_audit_row("STOP", "SKAN", hour * SECONDS_PER_HOUR, token=slide)
            for slide, hour in [(30, 7), (30, 9), (32, 8), (33, 8)]
        ),
        make_audit_row("STOP", "SKAN", 11 * SECONDS_PER_HOUR, token=34),
        make_audit_row("STOP", "SKAN", 10 * SECONDS_PER_HOUR, case=2, token=40),
    ]
    hierarchy = [
        (20, 2, None),
        (21, 2, 20),
        (31, None, 21),
        (32, 3, 31),
        (33, 3, 20),
        (40, 3, 41),
        (41, 3, 40),
    ]
    tokens = [
        {"tokenid": token_id, "token_type": token_type, "parent_tokenid": parent_id}
        for token_id, token_type, parent_id in hierarchy
    ]
    result_df = queries.case_critical_path(
        spark, write_lab_tables(tmp_path, lab_events=events, specimen_tokens=tokens)
    )
    assert rows_of(result_df.drop("reached_at")) == [
        *(
            (1, stage, 32, 21, hours)
            for stage, hours in [(1, 1), (2, 5), (4, 0), (6, 2), (7, 2)]
        ),
        (2, 6, 40, None, 10),
        (2, 7, 40, None, 0),
    ]


def test_frequent_traits_report_share_of_slow_cases(spark, tmp_path):
    """Case n takes n hours, so only case 10 is slow. The minimum itemset support is two of the ten cases."""
    events = [
        *(make_audit_row("AO", "1", 0, case=case) for case in range(1, 12)),
        *(
            make_audit_row("PAT_DAN", None, case * SECONDS_PER_HOUR, case=case)
            for case in range(1, 11)
        ),
        *(
            make_audit_row("STOP", "DEKAL", 9 * SECONDS_PER_HOUR, case=case)
            for case in (8, 9, 10, 10)
        ),
        make_audit_row("DELA", None, 0, case=10),
    ]
    requisitions = [
        {"requisitionid": 9, "priority": " Urgent", "requester": "A"},
        {"requisitionid": 10, "priority": "urgent", "requester": "B"},
    ]
    data_dir = write_lab_tables(tmp_path, lab_events=events, requisitions=requisitions)
    expected = {
        (None, None, priority, weekday, month, activities)
        + ((2, 1, 9.5, 5) if priority or activities else (10, 1, 5.5, 1))
        for priority in (None, "urgent")
        for activities in (None, "41")
        for weekday in (None, 1)
        for month in (None, 1)
        if priority or activities or weekday or month
    }
    actual = rows_of(queries.slow_case_traits(spark, data_dir, support_percent=20))
    assert (len(actual), set(actual)) == (15, expected)


class TestReconciliation:
    def test_each_selected_row_has_exactly_one_outcome(self, spark, tmp_path):
        events = [
            *(
                make_audit_row("RE", "934", 0, user=user, info="NYMAKRO")
                for user in (1, None)
            ),
            make_audit_row("RE", "934", 0, user=None, info="MAKRO"),
            *(
                make_audit_row("START", "FREM", seconds, token=5)
                for seconds in (0, 0, None)
            ),
            *(
                make_audit_row(action, "STØP", 0, token=5, status="AUTO")
                for action in ("START", "STOP", "STOP", "PAUSE")
            ),
            *(
                make_audit_row("STOP", "SECT", seconds, user=user)
                for user, seconds in [(1, 0), (1, 5), (1, None), (2, 0), (None, 0)]
            ),
            *(
                make_audit_row("STOP", "SECT", seconds, user=3, status="SNMOLP")
                for seconds in (0, 100)
            ),
            *(
                make_audit_row("PAT_DAN", "SKAN", 0, info=recipient)
                for recipient in ("A", None)
            ),
        ]
        data_dir = write_lab_tables(
            tmp_path, lab_events=events, activity_codes=activity_codes()
        )
        actual = rows_of(translation_reconciliation(spark, data_dir))
        assert len(actual) == 16
        assert [row for row in actual if any(row[1:])] == [
            (30, 3, 1, 0, 2, 2),
            (40, 3, 0, 2, 1, 2),
            (51, 3, 0, 1, 2, 2),
            (60, 7, 5, 0, 2, 2),
            (80, 2, 0, 1, 1, 1),
            (81, 2, 0, 0, 2, 2),
            (85, 2, 0, 0, 2, 4),
        ]

    def test_stale_log_does_not_reconcile(self, spark, messy_lab, empty_log_path):
        actual = translation_reconciliation(
            spark, messy_lab, log_path=empty_log_path
        ).collect()
        assert all(row.used > 0 == row.events for row in actual)

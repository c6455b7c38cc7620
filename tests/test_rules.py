"""Unit tests for the translation rules, using small synthetic inputs and hand-computed expected results."""

from datetime import UTC, datetime

import pytest

from labtrail.rules import (
    accessioning,
    assignment,
    containers,
    embedding,
    grossing,
    processing,
    slides,
)
from labtrail.rules.forms import apply_pick_rules, apply_row_rules
from tests.lab import make_audit_row, opening, openings, rows_of, trail, utc_after

CASE_TIME_USER_COLUMNS = ("requisitionid", "happened_at", "username")
LIFECYCLE_COLUMNS = ("event_type", "happened_at")


class TestAccessioning:
    def test_end_rule_matches_electronic_and_manual_registrations(self, spark):
        rows = [
            make_audit_row("AO", None, 1),
            make_audit_row("ERF", "2", 2),
            make_audit_row("ERF", "1", 3),
            make_audit_row("ao", "1", 4),
        ]
        result_df = apply_row_rules(
            trail(spark, *rows, make_audit_row("AO", "1", None, case=None)),
            [accessioning.END_RULE],
        )
        assert rows_of(result_df, *CASE_TIME_USER_COLUMNS) == [
            (None, None, 1),
            (1, utc_after(1), 1),
            (1, utc_after(2), 1),
        ]

    def test_start_is_earliest_case_access_preceding_a_registration(self, spark):
        events_df = trail(
            spark,
            make_audit_row("AO", "1", 5),
            make_audit_row("AO", "1", 50),
            make_audit_row("AO", "1", 10, case=2),
        )
        access_df = openings(
            spark,
            opening(20, user=8),
            opening(20, user=7),
            opening(30, user=None),
            opening(None, user=6),
            opening(10, case=2),
            opening(0, case=3),
        )
        assert rows_of(
            accessioning.opened_starts(events_df, access_df), *CASE_TIME_USER_COLUMNS
        ) == [(1, utc_after(20), 7)]

    def test_manual_start_is_previous_entry_by_same_user(self, spark):
        events_df = trail(
            spark,
            make_audit_row("ERF", "2", 0, case=10),
            make_audit_row("ERF", "2", 90_000, case=11),
            make_audit_row("ERF", "2", 90_000, case=11),
            make_audit_row("AO", "1", 99_000, case=12, user=2),
            make_audit_row("ERF", "2", 99_500, case=13),
            make_audit_row("ERF", "2", 99_000, case=14, user=2),
            make_audit_row("ERF", "2", 99_900, case=15, user=None),
        )
        entries_df = accessioning.build_recorded_entries(
            events_df, openings(spark, opening(95_000, case=12))
        )
        assert rows_of(
            accessioning.build_manual_starts(entries_df), *CASE_TIME_USER_COLUMNS
        ) == [
            (11, utc_after(0), 1),
            (11, utc_after(90_000), 1),
            (13, utc_after(95_000), 1),
            (14, utc_after(99_000), 2),
        ]


class TestGrossing:
    @pytest.fixture
    def events(self, spark):
        return trail(
            spark,
            make_audit_row("RE", "934", 10, info="MAKRO"),
            make_audit_row("RETT", "934", 500),
            make_audit_row("RE", "934", 100, user=2, info="NYMAKRO"),
            make_audit_row("RETT", "934", 300, user=2),
            make_audit_row("RE", "934", 100, user=None, info="NYMAKRO"),
        )

    def test_repeat_grossing_ends_at_latest_entry_by_same_user(self, events):
        assert rows_of(grossing.ends(events), *CASE_TIME_USER_COLUMNS) == [
            (1, utc_after(10), 1),
            (1, utc_after(300), 2),
        ]

    def test_start_requires_case_access_before_end_by_same_user(self, spark, events):
        access_df = openings(
            spark,
            opening(0, user=9),
            opening(0, user=None),
            opening(10),
            opening(200, user=2),
        )
        assert rows_of(grossing.starts(events, access_df), *CASE_TIME_USER_COLUMNS) == [
            (1, utc_after(200), 2)
        ]


class TestContainers:
    def test_archived_rule_matches_only_residual_material_locations(self, spark):
        locations = [
            "Kjeller R4 12 RESTMAT",
            "flyttet:\nA B 1 RESTMATERIALE",
            "R4 12 RESTMAT",
            "A B ١ RESTMAT",
            None,
        ]
        events_df = trail(
            spark,
            *(
                make_audit_row("ARCH", None, 0, case=case_id, info=info)
                for case_id, info in enumerate(locations)
            ),
        )
        assert rows_of(
            apply_pick_rules(events_df, [containers.ARCHIVED_RULE]), "requisitionid"
        ) == [(0,), (1,)]

    def test_archived_rule_matches_location_at_end_of_long_text(self, spark):
        events_df = trail(
            spark, make_audit_row("ARCH", None, 0, info="x" * 200_000 + " B 1 RESTMAT")
        )
        assert apply_pick_rules(events_df, [containers.ARCHIVED_RULE]).count() == 1

    def test_keeps_latest_archival_and_earliest_retrieval_per_user(self, spark):
        rows = [
            make_audit_row(action, None, offset, info="A B 1 RESTMAT")
            for action in ("ARCH", "DELA")
            for offset in (None, 1, 2)
        ]
        events_df = trail(spark, *rows, make_audit_row("DELA", None, None, user=2))
        result_df = apply_pick_rules(
            events_df, [containers.ARCHIVED_RULE, containers.RETRIEVED_RULE]
        )
        expected = [(31, 1, utc_after(2)), (32, 1, utc_after(1)), (32, 2, None)]
        assert rows_of(result_df, "event_name", "username", "happened_at") == expected


class TestProcessing:
    def test_end_time_uses_duration_parsed_from_programme_text(self, spark):
        minutes_by_status = {
            "12,5 timer natt": 750,
            "4,1 timer": 246,
            "13.5 timer": 300,
            "P3 8 timer + 2 timer": 480,
            "1,33 timer": 79,
            "0,99999999999999999999999999999999999999999 timer": 59,
            "9timer": None,
            "6 Timer": None,
            "99999999 timer": None,
            "9" * 40 + " timer": None,
            None: None,
        }
        events_df = trail(
            spark,
            *(
                make_audit_row("START", "FREM", 0, token=i, status=status)
                for i, status in enumerate(minutes_by_status)
            ),
        )
        expected = [
            (i, None if minutes is None else utc_after(60 * minutes))
            for i, minutes in enumerate(minutes_by_status.values())
        ]
        assert rows_of(processing.runs(events_df), "tokenid", "ends_at") == expected

    def test_uses_only_latest_start_per_block(self, spark):
        events_df = trail(
            spark,
            make_audit_row("START", "FREM", 0, status="9 timer"),
            make_audit_row("START", "FREM", 60, user=2, status="1 timer"),
            make_audit_row("START", "FREM", 60, user=None, status="5 timer"),
            make_audit_row("START", "FREM", None, user=3, status="7 timer"),
        )
        result_df = apply_pick_rules(events_df, [processing.LAST_RUN_RULE])
        assert rows_of(result_df, *LIFECYCLE_COLUMNS, "username") == [
            (1, utc_after(60), 2),
            (2, utc_after(3660), 2),
        ]

    def test_every_decalcification_row_emits_an_end_event(self, spark):
        events_df = trail(
            spark, make_audit_row("START", "DEKAL", 0), make_audit_row(None, "DEKAL", 5)
        )
        result_df = apply_row_rules(events_df, processing.DECALCIFICATION)
        assert rows_of(result_df, *LIFECYCLE_COLUMNS) == [
            (1, utc_after(0)),
            (2, utc_after(0)),
            (2, utc_after(5)),
        ]


class TestEmbedding:
    def test_status_determines_manual_or_automatic_embedding(self, spark):
        statuses = ["STØP", "STOP", "", None]
        events_df = trail(
            spark,
            *(
                make_audit_row("START", "STØP", 0, token=i, status=status)
                for i, status in enumerate(statuses)
            ),
        )
        assert rows_of(
            apply_row_rules(events_df, [embedding.MANUAL_RULE]), "token_id"
        ) == [(0,)]
        assert rows_of(
            apply_pick_rules(events_df, embedding.AUTOMATIC_RULES), "token_id"
        ) == [(1,), (2,)]

    def test_automatic_rules_break_ties_by_min_for_starts_and_max_for_ends(self, spark):
        rows = [
            make_audit_row(action, "IN_ATEK2_HBE", offset, user=user, status="AUTO")
            for action in ("START", "STOP")
            for offset in (None, 0, 9)
            for user in (None, 1, 2)
        ]
        result_df = apply_pick_rules(trail(spark, *rows), embedding.AUTOMATIC_RULES)
        assert rows_of(result_df, *LIFECYCLE_COLUMNS, "username") == [
            (1, utc_after(0), None),
            (2, utc_after(9), 2),
        ]

    def test_keeps_latest_coordination_per_block_across_cases(self, spark):
        events_df = trail(
            spark,
            make_audit_row("STOP", "KOORD", 0, case=9, token=5),
            make_audit_row("STOP", "KOORD", 1, case=None, token=5),
        )
        assert rows_of(
            apply_pick_rules(events_df, [embedding.COORDINATION]),
            *CASE_TIME_USER_COLUMNS,
        ) == [(None, utc_after(1), 1)]


class TestSlides:
    def test_scan_lasts_thirty_elapsed_minutes_across_dst_transition(self, spark):
        result_df = apply_row_rules(
            trail(spark, make_audit_row(None, "SKAN", datetime(2024, 3, 31, 3, 10))),
            [slides.SCANNING],
        )
        start = datetime(2024, 3, 31, 0, 40, tzinfo=UTC)
        end = datetime(2024, 3, 31, 1, 10, tzinfo=UTC)
        assert rows_of(result_df, *LIFECYCLE_COLUMNS) == [(1, start), (2, end)]

    def test_status_determines_staining_type(self, spark):
        events_df = trail(
            spark,
            *(
                make_audit_row("START", "FARG", 0, status=status)
                for status in ("IN-TTHIST", "FARGE", "IN_BENCH", "?")
            ),
        )
        result_df = apply_row_rules(
            events_df,
            [slides.AUTOMATIC_STAINING, slides.MANUAL_STAINING, slides.IHC_STAINING],
        )
        assert rows_of(result_df, "event_name", *LIFECYCLE_COLUMNS, "lab_ref") == [
            (70, 1, utc_after(-1500), 0),
            (70, 2, utc_after(0), 0),
            (71, 2, utc_after(0), 0),
            (72, 1, utc_after(0), 2),
        ]


def test_recipients_tied_at_earliest_timestamp_are_not_reassignments(spark):
    assignments = [
        (0, "P1"),
        (0, "P2"),
        (50, "P3"),
        (70, "P1"),
        (80, None),
        (None, "P4"),
    ]
    events_df = trail(
        spark,
        *(
            make_audit_row("PAT_DAN", None, offset, info=recipient)
            for offset, recipient in assignments
        ),
    )
    assert assignment.get_recipient_assignments(events_df).count() == 5
    assert rows_of(
        assignment.find_reassignments(events_df), "recipient", "happened_at"
    ) == [(None, utc_after(80)), ("P3", utc_after(50))]


def test_row_matching_multiple_rules_emits_events_for_each(spark):
    result_df = apply_row_rules(
        trail(spark, make_audit_row("AO", "SKAN", 0, token=5)),
        [accessioning.END_RULE, slides.SCANNING],
    )
    assert rows_of(result_df, "event_name", "event_type", "token_id") == [
        (20, 2, 1),
        (85, 1, 5),
        (85, 2, 5),
    ]

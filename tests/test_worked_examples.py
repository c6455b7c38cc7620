"""Tests of process maps, reports and quality checks against hand-computed results, covering ties, nulls and duplicates."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from labtrail.mining import conformance, maps, timing, traces
from labtrail.plans import queries as plans
from labtrail.plans.incremental import compute_log_changes
from labtrail.plans.translation import translate, with_case_tokens
from labtrail.quality import estimates, inputs, repairs
from labtrail.quality.log import count_defects
from labtrail.reports import access, ancestry, stations, turnaround
from labtrail.rules import accessioning
from labtrail.rules import queries as rules
from labtrail.schemas import EVENT_LOG, TABLES
from labtrail.streaming.queries import stream_hourly_station_load
from tests.lab import (
    make_audit_row,
    make_dataframe,
    opening,
    openings,
    rows_of,
    trail,
    utc_after,
    write_lab_tables,
)

HOUR, DAY = 3600, 86_400
MONDAY = date(2024, 1, 15)
JANUARY = date(2024, 1, 1)


def table(spark, table_name: str, columns: str, *rows: tuple):
    return make_dataframe(
        spark,
        [dict(zip(columns.split(), row, strict=True)) for row in rows],
        TABLES[table_name],
    )


class TestLog:
    @pytest.fixture
    def log(self, spark):
        """Build a log where case 1 has trace 20, 30, 30, 40 (one duplicate row) and case 2 has 30 and 20 tied on timestamp."""
        rows = [
            (1, 20, 1, -10, 7),
            (1, 20, 2, 0, 7),
            (1, 30, 1, 40, 8),
            *[(1, 30, 2, 100, 8)] * 2,
            (1, 40, 1, 90, None),
            (1, 40, 2, 2 * HOUR, None),
            (2, 30, 2, 0, 8),
            (2, 20, 2, 0, 9),
            (2, 40, 2, None, 7),
            (None, 40, 2, 0, 7),
        ]
        events = [
            {
                "requisitionid": case_id,
                "token_id": case_id,
                "token_type": 0,
                "event_name": event_name,
                "event_type": event_type,
            }
            | {
                "happened_at": None if offset_s is None else utc_after(offset_s),
                "username": user,
            }
            for case_id, event_name, event_type, offset_s, user in rows
        ]
        return make_dataframe(spark, events, EVENT_LOG)

    def test_directly_follows(self, log):
        edges = rows_of(maps.directly_follows(log))
        assert edges == [
            (0, 20, 2, 2, None),
            (20, 30, 2, 2, 50),
            (30, 30, 1, 1, 0),
            (30, 40, 1, 1, 7100),
            (30, 99, 1, 1, None),
            (40, 99, 1, 1, None),
        ]
        for event_name in (20, 30, 40):
            assert sum(row[2] for row in edges if row[0] == event_name) == sum(
                row[2] for row in edges if row[1] == event_name
            )

    def test_dependencies(self, log):
        assert rows_of(
            maps.compute_dependencies(maps.directly_follows(log)).filter(
                "from_name = 30"
            )
        ) == [
            (30, 20, 0, 2, "follows", -2 / 3),
            (30, 30, 1, 1, "parallel", 1 / 2),
            (30, 40, 1, 0, "causes", 1 / 2),
        ]

    def test_item_flows_count_duplicate_rows_once(self, log):
        assert rows_of(maps.item_flows(log)) == [
            (0, 20, 30, 2, 2, 50),
            (0, 30, 40, 1, 1, 7100),
        ]

    def test_handovers(self, log):
        assert rows_of(maps.handovers(log)) == [(7, 8, 1, 1), (9, 8, 1, 1)]

    def test_variants(self, log):
        assert rows_of(traces.variants(log)) == [
            ("20>30", 1, 0.5, 0),
            ("20>30>40", 1, 0.5, 2),
        ]

    def test_activity_instances_and_waiting_times(self, log):
        instances = rows_of(
            timing.build_activity_instances(log),
            "requisitionid",
            "event_name",
            "starts",
            "ends",
            "duration_s",
        )
        assert instances[:3] == [
            (1, 20, 1, 1, 10),
            (1, 30, 1, 2, 60),
            (1, 40, 1, 1, 7110),
        ]
        assert instances[3:] == [(2, 20, 0, 1, None), (2, 30, 0, 1, None)]
        assert rows_of(timing.summarize_waiting_times(log)) == [
            (20, 30, 1, 0, 40, 40, 40),
            (30, 40, 1, 1, 0, 0, 0),
        ]

    def test_duration_summary_counts_null_durations_separately(self, spark, log):
        result_df = timing.summarize_durations(
            log,
            table(
                spark, "activity_codes", "event_name activity", (20, "In"), (30, "Cut")
            ),
        )
        assert rows_of(result_df)[:2] == [
            (20, "In", 2, 1, 10, 10, 10, 10),
            (30, "Cut", 2, 1, 60, 60, 60, 60),
        ]

    def test_drift_is_measured_against_previous_calendar_month(self, spark):
        """The 20>30 transition makes up all of January's transitions and half of February's. March has none."""
        rows = [
            (1, 20, 0),
            (1, 30, 1),
            (2, 20, 0),
            (2, 30, 20),
            (2, 40, 21),
            (2, 85, 80),
        ]
        events = [
            {
                "requisitionid": case_id,
                "event_name": event_name,
                "event_type": 2,
                "happened_at": utc_after(day * DAY),
            }
            for case_id, event_name, day in rows
        ]
        expected = [
            (JANUARY, 1, None),
            (date(2024, 2, 1), 2, 0.5),
            (date(2024, 4, 1), 1, None),
        ]
        assert (
            rows_of(
                maps.compute_monthly_drift(make_dataframe(spark, events, EVENT_LOG))
            )
            == expected
        )

    def test_throughput_grand_total(self, log):
        assert max(
            rows_of(
                timing.compute_throughput(log),
                "rollup_level",
                "events",
                "cases",
                "users",
            )
        ) == (3, 7, 2, 3)

    def test_equal_timestamps_are_not_order_violations(self, spark, log):
        columns = "rule_id earlier_name later_name max_wait_hours"
        rule_rows = [(1, 20, 30, None), (2, 30, 40, 1), (3, 40, 30, None)]
        violations_df = conformance.find_violations(
            log, table(spark, "activity_rules", columns, *rule_rows)
        )
        expected = [(1, 2, "overdue"), (1, 3, "order"), (2, 3, "missing")]
        assert (
            rows_of(violations_df, "requisitionid", "rule_id", "violation") == expected
        )

    def test_defect_counts(self, spark, log):
        defects_df = count_defects(
            log, table(spark, "requisitions", "requisitionid", (1,))
        )
        assert rows_of(defects_df.filter("event_type = 2 AND event_name > 20")) == [
            (30, 2, 3, 0, 0, 0, 0, 1, 1),
            (40, 2, 3, 1, 1, 1, 1, 1, 0),
        ]


class TestTranslation:
    def test_first_assignment(self, spark, tmp_path):
        rows = [
            make_audit_row("PAT_DAN", None, 5, user=3),
            make_audit_row("PAT_EAN", None, 5, user=2),
            make_audit_row("PAT_DAN", None, None),
        ]
        rows += [
            make_audit_row("pat_dan", None, 0),
            make_audit_row("PAT_DAN", None, None, case=2, user=4),
        ]
        rows += [
            make_audit_row("PAT_EAN", None, 9, case=None, user=user)
            for user in (1, None, None)
        ]
        result_df = rules.first_assignment(
            spark, write_lab_tables(tmp_path, lab_events=rows)
        )
        expected = [(None, utc_after(9), None), (1, utc_after(5), 2), (2, None, 4)]
        assert (
            rows_of(result_df, "requisitionid", "happened_at", "username") == expected
        )

    def test_case_tokens(self, spark):
        events_df = trail(
            spark,
            make_audit_row("PAT_DAN", None, 0, info="P"),
            make_audit_row("STOP", "KOORD", 0, case=None, token=5),
        )
        actual = rows_of(
            with_case_tokens(translate(events_df, openings(spark))),
            "event_name",
            "token_id",
            "token_type",
        )
        assert actual == [(59, None, 2), (80, 1, 0), (81, 1, 0), (81, 1, 0)]

    def test_accessioning_timeline_and_row_counts(self, spark):
        events_df = trail(
            spark,
            make_audit_row("AO", "1", 10),
            *[make_audit_row("ERF", "2", 30, case=2)] * 2,
            make_audit_row("ERF", "1", 20),
        )
        access_df = openings(spark, opening(0), opening(None))
        expected_timeline = [
            ("A", 0),
            ("B", 10),
            ("C", 30),
            ("C", 30),
            ("D", 10),
            ("D", 30),
        ]
        actual = rows_of(
            accessioning.build_timeline(events_df, access_df), "type", "happened_at"
        )
        assert actual == [
            (row_type, utc_after(offset_s)) for row_type, offset_s in expected_timeline
        ]
        expected_counts = {
            "events": 4,
            "access": 2,
            "ends": 3,
            "abc": 4,
            "abcd": 6,
            "starts": 3,
            "log": 6,
        }
        assert (
            dict(rows_of(accessioning.count_rows_per_step(events_df, access_df)))
            == expected_counts
        )

    def test_late_access_row_shifts_start_and_updates_both_user_timelines(self, spark):
        late_arrival = {"loaded_at": utc_after(9 * DAY)}
        manual_rows = [
            make_audit_row("ERF", "2", 60, case=2, user=7),
            make_audit_row("ERF", "2", 60, case=3, user=8),
        ]
        events_df = trail(
            spark,
            make_audit_row("AO", "1", 100),
            *manual_rows,
            *[make_audit_row("STOP", "DEKAL", 0) | late_arrival] * 2,
        )
        access_df = openings(
            spark, opening(50, user=7), opening(40, user=8) | late_arrival
        )
        changes_df = compute_log_changes(
            events_df, access_df, F.col("loaded_at") >= utc_after(DAY)
        )
        assert rows_of(
            changes_df, "event_name", "requisitionid", "happened_at", "copies_added"
        ) == [
            (20, 1, utc_after(40), 1),
            (20, 1, utc_after(50), -1),
            (20, 2, utc_after(50), -1),
            (20, 3, utc_after(40), 1),
            (41, 1, utc_after(0), 2),
        ]

    def test_only_valid_feed_lines_are_translated(self, spark, tmp_path):
        line = {
            "eventid": "AO",
            "eventdate": "2024-01-15",
            "eventtime": "09:00:05",
            "requisitionid": str(2**64 - 1),
        }
        lines = [
            line | {"line_id": 1},
            line | {"line_id": 2},
            line | {"line_id": 3, "eventdate": "2024-02-30"},
        ]
        result_df = plans.feed_event_log(
            spark, write_lab_tables(tmp_path, site_feed=lines)
        )
        assert (
            rows_of(result_df, "event_name", "happened_at", "requisitionid")
            == [(20, utc_after(5), 2**64 - 1)] * 2
        )


class TestReports:
    def test_turnaround_and_open_cases(self, spark):
        rows = [
            make_audit_row("AO", "1", offset_s) for offset_s in (0, 0, 50, None)
        ] + [make_audit_row("PAT_DAN", None, 2 * DAY)]
        rows += [
            make_audit_row("ERF", "2", 10, case=2),
            make_audit_row("AO", "1", 10, case=3),
            make_audit_row("PAT_EAN", None, 0, case=3),
        ]
        cases_df = turnaround.compute_case_turnaround(
            trail(spark, *rows, make_audit_row("PAT_DAN", None, 0, case=4))
        )
        assert rows_of(cases_df, "requisitionid", "turnaround_hours") == [
            (1, 48),
            (2, None),
            (3, None),
        ]
        days = [MONDAY + timedelta(days=day) for day in range(3)]
        expected = [(days[0], 2, 0, 2), (days[1], 0, 0, 2), (days[2], 0, 1, 1)]
        assert rows_of(turnaround.compute_work_in_progress(cases_df)) == expected

        requisitions_df = table(
            spark,
            "requisitions",
            "requisitionid priority",
            (1, " Urgent"),
            (2, "urgent"),
        )
        by_priority = rows_of(
            turnaround.summarise_by_specimen(cases_df, requisitions_df),
            "priority",
            "cases",
            "finished",
            "median_hours",
        )
        assert by_priority == [(None, 1, 0, None), ("urgent", 2, 1, 48)]
        survival_df = turnaround.estimate_survival(
            cases_df, requisitions_df, F.lit(utc_after(5 * DAY))
        )
        assert rows_of(survival_df) == [
            ("urgent", 3, 2, 1, 0, 0.5),
            ("urgent", 5, 1, 0, 1, 0.5),
        ]

    def test_openings_without_work_and_hands_on_times(self, spark):
        events_df = trail(
            spark, *[make_audit_row("SIGN", None, 60)] * 2, make_audit_row("AO", "1", 0)
        )
        access_df = openings(
            spark, opening(0), opening(20), opening(60), *[opening(None, case=2)] * 2
        )
        assert rows_of(access.count_openings_without_work(events_df, access_df)) == [
            (1, 5, 2, 2, 1)
        ]
        assert rows_of(
            access.compute_hands_on_times(events_df, access_df), "eventid", "hands_on_s"
        ) == [("AO", None), ("SIGN", 40)]

    def test_ancestry_handles_chains_cycles_and_dangling_references(self, spark):
        edges = [(1, 99), (2, 1), (3, 2), (4, 5), (5, 5)]
        roots_df = ancestry.find_root_items(
            table(spark, "specimen_tokens", "tokenid parent_tokenid", *edges)
        )
        expected = [
            (1, 1, 0, False),
            (2, 1, 1, False),
            (3, 1, 2, False),
            (4, None, None, True),
            (5, None, None, True),
        ]
        assert (
            rows_of(roots_df, "tokenid", "root_tokenid", "depth", "looped") == expected
        )
        episodes_df = ancestry.group_cases_into_episodes(
            table(spark, "requisitions", "requisitionid related_requisitionid", *edges)
        )
        assert rows_of(episodes_df) == [
            (1, 1, 3),
            (2, 1, 3),
            (3, 1, 3),
            (4, 4, 2),
            (5, 4, 2),
        ]

    def test_processor_runs_and_rework_rates(self, spark):
        block_starts = [(5, 0), (5, 0), (6, 600), (6, 1201), (7, None)]
        events_df = trail(
            spark,
            *(
                make_audit_row("START", "FREM", offset_s, token=block_id, machine="M")
                for block_id, offset_s in block_starts
            ),
        )
        expected_runs = [
            ("M", utc_after(0), utc_after(600), 3, 2, 1),
            ("M", utc_after(1201), utc_after(1201), 1, 1, 1),
        ]
        assert (
            rows_of(stations.infer_processor_runs(events_df, timedelta(minutes=10)))
            == expected_runs
        )
        assert rows_of(stations.compute_rework_rates(events_df)) == [
            ("FREM", JANUARY, 2, 1, 1, 0.5)
        ]

    def test_peak_processing_load_treats_end_time_as_exclusive(self, spark):
        rows = (
            make_audit_row("START", "FREM", offset_s, token=offset_s, status="1 timer")
            for offset_s in (0, 10, HOUR)
        )
        assert rows_of(stations.compute_peak_processing_load(trail(spark, *rows))) == [
            (MONDAY, 3, 2, utc_after(10))
        ]

    def test_slide_wait_is_measured_from_latest_cut_before_staining(self, spark):
        sectioning_rows = [
            make_audit_row("STOP", "SECT", offset_s, token=5)
            for offset_s in (0, 30, 101)
        ]
        events_df = trail(
            spark,
            *sectioning_rows,
            *(
                make_audit_row("STOP", "FARG", 100, token=slide_id)
                for slide_id in (6, 6, 7)
            ),
        )
        slides_df = table(
            spark,
            "specimen_tokens",
            "tokenid token_type parent_tokenid",
            (6, 3, 5),
            (7, 3, None),
        )
        assert rows_of(
            stations.compute_cut_to_stain_waits(events_df, slides_df),
            "slide_id",
            "wait_s",
        ) == [(6, 70), (7, None)]


class TestQuality:
    def test_column_profile_unknown_codes_and_arrival_delays(self, spark):
        rows = [
            make_audit_row("AO", "1", 0),
            make_audit_row(None, "1", None),
            *[make_audit_row(" ao", "1", 0) | {"loaded_at": utc_after(DAY)}] * 2,
        ]
        events_df = trail(spark, *rows)
        assert rows_of(inputs.profile_columns(events_df.select("eventid"))) == [
            ("eventid", 4, 1, 0, 2, 2, 2)
        ]
        assert rows_of(inputs.find_unknown_codes(events_df)) == [
            (None, "1", 1, 1),
            (" ao", "1", 2, 2),
        ]
        expected_by_load_date = [
            (MONDAY, 2, 1, 0, 0, 0, HOUR),
            (MONDAY + timedelta(days=1), 2, 0, 0, 2, 0, DAY),
        ]
        assert (
            rows_of(inputs.compute_arrival_delays(events_df)) == expected_by_load_date
        )

    def test_audit_trail_repairs(self, spark):
        events_df = trail(
            spark,
            *[make_audit_row("stop ", "KOORD", 0, case=2, token=5)] * 2,
            make_audit_row("STOP", "KOORD", 0, token=6),
        )
        tokens_df = table(
            spark, "specimen_tokens", "tokenid requisitionid", (5, 1), (6, 1)
        )
        assert rows_of(repairs.find_case_mismatches(events_df, tokens_df)) == [
            (5, 2, 1, 2, utc_after(0), utc_after(0))
        ]
        repaired_rows = rows_of(
            repairs.repair_audit_trail(events_df, tokens_df),
            "eventid",
            "requisitionid",
            "tokenid",
        )
        assert repaired_rows == [("STOP", 1, 5), ("STOP", 1, 6)]

    def test_timestamp_estimation_errors(self, spark):
        rows = [
            make_audit_row("START", "FREM", 0, token=block_id, status="1 timer")
            for block_id in (5, 6)
        ]
        rows += [
            make_audit_row("STOP", "FREM", offset_s, token=5)
            for offset_s in (-1, HOUR + 30, DAY)
        ]
        rows += [
            make_audit_row("START", "SECT", 0, token=5),
            *(make_audit_row("STOP", "SECT", 15 + n, token=n) for n in (5, 6)),
        ]
        assert rows_of(estimates.compute_processing_overruns(trail(spark, *rows))) == [
            (60, 2, 1, 30, 30)
        ]
        assert rows_of(estimates.compute_sectioning_errors(trail(spark, *rows))) == [
            (1, "quick", 1, 20, 20)
        ]


def test_hourly_load_deduplicates_row_redelivered_months_later(spark, tmp_path):
    events = [
        make_audit_row("START", "FREM", 10),
        make_audit_row("START", "FREM", 10, loaded_at=utc_after(330 * DAY)),
        make_audit_row("STOP", "FREM", HOUR - 1, loaded_at=utc_after(200 * DAY)),
        make_audit_row("stop", "FREM", 20),
        make_audit_row("STOP", None, HOUR),
        make_audit_row("STOP", "FREM", None),
    ]
    result_df = stream_hourly_station_load(
        spark, write_lab_tables(tmp_path, lab_events=events)
    )
    assert rows_of(result_df) == [
        (utc_after(0), "FREM", 3, 1, 1),
        (utc_after(HOUR), None, 1, 0, 1),
    ]

"""Tests for incremental loads: late-arriving rows, idempotent retries and interrupted runs."""

import pytest
from labtrail.plans import queries
from labtrail.plans.incremental import IncrementalLog
from labtrail.plans.loads import CaseProgress, DeduplicatedAuditTrail
from labtrail.plans.translation import translate
from labtrail.sinks.log import read_log
from labtrail.sinks.tables import CountedTable
from tests.compare import assert_same_rows
from tests.lab import make_audit_row, opening, openings, rows_of, trail, utc_after

INITIAL_EVENTS = [
    make_audit_row("START", "FREM", 0, token=5, status="1 timer"),
    make_audit_row("AO", "1", 1000),
    make_audit_row("ERF", "2", 600, case=2, user=7),
    make_audit_row("ERF", "2", 600, case=3, user=8),
    make_audit_row("STOP", "SKAN", 0, token=6),
    *(
        make_audit_row("STOP", "SECT", offset, token=offset, status="SNHIST")
        for offset in (0, 10)
    ),
]
INITIAL_OPENINGS = [opening(500, user=7)]

# A restart, a STOP event that reclassifies a fast technician as slow, and a duplicate of an earlier row.
LATE_EVENTS = [
    make_audit_row("START", "FREM", 50, token=5, status="2 timer"),
    make_audit_row("STOP", "SECT", 9000, token=7, status="SNHIST"),
    make_audit_row("STOP", "SKAN", 0, token=6),
]
# An earlier case opening, which moves an entry from one clerk's timeline to another's.
LATE_OPENINGS = [opening(400, user=8)]


def test_incremental_load_applies_late_data_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    initial_load = trail(spark, *INITIAL_EVENTS), openings(spark, *INITIAL_OPENINGS)
    late_load = trail(spark, *LATE_EVENTS), openings(spark, *LATE_OPENINGS)
    log = IncrementalLog(spark, str(tmp_path))
    log.apply("first", *initial_load)
    snapshot = log.read().toArrow()
    assert_same_rows(snapshot, translate(*initial_load))

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CountedTable, "append", raise_interrupted)
        log.apply("late", *late_load)
    assert_same_rows(log.read(), snapshot)
    with pytest.raises(RuntimeError, match="late was interrupted"):
        log.apply("other", *late_load)

    restarted_log = IncrementalLog(spark, str(tmp_path))
    restarted_log.apply("late", *late_load)
    restarted_log.apply("late", *late_load)
    restarted_log.apply("empty", trail(spark), openings(spark))
    log_df = read_log(spark, str(tmp_path))
    assert_same_rows(
        log_df,
        translate(
            initial_load[0].union(late_load[0]), initial_load[1].union(late_load[1])
        ),
    )
    accessioning_starts_df = log_df.filter("event_name = 20 AND event_type = 1")
    assert rows_of(accessioning_starts_df, "requisitionid", "happened_at") == [
        (1, utc_after(400)),
        (3, utc_after(400)),
    ]


def test_redelivered_rows_are_deduplicated(spark, tmp_path):
    row = make_audit_row("AO", "1", 0, info="a")
    undated_row = make_audit_row(None, None, None, case=None)
    table = DeduplicatedAuditTrail(spark, str(tmp_path))
    table.apply("first", trail(spark, row | {"loaded_at": utc_after(1)}, undated_row))
    for _ in range(2):
        table.apply(
            "second",
            trail(
                spark,
                row | {"loaded_at": utc_after(9)},
                row | {"info": "A ", "loaded_at": utc_after(9)},
            ),
        )
    table.apply("undated", trail(spark, undated_row, undated_row))
    assert rows_of(
        table.read(), "info", "first_loaded_at", "last_loaded_at", "deliveries"
    ) == [
        (None, utc_after(0), utc_after(0), 3),
        ("A ", utc_after(9), utc_after(9), 1),
        ("a", utc_after(1), utc_after(9), 2),
    ]


def test_late_arriving_row_does_not_overwrite_newer_progress(spark, tmp_path):
    table = CaseProgress(spark, str(tmp_path))
    table.apply(
        "first",
        trail(
            spark,
            make_audit_row("STOP", "SKAN", 100),
            make_audit_row("STOP", None, 100),
        ),
    )
    for _ in range(2):
        table.apply(
            "late",
            trail(
                spark,
                make_audit_row("AO", "1", 0),
                make_audit_row("AO", "1", 5, case=2),
                make_audit_row("AO", "1", None),
            ),
        )
    assert rows_of(table.read()) == [
        (1, 3, utc_after(0), utc_after(100), "SKAN", "STOP"),
        (2, 1, utc_after(5), utc_after(5), "1", "AO"),
    ]

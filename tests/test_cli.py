"""Tests for the CLI, run in the shared test Spark session."""

import re

import pytest

from labtrail import catalog, schemas
from labtrail.cli import main
from labtrail.plans.loads import CaseProgress, DeduplicatedAuditTrail
from labtrail.sinks.log import read_log
from labtrail.sinks.objects import read_objects_export
from tests.lab import (
    activity_codes,
    make_audit_row,
    opening,
    rows_of,
    write_source_export,
    write_lab_tables,
)

EVENTS = [make_audit_row("AO", "1", 60), make_audit_row("STOP", "SKAN", 7200, token=5)]
ACCESS = [opening(0)]


@pytest.fixture
def lab(spark, tmp_path):
    """Write a minimal lab dataset and return a function that maps a table name to its path."""
    lab_dir = write_lab_tables(
        tmp_path / "lab",
        lab_events=EVENTS,
        case_access=ACCESS,
        activity_codes=activity_codes(),
    )
    return lambda name: f"{lab_dir}/{name}.parquet"


def stored(spark, path):
    return spark.read.parquet(str(path))


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.queries())
    assert all(len(line.split()) > 4 for line in lines)


def test_translate_then_trace_export_and_sample(spark, lab, tmp_path, capsys):
    log_path = str(tmp_path / "log")
    main(["translate", lab("lab_events"), lab("case_access"), log_path])
    assert capsys.readouterr().out.count("|85 ") == 2
    main(["trace", log_path, "1", "--output", f"{tmp_path}/trace"])
    assert stored(spark, tmp_path / "trace").count() == 4
    main(["export", "xes", log_path, lab("activity_codes"), f"{tmp_path}/xes"])
    assert "Scanning" in next(tmp_path.glob("xes/*.xes")).read_text(encoding="utf-8")
    main(
        [
            "export-objects",
            log_path,
            lab("specimen_tokens"),
            lab("activity_codes"),
            f"{tmp_path}/objects",
        ]
    )
    objects_df = read_objects_export(spark, f"{tmp_path}/objects")["object"]
    assert rows_of(objects_df) == [("case:1", "case"), ("slide:5", "slide")]
    main(
        [
            "sample",
            log_path,
            lab("requisitions"),
            f"{tmp_path}/sample",
            "--fraction",
            "1",
        ]
    )
    assert stored(spark, tmp_path / "sample").count() == 4
    main(["query", "trace_variants", f"{tmp_path}/no-tables", "--log", log_path])
    assert "20>85" in capsys.readouterr().out


def test_convert_then_accessioning(spark, tmp_path, capsys):
    events_path = write_source_export(
        EVENTS, schemas.AUDIT_TRAIL, tmp_path / "events.parquet"
    )
    access_path = write_source_export(
        ACCESS, schemas.CASE_ACCESS, tmp_path / "access.parquet"
    )
    main(
        [
            "convert",
            events_path,
            f"{tmp_path}/events",
            access_path,
            f"{tmp_path}/access",
        ]
    )
    main(["accessioning", f"{tmp_path}/events", f"{tmp_path}/access"])
    output = capsys.readouterr().out
    assert str(2**63 + 1) in output
    assert "abcd" in output


def test_publish_lookup_release_and_erase_with_unsigned_ids(spark, tmp_path, capsys):
    events_path, access_path, log_path = (
        f"{tmp_path}/{name}" for name in ("events", "access", "log")
    )
    main(
        [
            "convert",
            write_source_export(
                EVENTS, schemas.AUDIT_TRAIL, tmp_path / "events.parquet"
            ),
            events_path,
        ]
    )
    main(
        [
            "convert",
            write_source_export(
                ACCESS, schemas.CASE_ACCESS, tmp_path / "access.parquet"
            ),
            access_path,
        ]
    )
    main(["publish", events_path, access_path, log_path])
    main(["lookup", log_path, str(2**63 + 1), "1"])
    assert re.findall(r"events=(\d), seconds=", capsys.readouterr().out) == ["4", "0"]

    # Dummy secret, used only in this test.
    (tmp_path / "secret").write_text("open sesame\n")
    main(["release", log_path, f"{tmp_path}/secret", f"{tmp_path}/release", "-k", "1"])
    assert rows_of(stored(spark, tmp_path / "release"), "elapsed_minutes") == [
        (0,),
        (1,),
        (90,),
        (120,),
    ]

    (tmp_path / "withdrawn").write_text(f"{2**63 + 1}\n\n")
    main(["erase", events_path, access_path, log_path, f"{tmp_path}/withdrawn"])
    assert "audit_rows=2, openings=1, log_events=4" in capsys.readouterr().out
    assert [
        stored(spark, path).count() for path in (events_path, access_path, log_path)
    ] == [0, 0, 0]


def test_incremental_load_commands(spark, lab, tmp_path):
    main(
        [
            "apply-load",
            "monday",
            lab("lab_events"),
            lab("case_access"),
            f"{tmp_path}/log",
        ]
    )
    main(["merge-trail", "monday", lab("lab_events"), f"{tmp_path}/trail"])
    main(["merge-progress", "monday", lab("lab_events"), f"{tmp_path}/progress"])
    assert read_log(spark, f"{tmp_path}/log").count() == 4
    assert DeduplicatedAuditTrail(spark, f"{tmp_path}/trail").read().count() == 2
    assert rows_of(
        CaseProgress(spark, f"{tmp_path}/progress").read(), "last_category"
    ) == [("SKAN",)]


def test_stream_and_query(spark, tmp_path, capsys):
    lab_dir = write_lab_tables(tmp_path / "lab", lab_events=EVENTS)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "first.parquet").symlink_to(f"{lab_dir}/lab_events.parquet")
    main(["stream", "direct-events", f"{tmp_path}/inbox", f"{tmp_path}/job"])
    main(["query", "scanning_events", lab_dir])
    assert capsys.readouterr().out.count("|85 ") == 4


def test_invalid_input_exits_with_error_message(spark, lab, tmp_path):
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "nothing", str(tmp_path)])
    with pytest.raises(SystemExit, match="eventid .* is missing"):
        main(["translate", lab("case_access"), lab("case_access"), f"{tmp_path}/log"])

"""Tests for exported files, verified by reading them back."""

import csv
from collections import Counter
from datetime import datetime

import pytest

from labtrail.schemas import TABLES
from labtrail.sinks import objects, queries
from labtrail.sources.tables import LabData
from tests.lab import make_dataframe, rows_of

XES = "{http://www.xes-standard.org/}"

# Synthetic label containing every character that needs escaping in any of the export formats.
SPECIAL_CHARS_LABEL = 'Støping, "manuell" <a & b> key="concept:name" value="x"'


@pytest.fixture
def log(messy_log):
    return messy_log


@pytest.fixture
def codes(spark):
    return make_dataframe(
        spark,
        [{"event_name": 50, "activity": SPECIAL_CHARS_LABEL}],
        TABLES["activity_codes"],
    )


def get_expected_events(log_df) -> Counter:
    """Count exportable events by (case, label, transition, timestamp, user). Missing labels default to the code."""
    rows = rows_of(
        log_df, "requisitionid", "event_name", "event_type", "happened_at", "username"
    )
    return Counter(
        (
            str(case_id),
            SPECIAL_CHARS_LABEL if code == 50 else str(code),
            "start" if event_type == 1 else "complete",
            ts,
            user,
        )
        for case_id, code, event_type, ts, user in rows
        if case_id is not None and ts is not None
    )


def parse_event(case_id, label, transition, timestamp, user):
    return (
        case_id,
        label,
        transition,
        datetime.fromisoformat(timestamp),
        int(user) if user else None,
    )


def assert_traces_complete_and_sorted(traces: list[list[tuple]]) -> None:
    assert all(len({event[0] for event in trace}) == 1 for trace in traces)
    assert len({trace[0][0] for trace in traces}) == len(traces)
    assert all(
        [event[3] for event in trace] == sorted(event[3] for event in trace)
        for trace in traces
    )


def test_ocel_export_has_referential_integrity_and_stable_ids(
    spark, messy_lab, log, codes, tmp_path, settings
):
    def export_and_read() -> dict:
        tokens_df = LabData(spark, messy_lab).table("specimen_tokens")
        result = objects.export_objects(log, tokens_df, codes, str(tmp_path))
        assert result.untimed_events == log.where("happened_at IS NULL").count() > 0
        assert result.untyped_items == tokens_df.where("token_type IS NULL").count() > 0
        tables = objects.read_objects_export(spark, str(tmp_path))
        return {name: df.toArrow().to_pandas() for name, df in tables.items()}

    tables = export_and_read()
    events = tables["event"]
    links = tables["event_object"]
    relations = tables["object_object"]
    assert events.ocel_id.is_unique
    assert events.copies.sum() == log.where("happened_at IS NOT NULL").count()
    assert SPECIAL_CHARS_LABEL in set(events.ocel_type)
    assert set(links.ocel_event_id) <= set(events.ocel_id)
    referenced_ids = {
        *links.ocel_object_id,
        *relations.ocel_source_id,
        *relations.ocel_target_id,
    }
    assert sorted(tables["object"].ocel_id) == sorted(referenced_ids)

    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert set(export_and_read()["event"].ocel_id) == set(events.ocel_id)

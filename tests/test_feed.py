"""Tests for validation of the satellite laboratory's feed. The malformed values are synthetic and intentional."""

from datetime import UTC, datetime

import pytest

from labtrail.schemas import TABLES
from labtrail.sources import feed
from labtrail.sources.tables import LabData
from tests.compare import assert_same_rows
from tests.lab import make_dataframe, rows_of

VALID_RECORD = {
    "eventdate": "2024-01-15",
    "eventtime": "09:00:00",
    "requisitionid": "7",
}

VALIDATION_CASES = {
    "eventdate": {
        None: [" 2024-02-29 ", "1900-01-01", "9999-12-31"],
        "missing": [None, "", "  "],
        "invalid": [
            "2023-02-29",
            "2024-1-5",
            "1899-12-31",
            "15.01.2024",
            "2024-01-15T09",
            "2024-01-15\n",
        ],
    },
    "eventtime": {
        None: ["23:59:59", "0", "0" * 30 + "86399999999999"],
        "missing": [None, " "],
        "invalid": [
            "24:00:00",
            "9:00:00",
            "09:00:60",
            "86400000000000",
            "-1",
            "1e3",
            "9" * 30,
        ],
    },
    "requisitionid": {
        None: [str(2**64 - 1), "0" * 50 + "7", " 7 "],
        "missing": [None, ""],
        "invalid": [str(2**64), "9" * 50, "+7", "-0", "7.0", "\t7", "٧", "7 7"],
    },
    "tokenid": {None: [None, " "], "invalid": ["x"]},
}


def lines(spark, *overrides):
    rows = [
        VALID_RECORD | override | {"line_id": line_id}
        for line_id, override in enumerate(overrides)
    ]
    return make_dataframe(spark, rows, TABLES["site_feed"])


@pytest.mark.parametrize("field", VALIDATION_CASES)
def test_each_field_is_strictly_validated(spark, field):
    cases = [
        (value, reason)
        for reason, values in VALIDATION_CASES[field].items()
        for value in values
    ]
    feed_df = lines(spark, *({field: value} for value, _ in cases))
    expected_rejected = [
        (line_id, field, reason, value)
        for line_id, (value, reason) in enumerate(cases)
        if reason
    ]
    expected_accepted = [
        (line_id,) for line_id, (_, reason) in enumerate(cases) if not reason
    ]
    assert (
        rows_of(feed.explode_rejected_fields(feed.rejected_lines(feed_df)))
        == expected_rejected
    )
    assert rows_of(feed.parse_valid_lines(feed_df), "line_id") == expected_accepted


def test_valid_values_are_parsed_exactly(spark):
    feed_df = lines(
        spark,
        {
            "eventtime": "3600000001999",
            "requisitionid": f" 0{2**64 - 1}",
            "info": " as sent ",
        },
    )
    assert rows_of(
        feed.parse_valid_lines(feed_df),
        "happened_at",
        "requisitionid",
        "username",
        "info",
    ) == [(datetime(2024, 1, 15, 0, 0, 0, 1, UTC), 2**64 - 1, None, " as sent ")]


def test_every_line_is_accepted_or_quarantined_unchanged(spark, messy_lab, tmp_path):
    data = LabData(spark, messy_lab)
    counts = feed.ingest(spark, data.path("site_feed"), str(tmp_path))
    accepted_df = feed.read_accepted(spark, str(tmp_path))
    quarantine_df = feed.read_quarantine(spark, str(tmp_path))
    assert counts == feed.FeedCounts(
        data.table("site_feed").count(), accepted_df.count(), quarantine_df.count()
    )
    rejected_df = data.table("site_feed").join(accepted_df, "line_id", "left_anti")
    assert_same_rows(
        quarantine_df.filter("size(reasons) > 0").drop("reasons"), rejected_df
    )


def test_nothing_is_published_on_row_count_mismatch(
    spark, messy_lab, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed, "rejected_lines", lambda df: df.limit(0))
    with pytest.raises(RuntimeError, match="lines"):
        feed.ingest(spark, LabData(spark, messy_lab).path("site_feed"), str(tmp_path))
    assert not list(tmp_path.iterdir())

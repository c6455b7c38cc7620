"""Tests for converting local dates and times to timestamps, independent of the session time zone."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from labtrail.functions import times
from tests.lab import make_dataframe, rows_of

NANOS_PER_HOUR = 3600 * 10**9
DATE_TIME_SCHEMA = {"day": "date", "nanos": "bigint"}


def evaluate_column(spark, column, day, nanos):
    return rows_of(
        make_dataframe(spark, [{"day": day, "nanos": nanos}], DATE_TIME_SCHEMA).select(
            column
        )
    )[0][0]


@pytest.mark.parametrize(
    ("day", "nanos", "expected"),
    [
        pytest.param(
            date(2024, 1, 15), 9 * NANOS_PER_HOUR, datetime(2024, 1, 15, 8), id="winter"
        ),
        pytest.param(
            date(2024, 7, 15), 0, datetime(2024, 7, 14, 22), id="summer midnight"
        ),
        pytest.param(
            date(2024, 3, 31),
            5 * NANOS_PER_HOUR // 2,
            datetime(2024, 3, 31, 1, 30),
            id="skipped hour",
        ),
        pytest.param(
            date(2024, 10, 27),
            5 * NANOS_PER_HOUR // 2,
            datetime(2024, 10, 27, 0, 30),
            id="repeated hour",
        ),
        pytest.param(
            date(2024, 10, 27),
            3 * NANOS_PER_HOUR,
            datetime(2024, 10, 27, 2),
            id="after the repeated hour",
        ),
        pytest.param(
            date(2024, 1, 15),
            24 * NANOS_PER_HOUR - 1,
            datetime(2024, 1, 15, 22, 59, 59, 999_999),
            id="cut down",
        ),
    ],
)
def test_local_to_timestamp(spark, day, nanos, expected):
    assert evaluate_column(
        spark, times.local_to_timestamp("day", "nanos"), day, nanos
    ) == expected.replace(tzinfo=UTC)


@pytest.mark.parametrize(
    ("day", "nanos"),
    [
        (None, 0),
        (date(2024, 1, 1), None),
        (date(2024, 1, 1), -1),
        (date(2024, 1, 1), 24 * NANOS_PER_HOUR),
    ],
)
def test_null_or_out_of_range_input_returns_null(spark, day, nanos):
    assert (
        evaluate_column(spark, times.local_to_timestamp("day", "nanos"), day, nanos)
        is None
    )
    assert (
        evaluate_column(
            spark, times.to_local_timestamp_seconds("day", "nanos"), day, nanos
        )
        is None
    )


def test_source_time_zone_is_configurable(spark):
    actual = evaluate_column(
        spark,
        times.local_to_timestamp("day", "nanos", "Asia/Kolkata"),
        date(2024, 1, 15),
        9 * NANOS_PER_HOUR,
    )
    assert actual == datetime(2024, 1, 15, 3, 30, tzinfo=UTC)


def test_accepts_time_of_day_as_string(spark):
    rows = [
        {"day": date(2024, 1, 15), "nanos": text}
        for text in (str(NANOS_PER_HOUR), "noon")
    ]
    result_df = make_dataframe(
        spark, rows, DATE_TIME_SCHEMA | {"nanos": "string"}
    ).select(times.local_to_timestamp("day", "nanos"))
    assert rows_of(result_df) == [(None,), (datetime(2024, 1, 15, tzinfo=UTC),)]


def test_local_times_ignore_dst_and_truncate_to_seconds(spark):
    dst_gap_time = (date(2024, 3, 31), 3 * NANOS_PER_HOUR - 1)
    assert (
        evaluate_column(spark, times.format_time_of_day("nanos"), *dst_gap_time)
        == "02:59:59"
    )
    assert evaluate_column(
        spark, times.to_local_timestamp_seconds("day", "nanos"), *dst_gap_time
    ) == datetime(2024, 3, 31, 2, 59, 59)


def test_timestamp_formatting_and_truncation(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        datetime(2024, 6, 30, 22, tzinfo=UTC),
    ]
    result_df = make_dataframe(
        spark, [{"at": ts} for ts in timestamps], {"at": "timestamp"}
    ).select(
        times.format_utc_timestamp("at").alias("text"),
        times.to_local_date("at").alias("day"),
        times.to_local_month("at", "UTC").alias("month"),
        F.unix_seconds(times.truncate_to_period("at", times.HOUR_US)).alias("hour"),
    )
    assert rows_of(result_df) == [
        ("1969-12-31T23:59:59.000005", date(1970, 1, 1), date(1969, 12, 1), -3600),
        (
            "2024-06-30T22:00:00.000000",
            date(2024, 7, 1),
            date(2024, 6, 1),
            timestamps[1].timestamp(),
        ),
    ]

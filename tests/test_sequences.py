"""Tests that the time-sliced operators match a plain window function or a per-key loop."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from labtrail.functions.times import MINUTE_US
from labtrail.operators.balances import compute_daily_balance
from labtrail.operators.sequences import (
    as_of_join,
    with_previous,
    with_running_aggregates,
)
from labtrail.operators.sessions import (
    assign_session_numbers,
    aggregate_time_buckets,
    with_time_bucket,
)
from tests.compare import assert_same_rows
from tests.lab import make_dataframe, rows_of, utc_after

SCHEMA = {"key": "int", "at": "timestamp", "tie": "int", "amount": "bigint"}
ORDER_COLUMNS = ["at", "tie"]


def generate_random_rows(seed: int, max_rows: int = 400) -> list[dict]:
    """Generate distinct rows over several hours, with a hot key, a null key, rare keys and ties at hour boundaries."""
    rng = random.Random(seed)
    keys = [0] * 30 + [None] * 5 + list(range(1, 40))
    composite_keys = {
        (rng.choice(keys), 900 * rng.randrange(-20, 20), rng.choice([None, 1, 2]))
        for _ in range(max_rows)
    }
    return [
        {
            "key": key,
            "at": utc_after(offset),
            "tie": tiebreaker,
            "amount": rng.choice([None, -3, 1, 8]),
        }
        for key, offset, tiebreaker in sorted(composite_keys, key=str)
    ]


def test_with_previous_matches_window_lag_across_slices(spark):
    df = make_dataframe(spark, generate_random_rows(1), SCHEMA)
    window = Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
    expected_df = df.withColumns(
        {
            "before": F.lag("at").over(window),
            "last": F.isnull(F.lead("at").over(window)),
        }
    )
    result_df = with_previous(df, ["key"], ORDER_COLUMNS).selectExpr(
        *SCHEMA, "previous.at AS before", "is_last AS last"
    )
    assert_same_rows(result_df, expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_aggregates_across_slices(spark, keys):
    df = make_dataframe(spark, generate_random_rows(2), SCHEMA)
    order_columns = [*ORDER_COLUMNS, "key"]
    window = Window.partitionBy(*keys).orderBy(*order_columns)
    aggregates = {function: (function, "amount") for function in ("sum", "min", "max")}
    expected_df = df.withColumns(
        {name: F.expr(f"{name}(amount)").over(window) for name in aggregates}
    )
    assert_same_rows(
        with_running_aggregates(df, keys, order_columns, aggregates), expected_df
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_nearest_timestamp(spark, forward, strict):
    left_rows = generate_random_rows(3)
    right_rows = generate_random_rows(4, 150) + [{"key": 0, "at": None}]

    def find_nearest_timestamp(key, left_ts):
        timestamps = [
            row["at"]
            for row in right_rows
            if key is not None and row["key"] == key and row["at"]
        ]
        candidates = [
            ts
            for ts in timestamps
            if (not strict if ts == left_ts else (ts > left_ts) == forward)
        ]
        return (min if forward else max)(candidates, default=None)

    result_df = as_of_join(
        make_dataframe(spark, left_rows, SCHEMA).select("key", "at"),
        make_dataframe(spark, right_rows, SCHEMA).selectExpr("key", "at AS marked_at"),
        ["key"],
        "at",
        "marked_at",
        forward=forward,
        strict=strict,
    )
    expected = {
        (row["key"], row["at"], find_nearest_timestamp(row["key"], row["at"]))
        for row in left_rows
    }
    assert set(rows_of(result_df)) == expected
    assert result_df.count() == len(expected)


def test_gap_equal_to_threshold_does_not_split_session(spark):
    offsets = [0, 0, 59, 119, 179.000001, 200, 5000]
    df = make_dataframe(
        spark,
        [{"happened_at": utc_after(offset)} for offset in offsets],
        {"happened_at": "timestamp"},
    )
    buckets_df = aggregate_time_buckets(
        with_time_bucket(df.withColumn("key", F.lit(1)), MINUTE_US), ["key"]
    )
    sessions_df = (
        assign_session_numbers(buckets_df, ["key"], MINUTE_US)
        .groupBy("session_no")
        .agg(F.min("first_at"), F.max("last_at"))
    )
    assert rows_of(sessions_df) == [
        (0, utc_after(0), utc_after(119)),
        (1, utc_after(179.000001), utc_after(200)),
        (2, utc_after(5000), utc_after(5000)),
    ]


def test_nested_intervals_share_session_with_enclosing_interval(spark):
    intervals = [
        (1, utc_after(start), utc_after(end))
        for start, end in [(0, 1000), (10, 20), (900, 950), (1061, 1070)]
    ]
    df = spark.createDataFrame(
        intervals, "key int, first_at timestamp, last_at timestamp"
    )
    actual = rows_of(
        assign_session_numbers(df, ["key"], MINUTE_US), "first_at", "session_no"
    )
    assert [session_no for _, session_no in actual] == [0, 0, 0, 1]


def test_daily_balance_fills_date_gaps_and_includes_open_intervals(spark):
    seconds_per_day = 86_400
    intervals = [
        {
            "key": "a",
            "since": utc_after(-16 * seconds_per_day),
            "until": utc_after(-13 * seconds_per_day),
        },
        {"key": "a", "since": utc_after(-16 * seconds_per_day)},
    ]
    intervals += [{"key": None, "since": utc_after(0), "until": utc_after(60)}]
    df = make_dataframe(
        spark, intervals, {"key": "string", "since": "timestamp", "until": "timestamp"}
    )
    balance_df = compute_daily_balance(df, ["key"], "since", "until", "UTC")
    assert rows_of(balance_df, "key", "work_date", "came", "went", "stayed") == [
        (None, date(2024, 1, 15), 1, 1, 0),
        ("a", date(2023, 12, 30), 2, 0, 2),
        ("a", date(2023, 12, 31), 0, 0, 2),
        ("a", date(2024, 1, 1), 0, 0, 2),
        ("a", date(2024, 1, 2), 0, 1, 1),
    ]

"""Tests for queueing against a sequential reference implementation, and for what-if simulation invariants."""

import random

import pytest
from pyspark.sql import functions as F

from labtrail.models.capacity import WEEK_HOURS, Rosters, learn_rosters
from labtrail.models.queries import laboratory_simulation
from labtrail.models.simulation import Scenario
from labtrail.operators import queueing
from labtrail.operators.queueing import with_service_start
from labtrail.reports.critical_path import Station
from tests.lab import make_dataframe, rows_of, utc_after
from tests.plans import count_shuffled_rows


def test_service_start_matches_sequential_fifo_queue(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, "a", "a"]), rng.randrange(3000), i, rng.randrange(12))
        for i in range(900)
    ]
    available_at, expected = {}, {}
    for queue, arrival, row_id, service_time in sorted(rows, key=lambda row: row[1:3]):
        expected[row_id] = max(arrival, available_at.get(queue, 0))
        available_at[queue] = expected[row_id] + service_time
    df = spark.createDataFrame(
        rows, "queue string, arrival long, number long, work long"
    )
    scheduled_df = with_service_start(
        df, ["queue"], ["arrival", "number"], F.expr("arrival div 40")
    )
    assert dict(rows_of(scheduled_df, "number", "turn")) == expected


def test_wait_time_accounts_for_operating_hours_and_backlog(spark):
    """The station processes two items per hour on Mondays from 08:00 to 10:00."""
    rosters = Rosters({1: [2 * (hour in (8, 9)) for hour in range(WEEK_HOURS)]})
    visits = [
        (0, 5.0, 1.0),
        (1, 6.0, 0.0),
        (2, 8.25, 3.0),
        (3, 9.0, 1.0),
        (4, 177.5, 1.0),
        (5, 178.0, 1.0),
    ]
    visits_df = spark.createDataFrame(
        visits, "number int, ready double, work double"
    ).withColumn("stage_no", F.lit(1))
    wait_times = dict(
        rows_of(
            rosters.with_waits(visits_df, ["stage_no"], ["number"]), "number", "wait"
        )
    )
    assert list(wait_times.values()) == pytest.approx(
        [3, 0, 0.25, 167, 0, 166], abs=1e-6
    )


def test_roster_reflects_weekly_profile_and_busy_day_throughput(spark):
    """On each of three Mondays, six items are completed at 09:00 and two at 10:00."""
    hour_offsets = [
        week * WEEK_HOURS + hour for week in range(3) for hour in [0] * 6 + [1] * 2
    ]
    rows = [
        {"stage_no": 4, "reached_at": utc_after(3600 * hour)} for hour in hour_offsets
    ]
    rates = learn_rosters(
        make_dataframe(spark, rows, {"stage_no": "int", "reached_at": "timestamp"})
    ).rates
    assert {hour: rate for hour, rate in enumerate(rates[4]) if rate} == {9: 6, 10: 2}


def test_scenario_rejects_zero_station_capacity():
    with pytest.raises(ValueError, match="above zero"):
        Scenario("no scanners", capacity={Station.SCANNING: 0})


def test_materialized_queue_rows_join_to_slices_without_extra_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": 1})
    df = spark.range(5000).selectExpr("id % 2 AS queue", "id AS arrival", "3 AS work")
    assert (
        count_shuffled_rows(
            with_service_start(df, ["queue"], ["arrival"], F.expr("arrival div 40")),
            settings,
        )
        == []
    )


def test_materialized_queue_excludes_columns_for_other_stations(
    spark, messy_lab, monkeypatch
):
    original_materialize = queueing.materialize

    def interrupt_at_first_station(df, purpose):
        if "scenario_no" in df.columns:
            raise InterruptedError(
                sorted(name for name in df.columns if not name.startswith("_"))
            )
        return original_materialize(df, purpose)

    monkeypatch.setattr(queueing, "materialize", interrupt_at_first_station)
    with pytest.raises(InterruptedError) as exc_info:
        laboratory_simulation(spark, messy_lab)
    assert exc_info.value.args[0] == [
        "copy_no",
        "own",
        "ready",
        "requisitionid",
        "scenario_no",
        "stage_no",
        "work",
    ]

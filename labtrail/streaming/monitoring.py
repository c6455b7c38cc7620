"""Streaming jobs for laboratory monitoring: load per station, overdue cases and unfinished staining runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.functions.times import (
    DAY_US,
    HOUR_US,
    period_index,
    truncate_to_period,
    seconds_between,
)
from labtrail.operators.joins import null_safe_semi_join
from labtrail.operators.sequences import as_of_join
from labtrail.reports.turnaround import MILESTONES, milestone
from labtrail.rules import slides
from labtrail.schemas import AUDIT_TRAIL
from labtrail.sinks.tables import AppendTable, KeyedTable
from labtrail.streaming.job import MergeJob


class HourlyStationLoad(MergeJob):
    """Counts audit rows per UTC hour and station, deduplicating redelivered rows.

    The state stores a 16-byte digest of each row, with the timestamps of the first and last micro-batch
    that contained it. The row is new if they are equal. Unlike ``dropDuplicates``, this aggregation
    combines any number of duplicates before the shuffle.
    """

    keys = ("hour_start", "eventcategory")

    def _updates(self, events: DataFrame) -> DataFrame:
        is_start = F.when(
            F.col("eventid").isin("START", "STOP"), F.col("eventid") == "START"
        ).alias("is_start")
        digest = F.unhex(F.md5(F.to_json(F.struct(*AUDIT_TRAIL)))).alias("digest")
        return (
            events.filter("happened_at IS NOT NULL")
            .withColumn("batch_at", F.current_timestamp())
            .groupBy(
                truncate_to_period("happened_at", HOUR_US).alias("hour_start"),
                "eventcategory",
                is_start,
                digest,
            )
            .agg(F.expr("min(batch_at) = max(batch_at) AS is_new"))
            .filter("is_new")
        )

    def _reduced(self, batch: DataFrame) -> DataFrame:
        count_exprs = (
            "count(*) AS events",
            "count_if(is_start) AS starts",
            "count_if(NOT is_start) AS stops",
        )
        return batch.groupBy(*self.keys).agg(*map(F.expr, count_exprs))

    def _merge(self, batch: DataFrame, label: str) -> None:
        self._result.merge(
            batch,
            [F.sum(name).alias(name) for name in ("events", "starts", "stops")],
            label,
        )


class OverdueCases(MergeJob):
    """Maintains an alert for each case not assigned to a pathologist within ``allowed`` of its accessioning.

    The clock is the high-water mark of ``loaded_at``, and is committed together with the alerts. Cases
    without a timely assignment are stored in a watch list, so they raise an alert once due even if no
    further rows arrive for them. A late-arriving row that shows a timely assignment retracts the alert.
    """

    keys = ("requisitionid",)

    def __init__(
        self, spark: SparkSession, path: str, allowed: timedelta = timedelta(hours=240)
    ):
        super().__init__(spark, path)
        self._allowed_us = allowed // timedelta(microseconds=1)
        self._watched = KeyedTable(
            spark, f"{self.path}/watched", self.keys, sort_by=["due_at"]
        )

    def _updates(self, events: DataFrame) -> DataFrame:
        # Rows that match neither milestone are grouped under a null key, so they still advance the clock.
        is_milestone = (
            f"({MILESTONES['accessioned_at']}) OR ({MILESTONES['assigned_at']})"
        )
        return events.groupBy(
            F.expr(f"IF({is_milestone}, requisitionid, NULL) AS requisitionid")
        ).agg(
            milestone("accessioned_at"),
            milestone("assigned_at"),
            F.expr("max(unix_micros(loaded_at)) AS seen_us"),
        )

    def _merge(self, batch: DataFrame, label: str) -> None:
        previous_us = self._result.note("clock_us")
        clock_values = [
            value
            for value in (previous_us, batch.agg(F.max("seen_us")).first()[0])
            if value is not None
        ]
        now_us = max(clock_values, default=None)
        due_at = F.col("due_at")
        cases = batch.filter(
            "requisitionid IS NOT NULL AND accessioned_at IS NOT NULL"
        ).selectExpr(
            "requisitionid",
            "accessioned_at",
            f"timestamp_micros(unix_micros(accessioned_at) + {self._allowed_us}) AS due_at",
            "assigned_at",
        )
        in_time = F.expr("assigned_at <= due_at")
        self._watched.upsert(
            cases.withColumn("in_time", in_time), label, delete_if="in_time"
        )
        if previous_us is not None:
            newly_due = (due_at > F.timestamp_micros(F.lit(previous_us))) & (
                due_at <= F.timestamp_micros(F.lit(now_us))
            )
            cases = cases.unionByName(
                self._watched.matching(self._watched.stored().filter(newly_due))
            ).distinct()
        no_alert = in_time | (due_at > F.timestamp_micros(F.lit(now_us).cast("bigint")))
        self._result.upsert(
            cases.withColumn("no_alert", no_alert),
            label,
            "no_alert",
            {"clock_us": now_us},
        )


class IhcRuns(MergeJob):
    """Pairs each start of immunohistochemical staining with the slide's next stop within a day.

    A new row can only affect starts of the same slide on the same or the previous day, so only
    those runs are recomputed.
    """

    keys = ("tokenid", "started_at")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._bookings = AppendTable(spark, f"{self.path}/bookings", sort_by=["day"])

    def _updates(self, events: DataFrame) -> DataFrame:
        return (
            events.filter(
                f"{slides.IHC_STAINING.where} AND eventid IN ('START', 'STOP')"
            )
            .select(
                "tokenid",
                "eventid",
                "happened_at",
                period_index("happened_at", DAY_US).alias("day"),
            )
            .filter("tokenid IS NOT NULL AND happened_at IS NOT NULL")
        )

    def _merge(self, batch: DataFrame, label: str) -> None:
        self._bookings.append(batch, label)
        first_day, last_day = batch.selectExpr("min(day) - 1", "max(day) + 1").first()
        stack_expr = "stack(5, 'START', day - 1, 'START', day, 'STOP', day - 1, 'STOP', day, 'STOP', day + 1)"
        lookup_keys = batch.selectExpr("tokenid", f"{stack_expr} AS (eventid, day)")
        stored_events = self._bookings.read().filter(
            F.col("day").between(first_day, last_day)
        )
        matched_events = null_safe_semi_join(
            stored_events, lookup_keys, lookup_keys.columns
        )
        starts = matched_events.filter("eventid = 'START'").selectExpr(
            "tokenid", "happened_at AS started_at"
        )
        stops = matched_events.filter("eventid = 'STOP'").selectExpr(
            "tokenid", "happened_at AS next_stop"
        )
        runs = as_of_join(
            starts,
            stops,
            ["tokenid"],
            "started_at",
            "next_stop",
            forward=True,
            strict=True,
        ).selectExpr(
            "tokenid",
            "started_at",
            f"IF(unix_micros(next_stop) - unix_micros(started_at) <= {DAY_US}, next_stop, NULL) AS stopped_at",
        )
        self._result.upsert(
            runs.withColumn("duration_s", seconds_between("started_at", "stopped_at")),
            label,
        )

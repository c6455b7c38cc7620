"""Streaming jobs that apply the same translation rules as the batch job."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labtrail.operators.joins import lookup
from labtrail.operators.sessions import assign_session_numbers
from labtrail.plans.translation import DIRECT_RULES
from labtrail.rules import accessioning, processing, sectioning
from labtrail.rules.forms import apply_pick_rules, apply_row_rules
from labtrail.sinks.tables import AppendTable
from labtrail.streaming.job import MergeJob, StreamJob, UpsertJob


class DirectEvents(StreamJob):
    """Appends the events produced by the row-level rules. The job is stateless and needs no shuffle."""

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/result")

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        return (
            apply_row_rules(events, DIRECT_RULES)
            .writeStream.format("parquet")
            .option("path", f"{self.path}/result")
        )


class ProcessingEvents(UpsertJob):
    """Upserts each block's processing start and expected end as start and restart events arrive."""

    keys = ("requisitionid", "token_id", "event_type")

    def _updates(self, events: DataFrame) -> DataFrame:
        return apply_pick_rules(events, [processing.LAST_RUN_RULE])


class AccessioningStarts(UpsertJob):
    """Matches the registration and case access streams, regardless of arrival order.

    The state is two values per case. A case's first access can only move earlier and its last
    registration only later, so a start may be updated but is never retracted.
    """

    keys = ("requisitionid",)

    def _updates(self, events: DataFrame, case_access: DataFrame) -> DataFrame:
        return accessioning.opened_starts(events, case_access)


class SectioningSessions(MergeJob):
    """Sessionizes technician activity using the gap thresholds in ``pace``, from the last batch run.

    The thresholds are persisted on the first run and reused by all later runs. A late-arriving stop
    may extend a session or merge two; superseded sessions are deleted.
    """

    keys = ("username", "started_at")

    def __init__(self, spark: SparkSession, path: str, pace: DataFrame):
        super().__init__(spark, path)
        self._thresholds = AppendTable(spark, f"{self.path}/thresholds")
        self._thresholds.append(
            pace.filter(sectioning.IS_SESSION_ROUTE).select("username", "threshold_us"),
            "first-run",
        )

    def _updates(self, events: DataFrame) -> DataFrame:
        return sectioning.stops(events).select(
            "username", "cell", "happened_at", "requisitionid"
        )

    def _merge(self, batch: DataFrame, label: str) -> None:
        spans = (
            sectioning.busy_minutes(batch)
            .drop("cell")
            .selectExpr("*", "false AS stored")
        )
        if self._result.exists():
            existing = self._within_reach(batch)
            spans = spans.union(
                existing.selectExpr(
                    "username", "started_at", "stopped_at", "stops", "items", "true"
                )
            )
        sessionized = assign_session_numbers(
            lookup(spans, self._thresholds.read(), ["username"]),
            ["username"],
            "threshold_us",
        )

        session_window = Window.partitionBy("username", "session_no").orderBy(
            "first_at"
        )
        full_window = session_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        merged = sessionized.select(
            "username",
            F.col("first_at").alias("started_at"),
            F.max("last_at").over(full_window).alias("stopped_at"),
            F.sum("stops").over(full_window).alias("stops"),
            F.sum("items").over(full_window).alias("items"),
            (
                (F.row_number().over(session_window) == 1)
                & ~F.every("stored").over(full_window)
            ).alias("changed"),
            (
                F.col("stored")
                & (F.col("first_at") > F.min("first_at").over(full_window))
            ).alias("superseded"),
        )
        self._result.upsert(
            merged.filter("changed OR superseded").drop("changed"),
            label,
            delete_if="superseded",
        )

    def _within_reach(self, batch: DataFrame) -> DataFrame:
        """Return the stored sessions within each user's gap threshold of the time range of their new stops."""
        spans = batch.groupBy("username").agg(
            F.expr("min(happened_at) AS first"), F.expr("max(happened_at) AS last")
        )
        user_bounds = lookup(spans, self._thresholds.read(), ["username"])
        within_gap = """unix_micros(first) - unix_micros(stopped_at) <= threshold_us
            AND unix_micros(started_at) - unix_micros(last) <= threshold_us"""
        return self._result.matching(
            lookup(self._result.stored(), user_bounds, ["username"]).filter(within_gap)
        )

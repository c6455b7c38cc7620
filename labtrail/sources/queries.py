"""Predefined queries on the source data. Each takes a Spark session and a `LabData` directory."""

from pyspark.sql import DataFrame, SparkSession

from labtrail.codes import LAB_TIMEZONE
from labtrail.functions.times import format_time_of_day, to_local_timestamp_seconds
from labtrail.sources import feed
from labtrail.sources.tables import LabData
from labtrail.workspace import allocate_scratch_path


def local_time_to_utc(
    spark: SparkSession, data_dir: str, zone: str = LAB_TIMEZONE
) -> DataFrame:
    """Return each source row's local date and time with the UTC timestamp used by the rules."""
    data = LabData(spark, data_dir, zone)
    columns = ["requisitionid", "eventdate", "eventtime", "happened_at"]
    events = data.events().selectExpr("'events' AS source", *columns)
    return events.unionByName(data.access().selectExpr("'access' AS source", *columns))


def access_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case access events in the local wall-clock time that staff saw, at second precision."""
    return (
        LabData(spark, data_dir)
        .access()
        .select(
            "requisitionid",
            "username",
            format_time_of_day("eventtime").alias("clock"),
            to_local_timestamp_seconds("eventdate", "eventtime").alias("local_at"),
        )
    )


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and ingest the satellite laboratory's feed, and return the accepted rows."""
    output_path = allocate_scratch_path(spark, "feed")
    feed.ingest(spark, LabData(spark, data_dir).path("site_feed"), output_path)
    return feed.read_accepted(spark, output_path)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed fields that failed validation, with the rejection reason and raw value."""
    return feed.explode_rejected_fields(
        feed.rejected_lines(LabData(spark, data_dir).table("site_feed"))
    )

"""Validate a satellite laboratory's audit trail, which arrives as raw text."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail import schemas
from labtrail.codes import LAB_TIMEZONE
from labtrail.functions import parsing
from labtrail.functions.times import local_to_timestamp
from labtrail.outputs import check_apart, replacing
from labtrail.sources.tables import read_validated

logger = logging.getLogger(__name__)

PARSERS = {
    "eventdate": parsing.parse_date,
    "eventtime": parsing.parse_time_of_day,
    "requisitionid": parsing.parse_unsigned_id,
    "tokenid": parsing.parse_unsigned_id,
    "username": parsing.parse_unsigned_id,
}
REQUIRED_FIELDS = ("eventdate", "eventtime", "requisitionid")


@dataclass(frozen=True)
class FeedCounts:
    received: int
    accepted: int
    quarantined: int


def parse_valid_lines(feed: DataFrame, zone: str = LAB_TIMEZONE) -> DataFrame:
    """Parse the valid lines into typed audit rows for the translation rules."""
    return (
        _with_validation_columns(feed)
        .filter("valid")
        .withColumns({name: F.col(f"{name}_value") for name in PARSERS})
        .withColumn("happened_at", local_to_timestamp("eventdate", "eventtime", zone))
        .select(
            *(
                "line_id",
                "eventid",
                "happened_at",
                "requisitionid",
                "eventcategory",
                "tokenid",
            ),
            *("info", "machine", "status", "username", "workstation"),
        )
    )


def rejected_lines(feed: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, adding a ``reasons`` array of (field, reason, raw value) structs."""
    error_structs = ", ".join(
        f"struct('{name}' AS field, {name}_fault AS reason, {name} AS raw_value)"
        for name in PARSERS
    )
    reasons_sql = f"filter(array({error_structs}), finding -> finding.reason IS NOT NULL) AS reasons"
    return (
        _with_validation_columns(feed)
        .filter("NOT valid")
        .selectExpr(*feed.columns, reasons_sql)
    )


def explode_rejected_fields(rejected_df: DataFrame) -> DataFrame:
    """Return one row per rejected line and invalid field, for the sender to correct."""
    return rejected_df.selectExpr("line_id", "inline(reasons)")


def ingest(
    spark: SparkSession, feed_path: str, output_path: str, zone: str = LAB_TIMEZONE
) -> FeedCounts:
    """Write a feed's accepted and quarantined lines, overwriting existing output.

    Both tables are published together, and only after their row counts reconcile with the input.
    """
    feed = read_validated(spark, feed_path, schemas.TABLES["site_feed"])
    tables = {
        "accepted": parse_valid_lines(feed, zone),
        "quarantine": rejected_lines(feed),
    }
    received_count, written_counts = feed.count(), {}
    check_apart(spark, output_path, [feed_path])
    with replacing(spark, output_path) as output_dir:
        for name, df in tables.items():
            df.write.parquet(f"{output_dir}/{name}")
            written_counts[name] = (
                spark.read.schema(df.schema).parquet(f"{output_dir}/{name}").count()
            )
        if sum(written_counts.values()) != received_count:
            raise RuntimeError(
                f"{feed_path} has {received_count} lines, but the tables written hold {written_counts}"
            )
    counts = FeedCounts(
        received_count, written_counts["accepted"], written_counts["quarantine"]
    )
    logger.info("ingested %s: %s", feed_path, counts)
    return counts


def read_accepted(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(f"{output_path}/accepted")


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(f"{output_path}/quarantine")


def _with_validation_columns(feed: DataFrame) -> DataFrame:
    """Add ``_value`` and ``_fault`` columns for each validated field, and a ``valid`` flag for the line."""
    error_exprs = [
        f"""CASE WHEN {name}_text IS NULL THEN {"'missing'" if name in REQUIRED_FIELDS else "NULL"}
                 WHEN {name}_value IS NULL THEN 'invalid' END AS {name}_fault"""
        for name in PARSERS
    ]
    return (
        feed.withColumns(
            {f"{name}_text": parsing.trim_to_null(name) for name in PARSERS}
        )
        .withColumns(
            {f"{name}_value": parse(f"{name}_text") for name, parse in PARSERS.items()}
        )
        .selectExpr("*", *error_exprs)
        .selectExpr(
            "*",
            f"coalesce({', '.join(f'{name}_fault' for name in PARSERS)}) IS NULL AS valid",
        )
    )

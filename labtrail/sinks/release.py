"""Export the log for external researchers, with new pseudonyms, no calendar dates and no rare variants.

k-anonymity applies only to the trace variant. A case may still be re-identified from its exact
waiting times or item count, so a release is pseudonymous, not anonymous.
"""

import hashlib
import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.functions.times import MINUTE_US
from labtrail.mining.traces import COMPLETED_CONDITION
from labtrail.operators import copies
from labtrail.operators.joins import lookup
from labtrail.outputs import write_parquet
from labtrail.workspace import MaterializedStage, cleaning_up

logger = logging.getLogger(__name__)

# SHA-256 block size and the HMAC inner and outer pads (RFC 2104).
_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


@dataclass(frozen=True)
class ReleaseReport:
    """Counts of released and withheld records. Events with no case ID or timestamp count as withheld."""

    released_cases: int
    released_events: int
    withheld_cases: int
    withheld_events: int


def write_release(
    log: DataFrame, path: str, secret: str | bytes, k: int = 5
) -> ReleaseReport:
    """Write the timestamped events for variants shared by at least ``k`` cases, overwriting any existing release.

    Timestamps become whole minutes since the case's first event. Rows are sorted only by released
    values, so their order leaks neither IDs nor dates. The log is read twice, so materialize it first.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if not secret:
        raise ValueError("the secret must not be empty")
    spark = log.sparkSession
    with cleaning_up(spark):
        cases = MaterializedStage(_summarise_cases(log), "cases", *_totals("events"))
        frequent_variants = (
            cases.rows.groupBy("variant").count().filter(F.col("count") >= k)
        )
        released_cases = MaterializedStage(
            lookup(cases.rows, frequent_variants, ["variant"], "left_semi"),
            "cases",
            *_totals("timed_events"),
        )
        pseudonymised_cases = released_cases.rows.withColumn(
            "case_alias", pseudonym(spark, "requisitionid", secret)
        )
        release_df = lookup(
            log.filter("happened_at IS NOT NULL"),
            pseudonymised_cases,
            ["requisitionid"],
        ).select(
            "case_alias",
            pseudonym(spark, "token_id", secret).alias("item_alias"),
            pseudonym(spark, "username", secret).alias("user_alias"),
            *("variant", "event_name", "event_type", "token_type"),
            F.expr(
                f"(unix_micros(happened_at) - unix_micros(began_at)) div {MINUTE_US} AS elapsed_minutes"
            ),
        )
        write_parquet(
            copies.sort(
                release_df,
                *dict.fromkeys(["case_alias", "elapsed_minutes", *release_df.columns]),
            ),
            path,
        )
    released = released_cases.measures
    totals = cases.measures
    report = ReleaseReport(
        released["cases"],
        released["events"],
        totals["cases"] - released["cases"],
        totals["events"] - released["events"],
    )
    logger.info(
        "withheld %d cases and %d events from %s",
        report.withheld_cases,
        report.withheld_events,
        path,
    )
    return report


def pseudonym(spark: SparkSession, column: str, secret: str | bytes) -> Column:
    """Return the first 128 bits of the HMAC-SHA256 of ``column:id`` as hex. Only null input yields null.

    The key is passed to tasks as data rather than a literal to keep it out of query plans and Spark event logs.
    """
    key = secret.encode() if isinstance(secret, str) else secret
    key_block = (
        hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    ).ljust(_BLOCK_BYTES, b"\0")
    padded_keys = (
        pa.table({"key": [bytes(byte ^ pad for byte in key_block)]})
        for pad in _HMAC_PADS
    )
    inner_key, outer_key = (
        spark.createDataFrame(table).scalar() for table in padded_keys
    )
    message = F.expr(f"binary('{column}:' || string({column}))")
    return F.substring(
        F.sha2(
            F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
        ),
        1,
        32,
    )


def _summarise_cases(log: DataFrame) -> DataFrame:
    """Compute each case's ``variant`` (null if it has no completed steps), start time and event counts."""
    trace_sql = "sort_array(collect_list(IF(first_at IS NULL OR requisitionid IS NULL, NULL, (first_at, event_name))))"
    return (
        log.groupBy("requisitionid", "event_name")
        .agg(
            F.expr(f"min(IF({COMPLETED_CONDITION}, happened_at, NULL)) AS first_at"),
            F.expr("min(happened_at) AS began_at"),
            F.expr("count(*) AS events"),
            F.expr("count(happened_at) AS timed_events"),
        )
        .groupBy("requisitionid")
        .agg(
            F.expr(
                f"nullif(array_join(CAST({trace_sql}.event_name AS array<string>), '>'), '') AS variant"
            ),
            F.expr("min(began_at) AS began_at"),
            F.expr("sum(events) AS events"),
            F.expr("sum(timed_events) AS timed_events"),
        )
    )


def _totals(event_count_col: str) -> list[Column]:
    return [
        F.expr("count(requisitionid) AS cases"),
        F.expr(f"coalesce(sum({event_count_col}), 0) AS events"),
    ]

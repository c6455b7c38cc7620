"""Write and read the event log, and look up cases in it."""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from labtrail.codes import Activity
from labtrail.functions.ids import with_unsigned_ids
from labtrail.operators import copies
from labtrail.outputs import write_parquet
from labtrail.schemas import EVENT_LOG
from labtrail.sinks.tables import CountedTable
from labtrail.sources.tables import read_validated

logger = logging.getLogger(__name__)

# Rows that tie on these columns are identical, since the activity determines the other two columns.
TIME_ORDER = tuple(
    "happened_at event_name event_type requisitionid token_id username workstation lab_ref".split()
)


def write_log(
    log: DataFrame,
    path: str,
    metadata: dict | None = None,
    *,
    unsigned_ids: bool = False,
) -> str:
    """Write the log sorted by case and timestamp, overwriting existing output, and return the path.

    Files are range-partitioned by case, so Parquet statistics limit a lookup to a few pages of
    one file. A case that is too large for one task spans consecutive files.
    ``unsigned_ids`` reverses `labtrail.functions.ids.with_signed_ids` as the sorted events are written.
    """
    observation = Observation()
    counts = F.expr("count(*) AS events"), F.expr(
        f"count_if(event_name = {Activity.SECTIONING}) AS cuts"
    )
    sorted_log = copies.sort(log, "requisitionid", "happened_at").observe(
        observation, *counts
    )
    output_path = write_parquet(
        with_unsigned_ids(sorted_log) if unsigned_ids else sorted_log, path, metadata
    )
    logger.info("wrote %d events to %s", observation.get["events"], output_path)
    if not observation.get["cuts"]:
        logger.warning("no sectioning event was translated")
    return output_path


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log written by either a full load or incremental loads."""
    incremental_table = CountedTable(spark, path)
    if incremental_table.exists():
        return incremental_table.read().select(*EVENT_LOG)
    return read_validated(spark, path, EVENT_LOG)


def get_case_events(log: DataFrame, case_id: int | Decimal | None) -> DataFrame:
    """Return all events for a case, or no rows if the ID is unknown or does not fit the column type."""
    typed_case_id = F.lit(None if case_id is None else str(case_id)).try_cast(
        log.schema["requisitionid"].dataType
    )
    return log.filter(F.col("requisitionid") == typed_case_id)


def get_case_history(log: DataFrame, case_id: int | Decimal | None) -> DataFrame:
    """Return the result of `get_case_events` sorted by timestamp, nulls first."""
    return copies.sort(get_case_events(log, case_id), "happened_at")


def head(log: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the earliest ``num_rows`` events with a non-null timestamp, in deterministic order."""
    return log.filter("happened_at IS NOT NULL").orderBy(*TIME_ORDER).limit(num_rows)

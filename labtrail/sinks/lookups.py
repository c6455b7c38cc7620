"""Run case lookups using only the stored event log, and measure the latency of each."""

import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.operators import copies
from labtrail.sinks.log import get_case_events, read_log
from labtrail.workspace import MaterializedStage

logger = logging.getLogger(__name__)

MAX_CASE_ID = 2**64 - 1

CaseId = int | Decimal | None


@dataclass(frozen=True)
class LookupReport:
    """Event count and latency for one lookup request."""

    request_no: int
    case_id: CaseId
    events: int
    seconds: float


def look_up_cases(
    spark: SparkSession, log_path: str, case_ids: Iterable[CaseId]
) -> tuple[DataFrame, list[LookupReport]]:
    """Return the requested cases' events, tagged with a 1-based ``request_no``, and one report per request.

    Rows are sorted by request and timestamp, nulls first. Unknown cases return no rows, and
    repeated IDs are not deduplicated. Each request is a separate scan that uses predicate pushdown to
    skip other cases. For a large cohort, a single join is cheaper than one request per case.
    """
    log = read_log(spark, log_path)
    results = [log.limit(0).selectExpr("0 AS request_no", "*")]
    reports = []
    for request_no, case_id in enumerate(case_ids, 1):
        start_time = time.perf_counter()
        stage = MaterializedStage(
            get_case_events(log, case_id), "lookup", F.expr("count(*) AS events")
        )
        reports.append(
            LookupReport(
                request_no,
                case_id,
                stage.measures["events"],
                time.perf_counter() - start_time,
            )
        )
        logger.info(
            "request %d found %d events in %.3f s",
            request_no,
            reports[-1].events,
            reports[-1].seconds,
        )
        results.append(stage.rows.selectExpr(f"{request_no} AS request_no", "*"))
    return (
        copies.sort(reduce(DataFrame.union, results), "request_no", "happened_at"),
        reports,
    )


def get_benchmark_case_ids(log: DataFrame) -> list[CaseId]:
    """Return IDs that cover the range of lookup costs: the min and max IDs, the largest case and `MAX_CASE_ID`."""
    event_counts = (
        log.filter("requisitionid IS NOT NULL")
        .groupBy("requisitionid")
        .agg(F.expr("count(*) AS events"))
    )
    largest_case_expr = "min(struct(-events, requisitionid)).requisitionid"
    return [
        *event_counts.selectExpr(
            "min(requisitionid)", "max(requisitionid)", largest_case_expr
        ).first(),
        MAX_CASE_ID,
    ]

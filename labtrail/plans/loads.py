"""Tables updated incrementally from audit trail extracts, which may overlap or arrive late.

Each load is identified by a label. Reapplying a label is a no-op, so an interrupted job can safely
be rerun.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.schemas import AUDIT_TRAIL
from labtrail.sinks.tables import KeyedTable


def build_load_filters(cutoffs: Sequence[datetime]) -> dict[str, Column]:
    """Split the ``loaded_at`` range at the given cutoffs and return one filter per load, keyed by label."""
    filters = {}
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        start_filter = F.col("loaded_at") >= start if start else F.lit(True)
        end_filter = F.col("loaded_at") < end if end else F.lit(True)
        filters[
            "..".join(cutoff.isoformat() if cutoff else "" for cutoff in (start, end))
        ] = (start_filter & end_filter)
    return filters


class DeduplicatedAuditTrail:
    """The deduplicated audit trail, with each row's first and last load time and delivery count."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, list(AUDIT_TRAIL), sort_by=["eventdate"])

    def apply(self, label: str, events: DataFrame) -> None:
        """Upsert audit rows, which must have ``loaded_at``. Reads only the date range they cover."""
        if self._table.has(label):
            return
        min_date, max_date = events.selectExpr(
            "min(eventdate)", "max(eventdate)"
        ).first()
        self._table.merge(
            events.selectExpr(
                *AUDIT_TRAIL,
                "loaded_at first_loaded_at",
                "loaded_at last_loaded_at",
                "1L deliveries",
            ),
            [
                F.expr("min(first_loaded_at) AS first_loaded_at"),
                F.expr("max(last_loaded_at) AS last_loaded_at"),
                F.expr("sum(deliveries) AS deliveries"),
            ],
            label,
            among=F.col("eventdate").between(min_date, max_date)
            | F.isnull("eventdate"),
        )

    def read(self) -> DataFrame:
        return self._table.read()


class CaseProgress:
    """The latest state of each case. Late-arriving rows with older timestamps never overwrite newer state."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["requisitionid"])

    def apply(self, label: str, events: DataFrame) -> None:
        """Upsert case state from audit rows, which must have ``happened_at``."""
        latest_sql = "max(struct(last_at, last_category, last_eventid))"
        self._table.merge(
            events.filter(
                "requisitionid IS NOT NULL AND happened_at IS NOT NULL"
            ).selectExpr(
                "requisitionid",
                "1L AS row_count",
                "happened_at AS first_at",
                "happened_at AS last_at",
                "eventcategory AS last_category",
                "eventid AS last_eventid",
            ),
            [
                F.expr("sum(row_count) AS row_count"),
                F.expr("min(first_at) AS first_at"),
                *(
                    F.expr(f"{latest_sql}.{name} AS {name}")
                    for name in ("last_at", "last_category", "last_eventid")
                ),
            ],
            label,
        )

    def read(self) -> DataFrame:
        return self._table.read()

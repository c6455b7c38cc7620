"""Check the final event log for defects that distort process mining results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.operators import copies
from labtrail.operators.joins import lookup

DEFECT_CONDITIONS = {
    "no_time": "happened_at IS NULL",
    "no_case": "requisitionid IS NULL",
    "no_token": "token_id IS NULL",
    "no_user": "username IS NULL",
}


def count_defects(log: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Count events with missing values, events of unregistered cases and duplicates, per event name and type."""
    counts_by_case = (
        copies.collapse_duplicates(log)
        .groupBy("event_name", "event_type", "requisitionid")
        .agg(
            F.expr("sum(copies) AS events"),
            F.expr("sum(copies - 1) AS surplus_copies"),
            *(
                F.expr(f"sum(IF({condition}, copies, 0)) AS {name}")
                for name, condition in DEFECT_CONDITIONS.items()
            ),
        )
    )
    return (
        lookup(
            counts_by_case,
            requisitions.selectExpr("requisitionid", "true AS registered"),
            ["requisitionid"],
            "left",
        )
        .groupBy("event_name", "event_type")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("events", *DEFECT_CONDITIONS)
            ),
            F.expr(
                "sum(IF(requisitionid IS NOT NULL AND registered IS NULL, events, 0)) AS unregistered"
            ),
            F.expr("sum(surplus_copies) AS surplus_copies"),
        )
    )

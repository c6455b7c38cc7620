"""Data cleansing for audit trail errors that have an unambiguous fix.

The translation uses its sources as is. When the log is needed for analysis rather than as a
faithful record, these repairs recover events missed because of misspelt codes, and prevent
redelivered rows and incorrect case IDs from distorting paces and routes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.operators.joins import lookup
from labtrail.plans.translation import MATCHES_ANY_RULE
from labtrail.rules import grossing, processing


def find_case_mismatches(events: DataFrame, specimen_tokens: DataFrame) -> DataFrame:
    """Summarise audit rows whose case ID is null or differs from the item's, per item and recorded case."""
    item_case_stats = (
        events.filter("tokenid IS NOT NULL")
        .groupBy("tokenid", F.col("requisitionid").alias("booked_on"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(happened_at) AS first_at"),
            F.expr("max(happened_at) AS last_at"),
        )
    )
    return (
        lookup(item_case_stats, _get_item_cases(specimen_tokens), ["tokenid"])
        .filter("NOT booked_on <=> belongs_to")
        .select(
            "tokenid", "booked_on", "belongs_to", "row_count", "first_at", "last_at"
        )
    )


def with_clean_codes(events: DataFrame) -> DataFrame:
    """Trim and uppercase codes. Free text is unchanged, except that programme text is lowercased."""
    normalised_codes = {
        name: F.upper(F.trim(name)) for name in ("eventid", "eventcategory")
    }
    return events.withColumns(normalised_codes).withColumns(
        {
            "status": F.expr(
                f"IF({processing.AT_STATION}, lower(status), upper(trim(status)))"
            ),
            "info": F.expr(f"IF({grossing.AT_STATION}, upper(trim(info)), info)"),
        }
    )


def repair_audit_trail(events: DataFrame, specimen_tokens: DataFrame) -> DataFrame:
    """Normalise codes, filter to rows the rules read, correct case IDs from their items and deduplicate."""
    relevant_events = with_clean_codes(events).filter(
        f"{MATCHES_ANY_RULE} OR {grossing.AT_STATION}"
    )
    return (
        lookup(relevant_events, _get_item_cases(specimen_tokens), ["tokenid"], "left")
        .withColumn("requisitionid", F.coalesce("belongs_to", "requisitionid"))
        .drop("belongs_to")
        .distinct()
    )


def _get_item_cases(specimen_tokens: DataFrame) -> DataFrame:
    return specimen_tokens.filter("requisitionid IS NOT NULL").selectExpr(
        "tokenid", "requisitionid AS belongs_to"
    )

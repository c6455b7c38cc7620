"""Case custody history by pathologist, from assignment to report sign-off. The event log omits this phase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.functions.times import hours_between
from labtrail.operators.sequences import with_previous, with_running_aggregates
from labtrail.rules.assignment import ASSIGNED

SIGNED = "eventid = 'SIGN'"

# On timestamp ties, assignments sort before the sign-off.
_ORDER_COLUMNS = ["happened_at", "signs", "recipient"]


def build_custody_periods(events: DataFrame) -> DataFrame:
    """Return one row per continuous period in which a recipient held a case, numbered from 1 per case.

    A period starts with an assignment to someone other than the current holder; null is treated as
    a regular recipient value. Its ``outcome`` is 'passed' if the case is reassigned, 'signed' if
    anyone signs first, and otherwise 'open'. Rows with a null case ID or timestamp are ignored.
    """
    custody_events = (
        events.filter(
            f"({ASSIGNED} OR {SIGNED}) AND requisitionid IS NOT NULL AND happened_at IS NOT NULL"
        )
        .selectExpr(
            "requisitionid",
            "happened_at",
            f"{SIGNED} AS signs",
            f"IF({SIGNED}, NULL, info) AS recipient",
        )
        .distinct()
    )
    transitions = (
        with_previous(custody_events, ["requisitionid"], _ORDER_COLUMNS)
        .selectExpr(
            *custody_events.columns,
            "previous.signs IS FALSE AS was_held",
            "previous.recipient AS holder",
        )
        .filter("IF(was_held, signs OR recipient IS DISTINCT FROM holder, NOT signs)")
        .drop("holder")
    )
    # A transition can start one period and end another. Emit a row per boundary, then group by period number.
    boundaries_expr = """stack(2, NOT signs, begun, recipient, happened_at, NULL, NULL,
                       was_held, begun - int(NOT signs), NULL, NULL, happened_at, signs)
              AS (applies, period_no, recipient, held_from, held_until, signed)"""
    return (
        with_running_aggregates(
            transitions,
            ["requisitionid"],
            _ORDER_COLUMNS,
            {"begun": ("sum", "int(NOT signs)")},
        )
        .selectExpr("requisitionid", boundaries_expr)
        .filter("applies")
        .groupBy("requisitionid", "period_no")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("recipient", "held_from", "held_until")
            ),
            F.expr(
                "CASE max(signed) WHEN true THEN 'signed' WHEN false THEN 'passed' ELSE 'open' END AS outcome"
            ),
        )
        .withColumn("hours", hours_between("held_from", "held_until"))
    )

"""Assignment of cases to pathologists. ``username`` is the dispatcher and ``info`` the recipient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.codes import Activity, Lifecycle, Token
from labtrail.operators.joins import lookup
from labtrail.rules.forms import Event, PickRule, to_events, pick_rows

ASSIGNED = "eventid IN ('PAT_DAN', 'PAT_EAN')"

FIRST_ASSIGNMENT_RULE = PickRule(
    where=ASSIGNED,
    per=["requisitionid"],
    ties=["username"],
    events=[
        Event(
            Activity.FIRST_ASSIGNMENT, Lifecycle.INSTANT, Token.CASE, workstation="NULL"
        )
    ],
)

PER_RECIPIENT_RULE = PickRule(
    where=ASSIGNED,
    per=["requisitionid", "info"],
    ties=["username"],
    events=[
        Event(
            Activity.RECIPIENT_ASSIGNMENT,
            Lifecycle.INSTANT,
            Token.CASE,
            workstation="NULL",
        )
    ],
)


def get_recipient_assignments(events: DataFrame) -> DataFrame:
    """Return the first assignment event per case and recipient, with an added ``recipient`` column."""
    return to_events(
        pick_rows(events, [PER_RECIPIENT_RULE]),
        PER_RECIPIENT_RULE.events[0],
        "info AS recipient",
    )


def find_reassignments(events: DataFrame) -> DataFrame:
    """Return recipients who first received a case strictly after its initial assignment."""
    first_assignments = (
        events.filter(ASSIGNED)
        .groupBy("requisitionid")
        .agg(F.expr("min(happened_at) AS first_at"))
    )
    return (
        lookup(get_recipient_assignments(events), first_assignments, ["requisitionid"])
        .filter("happened_at > first_at")
        .selectExpr(
            "requisitionid", "recipient", "happened_at", "username AS dispatcher"
        )
    )

"""Rules for grossing, in which a specimen is described and cut into blocks.

Grossing ends when the description is dictated. Regrossing (a repeat description) ends at that
user's last entry for the case at the grossing station. The start is inferred as the earliest
access to the case by any user who grossed it.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.codes import Activity, Lab, Lifecycle, Token
from labtrail.operators.joins import lookup
from labtrail.rules.forms import Event, RowRule, apply_row_rules, to_events

AT_STATION = "eventcategory = '934'"
DESCRIBED = f"{AT_STATION} AND eventid = 'RE' AND info = 'MAKRO'"
DESCRIBED_AGAIN = f"{AT_STATION} AND eventid = 'RE' AND info = 'NYMAKRO'"

START = Event(
    Activity.GROSSING, Lifecycle.START, Token.CASE, Lab.HISTOLOGY, workstation="NULL"
)
END = Event(Activity.GROSSING, Lifecycle.END, Token.CASE, Lab.HISTOLOGY)
FIRST_END_RULE = RowRule(DESCRIBED, [END])

_CASE_USER_KEYS = ["requisitionid", "username"]


def build_regrossing_ends(events: DataFrame) -> DataFrame:
    """Build one end event per regrossing record with a non-null case and user."""
    regrossings = events.filter(DESCRIBED_AGAIN).select(*_CASE_USER_KEYS, "workstation")
    last_entries = (
        events.filter(AT_STATION)
        .groupBy(*_CASE_USER_KEYS)
        .agg(F.max("happened_at").alias("ended_at"))
    )
    return to_events(
        lookup(regrossings, last_entries, _CASE_USER_KEYS), replace(END, at="ended_at")
    )


def ends(events: DataFrame) -> DataFrame:
    """Build end events for initial grossing and regrossing."""
    return apply_row_rules(events, [FIRST_END_RULE]).unionByName(
        build_regrossing_ends(events)
    )


def starts(events: DataFrame, access: DataFrame) -> DataFrame:
    """Build one start event per case that a user accessed before they finished grossing it.

    A user has an access before one of their end events if and only if their first access precedes their
    last end. One aggregation per case and user therefore replaces a join of accesses with end events.
    """
    entries = events.filter(AT_STATION).selectExpr(
        *_CASE_USER_KEYS,
        "happened_at AS entered_at",
        f"IF({DESCRIBED}, happened_at, NULL) AS described_at",
        f"{DESCRIBED_AGAIN} AS renewed",
    )
    access_times = access.selectExpr(*_CASE_USER_KEYS, "happened_at AS opened_at")
    first_accesses = (
        entries.unionByName(access_times, allowMissingColumns=True)
        .filter("requisitionid IS NOT NULL AND username IS NOT NULL")
        .groupBy(*_CASE_USER_KEYS)
        .agg(
            F.expr("min(opened_at) AS happened_at"),
            F.expr(
                "IF(bool_or(renewed), max(entered_at), max(described_at)) AS ended_at"
            ),
        )
        .filter("happened_at < ended_at")
        .groupBy("requisitionid")
        .agg(F.expr("min(struct(happened_at, username)) AS opening"))
    )
    return to_events(first_accesses.select("requisitionid", "opening.*"), START)

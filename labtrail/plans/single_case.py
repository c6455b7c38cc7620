"""Translate a single case without building the full event log.

A case's events also depend on rows from other cases: a block's last run may be recorded under another
case, sectioning times are derived from all of a technician's work, and a manual registration starts at
the clerk's previous step. The rules therefore run for the case and its blocks, technicians and clerks.
"""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.operators.joins import null_safe_semi_join
from labtrail.plans.incremental import scope_audit_trail
from labtrail.plans.translation import (
    BLOCK_PICK_RULES,
    CASE_PICK_RULES,
    build_stateless_events,
)
from labtrail.rules import accessioning, grossing, sectioning
from labtrail.rules.forms import apply_pick_rules
from labtrail.schemas import RULE_INPUT_COLUMNS
from labtrail.sinks.log import get_case_events
from labtrail.workspace import MaterializedStage, materialize


def translate_case(
    events: DataFrame, access: DataFrame, case_id: int | Decimal | None
) -> DataFrame:
    """Return the events a full translation would produce for one case, or no rows for an unknown case.

    The audit trail is scanned twice: once for the case's rows and once for rows that share a key with them.
    """
    is_manual = F.expr(f"any({accessioning.MANUAL}) AS is_manual")
    case_stage = MaterializedStage(
        get_case_events(events, case_id).select(*RULE_INPUT_COLUMNS), "case", is_manual
    )
    case_openings = get_case_events(access, case_id)

    keys = (
        scope_audit_trail(case_stage.rows)
        .filter("scope NOT IN ('case', 'clerk')")
        .select("scope", "key")
    )
    openings = case_openings
    build_accessioning_starts = accessioning.opened_starts
    if case_stage.measures["is_manual"]:
        keys = keys.union(
            _get_timeline_keys(case_stage.rows.filter(accessioning.MANUAL), access)
        )
        related_cases = keys.filter("scope = 'opening'").selectExpr(
            "key AS requisitionid"
        )
        openings = null_safe_semi_join(access, related_cases, ["requisitionid"])
        build_accessioning_starts = accessioning.starts

    trail = materialize(
        null_safe_semi_join(
            scope_audit_trail(events).drop("bucket"), keys, keys.columns
        ),
        "case",
    )
    event_dfs = [
        build_stateless_events(case_stage.rows),
        apply_pick_rules(case_stage.rows, CASE_PICK_RULES),
        apply_pick_rules(trail.filter("scope = 'block'"), BLOCK_PICK_RULES),
        build_accessioning_starts(
            trail.filter("scope IN ('opening', 'clerk')"), openings
        ),
        grossing.starts(case_stage.rows, case_openings),
        grossing.build_regrossing_ends(case_stage.rows),
        sectioning.build_estimated_events(trail.filter("scope = 'technician'")),
    ]
    return get_case_events(reduce(DataFrame.unionByName, event_dfs), case_id)


def _get_timeline_keys(registrations: DataFrame, access: DataFrame) -> DataFrame:
    """Return (scope, key) pairs for the clerks in ``registrations`` and every case they opened."""
    opening_keys = null_safe_semi_join(access, registrations, ["username"]).selectExpr(
        "'opening' AS scope", "requisitionid AS key"
    )
    return opening_keys.union(registrations.selectExpr("'clerk'", "username"))

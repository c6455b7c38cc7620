"""The two common rule types, which let any number of rules share a single scan.

A `RowRule` emits events for every matching audit row. A `PickRule` emits them only for the earliest
or latest matching row of each group. Conditions and values are Spark SQL expressions.

A union of one filter per rule would scan the audit trail once per rule. Instead, each row is exploded
into one copy per matching rule, and a CASE expression on the rule index selects the output values.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.codes import REVISION, Activity, Lab, Lifecycle, Token
from labtrail.functions.keys import prepend_hash_key
from labtrail.functions.times import MINUTE_US
from labtrail.schemas import EVENT_LOG

# Lifecycle expression for stations that record both start and stop.
RECORDED_LIFECYCLE = f"IF(eventid = 'START', {Lifecycle.START}, {Lifecycle.END})"

# Columns that can break ties between rows with the same timestamp, in order of precedence.
TIE_BREAKERS = ("requisitionid", "username", "workstation", "status")


@dataclass(frozen=True)
class Event:
    """Template for an output event. The source row supplies the case, item, user and workstation."""

    activity: Activity
    lifecycle: Lifecycle | str
    token: Token
    lab: Lab | str = "NULL"
    at: str = "happened_at"
    workstation: str = "workstation"

    def columns(self) -> dict[str, str]:
        """Return the SQL expression for each event log column."""
        return {
            "event_name": f"{self.activity}",
            "event_type": f"{self.lifecycle}",
            "happened_at": self.at,
            "requisitionid": "requisitionid",
            "token_id": "requisitionid" if self.token == Token.CASE else "tokenid",
            "token_type": f"{self.token}",
            "revision": f"{REVISION}",
            "username": "username",
            "workstation": f"string({self.workstation})",
            "lab_ref": f"int({self.lab})",
        }


@dataclass(frozen=True)
class RowRule:
    """A rule that emits ``events`` for every row matching ``where``."""

    where: str
    events: Sequence[Event]


@dataclass(frozen=True)
class PickRule:
    """A rule that deduplicates rows matching ``where`` by the ``per`` columns, then emits ``events``.

    It keeps the first row ordered by timestamp and then ``ties``, a subset of `TIE_BREAKERS`, or the
    last if ``latest`` is set. Nulls sort first, but a row with a null timestamp is kept only if its
    group has no timestamped row. Events may reference only the timestamp and the ``per`` and ``ties`` columns.
    """

    where: str
    per: Sequence[str]
    events: Sequence[Event]
    latest: bool = False
    ties: Sequence[str] = ()


def minutes_earlier(minutes: int) -> str:
    """Return a SQL expression for ``happened_at`` minus ``minutes`` of elapsed time."""
    return f"timestamp_micros(unix_micros(happened_at) - {minutes * MINUTE_US})"


def matches_any_rule(rules: Sequence[RowRule | PickRule]) -> str:
    """Return a SQL predicate for rows that match at least one rule."""
    return " OR ".join(f"({rule.where})" for rule in rules)


def to_events(df: DataFrame, event: Event, *extra_cols: str) -> DataFrame:
    """Project each row to one event, with the ten event log columns followed by ``extra_cols``."""
    return df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in event.columns().items()), *extra_cols
    )


def apply_row_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Build the events of all ``rules`` in one pass without a shuffle. Supports streaming input."""
    return _build_rule_events(df.filter(matches_any_rule(rules)), rules)


def apply_pick_rules(events: DataFrame, rules: Sequence[PickRule]) -> DataFrame:
    """Build the events of all ``rules`` with one scan and one shuffle. Supports streaming input."""
    row_rules = [
        RowRule(f"rule = {index}", rule.events) for index, rule in enumerate(rules)
    ]
    return _build_rule_events(pick_rows(events, rules), row_rules)


def pick_rows(events: DataFrame, rules: Sequence[PickRule]) -> DataFrame:
    """Return the earliest or latest row per rule and group, with the rule index in ``rule``.

    Partial aggregation leaves one candidate per group in each task before the shuffle, so skewed
    groups are not a problem. Columns outside a rule's ``per`` and ``ties`` are null.
    """
    key_cols = list(dict.fromkeys(name for rule in rules for name in rule.per))
    tie_cols = [
        name for name in TIE_BREAKERS if any(name in rule.ties for rule in rules)
    ]
    keep_latest = _choose_by_index("rule", [str(rule.latest) for rule in rules])

    # The leading flag gives null timestamps the lowest priority, whether the rule takes the min or the max.
    sort_exprs = [f"(happened_at IS NULL) != {keep_latest} AS flag", "happened_at"]
    sort_exprs += [
        _rule_column_or_null(name, [rule.ties for rule in rules]) for name in tie_cols
    ]
    candidates = _explode_matches(
        events.filter(matches_any_rule(rules)), [rule.where for rule in rules], "rule"
    ).selectExpr(
        "rule",
        *(
            _rule_column_or_null(name, [rule.per for rule in rules])
            for name in key_cols
        ),
        f"struct({', '.join(sort_exprs)}) AS rank",
    )

    agg_exprs = {
        False: f"min(IF({keep_latest}, NULL, rank))",
        True: f"max(IF({keep_latest}, rank, NULL))",
    }
    best_expr = _choose_by_index("rule", [agg_exprs[rule.latest] for rule in rules])
    deduplicated = candidates.groupBy(*prepend_hash_key(*key_cols, "rule")).agg(
        F.expr(f"{best_expr} AS best")
    )

    # A column can be a grouping key for one rule and a tie-breaker for another.
    output_exprs = {name: name for name in key_cols}
    output_exprs |= {
        name: f"coalesce({name}, best.{name})" if name in key_cols else f"best.{name}"
        for name in tie_cols
    }
    return deduplicated.selectExpr(
        "rule",
        "best.happened_at",
        *(f"{expr} AS {name}" for name, expr in output_exprs.items()),
    )


def count_groups(events: DataFrame, rules: Sequence[PickRule]) -> DataFrame:
    """Count the distinct ``groups`` per ``rule``. Rules with no matching rows are omitted."""
    key_cols = dict.fromkeys(name for rule in rules for name in rule.per)
    matches = _explode_matches(
        events.filter(matches_any_rule(rules)), [rule.where for rule in rules], "rule"
    )
    groups = matches.selectExpr(
        "rule",
        *(
            _rule_column_or_null(name, [rule.per for rule in rules])
            for name in key_cols
        ),
    )
    return groups.distinct().groupBy("rule").agg(F.expr("count(*) AS groups"))


def _build_rule_events(matched_rows: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    conditions = [rule.where for rule in rules for _ in rule.events]
    event_exprs = [event.columns() for rule in rules for event in rule.events]
    columns = [
        f"{_choose_by_index('event_no', [exprs[name] for exprs in event_exprs])} AS {name}"
        for name in EVENT_LOG
    ]
    return _explode_matches(matched_rows, conditions, "event_no").selectExpr(*columns)


def _explode_matches(
    matched_rows: DataFrame, conditions: Sequence[str], index_col: str
) -> DataFrame:
    """Emit one row per matching condition, with its index in ``index_col``. Each input row must match at least one."""
    if len(conditions) == 1:
        return matched_rows.selectExpr("*", f"0 AS {index_col}")
    predicates = conditions if len(set(conditions)) > 1 else ["true"] * len(conditions)
    indexes = ", ".join(
        f"IF({predicate}, {index}, -1)" for index, predicate in enumerate(predicates)
    )
    return matched_rows.selectExpr(
        "*", f"explode(array({indexes})) AS {index_col}"
    ).filter(f"{index_col} >= 0")


def _rule_column_or_null(name: str, cols_per_rule: Sequence[Sequence[str]]) -> str:
    return f"{_choose_by_index('rule', [name if name in cols else 'NULL' for cols in cols_per_rule])} AS {name}"


def _choose_by_index(index_col: str, exprs: Sequence[str]) -> str:
    """Return SQL that selects from ``exprs`` by the index stored in ``index_col``."""
    indexes = defaultdict(list)
    for index, expr in enumerate(exprs):
        indexes[expr].append(str(index))
    *branch_exprs, default_expr = sorted(indexes, key=lambda expr: len(indexes[expr]))
    branches = " ".join(
        f"WHEN {index_col} IN ({', '.join(indexes[expr])}) THEN {expr}"
        for expr in branch_exprs
    )
    return f"CASE {branches} ELSE {default_expr} END" if branch_exprs else default_expr

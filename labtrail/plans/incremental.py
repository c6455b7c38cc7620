"""Update a stored event log incrementally, without a full recompute.

A new row can change events that are already in the log: a later processor start supersedes an
earlier one, an earlier case opening shifts a start time, and an additional stop changes a technician's
pace and therefore all their sectioning times. However, each rule only reads the rows of one case,
block or user. Each load therefore recomputes the rules for the affected keys only, and commits the
diff against their stored events as insertions and retractions. All tables are bucketed by a hash of
those keys, so a load reads only the affected buckets.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.operators import copies, sieves
from labtrail.plans.translation import (
    BLOCK_PICK_RULES,
    CASE_PICK_RULES,
    build_stateless_events,
)
from labtrail.rules import accessioning, grossing, sectioning
from labtrail.rules.forms import matches_any_rule, apply_pick_rules
from labtrail.schemas import EVENT_LOG, RULE_INPUT_COLUMNS
from labtrail.sinks.tables import BucketedTable, CountedTable, in_buckets
from labtrail.workspace import MaterializedStage, cleaning_up, materialize

BUCKETS_PER_SCOPE = 1024

# Maps each group of rules to its audit row predicate and its partition key column.
SCOPES = {
    "case": (
        f"{matches_any_rule(CASE_PICK_RULES)} OR {grossing.AT_STATION}",
        "requisitionid",
    ),
    "block": (matches_any_rule(BLOCK_PICK_RULES), "tokenid"),
    "technician": (sectioning.STOPPED, "username"),
    "opening": (accessioning.ELECTRONIC, "requisitionid"),
    "clerk": (accessioning.REGISTERED, "username"),
}
ACCESS_SCOPES = ("case", "opening")

_KEY_COLUMNS = ["scope", "key"]
_KEY_HASH = "xxhash64(scope, string(key))"
_BUCKET = f"""int(array_position(array{tuple(SCOPES)}, scope) * {BUCKETS_PER_SCOPE}
    + pmod(xxhash64(string(key)), {BUCKETS_PER_SCOPE})) AS bucket"""


class IncrementalLog:
    """A stored log that, after each load, equals a full translation of all rows delivered so far.

    State tables next to the log hold the inputs needed for recomputation: the audit rows in `SCOPES`,
    each user's first opening of a case, and the starts derived from openings, keyed by clerk. Each table
    records its applied load labels and the log is committed last, so an interrupted load can be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._trail = BucketedTable(spark, f"{path}/trail")
        self._openings = BucketedTable(spark, f"{path}/openings")
        self._entries = BucketedTable(spark, f"{path}/entries")
        self._log = CountedTable(spark, path, sort_by=["requisitionid"])

    def has(self, label: str) -> bool:
        """Return whether the load with this label has been committed to the log."""
        return self._log.has(label)

    def read(self) -> DataFrame:
        return self._log.read().select(*EVENT_LOG)

    def apply(self, label: str, events: DataFrame, access: DataFrame) -> None:
        """Merge new audit rows and case openings. Both must have a ``happened_at`` column."""
        if self.has(label):
            return
        last_label = self._trail.note("load")
        if last_label not in (None, label) and not self.has(last_label):
            raise RuntimeError(
                f"load {last_label} was interrupted and must be applied before {label}"
            )

        trail = scope_audit_trail(events)
        openings = _scope_openings(access)
        self._trail.append(trail, label, {"load": label})
        self._openings.append(openings, label)
        with cleaning_up(self._spark):
            stateful_changes = (
                self._corrections(label, Keys(trail, openings))
                if self._log.exists()
                else self._first_events(label)
            )
            self._log.append(
                _with_scope_columns(
                    build_stateless_events(events), "row", "requisitionid"
                ).unionByName(stateful_changes),
                label,
            )

    def _first_events(self, label: str) -> DataFrame:
        """Build the stateful events for the initial load, which affects every key and needs no diff."""
        trail = self._trail.read()
        openings = self._openings.read()
        self._entries.append(
            _to_timeline_entries(_build_starts_from_openings(trail, openings)), label
        )
        manual_starts = _build_manual_starts(
            trail.filter("scope = 'clerk'"), self._entries.read()
        )
        return _build_scoped_events(trail, openings).unionByName(manual_starts)

    def _corrections(self, label: str, affected_keys: "Keys") -> DataFrame:
        """Recompute the affected keys and return the insertions and retractions. Most events cancel out."""
        trail = materialize(affected_keys.rows_of(self._trail.read()), "load")
        recomputed = _build_scoped_events(
            trail, affected_keys.rows_of(self._openings.read())
        )
        changes = materialize(
            self._less_stored(recomputed, affected_keys, "scope != 'clerk'"), "load"
        )

        # A clerk's timeline changes when they have new rows, or when an opening is added or retracted.
        entry_changes = _to_timeline_entries(changes.filter("scope = 'opening'"))
        self._entries.append(entry_changes, label)
        clerk_keys = Keys(affected_keys.rows.filter("scope = 'clerk'"), entry_changes)
        entries = copies.compute_net_changes(
            clerk_keys.rows_of(self._entries.read()), "copies"
        )
        manual_starts = _build_manual_starts(
            clerk_keys.rows_of(self._trail.read()), entries
        )
        return changes.unionByName(
            self._less_stored(manual_starts, clerk_keys, "scope = 'clerk'")
        )

    def _less_stored(
        self, recomputed: DataFrame, keys: "Keys", scope_filter: str
    ) -> DataFrame:
        return _diff_events(
            recomputed, keys.rows_of(self._log.stored().filter(scope_filter))
        )


def compute_log_changes(
    events: DataFrame, access: DataFrame, is_new: Column
) -> DataFrame:
    """Return the log insertions and retractions caused by the source rows matching ``is_new``.

    ``copies_added`` is negative for a retraction. A changed timestamp produces one retraction and one
    insertion. The audit trail is scanned twice, and the before and after states are computed only for
    the affected keys.
    """
    trail = materialize(
        scope_audit_trail(events.withColumn("is_new", is_new), "is_new"), "changes"
    )
    openings = materialize(
        _scope_openings(access.withColumn("is_new", is_new), "is_new"), "changes"
    )

    affected_keys = Keys(trail.filter("is_new"), openings.filter("is_new"))
    affected_inputs = [
        materialize(affected_keys.rows_of(df), "changes") for df in (trail, openings)
    ]
    old_events = _build_scoped_events(
        *(df.filter("NOT is_new") for df in affected_inputs)
    )
    changes = materialize(
        _diff_events(_build_scoped_events(*affected_inputs), old_events), "changes"
    )

    entry_changes = _to_timeline_entries(changes.filter("scope = 'opening'"))
    clerk_keys = Keys(affected_keys.rows.filter("scope = 'clerk'"), entry_changes)
    registrations = clerk_keys.rows_of(trail)
    entries = materialize(
        clerk_keys.rows_of(
            _to_timeline_entries(_build_starts_from_openings(trail, openings))
        ),
        "changes",
    )
    manual_start_changes = _diff_events(
        _build_manual_starts(registrations, entries),
        _build_manual_starts(
            registrations.filter("NOT is_new"), _diff_events(entries, entry_changes)
        ),
    )
    change_dfs = [
        _with_scope_columns(
            build_stateless_events(events.filter(is_new)), "row", "requisitionid"
        ),
        changes,
        manual_start_changes,
    ]
    all_changes = reduce(DataFrame.unionByName, change_dfs).selectExpr(
        *EVENT_LOG, "copies AS copies_added"
    )
    return copies.compute_net_changes(all_changes, "copies_added")


class Keys:
    """The distinct (scope, key) pairs to recompute, taken from the given DataFrames."""

    def __init__(self, *sources: DataFrame):
        keys = reduce(
            DataFrame.union, (df.select(*_KEY_COLUMNS, "bucket") for df in sources)
        ).distinct()
        stage = MaterializedStage(
            keys,
            "keys",
            F.expr("array_join(collect_set(string(bucket)), ' ') AS buckets"),
        )
        self.rows = stage.rows
        self._buckets = in_buckets(map(int, stage.measures["buckets"].split()))
        self._sieve = materialize(
            sieves.build_bloom_filter(self.rows, F.expr(_KEY_HASH)), "keys"
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these keys using bucket pruning and a Bloom filter, without a shuffle.

        False positives are harmless: the same extra keys pass in every table, with all their rows.
        Recomputing them reproduces their existing events, which cancel out in the diff.
        """
        return sieves.passing(df.filter(self._buckets), self._sieve, F.expr(_KEY_HASH))


def scope_audit_trail(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit each audit row once per matching scope, with its ``key`` and ``bucket`` in that scope."""
    stack_args = ", ".join(
        f"'{scope}', {key_column}, {predicate}"
        for scope, (predicate, key_column) in SCOPES.items()
    )
    return (
        events.filter(" OR ".join(f"({predicate})" for predicate, _ in SCOPES.values()))
        .selectExpr(
            *RULE_INPUT_COLUMNS,
            *extra_columns,
            f"stack({len(SCOPES)}, {stack_args}) AS (scope, key, belongs)",
        )
        .filter("belongs")
        .selectExpr(*RULE_INPUT_COLUMNS, *extra_columns, *_KEY_COLUMNS, _BUCKET)
    )


def _scope_openings(access: DataFrame, *extra_columns: str) -> DataFrame:
    first_openings = access.groupBy("requisitionid", "username", *extra_columns).agg(
        F.expr("min(happened_at) AS happened_at")
    )
    scoped = first_openings.selectExpr(
        "*", f"explode(array{ACCESS_SCOPES}) AS scope", "requisitionid AS key"
    )
    return scoped.selectExpr("*", _BUCKET)


def _build_scoped_events(trail: DataFrame, openings: DataFrame) -> DataFrame:
    """Build the events for every scope except ``clerk``, which depends on these results."""
    case_rows = trail.filter("scope = 'case'")
    case_events = [
        apply_pick_rules(case_rows, CASE_PICK_RULES),
        grossing.build_regrossing_ends(case_rows),
        grossing.starts(case_rows, openings.filter("scope = 'case'")),
    ]
    event_dfs = [
        _with_scope_columns(
            reduce(DataFrame.unionByName, case_events), "case", "requisitionid"
        ),
        _with_scope_columns(
            apply_pick_rules(trail.filter("scope = 'block'"), BLOCK_PICK_RULES),
            "block",
            "token_id",
        ),
        _with_scope_columns(
            sectioning.build_estimated_events(trail.filter("scope = 'technician'")),
            "technician",
            "username",
        ),
        _build_starts_from_openings(trail, openings),
    ]
    return reduce(DataFrame.unionByName, event_dfs)


def _build_starts_from_openings(trail: DataFrame, openings: DataFrame) -> DataFrame:
    starts = accessioning.opened_starts(
        trail.filter("scope = 'opening'"), openings.filter("scope = 'opening'")
    )
    return _with_scope_columns(starts, "opening", "requisitionid")


def _to_timeline_entries(opened_starts: DataFrame) -> DataFrame:
    """Convert start events derived from case openings to clerk timeline entries."""
    entry_columns = ("requisitionid", "happened_at", "username", "'A' AS type")
    return opened_starts.selectExpr(
        *entry_columns, "copies", "'clerk' AS scope", "username AS key"
    ).selectExpr("*", _BUCKET)


def _build_manual_starts(clerk_rows: DataFrame, entries: DataFrame) -> DataFrame:
    registrations = accessioning.build_registration_entries(clerk_rows)
    timelines = registrations.unionByName(entries.select(*registrations.columns))
    return _with_scope_columns(
        accessioning.build_manual_starts(timelines), "clerk", "username"
    )


def _with_scope_columns(events: DataFrame, scope: str, key_column: str) -> DataFrame:
    return events.selectExpr(
        "*", "1L AS copies", f"'{scope}' AS scope", f"{key_column} AS key"
    ).selectExpr("*", _BUCKET)


def _diff_events(after: DataFrame, before: DataFrame) -> DataFrame:
    return copies.compute_net_changes(
        after.unionByName(before.withColumn("copies", F.expr("-copies"))), "copies"
    )

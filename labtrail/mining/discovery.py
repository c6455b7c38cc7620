"""Discovery of a process tree from the event log.

Uses inductive mining (Leemans, Fahland and van der Aalst, 2013): the activities are partitioned
by the cut that the log supports, and each group is mined recursively. The log itself is never
split. One aggregation (see `labtrail.mining.evidence`) is reused throughout the recursion. Only
loops need an additional one, over traces split into their iterations.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from labtrail.codes import Activity
from labtrail.mining import process_tree as trees
from labtrail.mining.evidence import (
    EARLIER,
    FOLLOWING,
    LATER,
    TraceStatistics,
    ActivityIndices,
)
from labtrail.mining.process_tree import ProcessTree
from labtrail.mining.traces import steps
from labtrail.operators import copies
from labtrail.workspace import materialize

MODEL_SCHEMA = pa.schema(
    {
        "node_id": pa.int32(),
        "parent_id": pa.int32(),
        "position": pa.int32(),
        "operator": pa.string(),
        "event_name": pa.int32(),
        "activity": pa.string(),
        "notation": pa.string(),
    }
)

_ACTIVITY_CODES = list(Activity)


def materialize_steps(log: DataFrame) -> DataFrame:
    """Materialize the deduplicated steps of all cases, with their ``copies`` count, for discovery and alignment."""
    return materialize(
        copies.collapse_duplicates(
            steps(log).select("requisitionid", "happened_at", "event_name")
        ),
        "steps",
    )


def discover(
    counted_steps: DataFrame, noise: float = 0.15, rare: float = 0.02
) -> ProcessTree:
    """Discover a process tree from the output of `materialize_steps`.

    Activities that occur in less than the fraction ``rare`` of cases are excluded. An ordering, skip or
    repetition is modelled only if it appears in more than the fraction ``noise`` of the relevant traces.
    """
    return discover_by_noise_level(counted_steps, [noise], rare)[noise]


def discover_by_noise_level(
    counted_steps: DataFrame, noise_levels: Sequence[float], rare: float = 0.02
) -> dict[float, ProcessTree]:
    """Return the `discover` result for each noise level. All levels share one aggregation of the log."""
    stats = TraceStatistics(counted_steps, ["requisitionid"])
    all_indices = range(len(_ACTIVITY_CODES))
    min_traces = max(1, rare * stats.traces_with(all_indices))
    frequent_indices = np.flatnonzero(
        stats.traces_with_each(all_indices) >= min_traces
    ).tolist()
    return {
        noise: (
            _mine_tree(frequent_indices, stats, noise)
            if frequent_indices
            else trees.TAU
        )
        for noise in noise_levels
    }


def model_to_dataframe(spark: SparkSession, model: ProcessTree) -> DataFrame:
    """Flatten a model to one row per node, in preorder. ``notation`` holds the subtree in standard notation."""
    rows = []

    def add_node(tree: ProcessTree, parent_id: int | None, position: int) -> None:
        node_id = len(rows)
        label = (
            Activity(tree.activity).name.lower()
            if tree.operator == trees.ACTIVITY
            else None
        )
        rows.append(
            (
                node_id,
                parent_id,
                position,
                tree.operator,
                tree.activity,
                label,
                str(tree),
            )
        )
        for child_position, child in enumerate(tree.children):
            add_node(child, node_id, child_position)

    add_node(model, None, 0)
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), schema=MODEL_SCHEMA)
    )


def _mine_tree(
    indices: ActivityIndices, stats: TraceStatistics, noise: float
) -> ProcessTree:
    """Mine a subtree recursively, trying choice, sequence, loop and parallel cuts in that order."""
    follows_counts = stats.pairs(FOLLOWING, indices)
    trace_counts = stats.traces_with_each(indices)
    if len(indices) == 1:
        leaf = trees.leaf(_ACTIVITY_CODES[indices[0]])
        return (
            trees.loop(leaf) if follows_counts[0, 0] > noise * trace_counts[0] else leaf
        )

    starts_after_counts = stats.pairs(EARLIER, indices)
    cooccurrence_counts = starts_after_counts + starts_after_counts.T
    cooccurs = cooccurrence_counts > noise * np.minimum.outer(
        trace_counts, trace_counts
    )
    may_precede = follows_counts > noise * cooccurrence_counts

    if len(groups := _find_strong_components(indices, cooccurs)) > 1:
        return _mine_operator_node(trees.CHOICE, groups, stats, noise)
    if len(groups := _find_strong_components(indices, may_precede | ~cooccurs)) > 1:
        return _mine_operator_node(trees.SEQUENCE, groups, stats, noise)
    if redo := _find_redo_activities(indices, stats, noise):
        body = [index for index in indices if index not in redo]
        loop_stats = stats.repetitions(body, redo)
        return trees.loop(
            _mine_tree(body, loop_stats, noise), _mine_tree(redo, loop_stats, noise)
        )
    interleaved = cooccurs & may_precede & may_precede.T
    if len(groups := _find_strong_components(indices, ~interleaved)) > 1:
        return _mine_operator_node(trees.PARALLEL, groups, stats, noise)
    # No cut applies: fall back to putting the most interleaved activity in its own parallel branch.
    most_interleaved = indices[interleaved.sum(axis=1).argmax()]
    return _mine_operator_node(
        trees.PARALLEL,
        [[most_interleaved], [index for index in indices if index != most_interleaved]],
        stats,
        noise,
    )


def _mine_operator_node(
    operator: str,
    groups: Sequence[ActivityIndices],
    stats: TraceStatistics,
    noise: float,
) -> ProcessTree:
    """Mine each group as a child of ``operator``. Except in a choice, frequently skipped groups become optional."""
    total_traces = stats.traces_with([index for group in groups for index in group])

    def mine_child(group: ActivityIndices) -> ProcessTree:
        model = _mine_tree(group, stats, noise)
        often_skipped = (
            operator != trees.CHOICE
            and stats.traces_with(group) < (1 - noise) * total_traces
        )
        return trees.make_optional(model) if often_skipped else model

    return trees.combine(operator, *map(mine_child, groups))


def _find_strong_components(
    indices: ActivityIndices, adjacency: np.ndarray
) -> list[ActivityIndices]:
    """Return the strongly connected components of ``adjacency``, by descending number of reachable activities."""
    reachable = np.linalg.matrix_power(
        adjacency | np.eye(len(indices), dtype=bool), len(indices)
    )
    components = dict.fromkeys(
        tuple(row)
        for row in (reachable & reachable.T)[
            np.argsort(-reachable.sum(axis=1), kind="stable")
        ]
    )
    return [
        [index for index, is_member in zip(indices, row, strict=True) if is_member]
        for row in components
    ]


def _find_redo_activities(
    indices: ActivityIndices, stats: TraceStatistics, noise: float
) -> ActivityIndices:
    """Return a loop's redo activities: those that mostly occur after an end activity and before a start activity."""
    trace_counts = stats.traces_with_each(indices)
    is_mandatory = trace_counts >= (1 - noise) * stats.traces_with(indices)
    is_start, is_end = (
        stats.outermost(kind, indices) > noise * trace_counts
        for kind in (EARLIER, LATER)
    )
    is_redo = ~is_start & ~is_end
    for kind, is_boundary in ((EARLIER, is_end), (LATER, is_start)):
        # Require at least one boundary activity on this side, as well as every mandatory boundary activity.
        for required_indices in (
            np.compress(is_boundary, indices),
            *np.compress(is_boundary & is_mandatory, indices)[:, None],
        ):
            is_redo &= 2 * stats.count(kind, indices, required_indices) > trace_counts
    return np.compress(is_redo, indices).tolist()

"""Activity ordering statistics for an event log, aggregated into trace counts with Spark.

The statistics capture how the first and last occurrences of activities are ordered in a trace.
Filtering out other activities preserves that order, so one aggregation over the log supports
queries on any subset of activities. Each trace counts once regardless of its length, so a
long-running control case has the same weight as any other.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtrail.mining.traces import activity_bit
from labtrail.operators.sequences import with_running_aggregates

# A set of activities, given as indices into `labtrail.codes.Activity`.
ActivityIndices = Sequence[int]

# Context kinds for an activity in a trace: the sets of activities that start before it, that end
# after it, and that occur anywhere after its first occurrence.
EARLIER = "earlier"
LATER = "later"
FOLLOWING = "following"


class TraceStatistics:
    """Trace counts grouped by activity and context (the set of activities before or after it).

    ``trace_keys`` names the columns that identify a trace. With 16 activities there are at most 2^16
    contexts of each kind per activity, which bounds the data collected to the driver for any log size.
    """

    def __init__(self, counted_steps: DataFrame, trace_keys: Sequence[str]):
        self._steps = counted_steps
        self._trace = trace_keys
        self._loops: dict[tuple[int, int], TraceStatistics] = {}
        counts = (
            _compute_activity_contexts(counted_steps, trace_keys)
            .groupBy("kind", "bit", "others")
            .count()
            .toArrow()
        )
        self._kind, self._bit, self._others, self._traces = (
            column.to_numpy() for column in counts.columns
        )

    def count(
        self,
        kind: str,
        indices: ActivityIndices,
        other_indices: ActivityIndices,
        present: bool = True,
    ) -> np.ndarray:
        """Count traces per activity whose ``kind`` context has any of ``other_indices`` (none if not ``present``)."""
        row_mask = (self._kind == kind) & (
            (self._others & _to_bitmask(other_indices) != 0) == present
        )
        return np.array(
            [
                self._traces[row_mask & (self._bit == 1 << index)].sum()
                for index in indices
            ]
        )

    def outermost(self, kind: str, indices: ActivityIndices) -> np.ndarray:
        """Count the traces in which each activity starts first (`EARLIER`) or ends last (`LATER`) among ``indices``."""
        return self.count(kind, indices, indices, present=False)

    def pairs(self, kind: str, indices: ActivityIndices) -> np.ndarray:
        """Return a matrix whose entry [a, b] counts the traces in which b is in the ``kind`` context of a."""
        return np.array(
            [self.count(kind, indices, [other_index]) for other_index in indices]
        ).T

    def traces_with(self, indices: ActivityIndices) -> int:
        """Count the traces containing any of these activities. Exactly one starts first, so each trace counts once."""
        return self.outermost(EARLIER, indices).sum()

    def traces_with_each(self, indices: ActivityIndices) -> np.ndarray:
        return np.array([self.traces_with([index]) for index in indices])

    def repetitions(
        self, body: ActivityIndices, redo: ActivityIndices
    ) -> TraceStatistics:
        """Return statistics that treat each contiguous segment of a loop's body or redo part as a trace.

        This requires a pass over the log, so the result is cached per loop and shared across models.
        """
        cache_key = _to_bitmask(body), _to_bitmask(redo)
        if cache_key not in self._loops:
            self._loops[cache_key] = self._of_stretches(body, redo)
        return self._loops[cache_key]

    def _of_stretches(
        self, body: ActivityIndices, redo: ActivityIndices
    ) -> TraceStatistics:
        bit_expr = activity_bit("event_name")
        segment_col = f"stretch_{len(self._trace)}"
        loop_steps = self._steps.filter(
            f"{bit_expr} & {_to_bitmask([*body, *redo])} != 0"
        )
        flagged_steps = loop_steps.selectExpr(
            "*", f"{bit_expr} & {_to_bitmask(redo)} != 0 AS in_redo"
        )
        # Gaps and islands: within a body or redo segment, the running count of the other part's steps is constant.
        running_aggs = {
            "redone": ("sum", "int(in_redo)"),
            "done": ("sum", "int(NOT in_redo)"),
        }
        running_counts = with_running_aggregates(
            flagged_steps, self._trace, ["happened_at", "event_name"], running_aggs
        )
        segmented_steps = running_counts.selectExpr(
            *self._steps.columns, f"IF(in_redo, -1 - done, redone) AS {segment_col}"
        )
        return TraceStatistics(segmented_steps, [*self._trace, segment_col])


def _compute_activity_contexts(
    counted_steps: DataFrame, trace_keys: Sequence[str]
) -> DataFrame:
    """Return one row per trace, activity (``bit``) and context ``kind``, with the context bitmask in ``others``.

    The windows cover only the first and last occurrence of each activity: at most 32 rows per trace.
    """
    order_cols = ["at", "event_name", "is_last"]
    preceding_window = (
        Window.partitionBy(*trace_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_window = (
        Window.partitionBy(*trace_keys)
        .orderBy(*order_cols)
        .rowsBetween(1, Window.unboundedFollowing)
    )
    first_last_steps = (
        counted_steps.groupBy(*trace_keys, "event_name")
        .agg(
            F.expr("min(happened_at) AS first_at"),
            F.expr("max(happened_at) AS last_at"),
            F.expr("sum(copies) > 1 AS repeated"),
        )
        .withColumn("bit", F.expr(activity_bit("event_name")))
        .selectExpr("*", "stack(2, false, first_at, true, last_at) AS (is_last, at)")
    )
    return (
        first_last_steps.withColumns(
            {
                "begun": F.bit_or("bit").over(preceding_window),
                "ahead": F.bit_or("bit").over(following_window),
            }
        )
        .selectExpr(
            "bit",
            f"""stack(3, NOT is_last, '{EARLIER}', coalesce(begun, 0L),
                         NOT is_last, '{FOLLOWING}', IF(repeated, ahead, ahead - bit),
                         is_last, '{LATER}', coalesce(ahead, 0L)) AS (applies, kind, others)""",
        )
        .filter("applies")
    )


def _to_bitmask(indices: ActivityIndices) -> int:
    return sum(1 << int(index) for index in indices)

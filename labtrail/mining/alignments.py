"""Optimal alignments of complete traces with a process model.

An alignment maps a trace to the model run with the fewest deviations. *Skipped* steps (model moves)
are required by the model but missing from the trace. *Surplus* steps (log moves) occur in the trace
at a point where the model does not allow them.

A trace that is too long for one task is split into chunks, and each chunk is reduced to a transfer
matrix of the costs from each state to every reachable state. The matrices are composed in a tree
reduction, which yields the optimal alignment's states at the chunk boundaries. Each chunk is then
aligned independently, with the same total cost as aligning the whole trace at once.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.mining.aligner import ANY_END, SKIPPED, SURPLUS, Aligner
from labtrail.mining.process_tree import ProcessTree, build_state_machine
from labtrail.operators import copies
from labtrail.operators.joins import lookup
from labtrail.operators.sequences import with_running_aggregates
from labtrail.session import get_shuffle_partitions
from labtrail.workspace import MaterializedStage, materialize

CHUNK_STEPS = 2048
CHUNKS_PER_GROUP = 64

_CHUNK_KEY = ["requisitionid", "piece"]


def align(
    counted_steps: DataFrame, model: ProcessTree, chunk_steps: int = CHUNK_STEPS
) -> DataFrame:
    """Align the traces from `labtrail.mining.discovery.materialize_steps` with ``model``.

    Returns one row per case and trace chunk (``piece``): its number of ``steps``, the number of preceding
    steps (``offset``), its ``deviations``, and the length of the model's ``shortest_run``.
    """
    return Traces(counted_steps, chunk_steps).align(model)


class Traces:
    """Traces built from `labtrail.mining.discovery.materialize_steps`, materialized once for reuse across models."""

    def __init__(self, counted_steps: DataFrame, chunk_steps: int = CHUNK_STEPS):
        trace_lengths = counted_steps.groupBy("requisitionid").agg(
            F.expr("sum(copies) AS steps")
        )
        long_cases = MaterializedStage(
            trace_lengths.where(f"steps > {chunk_steps}"),
            "long-cases",
            F.expr("max(steps) AS longest"),
        )
        short_case_steps, long_case_steps = (
            lookup(counted_steps, long_cases.rows, ["requisitionid"], how)
            for how in ("left_anti", "left_semi")
        )
        self._piece_steps = chunk_steps
        self._most_pieces = math.ceil(
            (long_cases.measures["longest"] or 0) / chunk_steps
        )
        self._whole = materialize(
            _collect_activities(short_case_steps.selectExpr("*", "0L AS piece")),
            "traces",
        )
        self._cut = (
            materialize(_cut(long_case_steps, chunk_steps), "pieces")
            if self._most_pieces
            else None
        )

    def align(self, model: ProcessTree) -> DataFrame:
        """Align the traces with ``model``. See the module-level `align` for the output columns."""
        aligner = Aligner(*build_state_machine(model))
        aligned_chunks = self._align_whole(aligner)
        if self._most_pieces:
            aligned_chunks = aligned_chunks.unionByName(self._align_cut(aligner))
        return aligned_chunks.select(
            *_CHUNK_KEY,
            F.expr("bigint(size(activities)) AS steps"),
            F.expr(f"piece * {self._piece_steps} AS offset"),
            "deviations",
            F.lit(aligner.shortest_run).alias("shortest_run"),
        )

    def _align_whole(self, aligner: Aligner) -> DataFrame:
        """Align the single-chunk traces. Many cases share a trace, so each variant is aligned only once."""
        variants = _repartition_by_keys(
            self._whole.select("activities").distinct(), ["activities"]
        )
        variants = variants.select(
            "activities", _compute_deviations(aligner, F.lit(0), F.lit(ANY_END))
        )
        return lookup(self._whole, variants, ["activities"], "left")

    def _align_cut(self, aligner: Aligner) -> DataFrame:
        transfers = materialize(
            _with_transfer_matrices(_repartition_by_keys(self._cut), aligner).select(
                *_CHUNK_KEY, "transfer"
            ),
            "pieces",
        )
        chunks_with_states = _repartition_by_keys(
            self._cut.join(
                _find_boundary_states(transfers, self._most_pieces, aligner), _CHUNK_KEY
            )
        )
        return chunks_with_states.select(
            *_CHUNK_KEY, "activities", _compute_deviations(aligner, "entry", "leave")
        )


def list_deviations(alignments: DataFrame) -> DataFrame:
    """Explode the output of `align` to one row per deviation, with the number of preceding steps in its case."""
    return alignments.selectExpr(
        "requisitionid", "offset", "inline(deviations)"
    ).selectExpr(
        "requisitionid", "offset + done AS steps_before", "deviation", "event_name"
    )


def fitness(alignments: DataFrame) -> DataFrame:
    """Return each case's matched, skipped and surplus step counts, and its deviating activities, e.g. '40x1,59x2'.

    ``fitness`` is 1 for a trace that conforms to the model, and 0 for one with no matching steps.
    """
    deviation_counts = (
        alignments.selectExpr("*", "posexplode_outer(deviations) AS (nth, found)")
        .groupBy("requisitionid", "shortest_run", "found.deviation", "found.event_name")
        .agg(F.expr("sum(IF(nth > 0, 0, steps)) AS steps"), F.expr("count(*) AS times"))
    )
    return (
        deviation_counts.groupBy("requisitionid", "shortest_run")
        .agg(
            F.expr("sum(steps) AS steps"),
            *_deviation_summary(SKIPPED),
            *_deviation_summary(SURPLUS),
        )
        .selectExpr(
            "requisitionid",
            "steps",
            "steps - surplus AS matched",
            "skipped",
            "surplus",
            "1 - (skipped + surplus) / (steps + shortest_run) AS fitness",
            "skipped_activities",
            "surplus_activities",
        )
    )


def _deviation_summary(deviation_type: str) -> list[Column]:
    """Build the aggregates for one deviation type: a case's total count and its list of per-activity counts."""
    activity_counts_expr = f"collect_list(IF(deviation = '{deviation_type}', event_name || 'x' || times, NULL))"
    return [
        F.expr(
            f"sum(IF(deviation = '{deviation_type}', times, 0)) AS {deviation_type}"
        ),
        F.expr(
            f"array_join(sort_array({activity_counts_expr}), ',') AS {deviation_type}_activities"
        ),
    ]


def _compute_deviations(
    aligner: Aligner, entry_state: Column | str, exit_state: Column | str
) -> Column:
    """Return a column of the deviations from aligning ``activities`` between the entry and exit states."""

    @F.arrow_udf("array<struct<done: bigint, deviation: string, event_name: int>>")
    def deviations_udf(
        activities: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        return_type = pa.list_(
            pa.struct(
                {"done": pa.int64(), "deviation": pa.string(), "event_name": pa.int32()}
            )
        )
        return pa.array(
            map(
                aligner.deviations,
                activities.to_pylist(),
                entry_states.to_pylist(),
                exit_states.to_pylist(),
            ),
            return_type,
        )

    return deviations_udf("activities", entry_state, exit_state).alias("deviations")


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str] = tuple(_CHUNK_KEY)
) -> DataFrame:
    """Repartition with an explicit count, because AQE would coalesce partitions by size and this work is CPU-heavy."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _collect_activities(steps: DataFrame) -> DataFrame:
    """Collect each chunk's ``activities`` in order. Each array holds at most ``chunk_steps`` elements."""
    sorted_steps_expr = (
        "sort_array(collect_list(struct(happened_at, event_name, copies)))"
    )
    activities_expr = f"flatten(transform({sorted_steps_expr}, step -> array_repeat(step.event_name, int(step.copies))))"
    return (
        _repartition_by_keys(steps)
        .groupBy(*_CHUNK_KEY)
        .agg(F.expr(f"{activities_expr} AS activities"))
    )


def _cut(steps: DataFrame, chunk_steps: int) -> DataFrame:
    steps_with_totals = with_running_aggregates(
        steps,
        ["requisitionid"],
        ["happened_at", "event_name"],
        {"reached": ("sum", "copies")},
    )
    chunk_expr = f"(reached - copy_no - 1) div {chunk_steps} AS piece"
    return _collect_activities(
        copies.expand_duplicates(steps_with_totals).selectExpr(
            "*", "1L AS copies", chunk_expr
        )
    )


def _with_transfer_matrices(chunks: DataFrame, aligner: Aligner) -> DataFrame:
    """Add a ``transfer`` column holding each chunk's serialized `Aligner.transfer` matrix."""

    def compute_transfers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, activities in enumerate(batch["activities"]):
                transfer = aligner.transfer(activities.as_py()).tobytes()
                yield batch.slice(row, 1).append_column(
                    "transfer", pa.array([transfer], pa.binary())
                )

    return chunks.mapInArrow(
        compute_transfers, f"{chunks.schema.toDDL()}, transfer binary"
    )


def _find_boundary_states(
    chunks: DataFrame, max_chunks: int, aligner: Aligner
) -> DataFrame:
    """Find the entry and exit state of each chunk in an optimal alignment.

    Chunks with the same ``parent`` are processed in one task. If a trace has several parents, they are
    treated as chunks and resolved recursively.
    """

    def deserialize_transfers(group: pd.DataFrame) -> list[np.ndarray]:
        return [
            np.frombuffer(serialized)
            for serialized in group.sort_values("piece").transfer
        ]

    def compose_transfers(group: pd.DataFrame) -> pd.DataFrame:
        parent = (
            group[["requisitionid", "parent"]]
            .head(1)
            .rename(columns={"parent": "piece"})
        )
        return parent.assign(
            transfer=[aligner.chained(deserialize_transfers(group)).tobytes()]
        )

    def assign_boundary_states(group: pd.DataFrame) -> pd.DataFrame:
        states = aligner.border_states(
            deserialize_transfers(group), group.entry.iloc[0], group.leave.iloc[0]
        )
        return group.sort_values("piece")[["requisitionid", "piece"]].assign(
            entry=states[:-1], leave=states[1:]
        )

    chunks_with_parent = chunks.selectExpr(
        "*", f"piece div {CHUNKS_PER_GROUP} AS parent"
    )
    if max_chunks <= CHUNKS_PER_GROUP:
        chunks_with_parent_states = chunks_with_parent.selectExpr(
            "*", "0 AS entry", f"{ANY_END} AS leave"
        )
    else:
        parents = materialize(
            chunks_with_parent.groupBy("requisitionid", "parent").applyInPandas(
                compose_transfers, chunks.schema
            ),
            "pieces",
        )
        parent_states = _find_boundary_states(
            parents, math.ceil(max_chunks / CHUNKS_PER_GROUP), aligner
        )
        chunks_with_parent_states = chunks_with_parent.join(
            parent_states.withColumnRenamed("piece", "parent"),
            ["requisitionid", "parent"],
        )
    schema = f"{chunks.select(*_CHUNK_KEY).schema.toDDL()}, entry int, leave int"
    return chunks_with_parent_states.groupBy("requisitionid", "parent").applyInPandas(
        assign_boundary_states, schema
    )

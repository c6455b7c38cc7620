"""Exact service start times for FIFO queues, computed without row-by-row iteration.

A row finishes at ``max(arrival, previous row's finish) + work``. Unrolling this recurrence gives the
cumulative work including the row, plus the running maximum of ``arrival - preceding work`` (Lindley, 1952).
Both are running aggregates, so a queue can be split into slices that each carry two values forward.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtrail.operators.joins import lookup
from labtrail.workspace import MaterializedStage, materialize

# Broadcast the carry-over values for up to this many slices to avoid shuffling the rows a second time.
MAX_BROADCAST_SLICES = 500_000


def with_service_start(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Column,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``turn``, each row's service start time in the queue for its key.

    Rows need an ``arrival`` time and an amount of ``work``, both on a time scale where the server completes
    one unit of work per unit of time. Rows are served in ``order``, which must have no ties, and ``slices``
    must be non-decreasing in that order. A task processes one slice of a queue, or one summary row per slice.
    Columns in ``drop`` are neither materialized nor returned, and must not include the keys or ``work``.
    """
    slice_keys = ["_slice", *keys]
    window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sliced = materialize(
        rows.withColumn("_slice", slices)
        .withColumn("_ahead", F.sum("work").over(window) - F.col("work"))
        .withColumn("_idle", F.max(F.col("arrival") - F.col("_ahead")).over(window))
        .drop(*drop),
        "queue",
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum("work").alias("work"), F.max("_idle").alias("_idle"))
        .withColumn("_ahead", F.coalesce(F.sum("work").over(preceding), F.lit(0)))
        .select(
            *slice_keys,
            (
                F.col("_ahead")
                + F.max(F.col("_idle") - F.col("_ahead")).over(preceding)
            ).alias("_free"),
        )
    )
    stage = MaterializedStage(
        carryover, "borders", F.expr("count(*) AS slices"), packed=True
    )
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    should_broadcast = (
        broadcast_enabled and stage.measures["slices"] <= MAX_BROADCAST_SLICES
    )
    joined = lookup(
        sliced,
        F.broadcast(stage.rows) if should_broadcast else stage.rows,
        slice_keys,
        nulls_match=True,
    )
    return joined.select(
        *rows.drop(*drop).columns, F.expr("_ahead + greatest(_idle, _free) AS turn")
    )

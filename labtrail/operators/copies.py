"""Collapse and restore duplicate rows.

Partitioning by value cannot separate identical rows, so a heavily duplicated row would overload one
task. Order-dependent operations therefore run on distinct rows with a count, and the duplicates are
restored afterwards.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES_PER_BATCH = 100_000


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return distinct rows with their count in ``copies``. Counts are partially aggregated before the shuffle."""
    return df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))


def collapse_duplicates_partitioned(df: DataFrame, partition_key: Column) -> DataFrame:
    """Deduplicate like `collapse_duplicates` and partition by ``partition_key``, in a single shuffle.

    Spark does no partial aggregation before an explicit repartition, so each Arrow batch is pre-aggregated here.
    """
    columns = df.columns

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from groups.select(columns).append_column(
                "copies", groups["count_all"]
            ).to_batches()

    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in [*df.dtypes, ("copies", "bigint")]
    )
    partial_counts = df.mapInArrow(count_duplicates, schema).repartition(partition_key)
    return compute_net_changes(
        partial_counts.withColumn("_near", partition_key), "copies"
    ).drop("_near")


def expand_duplicates(df: DataFrame, batch: int = COPIES_PER_BATCH) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy_no``.

    Large counts are first split into batches, which are distributed across tasks.
    """
    batches = df.filter("copies > 0").selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {batch}L)) AS _first"
    )
    return (
        batches.repartition(*batches.columns)
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {batch}, copies) - 1)) AS copy_no",
        )
        .drop("copies", "_first")
    )


def compute_net_changes(changes: DataFrame, count_col: str) -> DataFrame:
    """Sum the signed ``count_col``, grouping by all other columns, and drop groups that net to zero."""
    group_cols = [name for name in changes.columns if name != count_col]
    return (
        changes.groupBy(*group_cols)
        .agg(F.sum(count_col).alias(count_col))
        .filter(f"{count_col} != 0")
    )


def sort(df: DataFrame, *order: str) -> DataFrame:
    """Sort globally, breaking ties by source partition ID so that tied rows can span tasks."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )

"""Skew-resistant ordered operations per key: lag, running aggregates and as-of joins.

A plain window sends all rows of a key to one task, and a single case or account can hold a third
of this data. These operators split each key's sequence into *slices*, by default short time
buckets, and apply window functions within each slice. Only slice totals or boundary rows are then
grouped per key to propagate state across slices. A task therefore processes either one slice of a
key or a row count bounded by the number of time buckets.

Rows should be unique on the key and order columns (see `labtrail.operators.copies`), and the first
order column must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from labtrail.functions.keys import prepend_hash_key
from labtrail.functions.times import DAY_US, HOUR_US, MINUTE_US, period_index
from labtrail.session import get_shuffle_partitions

SLICES_PER_PARTITION = 32

# SQL templates that merge the aggregate of preceding slices with that of the current slice.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def slice_length_us(spark: SparkSession) -> int:
    """Return the slice length: an hour, or down to a minute if needed to spread a year across all partitions."""
    return max(
        MINUTE_US,
        min(
            HOUR_US,
            365 * DAY_US // (SLICES_PER_PARTITION * get_shuffle_partitions(spark)),
        ),
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Column | None = None,
) -> DataFrame:
    """Add ``previous`` (the order columns of the key's preceding row, or null) and an ``is_last`` flag.

    ``slices`` is a slice index that ascends with ``order``. It may be omitted if the first order
    column is a timestamp.
    """
    slice_window = _window_by_keys([*keys, "_slice"]).orderBy(*order)
    boundary_window = _window_by_keys([*keys, "_inner_slice"]).orderBy(
        "_slice", "_closes"
    )
    preceding = F.lag(F.struct(*order))
    following = F.lead("_slice")
    return (
        _with_slice(df, order, slices)
        .withColumns(
            {
                "_before": preceding.over(slice_window),
                "_closes": F.isnull(following.over(slice_window)),
            }
        )
        .selectExpr("*", "IF(_before IS NULL OR _closes, NULL, _slice) AS _inner_slice")
        .withColumns(
            {
                "_across": preceding.over(boundary_window),
                "_later": following.over(boundary_window),
            }
        )
        .selectExpr(
            *df.columns,
            "coalesce(_before, _across) AS previous",
            "_closes AND _later IS NULL AS is_last",
        )
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    slices: Column | None = None,
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row.

    ``aggregates`` maps each output column name to a function (sum, min or max) and its input column.
    The rows are shuffled once. Slice totals are aggregated separately, accumulated per key and
    joined back, so ``df`` is read twice and should be materialized or come directly from an aggregation.
    """
    sliced = _with_slice(df, order, slices)
    slice_window = (
        _window_by_keys(["_part"])
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry_window = (
        _window_by_keys(keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    totals = []
    carry_cols = {}
    local_cols = {}
    result_exprs = []
    for name, (agg_func, input_col) in aggregates.items():
        totals.append(F.expr(f"{agg_func}({input_col}) AS _total_{name}"))
        carry_cols[f"_carried_{name}"] = F.expr(f"{agg_func}(_total_{name})").over(
            carry_window
        )
        local_cols[f"_local_{name}"] = F.expr(f"{agg_func}({input_col})").over(
            slice_window
        )
        result_exprs.append(
            f"{_MERGE_TEMPLATES[agg_func].format(f'_carried_{name}', f'_local_{name}')} AS {name}"
        )

    # A struct join key makes null keys match and lets the window reuse the join's partitioning.
    join_key = F.struct(*keys, "_slice").alias("_part")
    carryover = (
        sliced.groupBy(*keys, "_slice")
        .agg(*totals)
        .withColumns(carry_cols)
        .dropna("all", subset=list(carry_cols))
    )
    return (
        sliced.select("*", join_key)
        .join(carryover.select(join_key, *carry_cols), "_part", "left")
        .withColumns(local_cols)
        .selectExpr(*df.columns, *result_exprs)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add the nearest ``right`` timestamp with the same key to each distinct ``left`` row, as ``right_on``.

    The match is the latest timestamp at or before ``left_on`` or, with ``forward``, the earliest
    at or after it. ``strict`` excludes exact matches. Right rows with a null key or timestamp
    never match. Both sides are unioned into one sequence, so no candidate pairs are generated.
    """
    sign = -1 if forward else 1
    valid_right = right.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, right_on))
    )
    unioned = left.selectExpr(
        "*", f"{sign} * unix_micros({left_on}) AS _position", "false AS _is_mark"
    ).unionByName(
        valid_right.selectExpr(
            *keys, f"{sign} * unix_micros({right_on}) AS _position", "true AS _is_mark"
        ),
        allowMissingColumns=True,
    )
    # Spark would optimise away a plain distinct below the slice totals, then rescan the inputs to compute them.
    deduped = (
        unioned.groupBy(*unioned.columns)
        .agg(F.expr("max(IF(_is_mark, _position, NULL)) AS _mark"))
        .selectExpr("*", f"_is_mark = {strict} AS _loses_tie")
    )
    slices = F.expr(f"_position div {slice_length_us(left.sparkSession)}")
    return (
        with_running_aggregates(
            deduped,
            keys,
            ["_position", "_loses_tie"],
            {"nearest": ("max", "_mark")},
            slices,
        )
        .filter("NOT _is_mark")
        .selectExpr(*left.columns, f"timestamp_micros({sign} * nearest) AS {right_on}")
    )


def _window_by_keys(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(prepend_hash_key(*keys) if keys else [])


def _with_slice(
    df: DataFrame, order: Sequence[str], slices: Column | None
) -> DataFrame:
    if slices is None:
        slices = period_index(order[0], slice_length_us(df.sparkSession))
    return df.withColumn("_slice", slices)

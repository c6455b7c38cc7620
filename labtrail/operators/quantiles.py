"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtrail.operators.joins import lookup
from labtrail.workspace import materialize

# Bins are logarithmic and about 0.1% wide: roughly 20,000 cover durations from zero to a decade in seconds.
BINS_PER_LOG_UNIT = 1024


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Summarise a numeric column per key, including null keys.

    Returns ``row_count``; ``value_count``, ``mean`` and ``max`` of the non-null values; the value at
    ascending rank ceil(p * n / 100) for each entry in ``percentiles``; and the number of rows
    matching each condition in ``counts``.

    Spark's built-in exact percentile holds all values of a group in one task's memory. This
    function uses a histogram to locate the bin containing each target rank, then sorts only the
    distinct values in that bin.
    """
    counts = dict(counts or {})
    columns = [
        F.col(value_col).alias("value"),
        *(condition.alias(name) for name, condition in counts.items()),
    ]
    binned = materialize(df.select(*keys, *columns), "values").selectExpr(
        "*", f"floor(sign(value) * log1p(abs(value)) * {BINS_PER_LOG_UNIT}) AS bin"
    )
    totals = binned.groupBy(*keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(value) AS value_count"),
        F.expr("avg(value) AS mean"),
        F.expr("max(value) AS max"),
        *(F.count_if(name).alias(name) for name in counts),
    )
    non_null = binned.filter("value IS NOT NULL")
    quantiles = _get_values_at_ranks(
        non_null,
        _locate_percentile_bins(non_null, keys, percentiles),
        keys,
        list(percentiles),
    )
    return lookup(totals, quantiles, keys, "left", nulls_match=True)


def _locate_percentile_bins(
    binned: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the bins that contain a percentile, with each percentile's rank relative to the start of the bin."""
    bin_window = Window.partitionBy(*keys).orderBy("bin")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = [
        f"(total * {percent} + 99) div 100 - (reached - size) AS {name}"
        for name, percent in percentiles.items()
    ]
    return (
        binned.groupBy(*keys, "bin")
        .agg(F.expr("count(*) AS size"))
        .withColumns(
            {
                "reached": F.sum("size").over(bin_window),
                "total": F.sum("size").over(group_window),
            }
        )
        .selectExpr(*keys, "bin", "size", *ranks)
        .filter(" OR ".join(f"{name} BETWEEN 1 AND size" for name in percentiles))
        .drop("size")
    )


def _get_values_at_ranks(
    binned: DataFrame, ranks: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    value_window = Window.partitionBy(*keys, "bin").orderBy("value")
    return (
        lookup(binned, ranks, [*keys, "bin"], nulls_match=True)
        .groupBy(*keys, "bin", "value", *names)
        .agg(F.expr("count(*) AS size"))
        .withColumn("reached", F.sum("size").over(value_window))
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"min(IF(reached >= {name}, value, NULL)) AS {name}")
                for name in names
            )
        )
    )

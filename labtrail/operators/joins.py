"""Joins that allow adaptive query execution (AQE) to split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has one row per key.

    Spark broadcasts the lookup table only if it is small enough; otherwise AQE splits the skewed
    partitions of ``df``. That requires both sides to come directly from a shuffle, which is not
    the case for a table just aggregated on the join keys. Null-safe equality hashes differently
    from grouping, so using it here forces that shuffle, and also prevents downstream steps from
    relying on the join's partitioning.

    Unless ``nulls_match`` is set, rows with null keys are not shuffled to a single partition. They are
    filtered out before the join or, if the join type keeps them, salted by source partition ID.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    if not nulls_match:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        lookup_df = lookup_df.filter(keys_not_null)
        if how in ("inner", "left_semi"):
            df = df.filter(keys_not_null)
        else:
            df = df.withColumn(
                "_lane", F.expr(f"IF({keys_not_null}, 0, spark_partition_id())")
            )
            # The lookup side's salt is always 0, but Spark only partitions on conditions that reference both sides.
            condition &= F.expr(f"_lane = int({key_aliases[keys[0]]} IS NULL)")
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        "_lane", *key_aliases.values()
    )


def null_safe_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``keys_df``, using null-safe equality."""
    return lookup(
        df, keys_df.select(*keys).distinct(), keys, "left_semi", nulls_match=True
    )

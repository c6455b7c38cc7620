"""Daily counts of open time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.functions.times import to_local_date
from labtrail.operators.sequences import with_previous, with_running_aggregates


def compute_daily_balance(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    zone: str,
    extend_to: Column | None = None,
) -> DataFrame:
    """Count intervals opened (``came``), closed (``went``) and open at end of day (``stayed``).

    Returns one row per key and ``work_date``, from the key's first change to its last, or to the
    ``extend_to`` timestamp if that is later. An interval with a null ``end_col`` remains open.
    Only endpoints are counted, so intervals are never exploded into one row per day.
    """
    daily_changes = (
        intervals.withColumn(
            "_through",
            F.lit(None).cast("timestamp") if extend_to is None else extend_to,
        )
        .selectExpr(
            *keys,
            f"stack(3, {start_col}, true, {end_col}, false, _through, NULL) AS (at, begins)",
        )
        .filter("at IS NOT NULL")
        .groupBy(*keys, to_local_date("at", zone).alias("day"))
        .agg(F.expr("count_if(begins) AS came"), F.expr("count_if(NOT begins) AS went"))
    )
    year_slices = F.year("day")
    balances = with_running_aggregates(
        daily_changes, keys, ["day"], {"stayed": ("sum", "came - went")}, year_slices
    )
    # Fill date gaps by generating the missing days before each row.
    return (
        with_previous(balances, keys, ["day"], year_slices)
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(day, previous.day), 1) - 1)) AS days_back",
        )
        .selectExpr(
            *keys,
            "date_sub(day, days_back) AS work_date",
            "IF(days_back = 0, stayed, stayed - came + went) AS stayed",
            "IF(days_back = 0, came, 0) AS came",
            "IF(days_back = 0, went, 0) AS went",
        )
    )

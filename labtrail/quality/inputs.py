"""Source data quality checks: missing and dirty values, late-arriving rows, unknown codes and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.functions.times import to_local_date, seconds_between
from labtrail.plans.translation import MATCHES_ANY_RULE


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts of null, empty, padded, distinct and most frequent values for all columns in one scan."""
    stack_args = ", ".join(
        f"{index}, {_grouping_value_sql(name, dtype)}"
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    frequencies = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (column_no, number, text)"
        )
        .groupBy("column_no", "number", "text")
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(
            "column_no",
            "text",
            "number IS NOT NULL OR text IS NOT NULL AS filled",
            "copies",
        )
    )
    # Add a zero-count row per column so that every column is reported even when the input is empty.
    placeholder_rows = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id)", "NULL", "false", "0L"
    )
    return (
        frequencies.union(placeholder_rows)
        .groupBy(F.lit(df.columns)[F.col("column_no")].alias("column_name"))
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(IF(filled, 0, copies)) AS nulls"),
            F.expr("sum(IF(text = '', copies, 0)) AS empties"),
            F.expr(
                "sum(IF(startswith(text, ' ') OR endswith(text, ' '), copies, 0)) AS padded"
            ),
            F.expr("count_if(filled) AS distinct_values"),
            F.expr("max(IF(filled, copies, 0)) AS top_count"),
        )
    )


def compute_arrival_delays(deliveries: DataFrame) -> DataFrame:
    """Summarise the delay between event time and load time per UTC load date."""
    return (
        deliveries.withColumn("delay", seconds_between("happened_at", "loaded_at"))
        .groupBy(to_local_date("loaded_at", "UTC").alias("load_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(delay IS NULL) AS untimed"),
            F.expr("count_if(delay < 0) AS early"),
            F.expr("count_if(delay > 3600) AS over_hour"),
            F.expr("count_if(delay > 86400) AS over_day"),
            F.expr("max(delay) AS max_delay_s"),
        )
    )


def find_unknown_codes(events: DataFrame) -> DataFrame:
    """Return the (action, station) code pairs with rows that match none of the rule predicates."""
    return (
        events.groupBy("eventid", "eventcategory")
        .agg(
            F.expr(f"count_if(({MATCHES_ANY_RULE}) IS NOT TRUE) AS untranslated"),
            F.expr("count(*) AS row_count"),
        )
        .filter("untranslated > 0")
    )


def find_multi_user_duplicates(events: DataFrame) -> DataFrame:
    """Find actions on a case or item that were recorded at the same timestamp under multiple usernames.

    In the log, these look like a handover between two users and attribute the work to both.
    """
    return (
        events.dropna(subset=["requisitionid", "username", "happened_at"])
        .groupBy("requisitionid", "tokenid", "eventcategory", "eventid", "happened_at")
        .agg(
            F.count("*").alias("row_count"),
            F.min("username").alias("lowest_user"),
            F.max("username").alias("highest_user"),
        )
        .filter("lowest_user != highest_user")
    )


def _grouping_value_sql(name: str, dtype: str) -> str:
    """Return SQL encoding a column as a (bigint, string) pair, preferring bigint as it is cheaper to group by."""
    numeric_sql = {
        "int": f"bigint(`{name}`)",
        "bigint": f"`{name}`",
        "date": f"bigint(unix_date(`{name}`))",
    }.get(dtype)
    return (
        f"{numeric_sql}, string(NULL)"
        if numeric_sql
        else f"bigint(NULL), string(`{name}`)"
    )

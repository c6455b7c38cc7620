"""Reports that relate case accesses to the work recorded on those cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.functions.times import seconds_between
from labtrail.operators.sequences import as_of_join

# Actions performed with the case open on screen: registration, dictation and signing.
DESK_ACTIONS = ("AO", "RE", "SIGN")

_CASE_USER_KEYS = ["requisitionid", "username"]


def count_openings_without_work(events: DataFrame, access: DataFrame) -> DataFrame:
    """Count each user's case accesses, in total and for cases on which they recorded no work."""
    return (
        access.selectExpr(*_CASE_USER_KEYS, "true AS opened")
        .union(events.selectExpr(*_CASE_USER_KEYS, "false"))
        .filter("requisitionid IS NOT NULL AND username IS NOT NULL")
        .groupBy(*_CASE_USER_KEYS)
        .agg(
            F.expr("count_if(opened) AS openings"),
            F.expr("every(opened) AS only_opened"),
        )
        .filter("openings > 0")
        .groupBy("username")
        .agg(
            F.expr("sum(openings) AS accesses"),
            F.expr("count(*) AS cases_opened"),
            F.expr("sum(IF(only_opened, openings, 0)) AS accesses_without_work"),
            F.expr("count_if(only_opened) AS cases_without_work"),
        )
    )


def compute_hands_on_times(events: DataFrame, access: DataFrame) -> DataFrame:
    """Return each desk action with the seconds elapsed since the same user last opened the case."""
    actions = (
        events.filter(f"eventid IN {DESK_ACTIONS}")
        .select(*_CASE_USER_KEYS, "eventid", "happened_at")
        .dropna()
    )
    openings = access.selectExpr(*_CASE_USER_KEYS, "happened_at AS opened_at")
    joined = as_of_join(
        actions, openings, _CASE_USER_KEYS, "happened_at", "opened_at", strict=True
    )
    return joined.withColumn("hands_on_s", seconds_between("opened_at", "happened_at"))

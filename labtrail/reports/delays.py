"""Delay analysis: frequent itemsets of case features and their lift for slow turnaround.

Cases with identical features are first aggregated into one *profile*. A value below the minimum
support cannot be in a frequent itemset and is pruned, which bounds the number of profiles as the
data grows. Only profiles are exploded into subsets, in two steps with an aggregation after each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.codes import LAB_TIMEZONE, Activity
from labtrail.functions.times import to_local_date
from labtrail.operators.quantiles import describe
from labtrail.sources.tables import get_case_attributes
from labtrail.workspace import MaterializedStage

# Activities that apply only to some cases.
OPTIONAL_ACTIVITIES = (
    Activity.CONTAINER_RETRIEVED,
    Activity.DECALCIFICATION,
    Activity.MANUAL_EMBEDDING,
    Activity.AUTOMATIC_EMBEDDING,
    Activity.MANUAL_STAINING,
    Activity.IHC_STAINING,
)

_REQUISITION_COLUMNS = ["specimen_type", "requester", "priority"]
_ATTRIBUTES = [*_REQUISITION_COLUMNS, "weekday", "month_no"]
_SUM_COLUMNS = ["cases", "slow_cases", "hours"]


def build_case_features(
    cases: DataFrame,
    log: DataFrame,
    requisitions: DataFrame,
    timezone: str = LAB_TIMEZONE,
) -> DataFrame:
    """Return the features and turnaround ``hours`` of each case with a known turnaround.

    ``cases`` comes from `labtrail.reports.turnaround.compute_case_turnaround`. ``visited`` is a
    bitmask of the `OPTIONAL_ACTIVITIES` that occurred at or before the case's assignment.
    """
    first_events = (
        log.filter(f"event_name IN {tuple(map(int, OPTIONAL_ACTIVITIES))}")
        .groupBy("requisitionid")
        .agg(
            *(
                F.expr(
                    f"min(IF(event_name = {activity}, happened_at, NULL)) AS at_{activity}"
                )
                for activity in OPTIONAL_ACTIVITIES
            )
        )
    )
    bit_exprs = [
        f"IF(at_{activity} <= assigned_at, {1 << bit_index}, 0)"
        for bit_index, activity in enumerate(OPTIONAL_ACTIVITIES)
    ]
    return (
        cases.filter("turnaround_hours IS NOT NULL")
        .join(first_events, "requisitionid", "left")
        .join(get_case_attributes(requisitions, "requester"), "requisitionid", "left")
        .withColumn("day", to_local_date("accessioned_at", timezone))
        .selectExpr(
            *_REQUISITION_COLUMNS,
            *("weekday(day) + 1 AS weekday", "month(day) AS month_no"),
            *(f"{' + '.join(bit_exprs)} AS visited", "turnaround_hours AS hours"),
        )
    )


def find_frequent_itemsets(
    features: DataFrame, slow_percentile: int = 90, support_percent: int = 1
) -> DataFrame:
    """Return one row per itemset of `build_case_features` shared by at least ``support_percent`` of cases.

    A case is slow if its turnaround exceeds the exact ``slow_percentile``. ``lift`` is the itemset's
    slow-case rate divided by the overall rate, or null if no case is slow. Features that are not
    part of the itemset are null.
    """
    if not 1 <= support_percent <= 100:
        raise ValueError(
            f"the support must be from 1 to 100 percent, not {support_percent}"
        )
    stage = MaterializedStage(features, "traits", F.expr("count(*) AS cases"))
    total_cases = stage.measures["cases"]
    min_support_count = (total_cases * support_percent + 99) // 100
    summary = describe(
        stage.rows.withColumn("everyone", F.lit(0)),
        ["everyone"],
        "hours",
        {"bar": slow_percentile},
    )
    slow_threshold = summary.agg(F.max("bar")).first()[0]
    cases = stage.rows.withColumns(
        {
            "cases": F.lit(1),
            "slow_cases": (F.col("hours") > F.lit(slow_threshold)).cast("int"),
        }
    )
    total_slow_cases = cases.filter("slow_cases = 1").count()

    profiles = _aggregate_profiles(_nullify_rare_values(cases, min_support_count))
    itemsets = _aggregate_profiles(
        _explode_attribute_subsets(
            _aggregate_profiles(_explode_activity_subsets(profiles))
        )
    )
    activity_exprs = [
        f"IF(getbit(visited, {bit_index}) = 1, '{activity}', NULL)"
        for bit_index, activity in enumerate(OPTIONAL_ACTIVITIES)
    ]
    return (
        itemsets.filter(f"cases >= {min_support_count}")
        .selectExpr(
            *_ATTRIBUTES,
            f"nullif(concat_ws(',', {', '.join(activity_exprs)}), '') AS activities",
            *("cases", "slow_cases", "hours / cases AS mean_hours"),
            f"try_divide(slow_cases / cases * {total_cases}, {total_slow_cases}) AS lift",
        )
        .dropna(how="all", subset=[*_ATTRIBUTES, "activities"])
    )


def _nullify_rare_values(cases: DataFrame, min_support_count: int) -> DataFrame:
    """Null out values found in fewer than ``min_support_count`` cases. Collects at most 100 values per column."""
    unpivoted = cases.unpivot([], _REQUISITION_COLUMNS, "name", "value").filter(
        "value IS NOT NULL"
    )
    frequent_rows = (
        unpivoted.groupBy("name", "value")
        .count()
        .filter(F.col("count") >= min_support_count)
        .collect()
    )
    frequent_values = {
        name: [row.value for row in frequent_rows if row.name == name]
        for name in _REQUISITION_COLUMNS
    }
    return cases.withColumns(
        {
            name: F.when(F.col(name).isin(frequent_values[name]), F.col(name))
            for name in _REQUISITION_COLUMNS
        }
    )


def _aggregate_profiles(df: DataFrame) -> DataFrame:
    return df.groupBy(*_ATTRIBUTES, "visited").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _explode_activity_subsets(profiles: DataFrame) -> DataFrame:
    return _explode_bitmask_subsets(profiles, "visited").selectExpr(
        *_ATTRIBUTES, "subset AS visited", *_SUM_COLUMNS
    )


def _explode_attribute_subsets(profiles: DataFrame) -> DataFrame:
    non_null_mask = " + ".join(
        f"IF({name} IS NULL, 0, {1 << bit_index})"
        for bit_index, name in enumerate(_ATTRIBUTES)
    )
    attribute_exprs = [
        f"IF(getbit(subset, {bit_index}) = 1, {name}, NULL) AS {name}"
        for bit_index, name in enumerate(_ATTRIBUTES)
    ]
    return _explode_bitmask_subsets(
        profiles.selectExpr("*", f"{non_null_mask} AS known"), "known"
    ).selectExpr(*attribute_exprs, "visited", *_SUM_COLUMNS)


def _explode_bitmask_subsets(df: DataFrame, mask_column: str) -> DataFrame:
    return df.selectExpr("*", f"explode(sequence(0, {mask_column})) AS subset").filter(
        f"subset & {mask_column} = subset"
    )

"""Process maps: directly-follows graphs for cases, items and users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtrail.functions.times import to_local_month, seconds_between
from labtrail.mining.traces import COMPLETED_CONDITION, steps
from labtrail.operators import copies
from labtrail.operators.pagerank import pagerank
from labtrail.operators.sequences import with_previous

# Sentinel activity codes for the start and end of a case in a process map.
BEGIN = 0
END = 99


def transitions(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return transitions between consecutive steps per key, including those from `BEGIN` and to `END`.

    Each row represents ``weight`` transitions that reach ``to_name`` at ``happened_at`` and take
    ``gap_s`` seconds each. Duplicate steps are collapsed before sorting and yield zero-gap self-transitions.
    """
    return transitions_from_counted_steps(
        copies.collapse_duplicates(events.select(*keys, "happened_at", "event_name")),
        keys,
    )


def transitions_from_counted_steps(
    counted_steps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `transitions` of steps that are already deduplicated and have a ``copies`` count."""
    return (
        with_previous(counted_steps, keys, ["happened_at", "event_name"])
        .withColumn(
            "since_previous", seconds_between("previous.happened_at", "happened_at")
        )
        .selectExpr(
            *keys,
            "happened_at",
            f"""stack(3, coalesce(previous.event_name, {BEGIN}), event_name, 1L, since_previous,
                         event_name, event_name, copies - 1, 0D,
                         event_name, {END}, bigint(is_last), double(NULL)) AS (from_name, to_name, weight, gap_s)""",
        )
        .filter("weight > 0")
    )


def directly_follows(log: DataFrame) -> DataFrame:
    """Build the directly-follows graph, with the transition count, case count and mean gap per edge."""
    return _edges(
        transitions(steps(log), ["requisitionid"]),
        [],
        "count(DISTINCT requisitionid) AS cases",
    )


def item_flows(log: DataFrame) -> DataFrame:
    """Build a process map per item type, so that a case's concurrent items do not distort the order."""
    item_keys = ["token_type", "token_id"]
    order_cols = ["happened_at", "event_name"]
    transitions_df = (
        with_previous(
            log.filter(f"{COMPLETED_CONDITION} AND token_id IS NOT NULL")
            .select(*item_keys, *order_cols)
            .distinct(),
            item_keys,
            order_cols,
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "*",
            "previous.event_name AS from_name",
            "event_name AS to_name",
            "1L AS weight",
        )
        .withColumn("gap_s", seconds_between("previous.happened_at", "happened_at"))
    )
    return _edges(transitions_df, ["token_type"], "count(DISTINCT token_id) AS objects")


def compute_dependencies(graph: DataFrame) -> DataFrame:
    """Compute the relation and dependency measure for each ordered activity pair in a `directly_follows` graph.

    The whole graph fits in one row, because the set of activities is fixed.
    """
    footprint = graph.agg(
        F.expr(f"collect_set(nullif(to_name, {END})) AS activities"),
        F.expr(
            "map_from_entries(collect_list(struct(array(from_name, to_name), transitions))) AS counts"
        ),
    )
    return (
        footprint.selectExpr("*", "explode(activities) AS from_name")
        .selectExpr("*", "explode(activities) AS to_name")
        .selectExpr(
            "from_name",
            "to_name",
            "coalesce(counts[array(from_name, to_name)], 0) AS forward_count",
            "coalesce(counts[array(to_name, from_name)], 0) AS backward_count",
            """CASE WHEN forward_count > 0 AND backward_count > 0 THEN 'parallel'
                    WHEN forward_count > 0 THEN 'causes'
                    WHEN backward_count > 0 THEN 'follows'
                    ELSE 'unrelated' END AS relation""",
            """IF(from_name = to_name, forward_count / (forward_count + 1),
                  (forward_count - backward_count) / (forward_count + backward_count + 1)) AS dependency""",
        )
    )


def compute_monthly_drift(log: DataFrame) -> DataFrame:
    """Compute the total variation distance between the transition distributions of consecutive UTC months."""
    monthly_shares = (
        transitions(steps(log), ["requisitionid"])
        .filter(f"from_name != {BEGIN} AND to_name != {END}")
        .groupBy(
            to_local_month("happened_at", "UTC").alias("month"), "from_name", "to_name"
        )
        .agg(F.expr("sum(weight) AS weight"))
        .withColumn(
            "share", F.col("weight") / F.sum("weight").over(Window.partitionBy("month"))
        )
    )
    # Emit each share for both its own month and the next, to compare months without a self-join.
    stack_expr = (
        "stack(2, month, weight, share, 0D, add_months(month, 1), 0L, 0D, share)"
    )
    return (
        monthly_shares.selectExpr(
            "from_name",
            "to_name",
            f"{stack_expr} AS (month_start, transitions, now, before)",
        )
        .groupBy("month_start", "from_name", "to_name")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("transitions", "now", "before")
            )
        )
        .groupBy("month_start")
        .agg(
            F.expr("sum(transitions) AS transitions"),
            F.expr(
                "IF(max(before) > 0, least(1D, sum(abs(now - before)) / 2), NULL) AS distance"
            ),
        )
        .filter("transitions > 0")
    )


def handovers(log: DataFrame) -> DataFrame:
    """Build the handover-of-work network from consecutive steps of a case performed by different users."""
    order_cols = ["happened_at", "event_name", "username"]
    user_steps = (
        steps(log)
        .filter("username IS NOT NULL")
        .select("requisitionid", *order_cols)
        .distinct()
    )
    return (
        with_previous(user_steps, ["requisitionid"], order_cols)
        .filter("previous.username != username")
        .groupBy(
            F.expr("previous.username AS from_user"), F.expr("username AS to_user")
        )
        .agg(
            F.expr("count(*) AS handovers"),
            F.expr("count(DISTINCT requisitionid) AS cases"),
        )
    )


def compute_pagerank(network: DataFrame) -> DataFrame:
    """Compute the PageRank of every person or account in a `handovers` network."""
    edges = network.selectExpr(
        "from_user AS source", "to_user AS target", "handovers AS weight"
    )
    return pagerank(edges).withColumnRenamed("node", "username")


def _edges(
    transitions_df: DataFrame, group_cols: Sequence[str], distinct_count_expr: str
) -> DataFrame:
    return transitions_df.groupBy(*group_cols, "from_name", "to_name").agg(
        F.expr("sum(weight) AS transitions"),
        F.expr(distinct_count_expr),
        F.expr("sum(gap_s * weight) / sum(weight) AS mean_gap_s"),
    )

"""Declarative process discovery: existence and ordering constraints between pairs of activities.

The templates come from Declare (Pesic and van der Aalst, 2006). Whether a step fulfils one depends only
on the nearest preceding and following occurrence of each activity. Each step therefore gets a bitmask
of satisfied target activities per template, which avoids a pairwise self-join of the steps.

Nearest occurrences are looked up within short time slices. Occurrences outside a slice come from one
summary row per case and slice, so no single task processes all steps of a long case.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtrail.codes import Activity
from labtrail.functions.times import period_index
from labtrail.operators.sequences import slice_length_us
from labtrail.workspace import MaterializedStage

_ACTIVITY_CODES = [int(activity) for activity in Activity]
_ACTIVITY_INDICES = range(len(_ACTIVITY_CODES))

# Positions are multiplied by the sign, so that in either direction the nearest step is the max over preceding rows.
_DIRECTIONS = {"precedence": 1, "response": -1}

# All duplicates of a step fulfil the same lenient templates, but only the first or last can fulfil a strict one.
_LENIENT_TEMPLATES = ["responded_existence", *_DIRECTIONS]
_STRICT_TEMPLATES = [
    f"{kind}_{direction}"
    for kind in ("alternate", "chain")
    for direction in _DIRECTIONS
]

_SLICE_KEY = ["requisitionid", "slice"]


def discover_rules(counted_steps: DataFrame, min_confidence: float = 0.9) -> DataFrame:
    """Return one row per template and ordered activity pair in `labtrail.mining.discovery.materialize_steps` output.

    ``activations`` counts the trigger's steps, and ``fulfilled`` counts those that satisfy the rule.
    ``confidence`` is the fraction of the trigger's cases in which every activation is fulfilled.
    A rule is ``accepted`` if its confidence is at least ``min_confidence``.
    """
    grouped_steps = (
        _with_targets(counted_steps)
        .groupBy(
            "requisitionid", "trigger_name", *_LENIENT_TEMPLATES, *_STRICT_TEMPLATES
        )
        .agg(F.expr("sum(copies) AS copies"), F.expr("count(*) AS outermost"))
    )
    stage = MaterializedStage(
        grouped_steps,
        "targets",
        F.expr("array_join(collect_set(string(trigger_name)), ' ') AS occurring"),
    )
    observed_activities = [int(code) for code in stage.measures["occurring"].split()]
    satisfied_expr = "getbit(targets, place)"
    return (
        _count_steps(stage.rows)
        .unionByName(_count_cases(stage.rows), allowMissingColumns=True)
        .select("*", F.posexplode(F.lit(_ACTIVITY_CODES)).alias("place", "target_name"))
        .filter(
            F.col("target_name").isin(observed_activities)
            & F.expr("target_name != trigger_name")
        )
        .groupBy("template", "trigger_name", "target_name")
        .agg(
            F.expr("sum(steps) AS activations"),
            F.expr(f"sum(eligible * {satisfied_expr}) AS fulfilled"),
            F.expr("sum(traces) AS cases"),
            F.expr(f"sum(traces * {satisfied_expr}) AS cases_held"),
        )
        .withColumn("confidence", F.expr("cases_held / cases"))
        .withColumn("accepted", F.col("confidence") >= min_confidence)
    )


def _with_targets(counted_steps: DataFrame) -> DataFrame:
    """Add a bitmask column per template, holding the target activities for which each step fulfils it."""
    steps = (
        counted_steps.withColumn(
            "slice",
            period_index("happened_at", slice_length_us(counted_steps.sparkSession)),
        )
        .withColumn(
            "own",
            (F.array_position(F.lit(_ACTIVITY_CODES), F.col("event_name")) - 1).cast(
                "int"
            ),
        )
        .withColumn(
            "position",
            F.expr(f"unix_micros(happened_at) * {len(_ACTIVITY_CODES)} + own"),
        )
    )
    slice_aggs = []
    cross_slice_cols = {}
    nearest_cols = {}
    for direction, sign in _DIRECTIONS.items():
        for index in _ACTIVITY_INDICES:
            col_name = f"{direction}_{index}"
            signed_position = F.expr(f"IF(own = {index}, {sign} * position, NULL)")
            slice_aggs.append(F.max(signed_position).alias(col_name))
            cross_slice_cols[col_name] = _max_over_preceding(
                F.col(col_name), ["requisitionid"], "slice", sign
            )
            nearest_cols[col_name] = F.coalesce(
                _max_over_preceding(signed_position, _SLICE_KEY, "position", sign),
                col_name,
            )
    slice_boundaries = (
        steps.groupBy(*_SLICE_KEY).agg(*slice_aggs).withColumns(cross_slice_cols)
    )
    result = steps.join(slice_boundaries, _SLICE_KEY).withColumns(nearest_cols)
    for direction in _DIRECTIONS:
        position_cols = [f"{direction}_{index}" for index in _ACTIVITY_INDICES]
        result = result.withColumns(
            {
                "same": F.array(*position_cols)[F.col("own")],
                "next": F.greatest(*position_cols),
            }
        ).withColumns(
            {
                direction: _to_bitmask(
                    [f"{column} IS NOT NULL" for column in position_cols]
                ),
                f"alternate_{direction}": _to_bitmask(
                    [
                        f"{column} >= coalesce(same, {column})"
                        for column in position_cols
                    ]
                ),
                f"chain_{direction}": _to_bitmask(
                    [f"{column} = next" for column in position_cols]
                ),
            }
        )
    return result.selectExpr(
        "*",
        "event_name AS trigger_name",
        "precedence | response AS responded_existence",
    )


def _max_over_preceding(
    value: Column, partition_cols: list[str], order_col: str, sign: int
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(
        F.asc(order_col) if sign > 0 else F.desc(order_col)
    )
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _to_bitmask(conditions: list[str]) -> Column:
    return F.expr(
        " | ".join(
            f"IF({condition}, {1 << index}, 0)"
            for index, condition in enumerate(conditions)
        )
    )


def _count_steps(grouped_steps: DataFrame) -> DataFrame:
    """Count all ``steps`` and those ``eligible`` to fulfil the rule, per template, trigger and ``targets`` bitmask."""
    stack_rows = [
        f"'{name}', {name}, {'outermost' if name in _STRICT_TEMPLATES else 'copies'}"
        for name in _LENIENT_TEMPLATES + _STRICT_TEMPLATES
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (template, targets, eligible)"
    return (
        grouped_steps.selectExpr("trigger_name", "copies", stack_expr)
        .groupBy("template", "trigger_name", "targets")
        .agg(F.expr("sum(copies) AS steps"), F.expr("sum(eligible) AS eligible"))
    )


def _count_cases(grouped_steps: DataFrame) -> DataFrame:
    """Count ``traces`` per template, trigger and bitmask of the ``targets`` satisfied by every activation in the trace."""
    agg_exprs = [f"bit_and({name}) AS {name}" for name in _LENIENT_TEMPLATES]
    agg_exprs += [
        f"bit_and(IF(copies = outermost, {name}, 0)) AS {name}"
        for name in _STRICT_TEMPLATES
    ]
    return (
        grouped_steps.groupBy("requisitionid", "trigger_name")
        .agg(*map(F.expr, agg_exprs))
        .unpivot(
            "trigger_name",
            _LENIENT_TEMPLATES + _STRICT_TEMPLATES,
            "template",
            "targets",
        )
        .groupBy("template", "trigger_name", "targets")
        .agg(F.expr("count(*) AS traces"))
    )

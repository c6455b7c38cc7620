"""Resolve roots and detect cycles in graphs where each node has at most one parent."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.operators.joins import lookup
from labtrail.workspace import MaterializedStage


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers from each ``node`` to its root. ``node`` must be unique and non-null.

    Returns ``node``, ``anchor``, ``steps`` and ``looped``. A root is a node whose parent is null or
    unknown. ``anchor`` is that root and ``steps`` is the distance to it. If the path reaches a cycle,
    ``looped`` is true, the anchor is the smallest node in the cycle and ``steps`` is null. Two nodes
    are therefore connected if and only if they have the same anchor.

    Uses pointer jumping: each iteration extends a path with that of its end node, doubling its
    length, so a chain of n edges takes about log2(n) iterations. Every iteration is materialized,
    and a node is rewritten in each one until it is resolved.
    """
    stages = [_materialize_paths(_initialize_paths(edges))]
    while stages[-1].measures["open"]:
        *previous, latest = (stage.rows for stage in stages)
        all_paths = reduce(
            DataFrame.unionByName, (df.filter("settled") for df in previous), latest
        )
        stages.append(
            _materialize_paths(_double_paths(latest.filter("NOT settled"), all_paths))
        )
    resolved = reduce(
        DataFrame.unionByName, (stage.rows.filter("settled") for stage in stages)
    )
    return resolved.selectExpr(
        "node", "anchor", "IF(looped, NULL, steps) AS steps", "looped"
    )


def _materialize_paths(paths: DataFrame) -> MaterializedStage:
    return MaterializedStage(paths, "chains", F.expr("count_if(NOT settled) AS open"))


def _initialize_paths(edges: DataFrame) -> DataFrame:
    """Build the initial one-hop paths. ``lowest`` is the smallest node visited after the start."""
    parents = edges.selectExpr("node AS parent", "parent IS NULL AS parent_is_root")
    joined = lookup(edges.filter("parent IS NOT NULL"), parents, ["parent"], "left")
    return joined.unionByName(
        edges.filter("parent IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "node",
        "IF(parent_is_root IS NULL, node, parent) AS anchor",
        "IF(parent_is_root IS NULL, 0L, 1L) AS steps",
        "parent AS lowest",
        "coalesce(parent_is_root, true) AS settled",
        "false AS looped",
    )


def _double_paths(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    # If both halves of a path have the same minimum node, the path has traversed a full cycle.
    next_paths = all_paths.selectExpr(
        "node AS anchor", "struct(anchor, steps, lowest, settled, looped) AS onward"
    )
    return (
        lookup(paths, next_paths, ["anchor"])
        .selectExpr("*", "NOT onward.settled AND lowest = onward.lowest AS came_around")
        .selectExpr(
            "node",
            "IF(came_around, lowest, onward.anchor) AS anchor",
            "steps + onward.steps AS steps",
            "least(lowest, onward.lowest) AS lowest",
            "came_around OR onward.settled AS settled",
            "came_around OR onward.looped AS looped",
        )
    )

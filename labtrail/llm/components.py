"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.operators.joins import lookup
from labtrail.workspace import MaterializedStage


def connected_components(edges: DataFrame) -> MaterializedStage:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    The smallest node has no row of its own. A chain of n nodes takes about log(n) iterations, each of
    which is materialized. Neighbours are only ever aggregated, so there is no limit on node degree.
    """
    current = MaterializedStage(edges.select("node", "root").distinct(), "components")
    while not _is_star_forest(current.rows):
        previous = current
        current = MaterializedStage(
            _merge_roots(_shortcut_edges(current.rows)).distinct(), "components"
        )
        previous.discard()
    return current


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest root of its current root, if any (large-star step)."""
    next_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return lookup(edges, next_roots, ["root"], "left").selectExpr(
        "node", "nvl(lowest, root) AS root"
    )


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root (small-star step)."""
    return lookup(edges, _min_root_per_node(edges), ["node"]).selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(has_root) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )

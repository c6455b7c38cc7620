"""Lineage of derived items and follow-up requisitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.operators.chains import resolve_roots
from labtrail.operators.joins import lookup


def find_root_items(specimen_tokens: DataFrame) -> DataFrame:
    """Return each item with its root ancestor, which is null if its parent chain contains a cycle."""
    roots = resolve_roots(
        specimen_tokens.selectExpr("tokenid AS node", "parent_tokenid AS parent")
    ).selectExpr(
        "node AS tokenid",
        "IF(looped, NULL, anchor) AS root_tokenid",
        "int(steps) AS depth",
        "looped",
    )
    token_types = specimen_tokens.selectExpr(
        "tokenid AS root_tokenid", "token_type AS root_type"
    )
    roots_with_type = lookup(roots, token_types, ["root_tokenid"], "left")
    return roots_with_type.select(
        "tokenid", "root_tokenid", "root_type", "depth", "looped"
    )


def group_cases_into_episodes(requisitions: DataFrame) -> DataFrame:
    """Label each case with the minimum ID and size of its connected component in the follow-up graph."""
    roots = resolve_roots(
        requisitions.selectExpr(
            "requisitionid AS node", "related_requisitionid AS parent"
        )
    )
    episodes = roots.groupBy("anchor").agg(
        F.expr("min(node) AS episode_id"), F.expr("count(*) AS episode_size")
    )
    return lookup(roots, episodes, ["anchor"]).selectExpr(
        "node AS requisitionid", "episode_id", "episode_size"
    )

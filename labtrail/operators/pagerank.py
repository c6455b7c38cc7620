"""Weighted PageRank with a guaranteed relative error bound for every node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.operators.joins import lookup
from labtrail.workspace import MaterializedStage

ITERATIONS_PER_STAGE = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute a ``score`` per ``node`` from edges with ``source``, ``target`` and a positive ``weight``.

    Scores sum to 1, and dangling nodes distribute their score uniformly. Dangling mass and
    teleportation give every node the same base score, and any positive base yields the same
    normalised scores. The base is therefore held fixed between materializations, so an iteration is
    one join and one sum. Once no score changes by more than a fraction e of the base, every score
    has a relative error of at most e, or about 2e after normalisation.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    graph = MaterializedStage(edges.select("source", "target", "weight"), "edges")
    links = MaterializedStage(
        _build_transition_edges(graph.rows),
        "links",
        F.expr("count_if(home) AS nodes"),
        F.expr("count_if(dead_end) AS ends"),
    )
    graph.discard()
    num_nodes = links.measures["nodes"]
    scores = links.rows.filter("home").selectExpr("source AS node", "1D AS score")
    if not num_nodes:
        return scores

    total_mass = num_nodes
    dangling_mass = links.measures["ends"]
    stage = None
    while True:
        base_score = ((1 - damping) * total_mass + damping * dangling_mass) / num_nodes
        for _ in range(ITERATIONS_PER_STAGE):
            scores = _step(scores, links.rows, base_score, damping)
        previous_stage = stage
        stage = _materialize_scores(scores)
        if previous_stage:
            previous_stage.discard()
        scores = stage.rows
        total_mass = stage.measures["total"]
        dangling_mass = stage.measures["stranded"]
        if stage.measures["moved"] <= base_score * tolerance / (2 + tolerance):
            links.discard()
            return scores.select("node", (F.col("score") / total_mass).alias("score"))


def _build_transition_edges(edges: DataFrame) -> DataFrame:
    """Normalise edge weights per source and add a zero-weight self-loop, flagged ``home``, for each node.

    The self-loops keep nodes with no incoming edges in every iteration's result.
    """
    out_weights = (
        edges.selectExpr(
            "stack(2, source, double(weight), target, 0D) AS (source, weight)"
        )
        .groupBy("source")
        .agg(F.expr("sum(weight) AS outgoing"))
    )
    return (
        lookup(edges, out_weights, ["source"])
        .selectExpr(
            "source",
            "target",
            "weight / outgoing AS share",
            "false AS home",
            "false AS dead_end",
        )
        .union(
            out_weights.selectExpr(
                "source", "source AS target", "0D", "true", "outgoing = 0"
            )
        )
    )


def _step(
    scores: DataFrame, links: DataFrame, base_score: float, damping: float
) -> DataFrame:
    return (
        lookup(
            links,
            scores.selectExpr("node AS source", "score"),
            ["source"],
            nulls_match=True,
        )
        .groupBy(F.expr("target AS node"))
        .agg(
            (F.expr("sum(share * score)") * damping + base_score).alias("score"),
            F.expr("max(IF(home, score, NULL)) AS before"),
            F.expr("bool_or(dead_end) AS dead_end"),
        )
    )


def _materialize_scores(scores: DataFrame) -> MaterializedStage:
    return MaterializedStage(
        scores,
        "scores",
        F.expr("sum(score) AS total"),
        F.expr("sum(IF(dead_end, score, 0D)) AS stranded"),
        F.expr("max(abs(score - before)) AS moved"),
    )

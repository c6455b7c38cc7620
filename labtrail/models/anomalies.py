"""Anomaly detection for cases with unusual routes, waiting times or staffing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtrail.mining.maps import END
from labtrail.mining.traces import build_route_steps, steps
from labtrail.operators.joins import lookup
from labtrail.workspace import materialize

ASPECTS = ("route", "wait", "staffing")

# Waits are compared on a log scale; their interquartile range is floored at this value, about 28%.
MIN_WAIT_SPREAD = 0.25


def score_cases(
    log: DataFrame, requisitions: DataFrame, tail_fraction: float = 0.01
) -> DataFrame:
    """Score every case on three aspects, using its most anomalous observation for each.

    - route: the least likely transition between two activities, among cases of its specimen type;
    - wait: the wait that is furthest above the median for that transition and priority;
    - staffing: an activity that is rare for the user who performed it, or that involved more users than usual.

    Each score is scaled to 0 at the median and 1 at the ``1 - tail_fraction`` quantile.
    ``score`` is the greatest of the three and ``reason`` names its aspect; above 1 the case is ``flagged``.
    """
    raw_scores = materialize(_compute_anomaly_scores(log, requisitions), "surprises")
    quantiles = raw_scores.approxQuantile(
        ASPECTS, [0.5, 1 - tail_fraction], tail_fraction / 100
    )
    scores = {
        aspect: _rescale_score(aspect, *bounds)
        for aspect, bounds in zip(ASPECTS, quantiles, strict=True)
    }
    top_score = F.greatest(
        *(
            F.struct(score.alias("score"), F.lit(aspect).alias("reason"))
            for aspect, score in scores.items()
        )
    )
    return raw_scores.select(
        "requisitionid",
        *(score.alias(f"{aspect}_score") for aspect, score in scores.items()),
        top_score["score"].alias("score"),
        top_score["reason"].alias("reason"),
        (top_score["score"] > 1).alias("flagged"),
    )


def _rescale_score(aspect: str, median: float = 0.0, threshold: float = 0.0) -> Column:
    return F.greatest(
        F.lit(0.0), (F.col(aspect) - median) / (threshold - median or 1.0)
    )


def _compute_anomaly_scores(log: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Return each case's maximum raw anomaly score for each aspect."""
    grouped_steps = steps(log).groupBy(
        "requisitionid", "event_name", "event_type", "username"
    )
    first_steps = materialize(
        grouped_steps.agg(F.min("happened_at").alias("happened_at")), "work"
    )
    transitions = build_route_steps(first_steps, requisitions).selectExpr(
        "requisitionid",
        "specimen_type",
        "priority",
        "event_name",
        f"coalesce(next_name, {END}) AS next_name",
        "log1p(hours_to_next) AS log_wait",
    )
    return (
        _score_transitions(materialize(transitions, "moves"))
        .unionByName(
            _score_roles(first_steps).unionByName(_score_staff_counts(first_steps)),
            allowMissingColumns=True,
        )
        .groupBy("requisitionid")
        .agg(*(F.expr(f"coalesce(max({aspect}), 0) AS {aspect}") for aspect in ASPECTS))
    )


def _score_transitions(transitions: DataFrame) -> DataFrame:
    origin_keys = ["specimen_type", "event_name"]
    wait_keys = ["priority", "event_name", "next_name"]
    surprisals = _compute_surprisal(transitions, origin_keys, "next_name", "route")
    quartiles = transitions.groupBy(*wait_keys).agg(
        F.expr("percentile_approx(log_wait, array(0.25, 0.5, 0.75)) AS usual")
    )
    scored_transitions = lookup(
        transitions, surprisals, [*origin_keys, "next_name"], nulls_match=True
    )
    return lookup(
        scored_transitions, quartiles, wait_keys, nulls_match=True
    ).selectExpr(
        "requisitionid",
        "route",
        f"(log_wait - usual[1]) / greatest(usual[2] - usual[0], {MIN_WAIT_SPREAD}) AS wait",
    )


def _score_roles(first_steps: DataFrame) -> DataFrame:
    surprisals = _compute_surprisal(first_steps, ["username"], "event_name", "staffing")
    return lookup(first_steps, surprisals, ["username", "event_name"]).select(
        "requisitionid", "staffing"
    )


def _score_staff_counts(first_steps: DataFrame) -> DataFrame:
    """Score each activity of a case by the negative log of the share of cases with at least as many staff on it."""
    staff_counts = first_steps.groupBy("requisitionid", "event_name").agg(
        F.count("username").alias("people")
    )
    activity_window = Window.partitionBy("event_name")
    tail_count = F.sum("count").over(activity_window.orderBy(F.desc("people")))
    score = F.ln(F.sum("count").over(activity_window) / tail_count).alias("staffing")
    surprisals = (
        staff_counts.groupBy("event_name", "people")
        .count()
        .select("event_name", "people", score)
    )
    return lookup(staff_counts, surprisals, ["event_name", "people"]).select(
        "requisitionid", "staffing"
    )


def _compute_surprisal(
    df: DataFrame, group_cols: list[str], activity_col: str, output_col: str
) -> DataFrame:
    """Compute the negative log probability of each activity, conditional on ``group_cols``."""
    counts = df.groupBy(*group_cols, activity_col).count()
    total = F.sum("count").over(Window.partitionBy(*group_cols))
    return counts.select(
        *group_cols, activity_col, F.ln(total / F.col("count")).alias(output_col)
    )

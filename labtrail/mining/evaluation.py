"""Model selection by evaluating discovered models on holdout cases.

Fitness alone favours overly permissive models, and precision alone favours overly restrictive
ones. The best model has the highest harmonic mean of the two, with ties broken by fewest nodes.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from statistics import harmonic_mean

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from labtrail.mining import alignments
from labtrail.mining.discovery import discover_by_noise_level
from labtrail.mining.maps import BEGIN, END, transitions_from_counted_steps
from labtrail.mining.process_tree import ProcessTree, build_state_machine
from labtrail.workspace import cleaning_up

NOISE_LEVELS = (0.05, 0.1, 0.15, 0.25, 0.4)

# A transition counts as observed if it occurs in at least this fraction of the cases with its source activity.
# Without a threshold, a large enough log contains every transition and any model looks precise.
MIN_TRANSITION_SHARE = 0.01

SCORES_SCHEMA = pa.schema(
    {
        "noise": pa.float64(),
        "nodes": pa.int32(),
        "activities": pa.int32(),
        "unseen_cases": pa.int64(),
        "fitting_cases": pa.int64(),
        "fitness": pa.float64(),
        "precision": pa.float64(),
        "f_score": pa.float64(),
        "chosen": pa.bool_(),
        "notation": pa.string(),
    }
)

# Case counts keyed by (activity, next activity). The key (activity, None) counts all cases with that activity.
TransitionCounts = Mapping[tuple[int, int | None], int]


def compare_models(
    counted_steps: DataFrame,
    noise_levels: Sequence[float] = NOISE_LEVELS,
    holdout_percent: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Return one row per noise level, with the model discovered from the training cases and its holdout scores.

    The output of `materialize_steps` is split by a hash of the case id. ``fitness`` is the mean of
    `labtrail.mining.alignments.fitness` over full traces, and ``fitting_cases`` counts cases without
    deviations. The result is empty if the holdout set is empty.
    """
    if not 0 < holdout_percent < 100 or not noise_levels:
        raise ValueError(
            "give at least one noise level, and keep from 1 to 99 percent of the cases unseen"
        )
    spark = counted_steps.sparkSession
    is_holdout = F.pmod(F.xxhash64("requisitionid", F.lit(seed)), 100) < holdout_percent
    with cleaning_up(spark):
        models = discover_by_noise_level(
            counted_steps.filter(~is_holdout), noise_levels
        )
        summaries = _summarize_alignments(
            counted_steps.filter(is_holdout), list(dict.fromkeys(models.values()))
        )
        transition_counts = count_transitions(counted_steps.filter(is_holdout))
    scores = [
        _score_model(noise, model, summaries[model], transition_counts)
        for noise, model in models.items()
        if model in summaries
    ]
    best_score = min(
        scores,
        key=lambda score: (-score["f_score"], score["nodes"], score["noise"]),
        default=None,
    )
    rows = [score | {"chosen": score is best_score} for score in scores]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCORES_SCHEMA))


def precision(model: ProcessTree, transition_counts: TransitionCounts) -> float:
    """Return the fraction of the model's allowed transitions that are observed in the log.

    Transitions are weighted by their source activity's case count, and include case start and end. This is
    escaping-edges precision (Munoz-Gama and Carmona, 2010), with the last activity as the state.
    """
    allowed_weight = observed_weight = 0
    for activity, next_activity in _allowed_transitions(model):
        case_count = transition_counts.get((activity, None), 0)
        allowed_weight += case_count
        observed_weight += case_count * (
            transition_counts.get((activity, next_activity), 0)
            >= MIN_TRANSITION_SHARE * case_count
        )
    return observed_weight / allowed_weight if allowed_weight else 0.0


def count_transitions(counted_steps: DataFrame) -> TransitionCounts:
    """Count cases per transition. The fixed set of activities bounds the data collected to the driver."""
    counts = (
        transitions_from_counted_steps(counted_steps, ["requisitionid"])
        .groupBy("requisitionid", "from_name")
        .agg(F.expr("collect_set(to_name) AS followers"))
        .selectExpr(
            "from_name", "explode(array_append(followers, int(NULL))) AS to_name"
        )
        .groupBy("from_name", "to_name")
        .count()
    )
    return {
        (activity, next_activity): case_count
        for activity, next_activity, case_count in counts.collect()
    }


def _allowed_transitions(model: ProcessTree) -> set[tuple[int, int]]:
    transitions, accepting_flags = build_state_machine(model)
    enabled_activities = defaultdict(
        set,
        {
            state: {END}
            for state, is_accepting in enumerate(accepting_flags)
            if is_accepting
        },
    )
    for state, activity, _ in transitions:
        enabled_activities[state].add(activity)
    incoming_edges = {
        (BEGIN, 0),
        *((activity, target) for _, activity, target in transitions),
    }
    return {
        (activity, next_activity)
        for activity, state in incoming_edges
        for next_activity in enabled_activities[state]
    }


def _summarize_alignments(
    counted_steps: DataFrame, models: Sequence[ProcessTree]
) -> dict[ProcessTree, Row]:
    """Align all cases with each model and return aggregate fitness metrics per model."""
    traces = alignments.Traces(counted_steps)
    fitness_dfs = [
        alignments.fitness(traces.align(model)).withColumn(
            "model_no", F.lit(model_index)
        )
        for model_index, model in enumerate(models)
    ]
    agg_exprs = (
        "count(*) AS unseen_cases",
        "count_if(fitness = 1) AS fitting_cases",
        "avg(fitness) AS fitness",
    )
    summaries = (
        reduce(DataFrame.unionByName, fitness_dfs)
        .groupBy("model_no")
        .agg(*map(F.expr, agg_exprs))
    )
    return {models[summary.model_no]: summary for summary in summaries.collect()}


def _score_model(
    noise: float, model: ProcessTree, summary: Row, transition_counts: TransitionCounts
) -> dict:
    precision_score = precision(model, transition_counts)
    return summary.asDict() | {
        "noise": noise,
        "nodes": model.size,
        "activities": len(model.activities),
        "precision": precision_score,
        "f_score": harmonic_mean([summary.fitness, precision_score]),
        "notation": str(model),
    }

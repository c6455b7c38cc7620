"""Tests that discovery recovers a log's generating model and that alignment costs match a reference search."""

import heapq
import itertools
import random
from collections import defaultdict
from functools import cache

import pytest

from labtrail.mining import alignments, discovery, queries
from labtrail.mining.process_tree import (
    CHOICE,
    PARALLEL,
    SEQUENCE,
    ProcessTree,
    combine,
    leaf,
    loop,
    make_optional,
)
from tests.lab import make_event_log, rows_of

# Accessioning; grossing and processing, repeated after retrieval; one embedding method; parallel sectioning and archiving.
MODEL = combine(
    SEQUENCE,
    leaf(20),
    loop(combine(SEQUENCE, leaf(30), leaf(40)), leaf(32)),
    make_optional(leaf(41)),
    combine(CHOICE, leaf(50), leaf(51)),
    combine(PARALLEL, leaf(31), combine(SEQUENCE, leaf(60), loop(leaf(70)))),
)


# Nine parallel branches, which produce over 500 states.
WIDE_MODEL = combine(
    SEQUENCE,
    leaf(20),
    combine(PARALLEL, loop(leaf(70)), *map(leaf, (30, 31, 32, 40, 41, 50, 51, 59))),
    leaf(80),
)


def generate_random_trace(model: ProcessTree, rng: random.Random) -> list[int]:
    trace = []
    while (move := rng.choice([*model.moves(), *[None] * model.may_end])) is not None:
        activity, model = move
        trace.append(activity)
    return trace


def add_trace_noise(
    trace: list[int], rng: random.Random, noise_rate: float
) -> list[int]:
    """Return a copy of the trace with random steps dropped and spurious ones inserted."""
    noisy_trace = [activity for activity in trace if rng.random() >= noise_rate]
    for _ in range(sum(rng.random() < noise_rate for _ in trace)):
        noisy_trace.insert(
            rng.randrange(len(noisy_trace) + 1), rng.choice([20, 40, 51, 70, 85])
        )
    return noisy_trace or [85]


def runs(model: ProcessTree, max_length: int) -> set[tuple[int, ...]]:
    """Return all complete runs of the model with at most `max_length` steps."""
    non_empty_runs = {
        (activity, *run)
        for activity, next_state in model.moves()
        if max_length
        for run in runs(next_state, max_length - 1)
    }
    return non_empty_runs | ({()} if model.may_end else set())


@cache
def moves_of(state: ProcessTree) -> list[tuple[int, ProcessTree]]:
    return list(state.moves())


def compute_min_alignment_cost(model: ProcessTree, trace: list[int]) -> int:
    queue = [(0, 0, 0, model)]
    visited = set()
    tiebreaker = itertools.count(1)
    while True:
        cost, _, pos, state = heapq.heappop(queue)
        if pos == len(trace) and state.may_end:
            return cost
        if (pos, state) in visited:
            continue
        visited.add((pos, state))
        successors = [(1, pos, next_state) for _, next_state in moves_of(state)]
        if pos < len(trace):
            successors += [
                (1, pos + 1, state),
                *(
                    (0, pos + 1, next_state)
                    for a, next_state in moves_of(state)
                    if a == trace[pos]
                ),
            ]
        for move_cost, next_pos, next_state in successors:
            heapq.heappush(
                queue, (cost + move_cost, next(tiebreaker), next_pos, next_state)
            )


def build_stored_steps(spark, traces):
    return discovery.materialize_steps(make_event_log(spark, traces))


def test_process_tree_runs_match_operator_semantics():
    a, b, c = leaf(20), leaf(30), leaf(40)
    assert runs(combine(SEQUENCE, a, make_optional(b), c), 9) == {
        (20, 40),
        (20, 30, 40),
    }
    assert runs(combine(CHOICE, a, combine(PARALLEL, b, c)), 9) == {
        (20,),
        (30, 40),
        (40, 30),
    }
    assert runs(loop(a, b), 5) == {(20,), (20, 30, 20), (20, 30, 20, 30, 20)}


@pytest.mark.parametrize("chance", [0, 0.01])
def test_discovery_recovers_generating_model(spark, chance):
    rng = random.Random(1)
    traces = [
        add_trace_noise(generate_random_trace(MODEL, rng), rng, chance)
        for _ in range(600)
    ]
    control_case = [rng.choice([20, 30, 70, 85]) for _ in range(3000)]
    discovered_model = discovery.discover(
        build_stored_steps(spark, [*traces, control_case]), rare=0.05
    )
    assert runs(discovered_model, 12) == runs(MODEL, 12), str(discovered_model)


def test_model_to_dataframe_lists_parents_before_children(spark):
    nodes_df = discovery.model_to_dataframe(
        spark, combine(SEQUENCE, leaf(20), make_optional(leaf(31)))
    )
    assert rows_of(
        nodes_df, "node_id", "parent_id", "operator", "activity", "notation"
    ) == [
        (0, None, "sequence", None, "->(20, X(tau, 31))"),
        (1, 0, "activity", "accessioning", "20"),
        (2, 0, "choice", None, "X(tau, 31)"),
        (3, 2, "silent", None, "tau"),
        (4, 2, "activity", "container_archived", "31"),
    ]


@pytest.mark.parametrize(
    ("model", "piece_steps", "repeats"),
    [(MODEL, 2048, 40), (MODEL, 3, 40), (WIDE_MODEL, 16, 4)],
)
def test_alignments_are_optimal_regardless_of_chunk_size(
    spark, model, piece_steps, repeats
):
    rng = random.Random(2)
    traces = [
        add_trace_noise(generate_random_trace(model, rng), rng, 0.2) for _ in range(40)
    ]
    traces.append(
        add_trace_noise(
            [
                step
                for _ in range(repeats)
                for step in generate_random_trace(model, rng)
            ],
            rng,
            0.1,
        )
    )
    aligned_df = alignments.align(
        build_stored_steps(spark, traces), model, piece_steps
    ).cache()

    for case_id, steps, matched, skipped, surplus in rows_of(
        alignments.fitness(aligned_df),
        "requisitionid",
        "steps",
        "matched",
        "skipped",
        "surplus",
    ):
        assert steps == matched + surplus == len(traces[case_id])
        assert skipped + surplus == compute_min_alignment_cost(model, traces[case_id])

    # After removing the surplus steps (log moves), the only deviations must be the skipped steps (model moves).
    deviations = defaultdict(lambda: defaultdict(list))
    for case_id, position, deviation_type, _ in rows_of(
        alignments.list_deviations(aligned_df)
    ):
        deviations[case_id][deviation_type].append(position)
    for case_id, trace in enumerate(traces):
        remaining = [
            step
            for position, step in enumerate(trace)
            if position not in deviations[case_id]["surplus"]
        ]
        assert compute_min_alignment_cost(model, remaining) == len(
            deviations[case_id]["skipped"]
        )
    aligned_df.unpersist()


def test_fitness_reports_skipped_and_surplus_activities(spark):
    model = combine(SEQUENCE, leaf(20), leaf(30), leaf(40))
    fitness_df = alignments.fitness(
        alignments.align(
            build_stored_steps(spark, [[20, 30, 40], [20, 85, 85, 31, 40], [85]]), model
        )
    )
    assert rows_of(
        fitness_df,
        "requisitionid",
        "fitness",
        "skipped_activities",
        "surplus_activities",
    ) == [
        (0, 1.0, "", ""),
        (1, 0.5, "30x1", "31x1,85x2"),
        (2, 0.0, "20x1,30x1,40x1", "85x1"),
    ]

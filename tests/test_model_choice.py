"""Tests for ordering rules against a reference implementation, and for process model selection."""

import random
from itertools import permutations, takewhile

import pytest

from labtrail.mining import evaluation
from labtrail.mining.discovery import discover_by_noise_level, materialize_steps
from labtrail.mining.ordering_rules import discover_rules
from labtrail.mining.process_tree import CHOICE, SEQUENCE, combine, leaf, loop
from labtrail.schemas import EVENT_LOG
from tests.lab import make_dataframe, make_event_log, rows_of, utc_after
from tests.plans import get_shuffle_write_metrics


def get_targets(trace: list[int], position: int) -> dict[str, list[int]]:
    targets = {"responded_existence": trace}
    for template, candidates in (
        ("response", trace[position + 1 :]),
        ("precedence", trace[:position][::-1]),
    ):
        until_next_activation = list(
            takewhile(lambda activity: activity != trace[position], candidates)
        )
        targets |= {
            template: candidates,
            f"alternate_{template}": until_next_activation,
            f"chain_{template}": candidates[:1],
        }
    return targets


def test_ordering_rules_handle_ties_duplicates_and_long_cases(spark):
    rng = random.Random(3)
    activities = [20, 41, 60, 85]
    trace_lengths = [300, *range(1, 9)] * 3
    cases = [
        [(1200 * rng.randrange(length), rng.choice(activities)) for _ in range(length)]
        for length in trace_lengths
    ]
    events = [
        {
            "requisitionid": case_id,
            "event_name": activity,
            "event_type": 2,
            "happened_at": utc_after(offset),
        }
        for case_id, steps in enumerate(cases)
        for offset, activity in steps
    ]
    traces = [[activity for _, activity in sorted(steps)] for steps in cases]
    expected = []
    for trigger, target in permutations(activities, 2):
        activations = [
            [
                get_targets(trace, i)
                for i, activity in enumerate(trace)
                if activity == trigger
            ]
            for trace in traces
        ]
        for template in get_targets([trigger], 0):
            fulfilled = [
                [target in targets[template] for targets in case]
                for case in activations
                if case
            ]
            counts = (
                sum(map(len, fulfilled)),
                sum(map(sum, fulfilled)),
                len(fulfilled),
                sum(map(all, fulfilled)),
            )
            expected.append(
                (
                    template,
                    trigger,
                    target,
                    *counts,
                    counts[3] / counts[2],
                    2 * counts[3] >= counts[2],
                )
            )
    assert rows_of(
        discover_rules(materialize_steps(make_dataframe(spark, events, EVENT_LOG)), 0.5)
    ) == sorted(expected)


def test_precision_penalizes_overly_permissive_models(spark):
    steps = materialize_steps(
        make_event_log(spark, [[20, 30]] * 200 + [[30, 30, 20, 20]])
    )
    transitions = evaluation.count_transitions(steps)
    assert evaluation.precision(combine(SEQUENCE, leaf(20), leaf(30)), transitions) == 1
    assert (
        evaluation.precision(loop(combine(CHOICE, leaf(20), leaf(30))), transitions)
        == 3 / 8
    )


def test_selects_model_that_fits_holdout_cases(spark):
    steps = materialize_steps(
        make_event_log(spark, [[20, 30, 40]] * 160 + [[20, 40]] * 40)
    )
    lenient, strict = evaluation.compare_models(steps, [0.05, 0.4]).collect()
    assert (lenient.notation, strict.notation) == (
        "->(20, X(tau, 30), 40)",
        "->(20, 30, 40)",
    )
    assert (lenient.nodes, lenient.fitness, lenient.precision, lenient.chosen) == (
        6,
        1,
        1,
        True,
    )
    assert (
        40 < lenient.fitting_cases == lenient.unseen_cases == strict.unseen_cases < 80
    )
    skip_rate = 1 - strict.fitting_cases / strict.unseen_cases
    assert skip_rate > 0
    assert (strict.nodes, strict.fitness, strict.chosen) == (
        4,
        pytest.approx(1 - skip_rate / 5),
        False,
    )


def test_noise_levels_with_same_loop_share_one_log_scan(spark):
    steps = materialize_steps(
        make_event_log(spark, [[20], [20, 30, 20], [20, 30, 20, 30, 20]] * 10)
    )
    models = {}
    one_level_metrics = get_shuffle_write_metrics(
        spark, lambda: discover_by_noise_level(steps, [0.05])
    )
    three_level_metrics = get_shuffle_write_metrics(
        spark, lambda: models.update(discover_by_noise_level(steps, [0.05, 0.1, 0.15]))
    )
    assert list(models.values()) == [loop(leaf(20), leaf(30))] * 3
    assert sum(rows for rows, _ in three_level_metrics) < 1.5 * sum(
        rows for rows, _ in one_level_metrics
    )

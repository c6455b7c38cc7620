"""Executor-side shortest-path search for aligning a trace chunk with a process model."""

from __future__ import annotations

import math
import sys
from collections import deque
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
from pyspark import cloudpickle

# Serialize this module with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKIPPED = "skipped"
SURPLUS = "surplus"

#: Sentinel exit state that selects the lowest-cost final state.
ANY_END = -1

_COST_BATCH_SIZE = 1 << 18


class Aligner:
    """Finds minimum-cost alignments, where each model move (skipped step) or log move (surplus step) costs 1.

    ``transitions`` are (state, activity, next state) triples. Runs go from state 0 to a state flagged in
    ``is_final``. No all-pairs cost matrix is precomputed, so a model may have many states.
    """

    def __init__(
        self, transitions: Sequence[tuple[int, int, int]], is_final: Sequence[bool]
    ):
        self._ends = np.flatnonzero(is_final)
        self._leaving = [[] for _ in is_final]
        for state, activity, target in transitions:
            self._leaving[state].append((activity, target))
        self._steps = {
            label: self._step(label, transitions)
            for label in {None, *(label for _, label, _ in transitions)}
        }
        self.shortest_run = int(self._skip_costs(0)[self._ends].min())

    def deviations(
        self, activities: Sequence[int], entry_state: int, exit_state: int
    ) -> list[tuple[int, str, int]]:
        """Return an optimal alignment's deviations in order, as (number of preceding trace steps, type, activity)."""
        costs = self._skip_costs(entry_state)
        backpointers = []
        for activity in activities:
            sources, step_costs = self._steps.get(activity, self._steps[None])
            candidate_costs = costs[sources] + step_costs
            costs = candidate_costs.min(axis=0)
            backpointers.append(
                (
                    activity,
                    sources,
                    candidate_costs.argmin(axis=0).astype(
                        np.min_scalar_type(len(sources))
                    ),
                )
            )
        deviation_groups, state = [], self._state_to_leave(exit_state, costs)
        for position, (activity, sources, choices) in reversed(
            list(enumerate(backpointers))
        ):
            source = int(sources[choices[state], state])
            if choices[state] == 0:
                deviation_groups.append([(position, SURPLUS, activity)])
            else:
                targets = [
                    target
                    for label, target in self._leaving[source]
                    if label == activity
                ]
                deviation_groups.append(
                    [
                        (position + 1, SKIPPED, label)
                        for label in self._paths(targets, goal=state)[state]
                    ]
                )
            state = source
        deviation_groups.append(
            [
                (0, SKIPPED, label)
                for label in self._paths([entry_state], goal=state)[state]
            ]
        )
        return [
            deviation for group in reversed(deviation_groups) for deviation in group
        ]

    def transfer(self, activities: Sequence[int]) -> np.ndarray:
        """Return a chunk's flattened transfer matrix: the minimum cost for each reachable (entry, exit) state pair."""
        states = range(len(self._leaving))
        cost_batches = []
        batch_size = _COST_BATCH_SIZE // len(states) + 1
        for start in states[::batch_size]:
            costs = np.stack(
                [
                    self._skip_costs(entry_state)
                    for entry_state in states[start : start + batch_size]
                ],
                axis=1,
            )
            for activity in activities:
                sources, step_costs = self._steps.get(activity, self._steps[None])
                costs = (costs[sources] + step_costs[:, :, None]).min(axis=0)
            cost_batches.append(costs.T[np.isfinite(costs.T)])
        return np.concatenate(cost_batches).astype(float)

    def chained(self, transfers: Sequence[np.ndarray]) -> np.ndarray:
        """Compose the `transfer` matrices of consecutive chunks into one."""
        total_costs = (
            self._costs_along(transfers, entry_state)[-1]
            for entry_state in range(len(self._leaving))
        )
        return np.concatenate([costs[np.isfinite(costs)] for costs in total_costs])

    def border_states(
        self, transfers: Sequence[np.ndarray], entry_state: int, exit_state: int
    ) -> list[int]:
        """Return the states before, between and after consecutive chunks on a minimum-cost path through them."""
        entry_states, exit_states = self._reachable
        *prefix_costs, final_costs = self._costs_along(transfers, entry_state)
        states = [self._state_to_leave(exit_state, final_costs)]
        for costs, transfer in zip(
            reversed(prefix_costs), reversed(transfers), strict=True
        ):
            pair_indices = np.flatnonzero(exit_states == states[-1])
            states.append(
                int(
                    entry_states[
                        pair_indices[
                            (
                                costs[entry_states[pair_indices]]
                                + transfer[pair_indices]
                            ).argmin()
                        ]
                    ]
                )
            )
        return states[::-1]

    @cached_property
    def _reachable(self) -> tuple[np.ndarray, np.ndarray]:
        """The entry and exit state corresponding to each value of a `transfer` matrix."""
        exit_states = [
            np.sort(list(self._paths([entry_state])))
            for entry_state in range(len(self._leaving))
        ]
        return np.repeat(
            np.arange(len(exit_states)), list(map(len, exit_states))
        ), np.concatenate(exit_states)

    def _costs_along(
        self, transfers: Sequence[np.ndarray], entry_state: int
    ) -> np.ndarray:
        entry_states, exit_states = self._reachable
        costs = np.full((len(transfers) + 1, len(self._leaving)), np.inf)
        costs[0, entry_state] = 0
        for i, transfer in enumerate(transfers):
            np.minimum.at(costs[i + 1], exit_states, costs[i, entry_states] + transfer)
        return costs

    def _state_to_leave(self, exit_state: int, costs: np.ndarray) -> int:
        return int(
            self._ends[costs[self._ends].argmin()]
            if exit_state == ANY_END
            else exit_state
        )

    def _paths(
        self, sources: Iterable[int], goal: int | None = None, longest: float = math.inf
    ) -> dict[int, tuple]:
        """Return the activities on a shortest path to each state, using BFS that stops at ``goal`` or depth ``longest``."""
        paths = dict.fromkeys(sources, ())
        queue = deque(paths)
        while (
            queue
            and goal not in paths
            and len(paths[state := queue.popleft()]) < longest
        ):
            for activity, target in self._leaving[state]:
                if target not in paths:
                    paths[target] = (*paths[state], activity)
                    queue.append(target)
        return paths

    def _skip_costs(self, entry_state: int) -> np.ndarray:
        paths = self._paths([entry_state])
        costs = np.full(len(self._leaving), np.inf, np.float32)
        costs[list(paths)] = list(map(len, paths.values()))
        return costs

    def _step(
        self, activity: int | None, transitions: Sequence[tuple[int, int, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each state (column), the source states that can reach it in one trace step, and their costs.

        The first option is always to stay in the state and count the step as surplus. A source is pruned
        if skipping ahead to another source first costs no more.
        """
        predecessors = [[(state, 1)] for state in range(len(self._leaving))]
        queue = deque(
            (source, 0, target)
            for source, label, target in transitions
            if label == activity
        )
        while queue:
            source, cost, state = queue.popleft()
            skip_paths = self._paths(
                [source],
                longest=cost - min(other_cost for _, other_cost in predecessors[state]),
            )
            if not any(
                other in skip_paths and len(skip_paths[other]) + other_cost <= cost
                for other, other_cost in predecessors[state]
            ):
                predecessors[state].append((source, cost))
                queue.extend(
                    (source, cost + 1, target) for _, target in self._leaving[state]
                )
        max_predecessors = max(map(len, predecessors))
        sources, step_costs = np.array(
            [
                options + options[:1] * (max_predecessors - len(options))
                for options in predecessors
            ]
        ).T
        return np.ascontiguousarray(sources), np.ascontiguousarray(
            step_costs, np.float32
        )

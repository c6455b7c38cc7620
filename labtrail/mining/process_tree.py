"""Process trees: block-structured process models, in which every run can be completed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

ACTIVITY = "activity"
SILENT = "silent"
SEQUENCE = "sequence"
CHOICE = "choice"
PARALLEL = "parallel"
# Runs the body (first child), then repeats the redo part (second child) and the body zero or more times.
LOOP = "loop"

_SYMBOLS = {SILENT: "tau", SEQUENCE: "->", CHOICE: "X", PARALLEL: "+", LOOP: "*"}


@dataclass(frozen=True)
class ProcessTree:
    operator: str
    children: tuple[ProcessTree, ...] = ()
    activity: int | None = None

    def __str__(self) -> str:
        """Format the tree in standard process tree notation, e.g. ``->(20, X(50, 51), *(59, tau))``."""
        if not self.children:
            return _SYMBOLS.get(self.operator, str(self.activity))
        return f"{_SYMBOLS[self.operator]}({', '.join(map(str, self.children))})"

    @property
    def activities(self) -> list[int]:
        if self.operator == ACTIVITY:
            return [self.activity]
        return [activity for child in self.children for activity in child.activities]

    @property
    def size(self) -> int:
        """The number of nodes."""
        return 1 + sum(child.size for child in self.children)

    @property
    def may_end(self) -> bool:
        """Whether the model accepts the empty trace."""
        if self.operator == LOOP:
            return self.children[0].may_end
        children_may_end = (child.may_end for child in self.children)
        return (
            any(children_may_end)
            if self.operator in (CHOICE, ACTIVITY)
            else all(children_may_end)
        )

    def moves(self) -> Iterator[tuple[int, ProcessTree]]:
        """Yield each enabled activity with the model that remains after executing it."""
        if self.operator == ACTIVITY:
            yield self.activity, TAU
        elif self.operator == LOOP:
            body, redo = self.children
            optional_repeat = make_optional(combine(SEQUENCE, redo, self))
            yield from (
                (activity, combine(SEQUENCE, remainder, optional_repeat))
                for activity, remainder in body.moves()
            )
            if body.may_end:
                yield from (
                    (activity, combine(SEQUENCE, remainder, self))
                    for activity, remainder in redo.moves()
                )
        else:
            for index, child in enumerate(self.children):
                left_siblings = (
                    self.children[:index] if self.operator == PARALLEL else ()
                )
                right_siblings = (
                    self.children[index + 1 :] if self.operator != CHOICE else ()
                )
                for activity, remainder in child.moves():
                    yield activity, combine(
                        self.operator, *left_siblings, remainder, *right_siblings
                    )
                if self.operator == SEQUENCE and not child.may_end:
                    return


TAU = ProcessTree(SILENT)


def leaf(activity: int) -> ProcessTree:
    return ProcessTree(ACTIVITY, activity=int(activity))


def loop(body: ProcessTree, redo: ProcessTree = TAU) -> ProcessTree:
    return ProcessTree(LOOP, (body, redo))


def combine(operator: str, *children: ProcessTree) -> ProcessTree:
    """Build a sequence, choice or parallel node, flattening redundant nesting."""
    flattened = [
        node
        for child in children
        for node in (child.children if child.operator == operator else [child])
    ]
    operands = tuple(node for node in flattened if node != TAU or operator == CHOICE)
    return (
        ProcessTree(operator, operands)
        if len(operands) > 1
        else next(iter(operands), TAU)
    )


def make_optional(tree: ProcessTree) -> ProcessTree:
    return tree if tree.may_end else combine(CHOICE, TAU, tree)


def build_state_machine(
    model: ProcessTree,
) -> tuple[list[tuple[int, int, int]], list[bool]]:
    """Return the model's (state, activity, next state) transitions and whether each state is accepting.

    Each state represents the part of the model left to execute. State 0 is the initial state.
    """
    states = [model]
    state_ids = {model: 0}
    transitions = []
    for state_id, state in enumerate(states):
        for activity, remainder in state.moves():
            if (target_id := state_ids.setdefault(remainder, len(states))) == len(
                states
            ):
                states.append(remainder)
            transitions.append((state_id, activity, target_id))
    return transitions, [state.may_end for state in states]

"""Minimum-cost edits that make a conversation's roles alternate, computed in linear space.

Roles must match ``(system? (user assistant)+)?``, which a four-state automaton recognizes. As in
Hirschberg's algorithm (1975), a forward and a backward pass find the optimal state at the midpoint,
and the two halves are then solved recursively.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from math import inf
from typing import NamedTuple

# Automaton states. A conversation starts in OUTSIDE and returns to it when it ends.
OUTSIDE, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Each row is encoded as one symbol: its role's initial or OTHER, uppercase if the text is truncated.
OTHER, UNUSABLE, END = "o", "x", "."
_SYMBOLS = "suaoSUAO" + UNUSABLE + END


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a row is free; retaining a truncated row adds ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Transition(NamedTuple):
    """The minimum-cost transition between two states for one step (a row or a run of rows).

    ``order`` sorts transitions with the same ``source`` by audit string. For a single row it is the
    audit string itself: an I for each preceding insert, then D (delete), K (keep) or R (rerole).
    """

    source: int
    target: int
    cost: int
    order: str | int


Step = Sequence[Transition]


def best_path_states(
    steps: Sequence[Step], start_state: int, end_state: int
) -> list[int]:
    """Return the intermediate states of the minimum-cost path. The smallest audit breaks ties."""
    if len(steps) < 2:
        return []
    head = steps[: len(steps) // 2]
    tail = steps[len(steps) // 2 :]
    forward = _forward_pass(head, start_state)
    backward = _backward_pass(tail, end_state)
    # No audit string of the head is a prefix of another, so the head alone is enough to break ties.
    *_, mid_state = min(
        (cost + backward.get(state, inf), rank, state)
        for state, (cost, rank) in forward.items()
    )
    return [
        *best_path_states(head, start_state, mid_state),
        mid_state,
        *best_path_states(tail, mid_state, end_state),
    ]


class Aligner:
    """Computes minimum-cost edits for runs of rows encoded as symbols."""

    def __init__(self, costs: EditCosts):
        if min(costs) < 0 or costs.insert == 0:
            raise ValueError(
                "no edit may cost less than nothing, and inserts must cost something"
            )
        self._steps = {symbol: _row_step(symbol, costs) for symbol in _SYMBOLS}

    def as_one_step(self, symbols: str) -> Step:
        """Collapse a run of rows into a single step for ``best_path_states``."""
        steps = [self._steps[symbol] for symbol in symbols]
        return [
            Transition(source, target, *cost_and_rank)
            for source in STATES
            for target, cost_and_rank in _forward_pass(steps, source).items()
        ]

    def edit(
        self, symbols: str, start_state: int, end_state: int
    ) -> tuple[int, str, list[tuple]]:
        """Return the total cost, the audit string and a (row index, new role) pair per output turn.

        The row index is None for an inserted turn, and the new role is None for a kept turn.
        """
        steps = [self._steps[symbol] for symbol in symbols]
        state_pairs = pairwise(
            [start_state, *best_path_states(steps, start_state, end_state), end_state]
        )
        path = [
            edge
            for step, pair in zip(steps, state_pairs)
            for edge in step
            if edge[:2] == pair
        ]
        turns = []
        for row_idx, (state, _, _, edits) in enumerate(path):
            for edit in edits.removesuffix("D"):
                role, state = _expected_role(state)
                turns.append(
                    (None if edit == "I" else row_idx, None if edit == "K" else role)
                )
        return (
            sum(edge.cost for edge in path),
            "".join(edge.order for edge in path),
            turns,
        )


def _forward_pass(
    steps: Sequence[Step], start_state: int
) -> dict[int, tuple[int, int]]:
    """Map each reachable state to its minimum cost and the rank of that path's audit string."""
    reachable = {start_state: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for source, target, cost, order in step:
            if source in reachable:
                path_cost, rank = reachable[source]
                best[target] = min(
                    best.get(target, (inf,)), (path_cost + cost, rank, order)
                )
        ranked_states = sorted(best, key=lambda state: best[state][1:])
        reachable = {
            state: (best[state][0], rank) for rank, state in enumerate(ranked_states)
        }
    return reachable


def _backward_pass(steps: Sequence[Step], end_state: int) -> dict[int, float]:
    """Return the minimum cost from each state to ``end_state``."""
    costs: dict[int, float] = {end_state: 0}
    for step in reversed(steps):
        next_costs, costs = costs, {}
        for source, target, cost, _ in step:
            costs[source] = min(
                costs.get(source, inf), cost + next_costs.get(target, inf)
            )
    return costs


def _expected_role(state: int) -> tuple[str, int]:
    """Return the next expected role and the state it leads to."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _row_step(symbol: str, costs: EditCosts) -> Step:
    best: dict[tuple[int, int], tuple] = {}
    for source in STATES:
        state = source
        # Try at most two inserts: a third would reach the same state as the first.
        for num_inserts in range(3):
            for edit, cost, target in _row_edits(symbol, state, costs):
                candidate = (
                    num_inserts * costs.insert + cost,
                    "I" * num_inserts + edit,
                )
                best[source, target] = min(
                    best.get((source, target), candidate), candidate
                )
            _, state = _expected_role(state)
    return [
        Transition(*state_pair, *cost_and_audit)
        for state_pair, cost_and_audit in best.items()
    ]


def _row_edits(symbol: str, state: int, costs: EditCosts) -> list[tuple[str, int, int]]:
    """Return the valid (edit, cost, next state) options for a row in the given state."""
    if symbol == END:
        return [("", 0, OUTSIDE)] if state in (OUTSIDE, AFTER_ASSISTANT) else []
    edits = [("D", costs.delete, state)]
    if symbol != UNUSABLE:
        (role, next_state), penalty = (
            _expected_role(state),
            costs.truncated * symbol.isupper(),
        )
        edits.append(("R", costs.rerole + penalty, next_state))
        if symbol.lower() == role[0]:
            edits.append(("K", penalty, next_state))
        elif symbol.lower() == "s" and state == OUTSIDE:
            edits.append(("K", penalty, AFTER_SYSTEM))
    return edits

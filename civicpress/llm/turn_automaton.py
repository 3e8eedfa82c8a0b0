"""A state machine of valid role transitions, with minimum-cost repair of conversation turns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

# The state before any message. Every other state is the role of the latest message.
START_STATE = ""

# The roles that may follow each state, in order of preference.
ALLOWED_TRANSITIONS = {
    START_STATE: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}
FINAL_ROLES = ("assistant",)


@dataclass(frozen=True)
class RepairRules:
    """The allowed transitions, final roles and cost of each repair operation.

    By default one repair is cheaper than any two, and relabelling costs the most because it
    attributes a message to a different speaker.
    """

    legal_turns: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: ALLOWED_TRANSITIONS
    )
    final_roles: Sequence[str] = FINAL_ROLES
    merge_cost: int = 3
    insert_cost: int = 4
    relabel_cost: int = 5


class Transition(NamedTuple):
    """Assigns ``role`` to a turn, ``merged`` into the last message or after ``inserted`` ones."""

    cost: int
    role: str
    merged: bool
    inserted: tuple[str, ...]


class Automaton:
    """Dynamic programming over the states of ``RepairRules``. Ties go to the roles listed first."""

    def __init__(self, rules: RepairRules) -> None:
        self.rules = rules
        self.states = list(rules.legal_turns)
        self._routes = {state: self._shortest_routes(state) for state in self.states}
        self._moves = {
            (state, label): self._moves_from(state, label)
            for state in self.states
            for label in (None, *self.states)
        }

    def closing(self, state: str) -> tuple[str, ...] | None:
        """Return the roles of the fewest empty messages needed to reach a final state.

        Return None if no final state is reachable.
        """
        if state in self.rules.final_roles:
            return ()
        paths = self._routes[state]
        final_paths = [paths[role] for role in self.rules.final_roles if role in paths]
        return min(final_paths, key=len, default=None)

    def best_ending(self, costs: Mapping[str, float]) -> str:
        """Return the lowest-cost state, including the cost of completing the conversation."""

        def get_total_cost(state: str) -> float:
            final_path = self.closing(state)
            completion_cost = (
                math.inf
                if final_path is None
                else len(final_path) * self.rules.insert_cost
            )
            return costs.get(state, math.inf) + completion_cost

        best_state = min(self.states, key=get_total_cost)
        if get_total_cost(best_state) == math.inf:
            raise ValueError("the rules allow no complete conversation")
        return best_state

    def explore(
        self, start: str, labels: Sequence[str | None]
    ) -> tuple[dict[str, int], list[dict[str, tuple[str, Transition]]]]:
        """Return the minimum cost of each state after all turns, and per-turn backpointers."""
        costs, backpointers = {start: 0}, []
        for label in labels:
            next_costs, predecessors = {}, {}
            for state in filter(costs.__contains__, self.states):
                for transition in self._moves[state, label]:
                    if costs[state] + transition.cost < next_costs.get(
                        transition.role, math.inf
                    ):
                        next_costs[transition.role] = costs[state] + transition.cost
                        predecessors[transition.role] = state, transition
            costs = next_costs
            backpointers.append(predecessors)
        return costs, backpointers

    def repair(
        self, labels: Sequence[str | None], start: str, end: str | None
    ) -> list[Transition]:
        """Return the minimum-cost transitions from ``start`` to ``end``, or to the best ending."""
        costs, backpointers = self.explore(start, labels)
        state = end or self.best_ending(costs)
        transitions = []
        for predecessors in reversed(backpointers):
            state, transition = predecessors[state]
            transitions.append(transition)
        return transitions[::-1]

    def transfer_costs(self, labels: Sequence[str | None]) -> list[float]:
        """Return the state-to-state minimum cost matrix for the turns, in row-major order."""
        costs_by_start = [self.explore(start, labels)[0] for start in self.states]
        return [
            costs.get(end, math.inf) for costs in costs_by_start for end in self.states
        ]

    def boundary_states(self, cost_matrices: Sequence[Sequence[float]]) -> list[str]:
        """Return the states before, between and after segments on the minimum-cost path."""
        num_states = len(self.states)
        costs, backpointers = [
            0 if state == START_STATE else math.inf for state in self.states
        ], []
        for matrix in cost_matrices:
            best = [
                min(
                    (costs[start] + matrix[start * num_states + end], start)
                    for start in range(num_states)
                )
                for end in range(num_states)
            ]
            costs, predecessors = zip(*best)
            backpointers.append(predecessors)
        path = [self.states.index(self.best_ending(dict(zip(self.states, costs))))]
        for predecessors in reversed(backpointers):
            path.append(predecessors[path[-1]])
        return [self.states[index] for index in reversed(path)]

    def _shortest_routes(self, start: str) -> dict[str, tuple[str, ...]]:
        """Return the shortest non-empty path from ``start`` to each reachable role."""
        paths, frontier = {}, [(start, ())]
        for state, path in frontier:
            for role in self.rules.legal_turns[state]:
                if role not in paths:
                    paths[role] = (*path, role)
                    frontier.append((role, paths[role]))
        return paths

    def _moves_from(self, state: str, label: str | None) -> list[Transition]:
        rules = self.rules
        transitions = [
            Transition((len(path) - 1) * rules.insert_cost, role, False, path[:-1])
            for role, path in self._routes[state].items()
        ]
        if state != START_STATE:
            transitions.append(Transition(rules.merge_cost, state, True, ()))
        return [
            (
                transition
                if transition.role == label
                else transition._replace(cost=transition.cost + rules.relabel_cost)
            )
            for transition in transitions
        ]

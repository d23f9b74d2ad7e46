"""State machine of valid role transitions, and minimum-cost repair of conversations.

A state is the role of the current message. Each turn is a matrix of transition costs between
states. A sequence of turns is the min-plus product of their matrices, so the same dynamic program
handles both single turns and whole chunks of a long conversation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

# The state before the first message and after the last.
OUTSIDE = ""
# Maps each role to the roles that may follow it.
ALLOWED_TRANSITIONS = {
    OUTSIDE: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", OUTSIDE),
    "tool": ("assistant",),
}
STATES = tuple(ALLOWED_TRANSITIONS)
# Common aliases for the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}


class RepairAction(NamedTuple):
    """How a turn is added: ``merged`` into the current message or after empty ``inserted`` ones."""

    cost: float
    merged: bool = False
    inserted: tuple[str, ...] = ()


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation. Assigning a role to a turn with no known role is free."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0

    @cached_property
    def moves(self) -> dict[str | None, list[list[RepairAction]]]:
        """The cheapest action for each role and pair of states. Role ``OUTSIDE`` marks the end."""
        return {
            role: [
                [self._move(role, source, target) for target in STATES]
                for source in STATES
            ]
            for role in (*STATES, None)
        }

    @cached_property
    def matrices(self) -> dict[str | None, np.ndarray]:
        return {
            role: np.array([[action.cost for action in row] for row in actions])
            for role, actions in self.moves.items()
        }

    def _move(self, role: str | None, source: str, target: str) -> RepairAction:
        if (role == OUTSIDE) != (target == OUTSIDE):
            return RepairAction(math.inf)
        relabel_cost = 0.0 if role in (target, None) else self.relabel
        options = (
            [RepairAction(relabel_cost + self.merge, merged=True)]
            if source == target
            else []
        )
        if (fillers := _find_filler_roles(source, target)) is not None:
            options.append(
                RepairAction(
                    relabel_cost + self.insert * len(fillers), inserted=fillers
                )
            )
        return min(
            options, key=lambda action: action.cost, default=RepairAction(math.inf)
        )


def normalize_role(name: str | None) -> str | None:
    """Return the canonical role, ignoring case and surrounding whitespace, or None if unknown."""
    name = (name or "").strip().lower()
    return name if name and name in STATES else ROLE_ALIASES.get(name)


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum total cost of all steps for every pair of start and end states."""
    return reduce(lambda a, b: (a[:, :, None] + b[None]).min(axis=1), matrices)


def min_cost_path(
    matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> list[int]:
    """Return a minimum-cost state sequence from ``start_state`` to ``end_state``, inclusive."""
    min_costs = np.where(np.arange(len(STATES)) == start_state, 0.0, math.inf)
    backpointers = []
    for matrix in matrices:
        path_costs = min_costs[:, None] + matrix
        backpointers.append(path_costs.argmin(axis=0))
        min_costs = path_costs.min(axis=0)
    states = [end_state]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]


def _find_filler_roles(source: str, target: str) -> tuple[str, ...] | None:
    """Return the fewest roles to insert between two states, or None if no valid path exists."""
    paths = [(source,)]
    for path in paths:
        if target in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, role)
            for role in ALLOWED_TRANSITIONS[path[-1]]
            if role not in (*path, OUTSIDE)
        ]
    return None

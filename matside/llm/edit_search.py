"""Find the minimum-cost edits that make a conversation's roles alternate, using iterative-deepening A* (IDA*).

A conversation is well-formed if it is empty, or is an optional system message followed by user/assistant pairs. A
four-state automaton validates this. The search runs the automaton over a list of *steps*, each of which has a few
*transitions* from every state. A step is either one message or a segment of messages collapsed by an earlier search.

A path is encoded as an *edit script* of D, I, K and R for Delete, Insert, Keep and Rerole. I and R are followed by u or
a for the role they assign. The state determines that role, so it never affects the sort order of two scripts.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

KEEP_COST = 0
REROLE_COST = 3
INSERT_COST = 3
DELETE_COST = 4
# Additional penalty for retaining a truncated message.
TRUNCATED_COST = 3

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Each message is encoded as one character: s (system), u (user), a (assistant) or o (other), in uppercase if the
# message is truncated. A message that must be deleted is encoded as x.
OTHER_ROLE, DISCARDED = "o", "x"


class Transition(NamedTuple):
    """A state transition. Within a step, transitions are sorted and no ``script`` is a prefix of another."""

    source: int
    script: str
    cost: int
    target: int


Step = Sequence[Transition]

# The insertions needed to complete a conversation from each state, and their cost.
FINAL_EDITS = {
    START: ("", 0),
    AFTER_SYSTEM: ("IuIa", 2 * INSERT_COST),
    AFTER_USER: ("Ia", INSERT_COST),
    AFTER_ASSISTANT: ("", 0),
}


def _next_speaker(state: int) -> tuple[str, int]:
    return ("a", AFTER_ASSISTANT) if state == AFTER_USER else ("u", AFTER_USER)


def _message_transitions(symbol: str) -> Iterator[Transition]:
    """Yield the transitions for one message: delete it, or keep or rerole it after an optional insert.

    No other edit can be in the result: two consecutive inserts are redundant, and ``DI`` sorts before the equivalent
    ``ID``.
    """
    for source in STATES:
        yield Transition(source, "D", DELETE_COST, source)
        if symbol == DISCARDED:
            continue
        inserted_role, after_insert = _next_speaker(source)
        for prefix, state in (("", source), (f"I{inserted_role}", after_insert)):
            speaker, target = _next_speaker(state)
            cost = bool(prefix) * INSERT_COST + symbol.isupper() * TRUNCATED_COST
            yield Transition(source, f"{prefix}R{speaker}", cost + REROLE_COST, target)
            if symbol.lower() == speaker:
                yield Transition(source, f"{prefix}K", cost + KEEP_COST, target)
            elif symbol.lower() == "s" and state == START:
                yield Transition(source, "K", cost + KEEP_COST, AFTER_SYSTEM)


_MESSAGE_STEPS = {
    symbol: sorted(_message_transitions(symbol)) for symbol in "suaoSUAOx"
}


def parse_steps(text: str) -> list[Step]:
    """Parse whitespace-separated steps, each either a message symbol or a JSON list of transitions."""
    return [
        _MESSAGE_STEPS.get(step)
        or [Transition(**fields) for fields in json.loads(step)]
        for step in text.split()
    ]


class EditSearch:
    """IDA* search for paths through ``steps`` that end with one of the ``final_edits``."""

    def __init__(
        self,
        steps: Sequence[Step],
        final_edits: Mapping[int, tuple[str, int]] = FINAL_EDITS,
    ):
        steps = [
            *steps,
            [
                Transition(state, script, cost, state)
                for state, (script, cost) in final_edits.items()
            ],
        ]
        self.moves = [
            [[move for move in step if move.source == state] for state in STATES]
            for step in steps
        ]
        # Transposition table: a lower bound on the remaining cost for each step and state. It starts as the sum of the
        # cheapest transitions and is raised when the search fails, so no state is expanded twice with the same budget.
        self.at_least = [[0] * len(STATES)]
        for step in reversed(steps):
            self.at_least.append(
                [self.at_least[-1][0] + min(move.cost for move in step)] * len(STATES)
            )
        self.at_least.reverse()

    def _descend(
        self, step_index: int, state: int, budget: int
    ) -> list[Transition] | None:
        """Return the first complete path within ``budget`` in reverse order, or None if there is none."""
        if step_index == len(self.moves):
            return []
        min_cost = math.inf
        next_bounds = self.at_least[step_index + 1]
        for move in self.moves[step_index][state]:
            if move.cost + next_bounds[move.target] <= budget:
                path = self._descend(step_index + 1, move.target, budget - move.cost)
                if path is not None:
                    path.append(move)
                    return path
            min_cost = min(min_cost, move.cost + next_bounds[move.target])
        self.at_least[step_index][state] = min_cost
        return None

    def cheapest(self, source: int = START) -> Transition | None:
        """Return the minimum-cost path from ``source`` as a single transition, or None if there is no path.

        Ties go to the script that sorts first in ASCII order.
        """
        while (bound := self.at_least[0][source]) < math.inf:
            if path := self._descend(0, source, bound):
                return Transition(
                    source,
                    "".join(move.script for move in reversed(path)),
                    bound,
                    path[0].target,
                )
        return None


def crossings(steps: Sequence[Step]) -> Step:
    """Collapse ``steps`` into one step whose transitions are the minimum-cost paths between each pair of states."""
    searches = [EditSearch(steps, {target: ("", 0)}) for target in STATES]
    return sorted(
        filter(
            None, (search.cheapest(source) for search in searches for source in STATES)
        )
    )

"""Find the minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

Each turn is reduced to a symbol: its role's initial and its fault. Each symbol has a min-plus
matrix of minimum state transition costs, so a run of n identical symbols is processed by binary
exponentiation of that matrix. Matrix powers and the optimal edits within them are memoized.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from math import inf
from operator import add

# States: no turns yet, or the role of the last retained turn.
STATES = EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Maps each state to the next expected role and the resulting state.
EXPECTED_TRANSITIONS = dict.fromkeys(STATES, ("user", AFTER_USER)) | {
    AFTER_USER: ("assistant", AFTER_ASSISTANT)
}
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

Symbol = tuple[str, str | None]
Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]
_IDENTITY_MATRIX = tuple(
    tuple(0 if source == target else inf for target in STATES) for source in STATES
)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert <= 0:
            raise ValueError(
                "an insertion must cost something, or a repair need never end"
            )


def to_symbol(role: str, fault: str | None) -> Symbol:
    """Reduce a turn to its symbol. Turns that must be deleted share one symbol regardless of role."""
    if fault in (BLANK, DUPLICATE):
        return "?", BLANK
    return role[0] if role.startswith(("s", "u", "a")) else "?", fault


def applied(matrix: Matrix, remaining_costs: Vector) -> Vector:
    """Return the min-plus matrix-vector product: each state's minimum transition plus remaining cost."""
    return tuple([min(map(add, row, remaining_costs)) for row in matrix])


def _min_plus_product(first: Matrix, second: Matrix) -> Matrix:
    return tuple(zip(*(applied(first, column) for column in zip(*second))))


def _power_of_two_blocks(symbols: Iterable[Symbol]) -> Iterator[tuple[Symbol, int]]:
    """Split each run of identical symbols into (symbol, level) blocks of length 2 ** level."""
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        yield from (
            (symbol, level)
            for level in range(length.bit_length())
            if length >> level & 1
        )


class EditPlanner:
    """Finds minimum-cost Delete, Insert, Keep and Rerole edits, breaking ties alphabetically."""

    def __init__(self, costs: EditCosts = EditCosts()) -> None:
        self.costs = costs
        # The insertions needed to complete a conversation from each state, and their cost.
        self.closing = "", "II", "I", ""
        self.closing_costs = tuple(costs.insert * len(edits) for edits in self.closing)
        self._powers: dict[tuple, Matrix] = {}
        self._choices: dict[tuple, tuple[str, int, int]] = {}

    def _ways(self, symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
        """Yield each possible transition for one turn as (edits, next state, cost).

        Two insertions cover every state reachable by insertion, so a third is never optimal.
        """
        (initial, fault), costs = symbol, self.costs
        for insertions in ("", "I", "II"):
            base_cost, (expected_role, next_state) = (
                costs.insert * len(insertions),
                EXPECTED_TRANSITIONS[state],
            )
            yield f"{insertions}D", state, base_cost + costs.delete
            if fault != BLANK:
                base_cost += costs.truncated * (fault == TRUNCATED)
                if initial == expected_role[0] or (initial, state) == ("s", EMPTY):
                    yield f"{insertions}K", (
                        AFTER_SYSTEM if initial == "s" else next_state
                    ), base_cost
                yield f"{insertions}R", next_state, base_cost + costs.rerole
            state = next_state

    def _power(self, symbol: Symbol, level: int) -> Matrix:
        """Return the minimum state-to-state cost matrix for 2 ** level repetitions of ``symbol``."""
        if (symbol, level) not in self._powers:
            if level:
                power = _min_plus_product(*[self._power(symbol, level - 1)] * 2)
            else:
                power = [[inf for _ in STATES] for _ in STATES]
                for state in STATES:
                    for _, next_state, cost in self._ways(symbol, state):
                        power[state][next_state] = min(power[state][next_state], cost)
            self._powers[symbol, level] = power
        return self._powers[symbol, level]

    def _unrolled(
        self, symbol: Symbol, level: int, state: int, remaining_costs: Vector
    ) -> tuple:
        """Return the optimal (edits, end state, cost) for a block by recursively halving it."""
        min_cost = min(
            remaining_costs
        )  # Only relative costs matter, which keeps the cache small
        cache_key = symbol, level, state, *[cost - min_cost for cost in remaining_costs]
        if cache_key not in self._choices:
            if level:
                midpoint_costs = applied(
                    self._power(symbol, level - 1), remaining_costs
                )
                left_edits, state, left_cost = self._unrolled(
                    symbol, level - 1, state, midpoint_costs
                )
                right_edits, state, right_cost = self._unrolled(
                    symbol, level - 1, state, remaining_costs
                )
                self._choices[cache_key] = (
                    left_edits + right_edits,
                    state,
                    left_cost + right_cost,
                )
            else:
                transitions = self._ways(symbol, state)
                self._choices[cache_key] = min(
                    transitions, key=lambda t: (t[2] + remaining_costs[t[1]], t[0])
                )
        return self._choices[cache_key]

    def crossing(self, symbols: Sequence[Symbol]) -> Matrix:
        """Return the minimum state-to-state cost matrix for a sequence of turns."""
        return reduce(
            _min_plus_product,
            (self._power(*block) for block in _power_of_two_blocks(symbols)),
            _IDENTITY_MATRIX,
        )

    def edits(
        self, symbols: Sequence[Symbol], state: int, remaining_costs: Vector
    ) -> tuple[str, int, int]:
        """Find the optimal edits for these turns from ``state``, given each end state's remaining cost.

        Returns the edits as a string of initials, the end state and the cost of the edits.
        """
        pending = []
        for block in reversed(list(_power_of_two_blocks(symbols))):
            pending.append((block, remaining_costs))
            remaining_costs = applied(self._power(*block), remaining_costs)
        edit_script, total_cost = [], 0
        for block, remaining_costs in reversed(pending):
            edits, state, cost = self._unrolled(*block, state, remaining_costs)
            edit_script.append(edits)
            total_cost += cost
        return "".join(edit_script), state, total_cost

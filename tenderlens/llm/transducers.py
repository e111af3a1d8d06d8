"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition to `state` that emits `output`."""

    state: Hashable
    output: Hashable
    weight: float = 1.0


class Transducer:
    """A transducer defined by a start state, arcs per (state, symbol), and final state weights.

    Arcs are computed lazily and cached, so a composition stores only the states it visits.
    """

    def __init__(
        self,
        start: Hashable,
        arcs: Callable[[Hashable, Hashable], Iterable[Arc]],
        end_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ):
        self.start = start
        self.arcs = arcs
        self.end_weight = end_weight
        self._table: dict[tuple, list[Arc]] = {}

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into `other`."""

        def arcs(state: tuple, symbol: Hashable) -> Iterable[Arc]:
            for first in self.arcs(state[0], symbol):
                for second in other.arcs(state[1], first.output):
                    weight = first.weight * second.weight
                    yield Arc((first.state, second.state), second.output, weight)

        def end_weight(state: tuple) -> float:
            return self.end_weight(state[0]) * other.end_weight(state[1])

        return Transducer((self.start, other.start), arcs, end_weight)

    def weigh(self, symbols: Iterable[Hashable]) -> float:
        """Compute the total weight of all paths that consume `symbols`, in linear time."""
        state_weights = {self.start: 1.0}
        for symbol in symbols:
            prev_weights, state_weights = state_weights, defaultdict(float)
            for state, weight in prev_weights.items():
                if (arcs := self._table.get((state, symbol))) is None:
                    arcs = self._table[state, symbol] = list(self.arcs(state, symbol))
                for arc in arcs:
                    state_weights[arc.state] += weight * arc.weight
        return sum(
            weight * self.end_weight(state) for state, weight in state_weights.items()
        )

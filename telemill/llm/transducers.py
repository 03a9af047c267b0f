"""Deterministic weighted finite-state transducers with multiplicative weights."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import NamedTuple


class Arc(NamedTuple):
    state: Hashable
    output: str
    weight: float = 1.0


class Transducer(NamedTuple):
    """A start state and a transition function, `step`, that maps a state and symbol to an arc."""

    start: Hashable
    step: Callable[[Hashable, str], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this transducer's output into `other`."""

        def step(states: tuple[Hashable, Hashable], symbol: str) -> Arc:
            inner = self.step(states[0], symbol)
            outer = other.step(states[1], inner.output)
            return Arc(
                (inner.state, outer.state), outer.output, inner.weight * outer.weight
            )

        return Transducer((self.start, other.start), step)

    def tabulate(self, alphabet: Iterable[str]) -> ArcTable:
        """Build the transition table for all reachable states. The start state has id 0."""
        alphabet = list(alphabet)
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        for state in states:
            arcs = {symbol: self.step(state, symbol) for symbol in alphabet}
            for arc in arcs.values():
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            table.append(
                {
                    symbol: (state_ids[arc.state], *arc[1:])
                    for symbol, arc in arcs.items()
                }
            )
        return table


ArcTable = list[dict[str, tuple[int, str, float]]]


def transduce(table: ArcTable, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
    """Run the transducer over `symbols`, yielding the output and weight of each arc taken."""
    state = 0
    for symbol in symbols:
        state, output, weight = table[state][symbol]
        yield output, weight

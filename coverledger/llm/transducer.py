"""Deterministic weighted finite-state transducers over integer symbols."""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np

Arc = tuple[Hashable, int, float]
"""A transition's next state, output symbol and weight."""


@dataclass(frozen=True)
class Transducer:
    """Transition tables indexed by state and input symbol. State 0 is the initial state."""

    following: np.ndarray
    written: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        transition: Callable[[Hashable, int], Arc],
        initial_state: Hashable,
        num_symbols: int,
    ) -> Self:
        """Tabulate a transition function for all states reachable from ``initial_state``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        table = []
        for state in states:
            arcs = [transition(state, symbol) for symbol in range(num_symbols)]
            for next_state, _, _ in arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            table.append(
                [
                    (state_ids[next_state], out, weight)
                    for next_state, out, weight in arcs
                ]
            )
        next_states, outputs, weights = np.moveaxis(np.array(table, float), 2, 0)
        return cls(
            next_states.astype(np.int32), outputs.astype(np.int8), weights.copy()
        )

    def then(self, other: Self) -> Self:
        """Compose with ``other``, which consumes this transducer's output. Weights multiply."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            first_arc = states[0], symbol
            second_arc = states[1], self.written[first_arc]
            return (
                (self.following[first_arc], other.following[second_arc]),
                other.written[second_arc],
                self.weights[first_arc] * other.weights[second_arc],
            )

        return self.of(transition, (0, 0), self.following.shape[1])

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and weight for each input symbol."""
        next_states = self.following.tolist()
        path = accumulate(
            symbols.tolist(),
            lambda state, symbol: next_states[state][symbol],
            initial=0,
        )
        arcs = np.fromiter(path, np.int32, len(symbols)), symbols
        return self.written[arcs], self.weights[arcs]

"""Deterministic weighted transducers and their composition.

Each arc stores the *names* of its weights, and a path's weight is the sum of their values. This allows the names to
be counted in a single pass over a text and the values to be learned afterwards.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

import numpy as np

Arc = tuple[Hashable, int, tuple[str, ...]]


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``step`` maps a state and input symbol to the next state, output symbol and arc weights."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which takes this transducer's output as its input."""

        def step(states: tuple, symbol: int) -> Arc:
            first_state, intermediate, first_weights = self.step(states[0], symbol)
            second_state, output, second_weights = other.step(states[1], intermediate)
            return (first_state, second_state), output, first_weights + second_weights

        return Transducer((self.start, other.start), step)

    def compiled(self, n_symbols: int, weight_names: Sequence[str]) -> "ArcTable":
        """Compile the arcs of all reachable states into a transition table. The start state is 0."""
        states, targets, counts = [self.start], [], []
        for state in states:
            for symbol in range(n_symbols):
                target, _, weights = self.step(state, symbol)
                if target not in states:
                    states.append(target)
                targets.append(states.index(target))
                counts.append([weights.count(name) for name in weight_names])
        return ArcTable(n_symbols, targets, np.array(counts, np.int32))


@dataclass(frozen=True)
class ArcTable:
    """Transition table of each arc's target state and weight counts, indexed by ``state * n_symbols + symbol``."""

    n_symbols: int
    targets: list[int]
    counts: np.ndarray

    def path_counts(self, symbols: np.ndarray) -> np.ndarray:
        """Count the occurrences of each weight on the path that consumes ``symbols`` from the start state."""
        state, arcs = 0, []
        for symbol in symbols.tolist():
            arcs.append(state * self.n_symbols + symbol)
            state = self.targets[arcs[-1]]
        return self.counts[arcs].sum(axis=0)

"""Probabilistic automata inferred from example strings by state merging.

Implements ALERGIA (Carrasco and Oncina, 1994): build a prefix tree from the examples, then merge
states whose suffix distributions don't differ significantly under the Hoeffding bound.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

END_SYMBOL = "$"
# Character classes that a string format typically allows or excludes as a whole.
SYMBOL_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *"+/_.=-",
    END_SYMBOL,
)
SYMBOLS = "".join(SYMBOL_CLASSES)

# Weight of the global symbol frequency prior, in pseudocounts per state.
_PRIOR_WEIGHT = 4


@dataclass(frozen=True)
class Automaton:
    """Transition table mapping each state and symbol to ``(next_state, log_probability)``.

    The initial state is 0.
    """

    moves: list[dict[str, tuple[int, float]]]

    def log_likelihood(self, text: str) -> float:
        state, total = 0, 0.0
        for symbol in text + END_SYMBOL:
            state, log_probability = self.moves[state][symbol]
            total += log_probability
        return total


@dataclass(eq=False)
class _State:
    """A prefix tree node, represented by the remaining suffixes of the examples that reach it.

    Child nodes are built lazily for compatibility tests, since most subtrees never branch.
    """

    rests: list[str] = field(default_factory=list)
    counts: Counter = field(default_factory=Counter)
    children: dict[str, _State] | None = None

    def add(self, suffix: str) -> None:
        state = self
        for position, symbol in enumerate(suffix):
            state.counts[symbol] += 1
            if state.children is None:
                state.rests.append(suffix[position:])
                return
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]

    def successors(self) -> dict[str, _State]:
        if self.children is not None:
            return self.children
        expanded = _State(children={})
        for suffix in self.rests:
            expanded.add(suffix)
        return expanded.children


def infer_automaton(
    examples: Iterable[str], significance: float = 0.01, min_visits: int = 8
) -> Automaton:
    """Infer a probabilistic automaton from example strings over the alphabet ``SYMBOLS``.

    A lower ``significance`` merges more states. States reached by fewer than ``min_visits``
    examples can't be tested. Transitions to those states, and on unseen symbols, go to a single
    fallback state that uses the global symbol frequencies.
    """
    root = _State(children={})
    global_counts = Counter()
    for example in examples:
        root.add(example + END_SYMBOL)
        global_counts.update(example + END_SYMBOL)

    state_ids = {root: 0}
    while frontier := list(_iter_frontier(state_ids, min_visits)):
        parent, symbol, candidate = max(
            frontier, key=lambda edge: edge[2].counts.total()
        )
        compatible_states = [
            state
            for state in state_ids
            if _are_compatible(state, candidate, significance, min_visits)
        ]
        if compatible_states:
            target = parent.children[symbol] = max(
                compatible_states, key=lambda state: _log_likelihood(state, candidate)
            )
            for suffix in candidate.rests:
                target.add(suffix)
        else:
            candidate.children, candidate.rests = candidate.successors(), []
            state_ids[candidate] = len(state_ids)
    return _build_smoothed_automaton(state_ids, global_counts)


def _iter_frontier(
    state_ids: dict[_State, int], min_visits: int
) -> Iterator[tuple[_State, str, _State]]:
    for parent in state_ids:
        for symbol, state in parent.children.items():
            if state not in state_ids and state.counts.total() >= min_visits:
                yield parent, symbol, state


def _are_compatible(
    target: _State, candidate: _State, significance: float, min_visits: int
) -> bool:
    """Check that symbol and class frequencies agree within the Hoeffding bound.

    The test covers the two states and each pair of descendants reached by the same symbols.
    """
    pairs = [(target, candidate)]
    while pairs:
        left, right = pairs.pop()
        n, m = left.counts.total(), right.counts.total()
        if min(n, m) < min_visits:
            continue
        hoeffding_bound = math.sqrt(math.log(2 / significance) * (1 / n + 1 / m) / 2)
        for symbols in SYMBOL_CLASSES:
            freq_diffs = [
                left.counts.get(s, 0) / n - right.counts.get(s, 0) / m for s in symbols
            ]
            if max(abs(sum(freq_diffs)), *map(abs, freq_diffs)) > hoeffding_bound:
                return False
        left_children, right_children = left.successors(), right.successors()
        pairs += [
            (left_children[s], right_children[s])
            for s in right_children
            if s in left_children
        ]
    return True


def _log_likelihood(target: _State, candidate: _State) -> float:
    """Return the log likelihood of the outgoing symbols of ``candidate`` under ``target``."""
    total = target.counts.total() + 1
    pseudocount = 1 / len(SYMBOLS)
    return sum(
        n * math.log((target.counts[s] + pseudocount) / total)
        for s, n in candidate.counts.items()
    )


def _build_smoothed_automaton(
    state_ids: dict[_State, int], global_counts: Counter
) -> Automaton:
    prior = {}
    for symbols in SYMBOL_CLASSES:
        smoothed_count = sum(global_counts[symbol] for symbol in symbols) / len(
            symbols
        ) + 1 / len(SYMBOLS)
        prior |= dict.fromkeys(symbols, smoothed_count / (global_counts.total() + 1))

    def build_transitions(state: _State) -> dict[str, tuple[int, float]]:
        total = state.counts.total() + _PRIOR_WEIGHT
        return {
            symbol: (
                state_ids.get(state.children.get(symbol), len(state_ids)),
                math.log(
                    (state.counts[symbol] + _PRIOR_WEIGHT * prior[symbol]) / total
                ),
            )
            for symbol in SYMBOLS
        }

    return Automaton(
        [build_transitions(state) for state in (*state_ids, _State(children={}))]
    )

"""Probabilistic automata for the formats of strings, inferred by merging states.

The strings first form a prefix tree. Then, from its root on, a state is merged
into an earlier one if the two go on alike: how often strings end there and how
often each symbol follows may differ only as far as chance allows, and so on for
the states behind them. What is left is an automaton that accepts strings of any
length and gives each a likelihood.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


class _State:
    """How many strings came here, ended here and went on with each symbol."""

    __slots__ = ("count", "ends", "taken", "next")

    def __init__(self):
        self.count, self.ends, self.taken, self.next = 0, 0, {}, {}


def _prefix_tree(strings: Iterable[str]) -> _State:
    root = _State()
    for string in strings:
        state = root
        state.count += 1
        for symbol in string:
            state.taken[symbol] = state.taken.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, _State())
            state.count += 1
        state.ends += 1
    return root


def _alike(a: _State, b: _State, width: float) -> bool:
    """Whether two states, and those reached from both, could be the same by Hoeffding's bound."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        allowed = width * (a.count**-0.5 + b.count**-0.5)
        if allowed >= 1:
            continue
        if abs(a.ends / a.count - b.ends / b.count) > allowed:
            return False
        for symbol in a.next.keys() | b.next.keys():
            if abs(a.taken.get(symbol, 0) / a.count - b.taken.get(symbol, 0) / b.count) > allowed:
                return False
        pairs += [(a.next[symbol], b.next[symbol]) for symbol in a.next.keys() & b.next.keys()]
    return True


def _merge(into: _State, state: _State) -> None:
    """Add the tree below ``state`` to the automaton at ``into``."""
    pairs = [(into, state)]
    while pairs:
        into, state = pairs.pop()
        into.count += state.count
        into.ends += state.ends
        for symbol, after in state.next.items():
            into.taken[symbol] = into.taken.get(symbol, 0) + state.taken[symbol]
            if symbol in into.next:
                pairs.append((into.next[symbol], after))
            else:
                into.next[symbol] = after


class Automaton:
    """Inferred from ``strings`` over an alphabet of ``symbols``; ``chance`` is the risk of keeping equal states apart."""

    def __init__(self, strings: Iterable[str], symbols: int, chance: float = 0.01):
        width = math.sqrt(0.5 * math.log(2 / chance))
        settled = [_prefix_tree(strings)]
        places = {id(settled[0]): 0}
        while True:
            # The most used state that is not settled yet comes next.
            fringe = [(s.taken[c], -at, c) for at, s in enumerate(settled) for c, after in s.next.items() if id(after) not in places]
            if not fringe:
                break
            _, at, symbol = max(fringe)
            before = settled[-at]
            state = before.next[symbol]
            same = next((s for s in settled if _alike(s, state, width)), None)
            if same is None:
                places[id(state)] = len(settled)
                settled.append(state)
            else:
                before.next[symbol] = same
                _merge(same, state)
        # Half an occurrence more of each symbol and of the end: nothing is impossible. Unseen symbols change no state.
        self.steps = []
        for state in settled:
            total = math.log(state.count + (symbols + 1) / 2)
            follow = {c: (math.log(state.taken[c] + 0.5) - total, places[id(after)]) for c, after in state.next.items()}
            self.steps.append((follow, math.log(state.ends + 0.5) - total, math.log(0.5) - total))

    def log_likelihood(self, string: str) -> float:
        total, at = 0.0, 0
        for symbol in string:
            follow, _, unseen = self.steps[at]
            gain, at = follow.get(symbol, (unseen, at))
            total += gain
        return total + self.steps[at][1]

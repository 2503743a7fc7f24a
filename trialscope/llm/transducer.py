"""Minimal acyclic transducers that give each word of a sorted list its place in it.

States with equal continuations are one state (Daciuk, Mihov, Watson, Watson: "Incremental
Construction of Minimal Acyclic Finite-State Automata", 2000), so common beginnings and endings
are stored once. Every arc knows how many words of its state sort before it; the sum of these
along a word's path is the word's place.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

END = b"\0"  # closes every word, so no word may hold it


class Transducer(NamedTuple):
    """Arcs in ascending order of state and byte; the last state is where words begin."""

    arcs: np.ndarray    # 256 * state + byte
    target: np.ndarray
    before: np.ndarray  # words of the state that sort before this arc

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Place of each word ``data[start:end]`` in the list, from 0, and -1 for words outside it."""
        found = np.full(len(starts), -1, np.int64)
        alive, place = np.arange(len(starts)), np.zeros(len(starts), np.int64)
        state, at = np.full(len(starts), self.arcs[-1] >> 8), starts.astype(np.int64)
        data = np.append(data, np.uint8(0))
        while len(alive):
            ended = at == ends[alive]
            wanted = 256 * state + np.where(ended, 0, data[at])
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            known = self.arcs[arc] == wanted
            place = place + self.before[arc]
            found[alive[known & ended]] = place[known & ended]
            on = known & ~ended
            alive, place, state, at = alive[on], place[on], self.target[arc[on]], at[on] + 1
        return found


def minimal_transducer(words: Iterable[bytes]) -> Transducer:
    """The transducer of distinct ``words`` in ascending order; there must be at least one."""
    states: dict[tuple, int] = {}
    sizes: list[int] = []
    path: list[list[tuple[int, int]]] = [[]]  # arcs of the states along the last word
    last = b""

    def settle(depth: int) -> None:
        """Close all states of the last word below ``depth``; equal ones become one."""
        while len(path) > depth + 1:
            arcs = tuple(path.pop())
            state = states.setdefault(arcs, len(states))
            if state == len(sizes):
                sizes.append(sum(sizes[target] for _, target in arcs) or 1)
            path[-1].append((last[len(path) - 1], state))

    for word in words:
        word += END
        shared = next(k for k, byte in enumerate(word) if last[k:k + 1] != word[k:k + 1])
        settle(shared)
        path += [[] for _ in word[shared:]]
        last = word
    settle(0)
    states[tuple(path[0])] = len(states)
    rows = []
    for arcs, state in states.items():
        before = 0
        for byte, target in arcs:
            rows.append((256 * state + byte, target, before))
            before += sizes[target]
    return Transducer(*np.array(rows, np.int64).T.copy())

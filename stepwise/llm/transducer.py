"""A vocabulary as a minimal acyclic transducer: it reads a term byte by byte and puts out its ordinal.

Terms that end alike share states. Every edge carries the number of terms that sort
before those behind it, so the sum along a term's path is the term's place in the sorted
vocabulary. All words of a block of text walk through the transducer side by side.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    """Edges sorted by state and byte, with their target state and output."""

    edges: np.ndarray  # state * 256 + byte
    targets: np.ndarray
    outputs: np.ndarray
    final: np.ndarray  # by state: a term ends here
    start: int

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places of the terms at the given byte ranges, from 0; -1 where it is no term."""
        found = np.full(len(starts), -1, dtype=np.int64)
        if not len(self.edges):
            return found
        which = np.arange(len(starts))
        state = np.full(len(starts), self.start, dtype=np.int64)
        total = np.zeros(len(starts), dtype=np.int64)
        at = starts
        while len(which):
            wanted = state * 256 + data[at]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            known = self.edges[edge] == wanted
            which, edge, at, total = which[known], edge[known], at[known] + 1, total[known] + self.outputs[edge[known]]
            state = self.targets[edge]
            over = at == ends[which]
            ended = over & self.final[state]
            found[which[ended]] = total[ended]
            which, state, total, at = which[~over], state[~over], total[~over], at[~over]
        return found


def build_transducer(terms: Iterable[bytes]) -> Transducer:
    """The smallest transducer of distinct, non-empty terms given in ascending order.

    Only the states along the last term are open. As soon as the next term leaves that
    path, the states behind the fork are complete, and each is replaced by an equal
    earlier one if there is any.
    """
    numbers: dict[tuple, int] = {}  # a state's ending flag and edges -> its number
    sizes: list[int] = []  # terms that end in or behind each state
    path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth:
            ends, edges = path.pop()
            key = (ends[0], *edges)
            state = numbers.setdefault(key, len(sizes))
            if state == len(sizes):
                sizes.append(ends[0] + sum(sizes[target] for _, target in edges))
            if path:
                path[-1][1].append((last[len(path) - 1], state))

    for term in terms:
        shared = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
        close(shared + 1)
        path += [([False], []) for _ in range(len(term) - shared)]
        path[-1][0][0] = True
        last = term
    close(0)

    rows = []
    for (ends, *edges), state in numbers.items():
        smaller = int(ends)
        for byte, target in edges:
            rows.append((state * 256 + byte, target, smaller))
            smaller += sizes[target]
    edges, targets, outputs = np.array(rows, dtype=np.int64).reshape(-1, 3).T.copy()
    final = np.array([ends for ends, *_ in numbers], dtype=bool)
    return Transducer(edges, targets.astype(np.int32), outputs.astype(np.int32), final, len(sizes) - 1)

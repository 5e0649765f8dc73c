"""A memory-mapped word list with token ids: a minimal acyclic automaton.

Words share their beginnings and, because equal states are merged, their endings
too. Every edge carries the number of words that sort before it in its state; the
sum along a word's path is the word's rank, and the rank leads to its ids. The
file can be mapped by all processes of a machine at once.
"""

from __future__ import annotations

import mmap
import struct
from collections.abc import Iterable, Sequence

import numpy as np


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """The automaton of (word, ids) pairs as bytes; words must be unique and not empty."""
    entries = sorted(entries)
    registry: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    below: list[int] = []  # words that can be read from a state

    def settle(final: bool, edges: list[tuple[int, int]]) -> int:
        """The number of the one state that has these edges."""
        key = (final, tuple(edges))
        if key not in registry:
            registry[key] = len(states)
            states.append(key)
            below.append(final + sum(below[target] for _, target in edges))
        return registry[key]

    # The states on the path of the newest word are open; those it has left are settled.
    path: list[tuple[list, list]] = [([False], [])]
    last = b""
    for word, _ in entries:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close_path(path, last, shared, settle)
        path.extend(([False], []) for _ in range(shared, len(word)))
        path[-1][0][0] = True
        last = word
    close_path(path, last, 0, settle)
    root = settle(path[0][0][0], path[0][1])

    first, labels, targets, before = [0], bytearray(), [], []
    for final, edges in states:
        rank = int(final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            before.append(rank)
            rank += below[target]
        first.append(len(labels))
    ends = np.cumsum([0] + [len(ids) for _, ids in entries])
    parts = [np.array(first, "<u4"), np.array(targets, "<u4"), np.array(before, "<u4"), ends.astype("<u4"),
             np.array([i for _, ids in entries for i in ids], "<u4"),
             np.array([final for final, _ in states], "u1"), np.frombuffer(bytes(labels), "u1")]
    return struct.pack("<8Q", root, *map(len, parts)) + b"".join(p.tobytes() for p in parts)


def close_path(path: list, word: bytes, keep: int, settle) -> None:
    """Settle the open states of ``word`` below depth ``keep`` and link each to the one above."""
    for depth in range(len(path) - 1, keep, -1):
        final, edges = path.pop()
        path[-1][1].append((word[depth - 1], settle(final[0], edges)))


class Lexicon:
    """Read access to a compiled lexicon file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, *sizes = struct.unpack_from("<8Q", self.data)
        views, at = [], 64
        for size, kind in zip(sizes, ("<u4",) * 5 + ("u1",) * 2):
            views.append(np.frombuffer(self.data, kind, size, at))
            at += size * np.dtype(kind).itemsize
        # Memory views give single numbers faster than arrays do.
        self.first, self.targets, self.before, self.ends = (memoryview(v) for v in views[:4])
        self.ids, self.final = views[4], memoryview(views[5])
        self.labels_at = at - sizes[-1]

    def find(self, word: bytes) -> bytes | None:
        """The ids of a word as little-endian 32-bit numbers, or None if it isn't listed."""
        state, rank, at, search = self.root, 0, self.labels_at, self.data.find
        for i in range(len(word)):
            edge = search(word[i:i + 1], at + self.first[state], at + self.first[state + 1]) - at
            if edge < 0:
                return None
            rank += self.before[edge]
            state = self.targets[edge]
        if not self.final[state]:
            return None
        return self.ids[self.ends[rank]:self.ends[rank + 1]].tobytes()

"""Suffix trees over sequences of small integers, for longest common extensions.

The tree is built in one pass by Ukkonen's algorithm.  A tour of the tree then
gives the suffixes in order, and between neighbours the depth of the lowest
node that the tour passes, their lowest common ancestor.  Minima over spans of
powers of two answer the same for any two suffixes in constant time.
"""

from __future__ import annotations

import numpy as np

END = -1  # closes every sequence and is smaller than its symbols


class SuffixTree:
    """The suffix tree of ``symbols`` (integers from 0 on)."""

    def __init__(self, symbols: list[int]):
        self.symbols = [*symbols, END]
        self.starts, self.ends = [0], [0]           # of the edge that leads to each node
        self.children: list[dict[int, int] | None] = [{}]  # None for a leaf
        self.suffixes = [-1]                        # where a leaf's suffix starts
        self._build()

    def _node(self, start: int, end: int, suffix: int) -> int:
        self.starts.append(start)
        self.ends.append(end)
        self.children.append({} if suffix < 0 else None)
        self.suffixes.append(suffix)
        return len(self.starts) - 1

    def _build(self) -> None:
        """Add one symbol at a time; ``node``, ``edge`` and ``length`` say where the longest repeated suffix ends."""
        symbols, starts, ends, children = self.symbols, self.starts, self.ends, self.children
        links: dict[int, int] = {}
        node = edge = length = suffix = 0
        for at, symbol in enumerate(symbols):
            unlinked = 0
            while suffix <= at:
                if not length:
                    edge = at
                child = children[node].get(symbols[edge])
                if child is None:
                    children[node][symbols[edge]] = self._node(at, len(symbols), suffix)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    span = ends[child] - starts[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if symbols[starts[child] + length] == symbol:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    middle = self._node(starts[child], starts[child] + length, -1)
                    children[node][symbols[edge]] = middle
                    starts[child] += length
                    children[middle][symbols[starts[child]]] = child
                    children[middle][symbol] = self._node(at, len(symbols), suffix)
                    if unlinked:
                        links[unlinked] = middle
                    unlinked = middle
                suffix += 1
                if node:
                    node = links.get(node, 0)
                elif length:
                    length -= 1
                    edge = suffix

    def tour(self, falling: bool = False) -> tuple[list[int], list[int]]:
        """The suffixes in order, and the depth of each one's lowest common ancestor with the one before.

        With ``falling`` larger symbols come first.  The end comes first either way.
        """
        order, shared = [], []
        starts, ends, children, suffixes = self.starts, self.ends, self.children, self.suffixes
        stack, lowest = [(0, 0, 0)], 0  # node, its depth, its parent's depth
        while stack:
            node, depth, above = stack.pop()
            lowest = min(lowest, above)
            below = children[node]
            if below is None:
                order.append(suffixes[node])
                shared.append(lowest)
                lowest = depth
                continue
            # the last pushed is visited first
            keys = sorted(below) if falling else sorted(below, reverse=True)
            if END in below:
                keys.remove(END)
                keys.append(END)
            for key in keys:
                child = below[key]
                stack.append((child, depth + ends[child] - starts[child], depth))
        return order, shared


class Extensions:
    """How far a sequence agrees with itself from any two places on."""

    def __init__(self, tree: SuffixTree):
        order, shared = tree.tour()
        self.ranks = np.empty(len(order), np.int64)
        self.ranks[order] = np.arange(len(order))
        self._minima = [np.array(shared, np.int32)]
        span = 1
        while 2 * span <= len(order):
            self._minima.append(np.minimum(self._minima[-1][:-span], self._minima[-1][span:]))
            span *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes from ``a`` and ``b``, which differ."""
        first, last = np.minimum(self.ranks[a], self.ranks[b]) + 1, np.maximum(self.ranks[a], self.ranks[b]) + 1
        level = np.frexp(last - first)[1] - 1
        found = np.empty(len(first), np.int64)
        for power in np.unique(level):
            at = np.flatnonzero(level == power)
            minima = self._minima[power]
            found[at] = np.minimum(minima[first[at]], minima[last[at] - (1 << int(power))])
        return found

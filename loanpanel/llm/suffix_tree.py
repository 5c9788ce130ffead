"""A suffix tree that tells how far two suffixes agree."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of small non-negative numbers.

    ``rank`` is each suffix's place in sorted order, a suffix before those that it begins.
    """

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        self._build([*(text + 1).tolist(), 0])  # 0 ends the text and is smaller than all else
        self._tour()

    def _build(self, text: list[int]) -> None:
        """Add the symbols one by one; nodes are numbers, and an edge belongs to its lower node."""
        width = self.width = max(text) + 1
        end = len(text)
        start, stop, link = [0], [0], [0]  # the root
        child: dict[int, int] = {}  # node * width + first symbol of the edge
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            inner = 0  # the node whose suffix link is still open
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i)
                    stop.append(end)
                    link.append(0)
                    if inner:
                        link[inner] = node
                    inner = node
                else:
                    a = start[below]
                    span = min(stop[below], i + 1) - a
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[a + length] == symbol:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = len(start)
                    start += [a, i]
                    stop += [a + length, end]
                    link += [0, 0]
                    child[key] = split
                    child[split * width + symbol] = split + 1
                    start[below] = a + length
                    child[split * width + text[a + length]] = below
                    if inner:
                        link[inner] = split
                    inner = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.edges, self.start, self.stop = child, start, stop

    def _tour(self) -> None:
        """Walk the tree in order.

        Of the Euler tour only its lowest point between two neighbouring leaves is kept: the
        depth of their lowest common ancestor.
        """
        keys = np.fromiter(self.edges.keys(), np.int64, len(self.edges))
        below = np.fromiter(self.edges.values(), np.int64, len(self.edges))
        order = np.argsort(-keys)  # the last child first, as a stack returns the last entry first
        above, below = (keys[order] // self.width).tolist(), below[order].tolist()
        children: list[list[int] | None] = [None] * len(self.start)
        for a, b in zip(above, below):
            if children[a] is None:
                children[a] = [b]
            else:
                children[a].append(b)
        start, stop, end = self.start, self.stop, self.size + 1
        leaves, lows = [], []
        stack = [(0, 0, 0)]  # node, depth above its edge, lowest depth since the last leaf
        while stack:
            node, depth, low = stack.pop()
            depth += stop[node] - start[node]
            inner = children[node]
            if inner is None:
                leaves.append(end - depth)
                lows.append(low)
            else:
                for one in inner[:-1]:
                    stack.append((one, depth, depth))
                stack.append((inner[-1], depth, low))
        self.rank = np.empty(end, dtype=np.int64)
        self.rank[leaves] = np.arange(end)
        self.lows = [np.array(lows, dtype=np.int32)]
        while 2 << len(self.lows) - 1 <= end:
            last, half = self.lows[-1], 1 << len(self.lows) - 1
            self.lows.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` (always different) have in common."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            found[at] = np.minimum(self.lows[k][low[at]], self.lows[k][high[at] - (1 << k)])
        return found

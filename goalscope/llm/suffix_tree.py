"""Suffix trees, and common extensions of two places in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of positive numbers, which gets a 0 as its end."""

    def __init__(self, symbols: list[int]):
        self.symbols = text = [*symbols, 0]
        self.size = size = len(text)
        # A node's edge spells text[start:stop]; leaves come in the order of their suffixes.
        self.start, self.stop, self.children, self.leaf = [0], [0], [{}], [-1]
        start, stop, children, leaf, link = self.start, self.stop, self.children, self.leaf, [0]
        node = edge = length = waiting = leaves = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                below = children[node].get(text[edge])
                if below is None:
                    parent = node
                else:
                    span = stop[below] - start[below]
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[start[below] + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = len(start)
                    start.append(start[below])
                    start[below] += length
                    stop.append(start[below])
                    children.append({text[start[below]]: below})
                    leaf.append(-1)
                    link.append(0)
                    children[node][text[edge]] = parent
                children[parent][symbol if parent != node else text[edge]] = len(start)
                start.append(at)
                stop.append(size)
                children.append(None)
                leaf.append(leaves)
                link.append(0)
                leaves += 1
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent if parent != node else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1

    def tour(self, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in sorted order, and the string depth where the tour turns between each and the one before.

        ``backwards`` reverses the order of symbols; the end stays the least.
        """
        order, turns = [], []
        start, stop, children, leaf = self.start, self.stop, self.children, self.leaf
        stack, turn = [(0, 0)], 0
        while stack:
            node, above = stack.pop()
            if above < turn:
                turn = above
            if children[node] is None:
                order.append(leaf[node])
                turns.append(turn)
                turn = self.size
                continue
            depth, below = above + stop[node] - start[node], children[node]
            symbols = sorted(below, reverse=not backwards)
            if backwards and not symbols[0]:
                symbols.append(symbols.pop(0))
            stack += [(below[symbol], depth) for symbol in symbols]
        return np.array(order), np.array(turns)


class CommonExtensions:
    """How far the text agrees behind two of its places: the string depth of their leaves' lowest common ancestor.

    On an Euler tour that ancestor is the shallowest turn between the leaves,
    which a table of minima over powers of two finds in constant time.
    """

    def __init__(self, order: np.ndarray, turns: np.ndarray):
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(order))
        self.minima = [turns]
        while 2 << len(self.minima) - 1 <= len(turns):
            half = 1 << len(self.minima) - 1
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For places that differ pair by pair."""
        low = np.minimum(self.rank[first], self.rank[second]) + 1
        high = np.maximum(self.rank[first], self.rank[second]) + 1
        found = np.zeros(len(low), np.int64)
        levels = np.frexp((high - low).astype(float))[1] - 1
        for level, minima in enumerate(self.minima):
            here = np.flatnonzero(levels == level)
            found[here] = np.minimum(minima[low[here]], minima[high[here] - (1 << level)])
        return found

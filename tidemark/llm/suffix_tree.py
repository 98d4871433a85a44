"""Suffix trees over sequences of small integers, and common extensions of any two positions in constant time."""

from __future__ import annotations

import numpy as np


class SuffixOrder:
    """The suffixes of a sequence in lexicographic order, read off its suffix tree.

    ``rank`` gives each suffix its place; ``shared[k]`` is how many symbols
    suffix number k shares with the one before it, the depth of the leaves'
    lowest common ancestor.
    """

    def __init__(self, symbols: list[int]):
        """``symbols`` are above 0; a closing 0 that is smaller than all is added."""
        self.size = len(symbols) + 1
        self._build([*symbols, 0])
        self.rank, self.shared = self._walk(backwards=False)

    def _build(self, text: list[int]) -> None:
        """Grow the tree one symbol at a time (Ukkonen), in time linear in the text."""
        n, base = len(text), max(text) + 1
        begin, end, link, leaf_of = [0], [0], [0], []
        edges: dict[int, int] = {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            fresh = 0  # an inner node made in this step that still needs its suffix link
            while waiting:
                if not length:
                    edge = i
                key = node * base + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(begin)
                    leaf_of.append(len(begin))
                    begin.append(i)
                    end.append(n)
                    link.append(0)
                    if fresh:
                        link[fresh] = node
                    fresh = 0
                else:
                    first = begin[child]
                    span = (end[child] if end[child] <= i else i + 1) - first
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if fresh:
                            link[fresh] = node
                        break
                    inner = len(begin)
                    edges[key] = inner
                    edges[inner * base + text[first + length]] = child
                    edges[inner * base + symbol] = inner + 1
                    leaf_of.append(inner + 1)
                    begin += (first, i)
                    end += (first + length, n)
                    link += (0, 0)
                    begin[child] = first + length
                    if fresh:
                        link[fresh] = inner
                    fresh = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        parents, self._first_symbol = np.divmod(keys[order], base)
        self._children = np.fromiter(edges.values(), np.int64, len(edges))[order]
        self._from = np.searchsorted(parents, np.arange(len(begin) + 1))
        self._span = np.array(end) - np.array(begin)
        self._suffix = np.full(len(begin), -1)
        self._suffix[leaf_of] = np.arange(len(leaf_of))

    def _walk(self, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
        """Tour the leaves; ``backwards`` takes greater symbols first, but the closing 0 still before all."""
        borders = self._from.tolist()
        children = self._children
        if backwards:
            # Reverse each node's children, then put its closing edge back in front.
            parent = np.repeat(np.arange(len(borders) - 1), np.diff(self._from))
            children = children[np.lexsort([np.where(self._first_symbol, -self._first_symbol, -self.size - self._first_symbol.max()), parent])]
        children, span, suffix = children.tolist(), self._span.tolist(), self._suffix.tolist()
        order, shared = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, before = stack.pop()
            if suffix[node] >= 0:
                order.append(suffix[node])
                shared.append(before)
                continue
            a, b = borders[node], borders[node + 1]
            for k in range(b - 1, a, -1):
                child = children[k]
                stack.append((child, depth + span[child], depth))
            child = children[a]
            stack.append((child, depth + span[child], before))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return rank, np.array(shared, np.int32)

    def backwards_rank(self) -> np.ndarray:
        """Places of the suffixes if greater symbols came first."""
        return self._walk(backwards=True)[0]


class Extensions:
    """How far two suffixes agree, by range minima over the tour of the tree's leaves."""

    def __init__(self, order: SuffixOrder):
        self.rank = order.rank
        self.levels = [order.shared]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols that suffixes a and b share, for arrays of different positions."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            mine = np.flatnonzero(level == k)
            table = self.levels[k]
            out[mine] = np.minimum(table[low[mine]], table[high[mine] - (1 << int(k))])
        return out


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position: up to the next smaller suffix."""
    places = rank.tolist()
    out, stack = [0] * len(places), []
    for i, place in enumerate(places):
        while stack and places[stack[-1]] > place:
            k = stack.pop()
            out[k] = i - k
        stack.append(i)
    for k in stack:
        out[k] = len(places) - k
    return np.array(out)


def runs(symbols: np.ndarray, least_power: int) -> np.ndarray:
    """Maximal periodic stretches with at least ``least_power`` periods: rows of start, length, smallest period.

    Every such stretch has a Lyndon root under the usual or the reversed order
    of symbols. Each position proposes the longest Lyndon word that starts
    there, under both orders, and common extensions to the right and to the
    left show how far its period holds.
    """
    n = len(symbols)
    numbers = np.unique(symbols, return_inverse=True)[1] + 1
    order = SuffixOrder(numbers.tolist())
    right = Extensions(order)
    places = np.arange(n)
    found = []
    starts, periods = [], []
    for rank in (order.rank, order.backwards_rank()):
        period = lyndon_lengths(rank)[:n]
        inside = places + period < n
        starts.append(places[inside])
        periods.append(period[inside])
    del order
    start, period = np.concatenate(starts), np.concatenate(periods)
    if not len(start):
        return np.zeros((0, 3), np.int64)
    stop = start + period + right.of(start, start + period)
    # A root whose stretch is far too short even if it began a whole period earlier can't make a run.
    keep = stop - start + period > least_power * period
    start, period, stop = start[keep], period[keep], stop[keep]
    del right
    if not len(start):
        return np.zeros((0, 3), np.int64)
    left = Extensions(SuffixOrder(numbers[::-1].tolist()))
    # Position i of the sequence is position n - 1 - i of its reversal; n is the empty suffix.
    before = left.of(n - start, n - start - period)
    start = start - before
    found = np.column_stack([start, stop - start, period])
    return np.unique(found[found[:, 1] >= least_power * found[:, 2]], axis=0)

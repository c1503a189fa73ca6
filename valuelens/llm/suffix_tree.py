"""Suffix trees of word sequences, and how far two positions agree in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers from 1 on, with a walk around it.

    ``order`` lists the suffixes as the walk meets them with edges in rising
    order, ``place`` says when it meets each.  Between two suffixes the walk
    turns at their lowest common ancestor; the depths of these turns are kept
    as minima over all stretches of doubling length, so the depth of the lowest
    common ancestor of any two suffixes, which is the number of elements that
    agree from there on, takes two look-ups.
    """

    def __init__(self, sequence: np.ndarray):
        self.size = len(sequence)
        # Zero ends the sequence, so that every suffix has a leaf of its own.
        text = [*sequence.tolist(), 0]
        self.kids, self.first, self.last = _build(text)
        self.order, turns = self._walk(text, 1)
        self.place = np.empty(self.size, np.int64)
        self.place[self.order] = np.arange(self.size)
        self.minima = [turns]
        while 1 << len(self.minima) <= len(turns):
            half = 1 << len(self.minima) - 1
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def _walk(self, text: list[int], direction: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order of their elements (rising or falling, an ended one first), and the depth between neighbours."""
        kids, first, last, end = self.kids, self.first, self.last, len(text)
        leaves, turns, low = [], [], 0
        stack = [(0, 0)]
        while stack:
            node, above = stack.pop()
            low = min(low, above)
            below = kids[node]
            if below is None:
                leaves.append(first[node] - above)
                turns.append(low)
                low = end
                continue
            depth = above + last[node] - first[node]
            ordered = sorted(below, reverse=direction > 0)
            if direction < 0 and ordered[0] == 0:
                ordered = [*ordered[1:], 0]
            stack.extend([(below[key], depth) for key in ordered])
        # The first leaf is the end mark alone.
        return np.array(leaves[1:], np.int64), np.array(turns[2:], np.int32)

    def falling(self, sequence: np.ndarray) -> np.ndarray:
        """When a walk with edges in falling order meets each suffix."""
        order, _ = self._walk([*sequence.tolist(), 0], -1)
        place = np.empty(self.size, np.int64)
        place[order] = np.arange(self.size)
        return place

    def agree(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many elements from ``i`` and from ``j`` on are equal (different positions; past the end: none)."""
        inside = (i < self.size) & (j < self.size)
        a, b = self.place[np.where(inside, i, 0)], self.place[np.where(inside, j, 0)]
        low, high = np.minimum(a, b), np.maximum(a, b)
        found = np.zeros(len(i), np.int64)
        level = np.frexp(np.maximum(high - low, 1).astype(float))[1] - 1
        for k in np.unique(level[inside]):
            own = np.flatnonzero(inside & (level == k))
            found[own] = np.minimum(self.minima[k][low[own]], self.minima[k][high[own] - (1 << k)])
        return found


def _build(text: list[int]) -> tuple[list[dict[int, int] | None], list[int], list[int]]:
    """Children by first element (none for a leaf), and where each node's edge begins and ends in ``text``."""
    end = len(text)
    kids: list[dict[int, int] | None] = [{}]
    first, last, link = [0], [0], [0]
    # The place up to which the suffixes still to be added are in the tree: below ``node``, ``length`` along ``edge``.
    node = edge = length = waiting = 0
    for i, element in enumerate(text):
        waiting += 1
        joined = 0
        while waiting:
            if not length:
                edge = i
            child = kids[node].get(text[edge])
            if child is None:
                kids[node][text[edge]] = len(first)
                kids.append(None)
                first.append(i)
                last.append(end)
                link.append(0)
                if joined:
                    link[joined] = node
                joined = 0
            else:
                span = last[child] - first[child]
                if kids[child] is not None and length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                middle = first[child] + length
                if text[middle] == element:
                    length += 1
                    if joined:
                        link[joined] = node
                    break
                split = len(first)
                kids[node][text[edge]] = split
                kids.append({text[middle]: child, element: split + 1})
                first.append(first[child])
                last.append(middle)
                link.append(0)
                first[child] = middle
                kids.append(None)
                first.append(i)
                last.append(end)
                link.append(0)
                if joined:
                    link[joined] = split
                joined = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return kids, first, last

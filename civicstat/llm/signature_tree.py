"""Signature trees: which sets of a group may overlap enough, found without comparing all pairs.

A leaf is one set: a token bitmap, its size and its slack, the number of
tokens that share a bit with another token of the set. A node holds the OR of
its children's bitmaps, their range of sizes and their largest slack. Two
nodes can only hold a similar pair if the bits they share, plus the slack,
reach the overlap that their smallest sizes need. Nodes whose leaves are all
in one component need no look at all.
"""

from __future__ import annotations

import numpy as np

from civicstat.llm.components import join_labels

FAN_OUT = 8
#: 64-bit words of bitmaps compared at once.
STEP_WORDS = 800_000


def _levels(starts: np.ndarray, count: int) -> list[np.ndarray]:
    """Per level, the first child of each node; the last level has one node for each group."""
    levels, bounds = [], np.append(starts, count)
    while (np.diff(bounds) > 1).any():
        sizes = np.diff(bounds)
        nodes = -(-sizes // FAN_OUT)
        upper = np.concatenate(([0], np.cumsum(nodes)))
        within = np.arange(upper[-1]) - np.repeat(upper[:-1], nodes)
        levels.append(np.repeat(bounds[:-1], nodes) + within * FAN_OUT)
        bounds = upper
    return levels


def link_groups(starts: np.ndarray, sizes: np.ndarray, bits: np.ndarray, slack: np.ndarray, percent: int) -> np.ndarray:
    """The component of every set within its group, as the smallest row number in it.

    ``starts`` has the first row of every group. Two sets are linked when
    their largest possible overlap reaches ``percent`` per cent of the union:
    exactly the similar pairs if no two tokens share a bit and the slack is 0.
    """
    count = len(sizes)
    labels = np.arange(count)
    step = max(256, STEP_WORDS // max(1, bits.shape[1]))

    def close(s1, s2, b1, b2, free):
        shared = np.bitwise_count(b1 & b2).sum(axis=1, dtype=np.int64) + free
        return (100 + percent) * shared >= percent * (s1 + s2)

    # Most of a group of near copies links with one member at once.
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, count)))
    middle = ((starts + np.append(starts[1:], count)) // 2)[group]
    for at in range(0, count, step):
        rows = np.arange(at, min(at + step, count))
        other = middle[rows]
        linked = close(sizes[rows], sizes[other], bits[rows], bits[other], np.minimum(slack[rows], slack[other]))
        labels = join_labels(labels, rows[linked], other[linked])
    order = np.lexsort((sizes, labels, group))  # nodes of one component lie together
    place = np.empty(count, np.int64)
    place[order] = np.arange(count)
    labels = _relabel(labels, order, place)
    sizes, bits, slack = sizes[order], bits[order], slack[order]

    tree = [(sizes, sizes, bits, slack, None)]
    for first in _levels(starts, count):
        low, high, below, free, _ = tree[-1]
        tree.append((np.minimum.reduceat(low, first), np.maximum.reduceat(high, first),
                     np.bitwise_or.reduceat(below, first, axis=0), np.maximum.reduceat(free, first), first))
    roots = np.arange(len(starts))
    waiting = [(len(tree) - 1, roots, roots)]
    spans = _spans(labels, tree)
    while waiting:
        level, left, right = waiting.pop()
        if len(left) > step:
            waiting.append((level, left[step:], right[step:]))
            left, right = left[:step], right[:step]
        low, high, node_bits, free, first = tree[level]
        least, most = spans[level]
        keep = ~((least[left] == most[left]) & (least[right] == most[right]) & (least[left] == least[right]))
        keep &= (100 * high[left] >= percent * low[right]) & (100 * high[right] >= percent * low[left])
        left, right = left[keep], right[keep]
        keep = close(low[left], low[right], node_bits[left], node_bits[right], np.minimum(free[left], free[right]))
        left, right = left[keep], right[keep]
        if not len(left):
            continue
        if level == 0:
            labels = join_labels(labels, left, right)
            spans = _spans(labels, tree)
            continue
        ends = np.append(first[1:], len(tree[level - 1][0]))
        a = np.minimum(first[left][:, None] + np.arange(FAN_OUT), ends[left][:, None])
        b = np.minimum(first[right][:, None] + np.arange(FAN_OUT), ends[right][:, None])
        a, b = np.repeat(a, FAN_OUT, axis=1), np.tile(b, FAN_OUT)
        real = (a < ends[left][:, None]) & (b < ends[right][:, None]) & ((left != right)[:, None] | (a <= b))
        if level == 1:
            real &= a != b
        waiting.append((level - 1, a[real], b[real]))
    return _relabel(labels, place, order)


def _relabel(labels: np.ndarray, order: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Labels after taking rows in another order; again the smallest row of each component."""
    moved = place[labels[order]]
    smallest = np.arange(len(labels))
    np.minimum.at(smallest, moved, np.arange(len(labels)))
    return smallest[moved]


def _spans(labels: np.ndarray, tree: list) -> list[tuple[np.ndarray, np.ndarray]]:
    """Smallest and largest component below every node."""
    spans = [(labels, labels)]
    for *_, first in tree[1:]:
        least, most = spans[-1]
        spans.append((np.minimum.reduceat(least, first), np.maximum.reduceat(most, first)))
    return spans

"""Walks rows down the trees of a forest.

A walk takes the same few array operations at every level: leaves are their own
left child, so rows that have arrived stay there and no row is treated apart.
Rows go in blocks that stay in the processor's cache while all trees are walked.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 2048


class Tree(NamedTuple):
    """Rows above a node's threshold go to ``left + 1``, others to ``left``; ``place`` is the feature's start in a block."""

    place: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int


def prepare_tree(feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, value: np.ndarray) -> Tree:
    """A tree ready for walks; leaves have ``left`` -1, and the root is the first node."""
    inner, depth, level = left >= 0, 0, np.zeros(1, np.int64)
    while len(level := level[inner[level]]):
        depth, level = depth + 1, np.concatenate([left[level], left[level] + 1])
    return Tree(np.where(inner, feature, 0).astype(np.int64) * BLOCK, np.where(inner, threshold, np.inf),
                np.where(inner, left, np.arange(len(left))).astype(np.int64), np.asarray(value, float), depth)


def sum_of_leaves(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """For every row of ``x`` the sum of the values of the leaves it ends in."""
    out, block = np.zeros(len(x)), np.zeros((x.shape[1], BLOCK))
    for at in range(0, len(x), BLOCK):
        total = out[at:at + BLOCK]
        n = len(total)
        block[:, :n] = x[at:at + BLOCK].T
        values, rows = block.ravel(), np.arange(n)
        node, place, value, threshold = np.empty(n, np.int64), np.empty(n, np.int64), np.empty(n), np.empty(n)
        for tree in trees:
            node[:] = 0
            for _ in range(tree.depth):
                # All places exist; "clip" only spares numpy a check and a copy.
                tree.place.take(node, out=place, mode="clip")
                place += rows
                values.take(place, out=value, mode="clip")
                tree.threshold.take(node, out=threshold, mode="clip")
                tree.left.take(node, out=place, mode="clip")
                np.add(place, value > threshold, out=node)
            total += tree.value.take(node, out=value, mode="clip")
    return out

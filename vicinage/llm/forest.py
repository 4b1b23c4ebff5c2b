"""Vectorized union-find, used to reduce a task's edges to one per linked node."""

from __future__ import annotations

import numpy as np


class UnionFind:
    """Disjoint-set forest where ``root[node]`` is always the lowest id in the node's component."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (unmerged := self.root[left] != self.root[right]).any():
            left = self.root[left[unmerged]]
            right = self.root[right[unmerged]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while (self.root != (grandparents := self.root[self.root])).any():
                self.root = grandparents

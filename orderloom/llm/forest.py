"""Union-find for reducing a task's links, so that output rows grow linearly with the size of a near-duplicate group."""

import numpy as np


class UnionFind:
    """Disjoint sets of linked items. Items are referenced by their index in `ids`, which may contain duplicates."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.slots = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self.ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of items."""
        left, right = self.slots[left], self.slots[right]
        while (unmerged := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[unmerged]]
            right = self._roots[right[unmerged]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def lowest(self) -> np.ndarray:
        """Return, for each distinct id, the lowest id in its set."""
        return self.ids[self._roots]

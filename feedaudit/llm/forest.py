"""Reduce the edges found by one task to a spanning forest with the same connectivity."""

import numpy as np


class SpanningForest:
    """Vectorized union-find over the points ``0 .. size - 1``, updated with arrays of edges."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each ``left[i]`` with ``right[i]``. A component's root is its smallest point."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root points and their roots."""
        points = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return points, self.roots[points]

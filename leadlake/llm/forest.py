"""Connected groups among the rows that one task holds."""

from __future__ import annotations

import numpy as np


class Forest:
    """The least linked row of every row, kept up to date while links are added in blocks.

    However many links a dense group has, a task then passes on one link per row.
    """

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while not np.array_equal(up := root[root], root):
                root[:] = up

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every row that isn't the least of its group, and that least row."""
        rows = np.flatnonzero(self.root != np.arange(len(self.root)))
        return rows, self.root[rows]

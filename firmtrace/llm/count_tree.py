"""An R-tree over the count vectors of sets.

Based on Zhang, Li, Wang, Zhang, Xing and Yuan, "An Efficient Framework for Exact Set Similarity Search Using
Tree Structure Indexes" (2017). Tokens are hashed into buckets, and each set is represented by its vector of
bucket counts. The overlap of two sets is at most the sum of the element-wise minima of their vectors, and
the upper corner of a bounding box bounds that sum for all points inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LEAF_SIZE = 16
_FANOUT = 4


def count_vector(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    return np.bincount(tokens % num_buckets, minlength=num_buckets).astype(np.int32)


class CountTree:
    """An R-tree node over the ``points`` of ``counts``, bulk-loaded by splitting along its widest dimension.

    ``sizes`` holds the full set sizes. The count vectors may omit tokens that are unique to one set.
    """

    def __init__(
        self, counts: np.ndarray, sizes: np.ndarray, points: np.ndarray | None = None
    ):
        self._counts, self._sizes = counts, sizes
        self._points = np.arange(len(sizes)) if points is None else points
        self._upper = counts[self._points].max(axis=0)
        self._least_size = sizes[self._points].min()
        self._children = []
        if len(self._points) > _LEAF_SIZE:
            coordinates = np.column_stack([sizes[self._points], counts[self._points]])
            sorted_points = self._points[
                coordinates[:, np.ptp(coordinates, axis=0).argmax()].argsort()
            ]
            self._children = [
                CountTree(counts, sizes, child_points)
                for child_points in np.array_split(sorted_points, _FANOUT)
            ]

    def search(
        self, counts: np.ndarray, sizes: np.ndarray, threshold_percent: int
    ) -> np.ndarray:
        """Return (probe, point, overlap bound) rows for all pairs whose similarity may reach ``threshold_percent``."""
        return np.concatenate(
            [
                np.empty((0, 3), np.int64),
                *self._visit(np.arange(len(sizes)), counts, sizes, threshold_percent),
            ]
        )

    def _visit(
        self,
        probes: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
        threshold_percent: int,
    ) -> Iterator[np.ndarray]:
        overlap = np.minimum(counts[probes], self._upper).sum(axis=1)
        probes = probes[
            meets_jaccard_threshold(
                overlap,
                sizes[probes],
                np.maximum(overlap, self._least_size),
                threshold_percent,
            )
        ]
        if not len(probes):
            return
        for child in self._children:
            yield from child._visit(probes, counts, sizes, threshold_percent)
        if not self._children:
            overlap = np.minimum(counts[probes, None], self._counts[self._points]).sum(
                axis=2
            )
            rows, columns = np.nonzero(
                meets_jaccard_threshold(
                    overlap,
                    sizes[probes, None],
                    self._sizes[self._points],
                    threshold_percent,
                )
            )
            yield np.column_stack(
                [probes[rows], self._points[columns], overlap[rows, columns]]
            )


def meets_jaccard_threshold(overlap, size, other_size, threshold_percent: int):
    """Return whether the Jaccard similarity of two sets is at least ``threshold_percent``. Accepts arrays or columns."""
    return (100 + threshold_percent) * overlap >= threshold_percent * (
        size + other_size
    )

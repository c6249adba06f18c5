"""Branch-and-bound search over columnar vectors (BOND; de Vries et al., SIGMOD 2002).

Inner products with an anchor are accumulated a few dimensions at a time, in descending order of the
anchor's magnitude. Per-column min/max values bound the contribution of the remaining dimensions,
and rows that can no longer reach the top k of any requested score window are pruned.
"""

from collections.abc import Iterator

import numpy as np

# Prune candidates each time the gap between the score bounds shrinks by this factor.
_SHRINK = 4
# While at least 1 in this many rows is a candidate, a full column scan is faster than a gather.
_SPARSE = 5


def score_type(anchors: np.ndarray, rows: np.ndarray) -> type[np.integer]:
    """Return the narrowest integer dtype that can hold every score and bound in a scan."""
    column_max_abs = np.abs(rows.astype(float)).max(axis=0, initial=1)
    score_bound = (
        (np.maximum(np.abs(anchors.astype(float)), 1) * column_max_abs)
        .sum(axis=1)
        .max()
    )
    for dtype in (np.int32, np.int64):
        if 4 * score_bound < np.iinfo(dtype).max:
            return dtype
    raise ValueError(
        "inner products of these vectors may not fit 64 bits; use a smaller scale"
    )


class VectorTile:
    """Integer vectors in columnar layout. Score ties are broken in favor of the earlier row."""

    def __init__(self, rows: np.ndarray) -> None:
        self.columns = np.ascontiguousarray(rows.T)
        self.extremes = np.array([rows.min(axis=0), rows.max(axis=0)])
        self.entries_read = 0

    def best_in_windows(
        self, anchor: np.ndarray, eligible: np.ndarray, windows: np.ndarray, k: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (window, row, score) for the top ``k`` eligible rows in each score window.

        ``windows`` has one row of lower bounds and one row of upper bounds, both inclusive.
        """
        dim_order = np.argsort(-np.abs(anchor), kind="stable")
        contributions = np.sort(anchor[dim_order] * self.extremes[:, dim_order], axis=0)
        # Suffix sums give the minimum and maximum contribution of the remaining dimensions.
        remaining_bounds = np.zeros((2, len(dim_order) + 1), np.int64)
        remaining_bounds[:, :-1] = np.cumsum(contributions[:, ::-1], axis=1)[:, ::-1]
        min_remaining, max_remaining = remaining_bounds
        gap = max_remaining - min_remaining
        lows, highs = np.clip(windows, min_remaining[0] - 1, max_remaining[0] + 1)

        is_candidate = eligible.copy()
        partial_scores = np.zeros(len(eligible), self.columns.dtype)
        rows, dims_read = np.flatnonzero(is_candidate), 0
        while len(rows) and gap[dims_read]:
            stop = int(np.argmax(gap <= gap[dims_read] // _SHRINK))
            self._add_dimensions(
                partial_scores, rows, anchor, dim_order[dims_read:stop]
            )
            dims_read = stop
            candidate_scores = partial_scores[rows]
            # If k rows cannot exceed a window, raise its lower bound to their worst-case score.
            sorted_scores = np.sort(candidate_scores)
            kth = (
                np.searchsorted(
                    sorted_scores,
                    (highs - max_remaining[dims_read]).astype(candidate_scores.dtype),
                    "right",
                )
                - k
            )
            lows = np.where(
                kth < 0,
                lows,
                np.maximum(lows, sorted_scores[kth.clip(0)] + min_remaining[dims_read]),
            )
            lower, upper = np.array(
                [lows - max_remaining[dims_read], highs - min_remaining[dims_read]],
                candidate_scores.dtype,
            )
            is_candidate[rows] = (
                (candidate_scores >= lower[:, None])
                & (candidate_scores <= upper[:, None])
            ).any(axis=0)
            rows = np.flatnonzero(is_candidate)

        rows = rows[np.argsort(-partial_scores[rows], kind="stable")]
        scores = partial_scores[rows] + min_remaining[dims_read]
        for window, (low, high) in enumerate(zip(lows, highs)):
            for index in np.flatnonzero((low <= scores) & (scores <= high))[:k]:
                yield window, rows[index], scores[index]

    def _add_dimensions(
        self,
        partial_scores: np.ndarray,
        rows: np.ndarray,
        anchor: np.ndarray,
        dimensions: np.ndarray,
    ) -> None:
        if len(rows) * _SPARSE >= len(partial_scores):
            rows = slice(None)
            entries = self.columns[dimensions]
        else:
            entries = self.columns.take(
                dimensions[:, None] * len(partial_scores) + rows
            )
        partial_scores[rows] += np.einsum("d,dr->r", anchor[dimensions], entries)
        self.entries_read += entries.size

"""Top-k inner product search over one block of points with the threshold algorithm (Fagin, Lotem and Naor, PODS 2001).

The index holds one sorted list of points per dimension. A query scans a list in descending order where its own
component is positive, and in ascending order where it is negative. Each point it encounters is scored in full.
The threshold, the query's inner product with the last components read, is an upper bound on any unseen point's score.
"""

from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """The score range index, row and score of each match, best first per range, plus the number of rows scored."""

    windows: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    rows_scored: int


class SortedLists:
    """An index of integer points, sorted along each dimension."""

    def __init__(self, points: np.ndarray):
        self._points = points
        self._ascending = np.argsort(np.ascontiguousarray(points.T))

    def best(
        self,
        query: np.ndarray,
        is_eligible: np.ndarray,
        score_ranges: np.ndarray,
        k: int,
    ) -> Matches:
        """Return the top ``k`` eligible rows in each inclusive score range, breaking ties by lowest row index.

        The scan stops once the threshold is strictly below the k-th best score of every range with ``k`` matches, and
        below the lower bound of every other range. At an equal threshold, an unseen row could still win a tie.
        """
        lows = score_ranges[:, :1]
        highs = score_ranges[:, 1:]
        is_valid_range = (lows <= highs)[:, 0]
        rows = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        in_top_k = np.empty((len(score_ranges), 0), bool)
        is_unseen = is_eligible.copy()
        cutoffs = lows[is_valid_range]
        depth = 0
        rows_scored = 0
        while len(cutoffs) and is_unseen.any():
            start = depth
            depth = min(2 * depth + k, len(self._points))
            scanned_rows, threshold = self._read(query, start, depth)
            was_unseen, is_unseen[scanned_rows] = is_unseen.copy(), False
            new_rows = np.flatnonzero(was_unseen != is_unseen)
            new_scores = self._points.take(new_rows, axis=0) @ query
            rows_scored += len(new_rows)

            is_candidate = new_scores >= cutoffs.min()
            rows = np.append(rows, new_rows[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            order = np.lexsort([rows, -scores])
            in_range = (lows <= scores[order]) & (scores[order] <= highs)
            in_top_k = in_range & (in_range.cumsum(axis=1) <= k)
            is_selected = in_top_k.any(axis=0)
            rows = rows[order[is_selected]]
            scores = scores[order[is_selected]]
            in_top_k = in_top_k[:, is_selected]

            min_scores = np.where(in_top_k, scores, highs).min(
                axis=1, initial=np.iinfo(np.int64).max
            )
            cutoffs = np.where(in_top_k.sum(axis=1) == k, min_scores, lows[:, 0])[
                is_valid_range
            ]
            if threshold < cutoffs.min():
                break
        range_indices, positions = np.nonzero(in_top_k)
        return Matches(range_indices, rows[positions], scores[positions], rows_scored)

    def _read(self, query: np.ndarray, start: int, end: int) -> tuple[np.ndarray, int]:
        """Scan the query's non-zero dimensions between two depths (sorted access). Return the rows and threshold."""
        if not query.any():
            return np.arange(start, end), 0
        asc_dims = np.flatnonzero(query < 0)
        desc_dims = np.flatnonzero(query > 0)
        rows = np.concatenate(
            [
                self._ascending[asc_dims, start:end],
                self._ascending[:, ::-1][desc_dims, start:end],
            ]
        )
        dims = np.append(asc_dims, desc_dims)
        return rows, self._points[rows[:, -1], dims] @ query[dims]

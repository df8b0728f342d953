"""Exact nearest-neighbour search over integer vectors with a geometric near-neighbour access tree (Brin, VLDB 1995).

Each node has a few split points and partitions the remaining entries by nearest split point. It stores the range of
distances from every split point to every child. By the triangle inequality, a query's distance to one split point
gives a lower bound on its distance to each child, so children that cannot improve on the best match are pruned.

A single floating-point matrix product estimates the distances from a node's split points to all queries that reach it.
The estimates are widened by their worst-case error and rounded outwards, so every bound is conservative. A child is
pruned only if its lower bound strictly exceeds the best distance, and candidates are compared by exact squared
distance and then by index. The result is therefore identical to a brute-force search.
"""

from dataclasses import dataclass

import numpy as np

DEGREE = 24

_UNSET_DISTANCE = np.iinfo(np.int64).max
_MAX_DISTANCE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class ChildNode:
    """The subtree of entries nearest to one split point, with its distance bounds.

    Attributes:
        split: Index of the split point within the parent node.
        lows: Minimum distance from each of the parent's split points to these entries.
        highs: Maximum distance from each of the parent's split points to these entries.
        node: Root of the subtree.
    """

    split: int
    lows: np.ndarray
    highs: np.ndarray
    node: "Node"


@dataclass(frozen=True)
class Node:
    """A tree node holding the entry indices of its split points and its child subtrees."""

    splits: np.ndarray
    children: tuple[ChildNode, ...] = ()


@dataclass
class NearestResult:
    """The index and squared distance of each query's nearest entry, and the number of distance computations."""

    indices: np.ndarray
    errors: np.ndarray
    measured: int = 0

    def offer(
        self, rows: np.ndarray, indices: np.ndarray, sq_dists: np.ndarray
    ) -> None:
        """Update the best matches, breaking ties by lowest index. A query may have multiple candidates."""
        self.indices[rows[sq_dists < self.errors[rows]]] = _UNSET_DISTANCE
        np.minimum.at(self.errors, rows, sq_dists)
        is_nearest = sq_dists == self.errors[rows]
        np.minimum.at(self.indices, rows[is_nearest], indices[is_nearest])


@dataclass(frozen=True)
class _Queries:
    """A query batch: exact ``points``, ``terms`` for estimating distances, and the estimates' error bound ``slack``."""

    points: np.ndarray
    terms: np.ndarray
    slack: float


class Gnat:
    """A GNAT index over at least one entry. All distances and norms must fit in 32-bit integers."""

    def __init__(self, entries: np.ndarray, degree: int = DEGREE):
        self._entries = entries
        # Multiplying these by a query's terms (q, 1, dot(q, q)) gives its squared distance to each entry.
        self._terms = np.column_stack(
            [-2.0 * entries, _squared_norms(entries), np.ones(len(entries))]
        )
        # Deduplicate entries, since ties always resolve to the first occurrence.
        self._root = self._build(
            np.sort(np.unique(entries, axis=0, return_index=True)[1]), degree
        )

    def nearest(self, queries: np.ndarray) -> NearestResult:
        """Find the nearest entry for all rows of ``queries`` in one batch, breaking ties by lowest index."""
        terms = np.column_stack(
            [queries, np.ones(len(queries)), _squared_norms(queries)]
        )
        # The rounding error of a sum of n products is below n * eps / 2 times their absolute sum, in any order.
        absolute_sum = 2 * (terms[:, -1].max(initial=0) + self._terms[:, -2].max())
        error_bound = (terms.shape[1] + 2) * np.finfo(np.float64).eps * absolute_sum
        best = NearestResult(
            np.full(len(queries), _UNSET_DISTANCE),
            np.full(len(queries), _UNSET_DISTANCE),
        )
        self._search(
            self._root,
            _Queries(queries, terms, error_bound),
            np.arange(len(queries)),
            best,
        )
        return best

    def _build(self, indices: np.ndarray, degree: int) -> Node:
        """Build a subtree recursively, choosing split points by farthest-first traversal."""
        if len(indices) <= degree:
            return Node(indices)
        points = self._entries[indices]
        splits = [0]
        sq_dists = [_squared_norms(points - points[0])]
        while len(splits) < degree:
            splits.append(np.min(sq_dists, axis=0).argmax())
            sq_dists.append(_squared_norms(points - points[splits[-1]]))
        lower, upper = np.array(sqrt_bounds(np.stack(sq_dists)), np.int32)
        nearest_splits = np.argmin(sq_dists, axis=0)
        is_split = np.isin(np.arange(len(indices)), splits)
        children = (
            ChildNode(
                split,
                lower[:, mask].min(axis=1),
                upper[:, mask].max(axis=1),
                self._build(indices[mask], degree),
            )
            for split in range(degree)
            if (mask := (nearest_splits == split) & ~is_split).any()
        )
        return Node(indices[splits], tuple(children))

    def _search(
        self, node: Node, queries: _Queries, rows: np.ndarray, best: NearestResult
    ) -> None:
        """Search a subtree for the queries in ``rows``, updating ``best`` in place."""
        estimates = self._terms[node.splits] @ queries.terms.take(rows, axis=0).T
        best.measured += estimates.size
        min_estimates = estimates.min(axis=0)
        is_candidate = (
            estimates
            <= np.minimum(min_estimates, best.errors[rows]) + 2 * queries.slack
        )
        splits, positions = np.divmod(np.flatnonzero(is_candidate), len(rows))
        query_rows = rows[positions]
        indices = node.splits[splits]
        best.offer(
            query_rows,
            indices,
            _squared_norms(queries.points[query_rows] - self._entries[indices]),
        )
        if not node.children:
            return

        lower = np.sqrt(np.maximum(estimates - queries.slack, 0)).astype(np.int32)
        upper = np.minimum(
            np.ceil(np.sqrt(estimates + queries.slack)), _MAX_DISTANCE
        ).astype(np.int32)
        child_bounds = [
            _squared_lower_bounds(child, lower, upper) for child in node.children
        ]
        # Visit the subtree of each query's nearest split point first to tighten the bound for the other children.
        is_nearest_split = estimates == min_estimates
        for pass_mask in (is_nearest_split, ~is_nearest_split):
            for child, bound in zip(node.children, child_bounds):
                if (
                    should_visit := pass_mask[child.split]
                    & (bound <= best.errors[rows])
                ).any():
                    self._search(child.node, queries, rows[should_visit], best)


def sqrt_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return exact floor and ceiling square roots of integers up to ``2**62``, correcting a floating-point estimate."""
    lower = np.sqrt(values).astype(np.int64)
    lower -= lower**2 > values
    lower += (lower + 1) ** 2 <= values
    return lower, lower + (lower**2 < values)


def _squared_lower_bounds(
    child: ChildNode, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the squared distance from each query (column) to a child, given split point distances."""
    gaps = np.maximum(child.lows[:, None] - upper, lower - child.highs[:, None])
    return np.square(gaps.max(axis=0, initial=0), dtype=np.int64)


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)

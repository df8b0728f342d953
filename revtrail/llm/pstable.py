"""Multiprobe p-stable locality-sensitive hashing (LSH) and index parameter tuning.

Each hash function projects a vector onto a Gaussian direction and quantizes it into slots (Datar et al., SoCG 2004).
A bucket combines one slot from each of a table's functions. A query probes its own bucket and those that differ by at
most one slot per function, most likely first (Lv et al., VLDB 2007). A neighbour's projection is normally distributed
around the query's, so buckets are ranked by ascending cost: the sum of squared distances to the boundaries crossed.

The probability of retrieving a vector depends only on its distance in slot widths. Recall and query cost can therefore
be estimated from sampled distances for any parameters without building the index (Dong et al., CIKM 2008).
"""

from bisect import bisect_left
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np

# Parameter search space. Each candidate width is the median neighbour distance times a power of WIDTH_STEP.
FUNCTION_COUNTS = (4, 6, 8, 10, 12, 14, 17, 20, 24, 30)
WIDTH_STEP = 1.02
WIDTH_POWERS = range(-100, 8_000)

QUERIES_PER_BLOCK = 32
# Monte Carlo sample sizes for retrieval probability: query positions within slots, and directions per position.
TRIAL_POSITIONS = 64
TRIAL_DIRECTIONS = 256

# Costs are fixed-point integers in units of 1 / _COST_SCALE, so their sums are order-independent.
_COST_SCALE = 2**40
_UNREACHABLE_COST = 2**50


@dataclass(frozen=True)
class IndexParams:
    """LSH parameters: number of ``tables``, hash ``functions`` and query ``probes`` per table, and slot ``width``."""

    tables: int
    functions: int
    probes: int
    width: float

    def chance_to_find(self, distances: np.ndarray) -> np.ndarray:
        """Estimate the probability that at least one table retrieves a vector at each distance."""
        miss_distances = _simulate_miss_distances(self.functions, self.probes)
        ratios = distances / self.width
        # Past the largest simulated distance, probability decays inversely with the volume of a ball of that radius.
        tail = (
            miss_distances[-1] / np.maximum(ratios, miss_distances[-1])
        ) ** self.functions
        table_prob = (
            len(miss_distances) - np.searchsorted(miss_distances, ratios) + tail
        ) / (len(miss_distances) + 1)
        return 1 - (1 - table_prob) ** self.tables


@dataclass(frozen=True)
class HashFamily:
    """LSH hash functions, stored in arrays indexed by table and function.

    A bucket key sums its slots times random ``weights``, so moving by one slot changes the key by one weight.
    """

    shape: IndexParams
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    table_keys: np.ndarray

    @classmethod
    def draw(cls, params: IndexParams, dimensions: int, seed: int = 0) -> "HashFamily":
        """Sample random hash functions for the given index parameters."""
        rng = np.random.default_rng(seed)
        shape = (params.tables, params.functions)
        keys = rng.integers(-(2**63), 2**63, (params.tables, params.functions + 1))
        return cls(
            params,
            rng.standard_normal((dimensions, *shape)),
            rng.random(shape),
            keys[:, 1:],
            keys[:, 0],
        )

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each projection's slot and its fractional offset within that slot, from 0 to 1."""
        projected = (
            np.tensordot(vectors, self.directions, 1) / self.shape.width + self.shifts
        )
        slots, slot_offsets = np.divmod(np.clip(projected, -(2.0**61), 2.0**61), 1)
        return slots.astype(np.int64), slot_offsets

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return (self.locate(vectors)[0] * self.weights).sum(axis=-1) + self.table_keys

    def probe_order(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket keys to probe, most likely first, and the cost cutoff for each query and table.

        The cutoff is the lowest cost of any unprobed bucket, so every bucket below it is probed.
        """
        if len(queries) > QUERIES_PER_BLOCK:
            return tuple(
                map(
                    np.concatenate,
                    zip(*map(self.probe_order, np.array_split(queries, 2))),
                )
            )
        key_deltas, costs = _cheapest_buckets(
            self.locate(queries)[1], self.weights, self.shape.probes + 1
        )
        return self.buckets(queries)[..., None] + key_deltas[
            ..., : self.shape.probes
        ], _probe_cost_cutoff(costs, self.shape.probes)


def perturbation_costs(slot_offsets: np.ndarray) -> np.ndarray:
    """Return the costs of perturbing projections at these slot offsets by -2 to 2 slots, along a new last axis."""
    down, up = (
        (_COST_SCALE * gap**2).astype(np.int64) + 1
        for gap in (slot_offsets, 1 - slot_offsets)
    )
    unreachable = np.full_like(down, _UNREACHABLE_COST)
    return np.stack([unreachable, down, np.zeros_like(down), up, unreachable], axis=-1)


def bucket_costs(costs: np.ndarray, perturbations: np.ndarray) -> np.ndarray:
    """Return the cost of each row of ``perturbations``, given the ``perturbation_costs`` for one query and table."""
    return np.einsum(
        "ij->i", costs.take(np.clip(perturbations, -2, 2) + np.arange(2, costs.size, 5))
    )


def tune_index_params(
    neighbour_distances: np.ndarray,
    other_distances: np.ndarray,
    num_queries: int,
    target_recall: float,
    max_tables: int,
    probe_budget: int,
) -> IndexParams:
    """Minimize candidates plus index entries, subject to the target recall and the total probe budget per query."""
    valid_distances = neighbour_distances[
        (neighbour_distances > 0) & np.isfinite(neighbour_distances)
    ]
    base_width = float(np.median(valid_distances)) if len(valid_distances) else 1.0
    (near_bins, near_freqs), (far_bins, far_freqs) = _histogram(
        neighbour_distances
    ), _histogram(other_distances)

    def tune_width(params: IndexParams) -> IndexParams:
        def scale_width(power: int) -> IndexParams:
            return replace(params, width=base_width * WIDTH_STEP**power)

        def meets_target_recall(power: int) -> bool:
            return bool(
                (1 - scale_width(power).chance_to_find(near_bins)) @ near_freqs
                <= 1 - target_recall
            )

        return scale_width(
            WIDTH_POWERS.start
            + bisect_left(WIDTH_POWERS, True, key=meets_target_recall)
        )

    def estimate_cost_per_vector(params: IndexParams) -> float:
        return (
            num_queries * (params.chance_to_find(far_bins) @ far_freqs) + params.tables
        )

    grid = product(range(1, min(max_tables, probe_budget) + 1), FUNCTION_COUNTS)
    candidates = (
        IndexParams(tables, functions, probe_budget // tables, base_width)
        for tables, functions in grid
    )
    return min(map(tune_width, candidates), key=estimate_cost_per_vector)


def _histogram(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return bin centres and relative frequencies, binning distances by their logarithm rounded to two decimals."""
    log_bins, counts = np.unique(
        np.log(np.clip(distances, 1e-150, 1e150)).round(2), return_counts=True
    )
    return np.exp(log_bins), counts / max(len(distances), 1)


def _cheapest_buckets(
    slot_offsets: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` lowest-cost buckets as deltas from the query's key, with their costs, sorted by cost.

    Costs never decrease as functions are added, so it is safe to prune to the top ``k`` after each function.
    """
    key_deltas = costs = np.zeros((*slot_offsets.shape[:-1], 1), np.int64)
    for weight, step_costs in zip(
        weights.T[..., None], np.moveaxis(perturbation_costs(slot_offsets), -2, 0)
    ):
        key_deltas = np.concatenate(
            [key_deltas, key_deltas - weight, key_deltas + weight], axis=-1
        )
        costs = np.concatenate(
            [costs, costs + step_costs[..., 1:2], costs + step_costs[..., 3:4]], axis=-1
        )
        top_k = np.argsort(costs, axis=-1, kind="stable")[..., :k]
        key_deltas = np.take_along_axis(key_deltas, top_k, -1)
        costs = np.take_along_axis(costs, top_k, -1)
    return key_deltas, costs


def _probe_cost_cutoff(costs: np.ndarray, probes: int) -> np.ndarray:
    return costs[..., probes:].min(axis=-1, initial=_UNREACHABLE_COST)


@cache
def _simulate_miss_distances(functions: int, probes: int) -> np.ndarray:
    """Return sorted distances, in slot widths, at which a table first misses a vector moving from a random query."""
    rng = np.random.default_rng(0)
    slot_offsets = rng.random((TRIAL_POSITIONS, 1, functions))
    directions = rng.standard_normal((TRIAL_POSITIONS, TRIAL_DIRECTIONS, functions))
    gaps = np.where(directions < 0, slot_offsets, 1 - slot_offsets)
    crossings = gaps / np.abs(directions)
    second_crossing = ((gaps + 1) / np.abs(directions)).min(axis=-1)
    order = np.argsort(crossings)
    crossings = np.take_along_axis(crossings, order, -1)
    cum_costs = _COST_SCALE * np.take_along_axis(gaps**2, order, -1).cumsum(axis=-1)
    _, costs = _cheapest_buckets(
        slot_offsets, np.zeros((1, functions), np.int64), probes + 1
    )
    cutoff_dist = np.where(
        cum_costs >= _probe_cost_cutoff(costs, probes)[..., None], crossings, np.inf
    ).min(axis=-1)
    return np.sort(np.minimum(cutoff_dist, second_crossing), axis=None)

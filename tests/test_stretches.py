"""Tests for interval operators and overlap joins against brute-force reference implementations."""

import random
from collections import Counter
from itertools import groupby

from revtrail.operators import stretches as stretches_module
from revtrail.operators.stretches import (
    END,
    START,
    merge_adjacent_intervals,
    overlap_join,
    build_intervals,
)
from tests.support import to_multiset


def reference_intervals(points):
    for key, key_points in groupby(
        sorted(points, key=lambda point: point[:2]), lambda point: point[0]
    ):
        change_points = [
            next(run) for _, run in groupby(key_points, lambda point: point[2])
        ]
        for (_, start, value), (_, end, _) in zip(
            change_points, [*change_points[1:], (None,) * 3]
        ):
            if value is not None:
                yield key, value, start, end


def generate_random_points(seed):
    rng = random.Random(seed)
    positions = {
        (rng.choice([1, 1, 1, 2, 3]), rng.randrange(-200, 200)) for _ in range(300)
    }
    return [
        (key, position, rng.choice([None, 7, 7, 8]))
        for key, position in sorted(positions)
    ]


def test_build_intervals_matches_reference_with_hot_key(strained_spark):
    points = generate_random_points(0)
    points_df = strained_spark.createDataFrame(
        points + points[::7], "key long, at long, value long"
    )
    assert to_multiset(build_intervals(points_df, "key", "at", "value")) == Counter(
        reference_intervals(points)
    )


def test_overlap_join_matches_brute_force(strained_spark, monkeypatch):
    monkeypatch.setattr(stretches_module, "OVERLAPS_PER_BLOCK", 5)
    rng = random.Random(1)
    intervals = list(reference_intervals(generate_random_points(1)))
    starts = [rng.randrange(-220, 220) for _ in range(150)]
    keys = rng.choices([1, 1, 2, 4, None], k=len(starts))
    rows = [
        (row_id, keys[row_id], position, rng.choice([None, position + 1, position + 9]))
        for row_id, position in enumerate(starts)
    ]
    expected = Counter()
    for row_id, key, start, end in rows:
        for interval_key, value, interval_start, interval_end in intervals:
            overlap = max(start, interval_start), min(
                {end, interval_end} - {None}, default=None
            )
            if key == interval_key and (overlap[1] is None or overlap[0] < overlap[1]):
                expected[row_id, key, *overlap, value] += 1
    joined_df = overlap_join(
        strained_spark.createDataFrame(
            rows, f"n long, key long, {START} long, {END} long"
        ),
        strained_spark.createDataFrame(
            intervals, f"key long, value long, {START} long, {END} long"
        ),
        "key",
    )
    assert to_multiset(joined_df) == expected


def test_merges_only_adjacent_intervals_with_equal_values(spark):
    intervals = [
        (1, "a", 0, 2),
        (1, "a", 2, 3),
        (1, "b", 3, 4),
        (1, "b", 5, 6),
        (1, "b", 6, None),
        (2, "a", 3, 4),
    ]
    merged_df = merge_adjacent_intervals(
        spark.createDataFrame(intervals, f"k long, v string, {START} long, {END} long"),
        "k",
        "v",
    )
    assert to_multiset(merged_df) == Counter(
        [(1, "a", 0, 3), (1, "b", 3, 4), (1, "b", 5, None), (2, "a", 3, 4)]
    )

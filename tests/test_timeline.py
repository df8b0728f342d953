"""Tests that segmenting hot keys spreads the load without changing ordered window results."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from revtrail.functions.columns import MissingColumnError
from revtrail.operators.as_of import as_of_join
from revtrail.operators.segments import SEGMENT
from revtrail.operators.timeline import (
    HAS_NEXT,
    HAS_PREVIOUS,
    Timeline,
    after,
    before,
    running_last_non_null,
    running_count,
    running_max,
    running_sum,
)
from tests.support import to_multiset

SCHEMA = "key int, major int, minor string, value int"
ORDER_COLUMNS = ["major", "minor"]


@pytest.fixture(params=["whole", "cut"])
def session(request, spark, strained_spark):
    return spark if request.param == "whole" else strained_spark


@pytest.fixture(scope="module")
def distinct_rows():
    rng = random.Random(1)
    keys = [1, 1, 1, None, None, *range(2, 8)]
    minors = [None, "a", "b"]
    positions = {
        (rng.choice(keys), rng.choice([None, *range(150)]), rng.choice(minors))
        for _ in range(900)
    }
    positions |= {(1, None, None), (100, None, None), (101, 3, "a"), (101, 4, "a")}
    sorted_positions = sorted(
        positions, key=lambda position: [(part is None, part) for part in position]
    )
    return [
        (*position, rng.randint(-50, 50) if rng.random() < 0.1 else None)
        for position in sorted_positions
    ]


def create_df_with_duplicates(session, rows):
    rows_with_duplicates = [*rows, *rows[::3], *rows[::7]]
    random.Random(2).shuffle(rows_with_duplicates)
    return session.createDataFrame(rows_with_duplicates, SCHEMA)


def groups(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_only_large_groups_are_segmented(spark, strained_spark, distinct_rows):
    assert (
        Timeline.of(
            create_df_with_duplicates(spark, distinct_rows), ["key"], ORDER_COLUMNS
        ).segments
        is None
    )
    assert (
        Timeline.of(
            create_df_with_duplicates(strained_spark, distinct_rows),
            ["key"],
            ORDER_COLUMNS,
        ).segments
        is not None
    )


def test_lag_and_lead_match_brute_force(session, distinct_rows):
    df = create_df_with_duplicates(session, distinct_rows)
    timeline = Timeline.of(df, ["key"], ORDER_COLUMNS)
    null_row = (None,) * 4
    expected = [
        (
            *row,
            prev_row is not null_row,
            prev_row[0],
            prev_row[1],
            prev_row[3],
            next_row is not null_row,
            next_row[3],
        )
        for group in groups(distinct_rows)
        for prev_row, row, next_row in zip(
            [null_row, *group], group, [*group[1:], null_row]
        )
    ]
    lag_columns = ["key", "major", "value"]
    output_columns = [*df.columns, HAS_PREVIOUS, *map(before, lag_columns)]
    lag_lead_df = timeline.with_neighbours(df, lag_columns, ["value"])
    assert to_multiset(
        lag_lead_df.select(*output_columns, HAS_NEXT, after("value"))
    ) == Counter(expected)
    assert to_multiset(
        timeline.with_previous(df, lag_columns).select(output_columns)
    ) == Counter(row[:-2] for row in expected)


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "whole table"])
def test_running_aggregates_match_brute_force(session, distinct_rows, keys):
    df = create_df_with_duplicates(session, distinct_rows)
    value = col("value")
    aggregates = {
        "number": running_count(),
        "positives": running_count(value > 0),
        "total": running_sum(value),
        "highest": running_max(value),
        "latest": running_last_non_null(value),
    }
    expected = Counter()
    for group in groups(distinct_rows) if keys else [distinct_rows]:
        for row_number, row in enumerate(group, 1):
            frame_values = [
                frame_row[3]
                for frame_row in group[:row_number]
                if frame_row[3] is not None
            ]
            running_values = (
                (sum(frame_values), max(frame_values), frame_values[-1])
                if frame_values
                else (None, None, None)
            )
            expected[
                (*row, row_number, sum(x > 0 for x in frame_values), *running_values)
            ] += 1
    timeline = Timeline.of(df, keys, ORDER_COLUMNS if keys else ["key", *ORDER_COLUMNS])
    assert to_multiset(timeline.with_running(df, aggregates)) == expected


def test_lag_skips_segments_emptied_by_filter(strained_spark):
    df = strained_spark.range(2_000).select(
        lit(1).alias("key"), "id", (col("id") % 2).alias("parity")
    )
    timeline = Timeline.of(df, ["key"], ["id"]).within("parity")
    lagged_df = timeline.with_previous(
        df.where(col("id").isin(2, 3, 1_000, 1_999)), ["id"]
    )
    assert to_multiset(lagged_df.select("id", before("id"))) == Counter(
        [(2, None), (3, None), (1_000, 2), (1_999, 3)]
    )


def test_hot_key_is_split_evenly_across_segments(spark):
    row_count = 300_000
    df = spark.range(row_count).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 9_000).alias("key"), "id"
    )
    segments = Timeline.of(df, ["key"], ["id"]).segments
    segment_sizes_df = segments.assign(df).groupBy("key", SEGMENT).count()
    assert segment_sizes_df.agg(F.max("count")).first()[0] < row_count / 100
    assert segment_sizes_df.where((col("key") != -1) & (col(SEGMENT) != 0)).isEmpty()


@pytest.mark.parametrize(
    "tied",
    [
        "TIMESTAMP_NTZ '2024-01-01 10:00:00.123456'",
        "CAST(NULL AS DATE)",
        "'same'",
        "0.1D",
    ],
)
def test_segmentation_breaks_ties_with_next_order_column(strained_spark, tied):
    df = strained_spark.range(20_000).selectExpr(
        f"{tied} AS first", "id % 2 AS second", "id"
    )
    segments = Timeline.of(df, [], df.columns).segments
    segment_ids = [
        row[SEGMENT] for row in segments.assign(df).orderBy("second", "id").collect()
    ]
    assert segment_ids == sorted(segment_ids)
    assert max(Counter(segment_ids).values()) < 1_000


def test_heavily_duplicated_rows_are_deduplicated_before_windowing(strained_spark):
    df = strained_spark.range(3_000).select(
        lit(1).alias("key"), least("id", lit(999)).alias("at")
    )
    timeline = Timeline.of(df, ["key"], ["at"])
    assert timeline.segments.has_mass_copies
    numbered_df = timeline.with_running(df, {"number": running_count()})
    assert to_multiset(numbered_df, "at", "number") == Counter(
        (position, position + 1) for position in range(1_000)
    )


def test_missing_key_error_includes_column_name(spark):
    with pytest.raises(MissingColumnError, match="owner"):
        Timeline.of(spark.range(1), ["owner"], ["id"])


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_matches_brute_force(session, strictly_before):
    rng = random.Random(3)
    keys = [1, 1, 1, 2, 3, None]
    left_rows = [
        (row_id, rng.choice([*keys, 4]), rng.randrange(40)) for row_id in range(400)
    ]
    states = {
        (rng.choice(keys), rng.randrange(40)): rng.choice(["x", "y", None])
        for _ in range(25)
    }
    expected = Counter()
    for row_id, key, ts in left_rows:
        cutoff = ts - 1 if strictly_before else ts
        matched_ts = max(
            (
                state_ts
                for state_key, state_ts in states
                if key is not None and state_key == key and state_ts <= cutoff
            ),
            default=None,
        )
        expected[row_id, key, ts, matched_ts, states.get((key, matched_ts))] += 1
    right_rows = [(key, ts, ts, value) for (key, ts), value in states.items()]
    left_df = session.createDataFrame(
        [*left_rows, *left_rows[:50]], "number int, key int, at int"
    )
    right_df = session.createDataFrame(
        right_rows * 2, "key int, at int, since int, value string"
    )
    assert (
        to_multiset(
            as_of_join(left_df, right_df, "key", "at", ["number"], strictly_before)
        )
        == expected
    )

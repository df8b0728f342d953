"""Tests that hard negative mining with the threshold algorithm returns the same triples as brute-force scoring."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from revtrail.llm import hard_negatives as mining_module
from revtrail.llm.hard_negatives import MiningConfig, mine_hard_negatives
from revtrail.llm.queries import hard_negatives
from revtrail.llm.sorted_lists import SortedLists
from revtrail.specifications import get_specification
from tests.llm.support import EDGE_CASE_VECTORS, create_labelled_vectors_df
from tests.support import assert_matches_sql, to_multiset, get_sample_folder


def brute_force_hard_negatives(rows, anchor_ids, config):
    quantized = {
        vec_id: [math.floor(config.scale * x) for x in vector]
        for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    for anchor_id in anchor_ids:
        scores = {
            vec_id: sum(x * y for x, y in zip(quantized[anchor_id], vector))
            for vec_id, vector in quantized.items()
        }
        ranked_ids = sorted(
            scores.keys() - {anchor_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive_id in [
            vec_id for vec_id in ranked_ids if labels[vec_id] == labels[anchor_id]
        ][: config.positives]:
            low, high = (
                config.min_percent * scores[positive_id],
                config.max_percent * scores[positive_id],
            )
            negative_ids = [
                vec_id
                for vec_id in ranked_ids
                if labels[vec_id] != labels[anchor_id]
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative_id in enumerate(negative_ids[: config.negatives], 1):
                yield anchor_id, positive_id, rank, negative_id, scores[
                    positive_id
                ], scores[negative_id]


def test_sample_matches_sql(spark):
    folder = get_sample_folder("sf0.1")
    assert_matches_sql(
        hard_negatives(spark, folder), folder, get_specification("hard_negatives")
    )


def test_handles_ties_and_skewed_labels_and_vectors_across_blocks_and_slices(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(mining_module, "BLOCK_COMPONENTS", 200)
    monkeypatch.setattr(mining_module, "ANCHORS_PER_SLICE", 15)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (400, 5)) / 2
    vectors[::3], vectors[10] = vectors[0], 0
    rows = list(
        zip(
            range(-200, 200),
            vectors.tolist(),
            np.maximum(rng.integers(-20, 40, 400), 0).tolist(),
        )
    )
    vectors_df = create_labelled_vectors_df(strained_spark, rows)
    config = MiningConfig(3, 4, min_percent=55, max_percent=95, scale=3)
    actual = to_multiset(
        mine_hard_negatives(vectors_df, vectors_df.where("vec_id % 5 = 0"), config)
    )
    assert len(actual) > 500 and actual == Counter(
        brute_force_hard_negatives(rows, range(-200, 200, 5), config)
    )


def test_score_bounds_are_inclusive_and_invalid_rows_are_ignored(spark):
    same_label_rows = [
        (1, [1.0, 0.0], 0),
        (2, [10.0, 7.0], 0),
        (2, [10.0, 7.0], 0),
        (2, [99.0, 0.0], 0),
        (3, [-10.0, 0.0], 0),
    ]
    other_label_rows = [
        (4, [11.0], 1),
        (5, [10.0], 1),
        (6, [8.9, 1.0, 1.0], 2),
        (7, [7.9, 0.0], 1),
        (8, [-9.0], 1),
        (9, [], 1),
    ]
    invalid_rows = [
        (None, [9.0], 1),
        (10, [9.0], None),
        *((20 + n, vector, 1) for n, vector in enumerate(EDGE_CASE_VECTORS)),
    ]
    vectors_df = create_labelled_vectors_df(
        spark, [*same_label_rows, *other_label_rows, *invalid_rows]
    )
    anchors_df = spark.createDataFrame(
        [(1,), (1,), (10,), (21,), (None,), (999,)], "vec_id int"
    )
    result_df = mine_hard_negatives(vectors_df, anchors_df, MiningConfig(scale=1))
    assert to_multiset(result_df) == Counter(
        [(1, 2, 1, 5, 10, 10), (1, 2, 2, 6, 10, 8)]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0)], [(1, [], 0), (2, [], 0), (3, [], 1)]]
)
def test_empty_and_degenerate_inputs_match_brute_force(spark, rows):
    vectors_df = create_labelled_vectors_df(spark, rows)
    assert to_multiset(mine_hard_negatives(vectors_df, vectors_df)) == Counter(
        brute_force_hard_negatives(rows, [row[0] for row in rows], MiningConfig())
    )


def test_score_overflow_raises(spark):
    vectors_df = create_labelled_vectors_df(spark, [(1, [1e9], 0), (2, [1e9], 0)])
    with pytest.raises(PythonException, match="too large"):
        mine_hard_negatives(vectors_df, vectors_df)


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 60), st.integers(0, 4), st.integers(1, 5), st.integers(0, 2**32))
def test_sorted_lists_return_top_k_per_score_range(num_rows, dimensions, top_k, seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (num_rows, dimensions))
    anchor = rng.integers(-2, 3, dimensions)
    is_eligible = rng.random(num_rows) < 0.8
    score_ranges = rng.integers(-8, 12, (3, 2))
    scores = vectors @ anchor
    ranked_rows = sorted(np.flatnonzero(is_eligible), key=lambda row: -scores[row])
    expected = [
        (range_index, row, scores[row])
        for range_index, (low, high) in enumerate(score_ranges)
        for row in [row for row in ranked_rows if low <= scores[row] <= high][:top_k]
    ]
    assert (
        list(
            zip(
                *SortedLists(vectors).best(anchor, is_eligible, score_ranges, top_k)[:3]
            )
        )
        == expected
    )


def test_search_terminates_early_for_sparse_anchor():
    vectors = np.random.default_rng(0).normal(0, 100, (20_000, 16)).astype(np.int64)
    anchor = np.array([90, -70, 5, *[0] * 13])
    result = SortedLists(vectors).best(
        anchor, np.ones(len(vectors), bool), np.array([[0, 10**9]]), 5
    )
    assert (
        result.rows.tolist()
        == np.argsort(-vectors @ anchor, kind="stable")[:5].tolist()
    )
    assert result.rows_scored < len(vectors) / 10

"""Test multi-probe LSH nearest-neighbour search against brute force."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from revtrail.llm import neighbours
from revtrail.llm.neighbours import SearchConfig, nearest_neighbours
from revtrail.llm.pstable import HashFamily, IndexParams
from revtrail.llm.queries import nearest_embeddings
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support import to_multiset, get_sample_folder


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def compute_recall(result, matrix, query_ids):
    rows_by_query = defaultdict(list)
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(query_ids)
    hits = 0
    for query_id, rows in rows_by_query.items():
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], abs=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(rows_by_query))


def test_recall_on_sample_data(spark):
    matrix = np.array(
        [row["embedding"] for row in read_sample_rows("embeddings", "sf0.1")]
    )
    assert (
        compute_recall(
            nearest_embeddings(spark, get_sample_folder("sf0.1")),
            matrix,
            range(0, len(matrix), 100),
        )
        >= 0.9
    )


def test_recall_generalizes_to_unseen_queries_on_skewed_data(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ENTRIES_PER_SHARD", 200)
    monkeypatch.setattr(neighbours, "PROBES_PER_SLICE", 20)
    rng = np.random.default_rng(1)
    matrix = 100 * rng.standard_normal((30, 16))[
        rng.integers(30, size=1500)
    ] + rng.normal(0, 30, (1500, 16))
    matrix[::3] = matrix[0]
    vectors = table(spark, enumerate(matrix.tolist()))
    result = nearest_neighbours(
        vectors, vectors.where("vec_id % 5 = 0"), SearchConfig(fit_queries=50)
    )
    assert compute_recall(result, matrix, range(0, 1500, 5)) >= 0.9


def test_clustered_vectors_reach_high_recall_with_few_comparisons(spark):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((200, 32))[
        rng.integers(200, size=10_000)
    ] + rng.normal(0, 0.2, (10_000, 32))
    vectors = table(spark, enumerate(matrix.tolist()))
    result = nearest_neighbours(
        vectors,
        vectors.where("vec_id % 25 = 0"),
        SearchConfig(fit_queries=40),
        with_effort=True,
    )
    assert compute_recall(result, matrix, range(0, 10_000, 25)) >= 0.92
    assert np.mean([row.n_measured for row in result.collect()]) < 0.03 * len(matrix)


def test_vectors_in_probed_buckets_are_compared_exactly_once(spark, monkeypatch):
    matrix = np.random.default_rng(3).standard_normal((800, 8))
    family = HashFamily.draw(IndexParams(5, 6, 16, 7.0), 8)
    monkeypatch.setattr(neighbours, "fit_family", lambda *_: family)
    monkeypatch.setattr(neighbours, "ENTRIES_PER_SHARD", 40)
    monkeypatch.setattr(neighbours, "PROBES_PER_SLICE", 10)
    is_probed = (
        family.probe_order(matrix[:30])[0][:, None] == family.buckets(matrix)[..., None]
    ).any(axis=-1)
    vectors = table(spark, enumerate(matrix.tolist()))
    result = nearest_neighbours(
        vectors, vectors.where("vec_id < 30"), with_effort=True
    ).collect()
    assert {row.query_id: row.n_measured for row in result} == dict(
        enumerate(is_probed.any(axis=-1).sum(axis=1))
    )
    assert is_probed.sum() > 2 * is_probed.any(axis=-1).sum()


def test_estimated_retrieval_probability_matches_observed_rate():
    rng = np.random.default_rng(4)
    params = IndexParams(tables=3, functions=10, probes=16, width=2.5)
    queries = 10 * rng.standard_normal((2_000, 256))
    offsets = rng.standard_normal((2_000, 256)) / 16
    family = HashFamily.draw(params, 256)
    is_found = (
        family.probe_order(queries)[0] == family.buckets(queries + offsets)[..., None]
    ).any(axis=(1, 2))
    assert (
        0.2
        < is_found.mean()
        == pytest.approx(params.chance_to_find(np.ones(1))[0], abs=0.05)
    )


def test_only_vectors_of_the_same_dimension_are_compared(spark):
    vectors = table(spark, enumerate([[1.0], [3.0], [7.0], [1.0, 1.0], [4.0, 5.0]]))
    assert to_multiset(
        nearest_neighbours(vectors, vectors, SearchConfig(neighbours=1))
    ) == Counter(
        [(0, 1, 1, 2.0), (1, 1, 0, 2.0), (2, 1, 1, 4.0), (3, 1, 4, 5.0), (4, 1, 3, 5.0)]
    )


def test_small_input_returns_all_candidates_and_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (4, [1e6 + 1, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
        [1.0, 0.0, 0.0],
    ]
    vectors = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result = nearest_neighbours(
        vectors, vectors.where("vec_id = 1 OR vec_id >= 10"), SearchConfig(recall=0.5)
    )
    assert to_multiset(result) == Counter(
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 1e6)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    assert nearest_neighbours(table(spark, rows), table(spark, rows)).collect() == []


def test_buckets_are_probed_in_order_of_likelihood():
    family = HashFamily.draw(
        IndexParams(tables=1, functions=5, probes=40, width=1.0), dimensions=3
    )
    query = np.array([[0.3, -1.2, 2.5]])
    bucket_offsets = (query[0] @ family.directions[:, 0] + family.shifts[0]) % 1

    def score_perturbation(deltas):
        return sum(
            {-1: offset, 0: 0, 1: 1 - offset}[delta] ** 2
            for delta, offset in zip(deltas, bucket_offsets)
        )

    best_perturbations = np.array(
        sorted(product((-1, 0, 1), repeat=5), key=score_perturbation)[:40]
    )
    expected = family.buckets(query)[0] + best_perturbations @ family.weights[0]
    assert family.probe_order(query)[0][0, 0].tolist() == expected.tolist()


def test_duplicate_vectors_match_each_other_but_not_themselves(spark):
    duplicates = [(vec_id, [1.0, -0.0 if vec_id % 2 else 0.0]) for vec_id in range(300)]
    vectors = spark.createDataFrame(
        [*duplicates, (300, [4.0, 4.0])], "vec_id long, embedding array<double>"
    )
    expected = [
        (query_id, rank, vec_id, 5.0 if query_id == 300 else 0.0)
        for query_id in range(301)
        for rank, vec_id in enumerate(
            [other_id for other_id in range(11) if other_id != query_id][:10], 1
        )
    ]
    assert (
        sorted(map(tuple, nearest_neighbours(vectors, vectors).collect())) == expected
    )

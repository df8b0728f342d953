"""Test that GNAT search yields the same nearest entries, codebooks and codes as brute force."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revtrail.llm.gnat import Gnat, sqrt_bounds
from revtrail.llm.quantization import (
    QuantizationConfig,
    compress_vectors,
    restore_vectors,
    train_codebooks,
)
from revtrail.llm.queries import embedding_codes
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_VECTORS,
    create_labelled_vectors_df,
    read_sample_rows,
)
from tests.support import to_multiset, get_sample_folder


def pairwise_squared_distances(points, entries):
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def brute_force_embedding_codes(rows):
    """Compute the expected ``embedding_codes`` output. Rows must be valid and sorted by ID."""
    points = np.floor(1024 * np.array([vector for _, vector, _ in rows])).astype(
        np.int64
    )
    codebook_values, codes, errors = [], [], 0
    for subvectors in np.split(points, 4, axis=1):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            nearest = pairwise_squared_distances(subvectors, centroids).argmin(axis=1)
            for index in set(nearest):
                centroids[index] = (
                    subvectors[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
        codebook_values += centroids.ravel().tolist()
        codes.append(
            pairwise_squared_distances(subvectors, centroids).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(subvectors, centroids).min(axis=1)
    error_by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        error_by_label[label] += error
    digest = sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    return Counter(
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(rows, zip(*codes), errors)
    )


def test_sample_matches_brute_force(spark):
    rows = sorted(
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_sample_rows("embeddings", "sf0.1")
    )
    assert to_multiset(
        embedding_codes(spark, get_sample_folder("sf0.1"))
    ) == brute_force_embedding_codes(rows)


@pytest.mark.parametrize("count", [1, 30, 900])
def test_handles_ties_skew_and_edge_case_rows(strained_spark, count):
    matrix = np.random.default_rng(count).integers(-12, 12, (count, 8)) / 1000
    matrix[::3] = matrix[0]
    rows = [
        (vec_id - 9, vector, vec_id % 3 or None)
        for vec_id, vector in enumerate(matrix.tolist())
    ]
    rows = [rows[0], *rows, (None, [0.02] * 8, 1)]
    df = create_labelled_vectors_df(
        strained_spark,
        [*((-99, vector, 1) for vector in EDGE_CASE_VECTORS), *reversed(rows)],
    )
    assert to_multiset(
        embedding_codes(strained_spark, {"embeddings": df})
    ) == brute_force_embedding_codes(rows)


def test_reconstruction_error_matches_reported_error(spark):
    vectors = [*np.random.default_rng(0).normal(0, 1, (50, 5)).tolist(), [0.5], []]
    df = create_labelled_vectors_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    codebooks = train_codebooks(
        df, QuantizationConfig(parts=3, entries=8, passes=2, scale=64)
    )
    restored = restore_vectors(compress_vectors(df, codebooks), codebooks).collect()
    assert len(restored) == len(vectors)
    for row in restored:
        original = np.floor(
            64 * np.pad(vectors[row.vec_id], (0, 6 - len(vectors[row.vec_id])))
        )
        assert (len(row.code), row.error) == (
            3,
            ((original - 64 * np.array(row.embedding)) ** 2).sum(),
        )
        assert (
            tuple(row[name] for name in CONFLICTING_COLUMN_NAMES)
            == CONFLICTING_COLUMN_NAMES
        )


@pytest.mark.parametrize(
    ("rows", "codes"), [([], []), ([(1, None, 1)], []), ([(1, [], 1)], ["00000000"])]
)
def test_handles_empty_input_and_null_or_empty_vectors(spark, rows, codes):
    tables = {"embeddings": create_labelled_vectors_df(spark, rows)}
    assert [row.code for row in embedding_codes(spark, tables).collect()] == codes


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 120),
    st.integers(1, 4),
    st.sampled_from([2, 5, 2**29]),
    st.integers(2, 9),
    st.integers(0, 2**32),
)
def test_gnat_finds_nearest_entry_and_breaks_ties_by_index(
    size, dimensions, spread, degree, seed
):
    rng = np.random.default_rng(seed)
    entries, queries = (
        rng.integers(-spread, spread, (count, dimensions)) for count in (size, 60)
    )
    result = Gnat(entries, degree).nearest(queries)
    distances = pairwise_squared_distances(queries, entries)
    assert result.indices.tolist() == distances.argmin(axis=1).tolist()
    assert result.errors.tolist() == distances.min(axis=1).tolist()


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 120),
    st.integers(1, 3),
    st.sampled_from([3, 300]),
    st.integers(2, 9),
    st.integers(0, 2**32),
)
def test_gnat_is_exact_beyond_floating_point_precision(
    size, dimensions, spread, degree, seed
):
    rng = np.random.default_rng(seed)
    entries, queries = (
        2**29 + rng.integers(-spread, spread, (count, dimensions))
        for count in (size, 60)
    )
    result = Gnat(entries, degree).nearest(queries)
    distances = pairwise_squared_distances(queries, entries)
    assert result.indices.tolist() == distances.argmin(axis=1).tolist()
    assert result.errors.tolist() == distances.min(axis=1).tolist()


def test_gnat_prunes_most_entries_on_clustered_data():
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (20, 16))[
        rng.integers(20, size=1256)
    ] + rng.integers(-60, 60, (1256, 16))
    assert Gnat(points[:256]).nearest(points[256:]).measured < 256 * 1000 / 5


@given(st.integers(1, 2**31 - 1), st.integers(-1, 1))
def test_sqrt_bounds_returns_floor_and_ceiling_near_perfect_squares(root, offset):
    value = root**2 + offset
    (lower,), (upper,) = sqrt_bounds(np.array([value]))
    assert (lower, upper) == (
        math.isqrt(value),
        math.isqrt(value - 1) + 1 if value else 0,
    )

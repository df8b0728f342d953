"""Tests that MinHash finds the same connected components as brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revtrail.llm import linking
from revtrail.llm.bitmaps import screen_tiles, set_bitmaps
from revtrail.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from revtrail.llm.queries import near_duplicates
from revtrail.llm.stars import star_components
from revtrail.specifications import get_specification
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_similarity_components,
    documents,
    generate_near_duplicates,
    generate_random_words,
    reference_connected_components,
    split_on_whitespace,
)
from tests.support import assert_matches_sql, to_multiset, get_sample_folder


def shingles(text, shingle_size):
    words = split_on_whitespace((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def test_sample_matches_sql(spark):
    assert_matches_sql(
        near_duplicates(spark, get_sample_folder()),
        get_sample_folder(),
        get_specification("near_duplicates"),
    )


def test_finds_all_pairs_near_threshold_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ELEMENTS", 4_000)
    monkeypatch.setattr(linking, "BLOCK_BYTES", 2_000)
    boilerplate = generate_random_words(7, 60)
    texts = [
        *generate_near_duplicates(1, 150),
        *(" ".join(boilerplate + generate_random_words(100 + n, n)) for n in range(40)),
    ]
    texts += EDGE_CASE_TEXTS * 2
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in enumerate(texts)}
    components = brute_force_similarity_components(shingle_sets, 85)
    result_df = near_duplicate_components(
        documents(spark, enumerate(texts)),
        MinHashConfig(shingle_words=3, threshold=0.85),
    )
    assert to_multiset(result_df) == Counter(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in shingle_sets
    )
    assert 50 < len(set(components.values())) < 150


def generate_templated_pages(count):
    """Generate pages that differ only in every tenth word, so they are similar but well below the threshold."""
    rng = random.Random(0)
    template = generate_random_words(1, 300)
    return [
        [
            word + str(rng.randrange(10)) * (n % 10 == 0)
            for n, word in enumerate(template)
        ]
        for _ in range(count)
    ]


@pytest.mark.parametrize("is_crowded", [False, True])
def test_only_near_duplicate_templated_pages_reach_exact_comparison(
    spark, monkeypatch, is_crowded
):
    monkeypatch.setattr(
        linking, "CROWDED_BUCKET", 8 if is_crowded else linking.CROWDED_BUCKET
    )
    monkeypatch.setattr(linking, "PAIRS_PER_ENTRY", 0.2)
    original_tiles = linking._tiles
    group_sizes = {"area": Counter()}

    def spy_on_tiles(members_df, group_column, *weights):
        group_sizes[group_column] = to_multiset(members_df, group_column)
        return original_tiles(members_df, group_column, *weights)

    monkeypatch.setattr(linking, "_tiles", spy_on_tiles)
    pages = generate_templated_pages(400)
    texts = [
        *map(" ".join, pages),
        *(" ".join(page[: 240 + 3 * n]) for n, page in enumerate(pages[-20:])),
    ]
    components = brute_force_similarity_components(
        {doc_id: shingles(text, 3) for doc_id, text in enumerate(texts)}, 85
    )
    # With so few hashes the LSH bands are short, so no bucket contains only a near-duplicate and its original.
    result_df = near_duplicate_components(
        documents(spark, enumerate(texts)), MinHashConfig(3, 0.85, hashes=20)
    )
    assert to_multiset(result_df, "doc_id", "component_id") == Counter(
        components.items()
    )
    assert 0 < group_sizes["area"].total() <= 40
    assert (max(group_sizes["shelf"].values()) < 100) == is_crowded


@settings(deadline=None)
@given(st.integers(1, 3_000), st.integers(0, 300), st.integers(0, 300))
def test_bitmap_filter_keeps_pair_exactly_at_threshold(
    num_shared, num_left_only, num_right_only
):
    threshold = Fraction(num_shared, num_shared + num_left_only + num_right_only)
    sets = pa.array(
        [range(-num_left_only, num_shared), range(num_shared + num_right_only)],
        pa.list_(pa.int64()),
    )
    rows = pa.table(set_bitmaps(threshold, pa.array([1, 2]), sets)).to_pylist()
    (width, num_bitmaps), *_ = Counter(row["width"] for row in rows).most_common()
    tile = [
        {**row, "side": 0, "class": row["id"]} for row in rows if row["width"] == width
    ]
    candidate_pairs = screen_tiles(threshold, pa.array([width]), pa.array([tile]))
    assert (num_bitmaps, *candidate_pairs["a"], *candidate_pairs["b"]) == (2, 2, 1)


def test_deduplication_handles_threshold_boundary_casing_and_edge_cases(spark):
    words = generate_random_words(1, 24)
    other_words = generate_random_words(2, 24)
    at_threshold = [(1, " ".join(words)), (2, " ".join(words[:20]))]
    below_threshold = [(3, " ".join(other_words)), (4, " ".join(other_words[:19]))]
    edge_cases = [
        (5, "Ab c"),
        (5, "Ab c"),
        (6, "aB\nC"),
        (7, "É"),
        (8, "é"),
        (None, "ab c"),
        (9, None),
        (10, None),
    ]
    docs_df = documents(spark, [*at_threshold, *below_threshold, *edge_cases])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, 5, 7, 8, None, 9, 10]
    )


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_signatures_estimate_jaccard_similarity():
    words = generate_random_words(1, 3000)
    config = MinHashConfig(shingle_words=1, hashes=1000)
    left_signature, right_signature = config.signatures(
        config.shingles(pa.array([" ".join(words[:2000]), " ".join(words[1000:])]))
    )
    assert (left_signature == right_signature).mean() == pytest.approx(1 / 3, abs=0.05)


def test_star_components_handles_chains_hubs_and_cycles(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (1000, 1000),
        (-1, -2),
        (-2, -1),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = star_components(
        spark.createDataFrame([*edges, (5, None)], "x long, y long")
    )
    assert to_multiset(result_df) == Counter(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )

"""Test substring deduplication against a brute-force sliding-window search."""

import random
from collections import Counter

import pytest

from revtrail.llm import substrings
from revtrail.llm.queries import repeated_passages
from revtrail.llm.substrings import remove_repeated_passages
from revtrail.specifications import get_specification
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    split_on_whitespace,
)
from tests.support import assert_matches_sql, to_multiset, get_sample_folder


def brute_force_substring_dedup(rows, window):
    def enumerate_windows(text):
        words = split_on_whitespace(text)
        return enumerate(
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        )

    min_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: -row[0]):
        min_doc_ids.update((passage, doc_id) for _, passage in enumerate_windows(text))
    for doc_id, text in rows:
        starts = [
            start
            for start, passage in enumerate_windows(text)
            if min_doc_ids[passage] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = tuple(
            word
            for index, word in enumerate(split_on_whitespace(text))
            if index not in removed_indices
        )
        yield doc_id, len(kept_words) + len(removed_indices), len(
            removed_indices
        ), kept_words


def assert_matches_brute_force(spark, rows, window):
    cleaned = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_on_whitespace(row.text)))
        for row in cleaned
    )
    assert actual == Counter(brute_force_substring_dedup(rows, window))
    assert (
        0 < sum(row.n_removed for row in cleaned) < sum(row.n_words for row in cleaned)
    )


def test_sample_matches_sql(spark):
    assert_matches_sql(
        repeated_passages(spark, get_sample_folder()),
        get_sample_folder(),
        get_specification("repeated_passages"),
    )


@pytest.mark.parametrize(("window", "alphabet"), [(3, "abcdefghijkl"), (13, "ab")])
def test_handles_overlapping_passages_with_small_vocabulary(spark, window, alphabet):
    rng = random.Random(window)
    rows = [
        (doc_id - 20, " ".join(rng.choices(alphabet, k=rng.randint(0, 120))))
        for doc_id in range(60)
    ]
    periodic_rows = [
        (100, "a b " * 400),
        (101, "b a " * 90 + "c " + "a b " * 300),
        (102, "a " * 500),
    ]
    assert_matches_brute_force(spark, rows + periodic_rows, window)


def test_frequent_passage_is_deduplicated_across_shards(spark, monkeypatch):
    monkeypatch.setattr(substrings, "PASSAGES_PER_SHARD", 3)
    monkeypatch.setattr(substrings, "STRETCHES_PER_SLICE", 10)
    monkeypatch.setattr(substrings, "MAX_COMMON_PHRASES", 0)
    passage = generate_random_words(-1000, 70)
    line = generate_random_words(-2000, 45)
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *generate_random_words(doc_id // 2, 20),
                    *line,
                    *generate_random_words(500 + doc_id, 30),
                    *passage,
                ]
            ),
        )
        for doc_id in range(90)
    ]
    long_text = generate_random_words(3000, 60_000)
    assert_matches_brute_force(
        spark, [*rows, (200, " ".join(long_text)), (201, " ".join(long_text[-50:]))], 50
    )


def test_handles_very_long_word_in_repeated_passage(spark):
    long_word = "y" * 1_000_000
    assert_matches_brute_force(
        spark,
        [
            (1, f"a {long_word} b c"),
            (2, f"x a {long_word} b"),
            (3, f"a {long_word}z b c"),
        ],
        3,
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        (1, "a b c a b c"),
        (2, " x\ta  b\nc\n y "),
        (2, "a b c"),
        (3, "a b"),
        (None, "a b c"),
        (None, "p q r"),
    ]
    rows += [
        (4, "p q r"),
        (4, "p q r"),
        (5, "A b c xa b c"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows), window=3)
    expected = [
        (2, " x\ty ", 3),
        (2, "", 3),
        *((doc_id, text, 0) for doc_id, text in rows if doc_id != 2),
    ]
    assert to_multiset(cleaned, "doc_id", "text", "n_removed") == Counter(expected)
    assert cleaned.first()[2:-2] == CONFLICTING_COLUMN_NAMES


def test_no_documents(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []

"""Test spot signatures (SpotSigs) against a naive reference implementation."""

import base64
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from revtrail.llm.queries import fingerprint_classes
from revtrail.llm.spot_signatures import (
    SpotSigsConfig,
    common_words,
    compare_texts,
    match_documents,
    pruned_jaccard,
    with_fingerprint,
)
from revtrail.llm.words import PUNCTUATION
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_similarity_components,
    documents,
    generate_near_duplicates,
    generate_random_words,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support import to_multiset, get_sample_folder

ANCHORS = tuple(generate_random_words(1, 120)[::3])


def reference_signatures(text, spot_sigs):
    words = [word.lower().strip(PUNCTUATION) for word in split_on_whitespace(text)]
    anchor_indices = [
        index for index, word in enumerate(words) if word in spot_sigs.anchors
    ] or range(len(words))
    step, signatures = spot_sigs.spot_distance, set()
    for index in anchor_indices:
        content_words = [
            word for word in words[index + 1 :] if word not in spot_sigs.anchors
        ]
        signatures.add(
            (words[index], *content_words[step - 1 :: step][: spot_sigs.chain_length])
        )
    return signatures


@pytest.mark.parametrize(
    "spot_sigs",
    [SpotSigsConfig(ANCHORS), SpotSigsConfig(ANCHORS, 3, 2), SpotSigsConfig(())],
)
def test_pruned_jaccard_matches_reference_similarity(spot_sigs):
    texts = [
        *generate_near_duplicates(1, 15),
        *EDGE_CASE_TEXTS,
        ANCHORS[0],
        f"{ANCHORS[0].upper()}, x.",
    ]
    hashed = spot_sigs.signatures(pa.array(texts))
    reference = [reference_signatures(text, spot_sigs) for text in texts]
    for query, left in zip(hashed, reference):
        expected = [
            len(left & right) / len(left | right) if left | right else 1
            for right in reference
        ]
        assert [pruned_jaccard(query, other) for other in hashed] == expected
        assert [pruned_jaccard(query, other, 0.7) for other in hashed] == [
            score * (score >= 0.7) for score in expected
        ]


def test_match_documents_finds_same_components_as_brute_force(spark):
    texts = [
        " ".join(text.split()[: 120 - 3 * (index % 20)])
        for index, text in enumerate(generate_near_duplicates(1, 120))
    ]
    texts += EDGE_CASE_TEXTS * 2
    signatures = {
        doc_id: reference_signatures(text, SpotSigsConfig(ANCHORS))
        for doc_id, text in enumerate(texts)
    }
    components = brute_force_similarity_components(signatures, 80)
    matched = match_documents(
        documents(spark, [*enumerate(texts), (None, "x")]), SpotSigsConfig(ANCHORS)
    )
    assert to_multiset(matched) == Counter(
        [
            (None, 1, None),
            *((key, len(signatures[key]), components[key]) for key in signatures),
        ]
    )
    assert 20 < len(set(components.values())) < 120


def test_sample_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    spot_sigs = SpotSigsConfig(common_words(documents(spark, texts.items())))
    signatures = dict(
        zip(texts, map(set, spot_sigs.signatures(pa.array(texts.values()))))
    )
    components = brute_force_similarity_components(signatures, 80)
    grouped = fingerprint_classes(spark, get_sample_folder("sf0.001"))
    assert to_multiset(grouped) == Counter(
        (key, len(signatures[key]), components[key]) for key in signatures
    )
    assert len(set(components.values())) < len(signatures)


def test_anchors_are_the_most_frequent_words(spark):
    docs = documents(
        spark,
        [(1, "The cat, the dog; THE end ... ... ... ..."), (None, "a dog"), (2, None)],
    )
    assert common_words(docs, 3) == ("the", "dog", "a")
    assert common_words(documents(spark, [])) == ()


def test_fingerprints_depend_only_on_text(spark):
    spot_sigs = SpotSigsConfig(("the",))
    docs = documents(
        spark,
        [
            (1, "menu | the cat sat"),
            (1, "menu | the cat sat"),
            (None, "The cat sat."),
            (2, None),
        ],
    )
    fingerprints = Counter(
        row.fingerprint for row in with_fingerprint(docs, spot_sigs).collect()
    )
    assert {
        len(np.frombuffer(base64.b64decode(key), "<u8")): count
        for key, count in fingerprints.items()
    } == {1: 3, 0: 1}
    compared = compare_texts(
        docs.withColumn("other", lit("the cat sat on the mat")), spot_sigs, "other"
    )
    assert Counter(row.near_other for row in compared.collect()) == {0.5: 3, 0.0: 1}


def test_no_documents(spark):
    assert match_documents(documents(spark, []), SpotSigsConfig(())).collect() == []

"""Test that per-word encoding and chunk reuse produce the same token IDs as the reference tokenizer."""

import hashlib
import json
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revtrail.llm import tokens
from revtrail.llm.arrays import Ragged
from revtrail.llm.chunk_reuse import (
    split_into_chunks,
    encode_documents,
    repair_chunk_boundaries,
)
from revtrail.llm.queries import (
    PACKING_VOCABULARY,
    ROUND_TRIP_VOCABULARY,
    token_round_trip,
)
from revtrail.llm.tokens import (
    TOKEN_ID,
    BatchTokenizer,
    read_tokenizer_definition,
    resolve_tokenizer_path,
    with_decoded_text,
    with_token_ids,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    read_sample_rows,
)
from tests.support import to_multiset, get_sample_folder

FRAGMENTS = [
    *"aeZ1.,'! \n\t\r\x0b\x1c\x85  　́éİΣ世😀",
    "'s",
    "'ll",
    "the",
    "ing",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join), max_size=4
)

# The last variant adds a prefix space to every text, so substrings cannot be encoded independently.
VARIANTS = [
    (ROUND_TRIP_VOCABULARY, False),
    (PACKING_VOCABULARY, False),
    (PACKING_VOCABULARY, True),
]


@cache
def tokenizers_of(name, prefix_space=False):
    config = json.loads(read_tokenizer_definition(resolve_tokenizer_path(name)))
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return Tokenizer.from_str(json.dumps(config)), BatchTokenizer(json.dumps(config))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("variant", VARIANTS)
@settings(deadline=None, max_examples=150)
@given(texts=TEXTS, cuts=st.sets(st.integers(0, 300)))
def test_repairs_chunk_boundaries_at_any_split_point(variant, texts, cuts):
    tokenizer, codec = tokenizers_of(*variant)
    batch = Ragged.from_bytes(pa.array(texts, pa.string()))
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert codec.encode(batch).to_lists().to_pylist() == expected
    assert codec.decode(codec.encode(batch)).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )
    char_boundaries = [
        cut
        for cut in cuts
        if cut < len(batch.values) and batch.values[cut] & 0xC0 != 0x80
    ]
    chunks = Ragged(batch.values, np.unique([*batch.offsets, *char_boundaries]))
    assert (
        repair_chunk_boundaries(batch, chunks, codec.encode(chunks), codec)
        .to_lists()
        .to_pylist()
        == expected
    )


def test_chunk_boundaries_are_stable_when_passage_is_shifted():
    passage = " ".join(generate_random_words(1, 2000))
    original_chunks, shifted_chunks = (
        {
            chunk.tobytes()
            for chunk in split_into_chunks(Ragged.from_bytes(pa.array([text])), 128)
        }
        for text in (passage, f"some words before {passage} and after")
    )
    assert len(original_chunks) > 80 and len(original_chunks - shifted_chunks) <= 3


def test_reuses_shared_chunks_and_preserves_edge_case_rows(spark):
    passage = " ".join(generate_random_words(1, 3000))
    other_text = " ".join(generate_random_words(2, 500))
    rows = [
        (1, passage),
        (2, f"Before. {passage} After."),
        (None, passage),
        (3, other_text),
        (3, other_text),
        (3, "é世" * 9000),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 10)
    path = resolve_tokenizer_path(PACKING_VOCABULARY)
    encoded = with_decoded_text(
        encode_documents(documents(spark, rows), path, chunk_bytes=64), path
    ).collect()
    tokenizer, _ = tokenizers_of(PACKING_VOCABULARY)
    assert Counter((row.doc_id, row.decoded) for row in encoded) == Counter(
        (key, text or "") for key, text in rows
    )
    assert all(
        np.frombuffer(row.token_ids, TOKEN_ID).tolist()
        == reference_token_ids(tokenizer, row.decoded)
        for row in encoded
    )
    assert all(
        row.reused_bytes > 0.95 * len(passage)
        for row in encoded
        if row.doc_id in (1, 2, None)
    )
    assert all(row.reused_bytes == 0 for row in encoded if row.doc_id == 3)


def test_sample_digests_match_reference_tokenizer(spark):
    tokenizer = tokenizers_of(ROUND_TRIP_VOCABULARY)[0]
    expected = Counter()
    for row in read_sample_rows("documents"):
        ids = reference_token_ids(tokenizer, row["text"])
        contents = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        ] += 1
    assert (
        to_multiset(token_round_trip(spark, get_sample_folder()).drop("reused_bytes"))
        == expected
    )


def test_long_texts_with_uncached_words_match_reference_tokenizer():
    tokenizer, codec = tokenizers_of(PACKING_VOCABULARY)
    texts = [
        separator.join(generate_random_words(9, 6_000))
        for separator in (" ", ".\n\n", "\N{NO-BREAK SPACE} ", "'s, ")
    ]
    encoded = codec.encode(Ragged.from_bytes(pa.array(texts)))
    assert encoded.to_lists().to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 10)
    tokenizer, codec = tokenizers_of(PACKING_VOCABULARY)
    for text in [" ".join(generate_random_words(seed % 2, 30)) for seed in range(4)]:
        assert codec.encode(
            Ragged.from_bytes(pa.array([text]))
        ).values.tolist() == reference_token_ids(tokenizer, text)


def test_no_documents(spark):
    path = resolve_tokenizer_path(ROUND_TRIP_VOCABULARY)
    assert encode_documents(documents(spark, []), path).collect() == []
    assert with_token_ids(documents(spark, [(1, None)]), path).first().token_ids == b""

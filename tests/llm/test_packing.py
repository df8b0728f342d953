"""Test that sequence packing places each token exactly once, minimizes padding and balances cost."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revtrail.llm.packing import PackingConfig, assemble_sequences, pack_documents
from revtrail.llm.queries import PACKING_VOCABULARY, packed_pieces
from revtrail.llm.tokens import TOKEN_ID, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    read_sample_rows,
)
from tests.support import to_multiset, get_sample_folder


def sum_contiguous_lengths(pieces):
    """Sum the lengths of (key, position, length) triples by key, asserting they are contiguous from 0."""
    totals = defaultdict(int)
    for key, position, length in sorted(pieces):
        assert position == totals[key] and length > 0
        totals[key] += length
    return totals


def reference_placement(config, lengths):
    num_sequences = -(-sum(lengths) // config.capacity)
    free_space = [config.capacity] * num_sequences
    costs = [0.0] * num_sequences
    pending = [(length, document, 0) for document, length in enumerate(lengths)]
    while pending:
        pending.sort(key=lambda item: (item[0], -item[1]))
        remaining, document, start = pending.pop()
        length = min(remaining, max(free_space))
        sequence = min(
            (index for index in range(num_sequences) if free_space[index] >= length),
            key=costs.__getitem__,
        )
        yield document, start, length, sequence, config.capacity - free_space[sequence]
        free_space[sequence] -= length
        costs[sequence] += config.cost(length)
        if length < remaining:
            pending.append((remaining - length, document, start + length))


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    config = PackingConfig(capacity=16, attention_parity=8)
    assert list(config.place(lengths)) == list(reference_placement(config, lengths))


def test_balances_cost_better_than_sequential_packing():
    rng = random.Random(0)
    config = PackingConfig(attention_parity=1024)
    lengths = [min(int(rng.lognormvariate(4.5, 1.0)) + 1, 700) for _ in range(3000)]
    balanced_costs = defaultdict(float)
    sequential_costs = defaultdict(float)
    for piece in config.place(lengths):
        balanced_costs[piece.sequence] += config.cost(piece.length)
    boundaries = np.union1d(
        np.cumsum(lengths), np.arange(0, sum(lengths), config.capacity)
    )
    for start, length in zip(boundaries, np.diff(boundaries)):
        sequential_costs[start // config.capacity] += config.cost(length)
    assert (
        np.std(list(balanced_costs.values()))
        < np.std(list(sequential_costs.values())[:-1]) / 2
    )


def test_sample_pieces_match_tokenizer_ids(spark):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_VOCABULARY)))
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    ids = {
        key: np.uint32([*tokenizer.encode(text, add_special_tokens=False).ids, 1])
        for key, text in texts.items()
    }
    pieces = packed_pieces(spark, get_sample_folder()).collect()
    token_counts = {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert (
        sum_contiguous_lengths((row.doc_id, row.start, row.length) for row in pieces)
        == token_counts
    )
    assert all(row.doc_tokens == token_counts[row.doc_id] for row in pieces)
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    sequence_lengths = sum_contiguous_lengths(
        (row.sequence_id, row.offset, row.length) for row in pieces
    )
    assert max(sequence_lengths.values()) <= 2048 and len(sequence_lengths) == -(
        -sum(token_counts.values()) // 2048
    )


def test_packing_is_order_independent_and_preserves_edge_case_rows(spark):
    rows = [
        (doc_id, " ".join(generate_random_words(doc_id % 9, 20)))
        for doc_id in range(10, 70)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a"), (None, "b")]
    path = resolve_tokenizer_path(PACKING_VOCABULARY)
    pieces, repacked = (
        pack_documents(documents(spark, data), path, pool_bytes=8000)
        for data in (rows, rows[::-1])
    )
    assert to_multiset(pieces) == to_multiset(repacked)
    sequence_lengths = sum_contiguous_lengths(
        to_multiset(pieces, "sequence_id", "offset", "length").elements()
    )
    assert (
        max(sequence_lengths.values()) == 2048
        and len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 5
    )
    assert to_multiset(
        pieces.where("doc_id IS NULL OR doc_id < 2"), "doc_id", "length"
    ) == {(None, 2): 3, (0, 1): 1, (1, 1): 1}


def test_duplicate_rows_are_distributed_across_pools(strained_spark):
    rows = [
        (doc_id, " ".join(generate_random_words(doc_id, 5))) for doc_id in range(600)
    ]
    rows += [rows[0]] * 1_000 + [(None, None)] * 1_001
    pieces = pack_documents(
        documents(strained_spark, rows),
        resolve_tokenizer_path(PACKING_VOCABULARY),
        pool_bytes=10_000,
    )
    first_pieces = pieces.where("start = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        max(Counter(row.sequence_id >> 32 for row in first_pieces).values())
        < len(rows) / 8
    )


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    rows = [(1, 2, [7]), (1, 0, [5, 6]), (2, 0, [1, 2, 3, 4])]
    pieces = spark.createDataFrame(
        [(*placement, np.array(ids, TOKEN_ID).tobytes()) for *placement, ids in rows],
        "sequence_id long, offset long, token_ids binary",
    )
    sequences = sorted(
        assemble_sequences(pieces, PackingConfig(capacity=8, pad_id=9)).collect()
    )
    assert [
        (np.frombuffer(row.token_ids, TOKEN_ID).tolist(), row.piece_lengths)
        for row in sequences
    ] == [
        ([5, 6, 7, 9, 9, 9, 9, 9], [2, 1]),
        ([1, 2, 3, 4], [4]),
    ]


def test_no_documents(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(PACKING_VOCABULARY)
        ).collect()
        == []
    )

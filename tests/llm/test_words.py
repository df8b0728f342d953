"""Check the batch helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from revtrail.llm.arrays import Ragged
from revtrail.llm.execution import BATCH_BYTES, split_batches
from revtrail.llm.words import PUNCTUATION, Words, hash_strings
from tests.llm.support import split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("aB. \t\n\x0b\x00\x1c é😀", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_and_hashing_are_position_independent(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        words.single_spaced().values.tobytes().decode()
        == "".join(f" {word}" for word in expected) + " "
    )
    assert (
        words.hashes().values.tolist()
        == hash_strings(pa.array(expected, pa.string())).tolist()
    )
    assert len(set(words.hashes().values)) == len(set(expected))
    vocabulary, indices = words.vocabulary()
    assert vocabulary.take(indices.values).to_pylist() == [
        word.lower().strip(PUNCTUATION) for word in expected
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 4), max_size=6), max_size=5))
def test_ragged_deduplicates_within_rows_and_round_trips(rows):
    ragged = Ragged.from_lists(pa.array(rows, pa.list_(pa.int64())))
    assert ragged.distinct().to_lists().to_pylist() == [
        sorted(set(row)) for row in rows
    ]
    assert Ragged.from_bytes(ragged.to_bytes(), np.int64).to_lists().to_pylist() == rows


def test_splits_batches_by_size_without_dropping_rows():
    texts = ["a" * (BATCH_BYTES // 2)] * 4 + [None, "b" * 3 * BATCH_BYTES, "c"]
    batches = list(
        split_batches(
            [pa.record_batch({"text": texts}), pa.record_batch({"text": texts[:0]})]
        )
    )
    assert [len(batch) for batch in batches] == [2, 2, 2, 1]

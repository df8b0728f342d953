"""Tokenization and hashing for batches of texts. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revtrail.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    splitmix64,
)

SPACE = ord(" ")
PUNCTUATION = string.punctuation + "«»‘’‚“”„…–—¡¿。、，！？"

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    Attributes:
        text: The UTF-8 bytes of each text.
        starts: The start byte offset of each word.
        ends: The exclusive end byte offset of each word.
        offsets: Text ``i`` contains the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on whitespace. Null texts produce no words."""
        text = Ragged.from_bytes(texts)
        is_space = is_whitespace(text.values)
        is_boundary = np.ones(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] | is_space[:-1]
        is_boundary[text.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
        return cls(
            text,
            starts,
            np.flatnonzero(is_boundary[1:] & ~is_space) + 1,
            np.searchsorted(starts, text.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, grouped by text."""
        return Ragged(
            _hash_ranges(self.text.values, self.starts, self.ends), self.offsets
        )

    def spellings(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the raw words, returning the distinct words and each occurrence's dictionary index."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.text.values)
        )
        words_and_gaps = (
            Ragged(self.text.values, boundaries).to_bytes().view(pa.string())
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def vocabulary(self) -> tuple[pa.Array, Ragged]:
        """Return the vocabulary of lowercased, punctuation-trimmed words, and each text as vocabulary indices."""
        spellings, spelling_indices = self.spellings()
        normalized = pc.utf8_trim(
            pc.utf8_lower(spellings), PUNCTUATION
        ).dictionary_encode()
        return normalized.dictionary, Ragged(
            normalized.indices.to_numpy()[spelling_indices], self.offsets
        )

    def single_spaced(self) -> Ragged:
        """Return one row per word, prefixed with a space. The buffer has a trailing space after the last row."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        buffer = np.full(offsets[-1] + 1, SPACE, np.uint8)
        in_word = np.ones(len(buffer), bool)
        in_word[offsets] = False
        buffer[in_word] = self.text.values[~is_whitespace(self.text.values)]
        return Ragged(buffer, offsets)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, consistent with ``Words.hashes``."""
    text = Ragged.from_bytes(strings)
    return _hash_ranges(text.values, text.offsets[:-1], text.offsets[1:])


def hash_phrases(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete sliding window of ``length`` consecutive values."""
    num_windows = max(len(hashes) - length + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, length):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return splitmix64(combined)


def to_code_points(strings: pa.Array) -> Ragged:
    """Convert each string to its Unicode code points."""
    utf32_bytes = (
        Ragged.from_bytes(strings).values.tobytes().decode().encode("utf-32-le")
    )
    return Ragged.from_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(strings).to_numpy()
    )


def hash_char_ngrams(
    words: Ragged, orders: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each word, padded with a space on both sides, into ``2**bits`` buckets.

    Returns:
        The bucket of the n-gram starting at each character, with one row per n-gram order, and the word offsets into
        those rows. N-grams that would extend past the padded word are assigned bucket 0.
    """
    offsets = lengths_to_offsets(words.lengths + 2)
    size = offsets[-1]
    padded = np.full(size + max(orders), SPACE, np.uint64)
    padded[concat_ranges(offsets[:-1] + 1, words.lengths)] = words.values
    remaining_chars = np.repeat(offsets[1:], words.lengths + 2) - np.arange(size)
    combined, buckets = np.zeros(size, np.uint64), []
    for order in range(1, max(orders) + 1):
        combined = (combined + padded[order - 1 : order - 1 + size]) * HASH_MULTIPLIER
        if order in orders:
            buckets.append(
                (combined >> (64 - bits)).view(np.int64) * (remaining_chars >= order)
            )
    return np.stack(buckets), offsets


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks, mixing each block with its distance from the end of the range."""
    block_counts = (ends - starts + 7) >> 3
    positions = np.repeat(
        starts - 8 * lengths_to_offsets(block_counts)[:-1], block_counts
    )
    positions += 8 * np.arange(len(positions))
    remaining = np.repeat(ends, block_counts) - positions
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = (
        np.ndarray(len(data), "<u8", padded, strides=1)[positions]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return row_sums(
        splitmix64(splitmix64(blocks) + remaining.view(np.uint64)),
        lengths_to_offsets(block_counts),
    )

"""Split words into single-script segments of bounded length.

Chinese, Japanese and Thai have no spaces between words, and often none around foreign names. Splitting at script
boundaries and within long runs lets such text be labelled at the same granularity as space-delimited text.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revtrail.llm.arrays import Ragged, run_starts
from revtrail.llm.words import Words, to_code_points

# Unicode ranges of the major scripts. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = len(SCRIPT_RANGES) + 1

SEGMENT_LETTERS = 20


@dataclass(frozen=True)
class Segments:
    """Segments for a batch of texts. Every letter belongs to one segment, and words without letters have none.

    Attributes:
        words: The words that were segmented.
        letters: Lowercase letters of each distinct word's segments.
        extents: Start and end offsets of each segment within its word, including adjacent symbols and digits.
        by_word: Indices into ``letters`` for each word occurrence.
    """

    words: Words
    letters: Ragged
    extents: np.ndarray
    by_word: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Segments":
        """Split texts into segments. A null text has no segments."""
        words = Words.of(texts)
        vocab, vocab_indices = words.spellings()
        characters = to_code_points(pc.utf8_lower(vocab))
        scripts = _script_table()[characters.values]
        letter_positions = np.flatnonzero(scripts >= 0)
        word_ids = characters.owners[letter_positions]
        indices = np.arange(len(letter_positions))
        run_offsets = indices - np.maximum.accumulate(
            indices * run_starts(word_ids, scripts[letter_positions])
        )
        segment_starts = np.flatnonzero(run_offsets % SEGMENT_LETTERS == 0)

        word_ids = word_ids[segment_starts]
        is_word_start = run_starts(word_ids)
        starts = np.where(
            is_word_start,
            0,
            letter_positions[segment_starts] - characters.offsets[word_ids],
        )
        ends = np.where(
            np.roll(is_word_start, -1),
            characters.lengths[word_ids],
            np.roll(starts, -1),
        )
        vocab_segments = Ragged(
            np.arange(len(segment_starts)),
            np.searchsorted(word_ids, np.arange(len(vocab) + 1)),
        )
        letters = Ragged(
            characters.values[letter_positions],
            np.append(segment_starts, len(letter_positions)),
        )
        return cls(
            words, letters, np.stack([starts, ends]), vocab_segments.take(vocab_indices)
        )

    @property
    def by_text(self) -> Ragged:
        """Indices into ``letters`` for each text."""
        return Ragged(self.by_word.values, self.by_word.offsets[self.words.offsets])

    @property
    def scripts(self) -> np.ndarray:
        """Script ID for each row of ``letters``."""
        return _script_table()[self.letters.values[self.letters.offsets[:-1]]]

    def locate(self, segment_indices: np.ndarray) -> np.ndarray:
        """Map batch-wide segment indices to start and end code point offsets within each segment's text."""
        word_indices = (
            np.searchsorted(self.by_word.offsets, segment_indices, "right") - 1
        )
        text_indices = np.searchsorted(self.words.offsets, word_indices, "right") - 1
        continuation_offsets = np.flatnonzero(self.words.text.values & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [self.words.text.offsets[text_indices], self.words.starts[word_indices]]
        )
        text_starts, word_starts = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return (
            word_starts
            - text_starts
            + self.extents[:, self.by_word.values[segment_indices]]
        )


@cache
def _script_table() -> np.ndarray:
    """Build a lookup table from code point to script ID, with -1 for non-letters."""
    table = np.full(sys.maxunicode + 1, SCRIPTS - 1, np.int8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            table[first : last + 1] = script_id
    table[~np.char.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = -1
    return table

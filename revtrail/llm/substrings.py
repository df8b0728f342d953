"""Cross-document substring deduplication using sharded Aho-Corasick automata.

A window is a fixed number of consecutive words. It is recurring if it appears in more than one document.

1. **Segment.** A window's key is the minimum hash of its short phrases (n-grams), so equal windows have equal keys.
   Consecutive windows with the same key form a segment, also called a stretch. A segment can match only if its key
   appears in multiple documents.
2. **Confirm.** The windows in those segments are aggregated across the corpus. Recurring windows that are always
   adjacent are merged into passages.
3. **Locate.** Passages are sharded by key and compiled into automata. Each document is streamed, segment by segment,
   through the automaton for the segment's key, which finds every occurrence by exact text matching.

No automaton is broadcast and no text is replicated to all shards, so the work is linear in the corpus size.
"""

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from revtrail.llm.arrays import Ragged, concat_ranges, row_sums, run_starts
from revtrail.llm.execution import (
    Columns,
    map_batches,
    materialize,
    with_computed_columns,
)
from revtrail.llm.shards import assign_shards, search_shards
from revtrail.llm.words import Words, hash_phrases
from revtrail.operators.combine import join_group_aggregate

WINDOW_WORDS = 50
PHRASE_WORDS = 10
MAX_SEGMENT_WINDOWS = 64

# An automaton uses about 80 bytes per character, so each shard needs tens of megabytes.
PASSAGES_PER_SHARD = 500
STRETCHES_PER_SLICE = 2_000

# Longer words are matched by digest. This bounds the depth of the automaton, which its C code traverses recursively.
MAX_WORD_BYTES = 63
_LONG_WORD_PATTERN = re.compile(b"(?<= )[^ ]{%d,}" % (MAX_WORD_BYTES + 1))

# Boilerplate phrases would cause key skew, so phrases that are common in a sample are deprioritized as window keys.
# This affects only how work is distributed: any choice of common phrases gives the same result.
SAMPLE_BYTES = 2**23
COMMON_PHRASE_THRESHOLD = 4
MAX_COMMON_PHRASES = 100_000
_COMMON_SLOTS = 2**22


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window that also appears in a document with a smaller ``doc_id``.

    Windows are matched against the original input, and repeats within a single document are kept. Every row is
    returned with ``text`` cleaned and with ``n_words`` and ``n_removed`` added or replaced. Retained words keep their
    trailing whitespace, so a text with no removals is unchanged.

    A null text stays null and has no words. Rows with the same ``doc_id`` are not deduplicated against each other, and
    each is cleaned based on its own text. Rows with a null ``doc_id`` are excluded from matching on both sides. Empty
    input produces empty output.
    """
    duplicates = materialize(
        locate_passages(docs, window).where(col("first_doc_id") < col("doc_id"))
    )
    spans = duplicates.groupBy("doc_id", "text_hash").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    with_spans = keyed_docs.join(spans, ["doc_id", "text_hash"], "left").select(
        "row", "spans"
    )
    cleaned = with_computed_columns(
        with_spans,
        _remove_spans,
        "text string, n_words long, n_removed long",
        "row.text",
        "spans",
    )
    row = col("row")
    for name in ("text", "n_words", "n_removed"):
        row = row.withField(name, col(name))
    return cleaned.select(row.alias("row")).select("row.*")


def locate_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find all occurrences of passages shared by multiple documents. Together they cover all recurring windows.

    Returns:
        The row's ``doc_id`` and ``text_hash`` (``xxhash64``), the word range ``[start, end)``, and the
        ``first_doc_id`` containing the passage. Occurrences may overlap and may be listed more than once.
    """
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    ).dropna()
    segments = materialize(
        _find_shared_segments(texts, _Segmenter(window, _common_phrases(texts, window)))
    )
    passages = materialize(_confirm_passages(segments, window))
    sharded = assign_shards(passages, segments, PASSAGES_PER_SHARD, STRETCHES_PER_SLICE)
    return search_shards(
        *sharded,
        _build_shard_matcher,
        "doc_id long, text_hash long, start long, end long, first_doc_id long",
    )


@dataclass(frozen=True)
class _Segmenter:
    """Splits texts into segments of consecutive windows that share a key."""

    window: int
    common_phrases: np.ndarray

    def keys(self, doc_ids: pa.Array, texts: pa.Array) -> Columns:
        """Return the ``doc_id`` and ``key`` of every segment."""
        rows, _, _, keys = self._stretches(Words.of(texts))
        return {"doc_id": doc_ids.take(rows), "key": keys}

    def extract(
        self,
        doc_ids: pa.Array,
        text_hashes: pa.Array,
        texts: pa.Array,
        selected_keys: pa.Array,
    ) -> Columns:
        """Extract segments with the selected keys. Their text has a single space before, between and after words."""
        words = Words.of(texts)
        segments = self._stretches(words)
        is_selected = np.isin(segments[-1], Ragged.from_lists(selected_keys).values)
        rows, starts, ends, keys = (values[is_selected] for values in segments)
        normalized = words.single_spaced()
        segment_texts = normalized.cut(
            normalized.offsets[starts], normalized.offsets[ends] + 1
        ).to_bytes()
        if (words.ends - words.starts > MAX_WORD_BYTES).any():
            segment_texts = pa.array(
                [
                    _LONG_WORD_PATTERN.sub(_digest, text)
                    for text in segment_texts.to_pylist()
                ],
                pa.binary(),
            )
        return {
            "key": keys,
            "doc_id": doc_ids.take(rows),
            "text_hash": text_hashes.take(rows),
            "start": starts - words.offsets[rows],
            "text": segment_texts.view(pa.string()),
        }

    def _stretches(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the row index, start word, exclusive end word and key of each segment."""
        length = min(PHRASE_WORDS, self.window)
        hashes = hash_phrases(words.hashes().values, length)
        ranks = (hashes >> 2).view(np.int64) | (
            self._is_common[hashes % _COMMON_SLOTS].astype(np.int64) << 62
        )
        counts = np.maximum(words.counts - self.window + 1, 0)
        windows = Ragged.from_lengths(concat_ranges(words.offsets[:-1], counts), counts)
        keys = _sliding_minimum(ranks, self.window - length + 1)[windows.values]
        rows = windows.owners
        positions = np.arange(len(keys))
        run_offsets = positions - np.maximum.accumulate(
            positions * run_starts(keys, rows)
        )
        boundaries = np.flatnonzero(run_offsets % MAX_SEGMENT_WINDOWS == 0)
        starts = windows.values[boundaries]
        return (
            rows[boundaries],
            starts,
            starts + np.diff(boundaries, append=len(keys)) + self.window - 1,
            keys[boundaries],
        )

    @cached_property
    def _is_common(self) -> np.ndarray:
        slots = np.zeros(_COMMON_SLOTS, bool)
        slots[self.common_phrases % _COMMON_SLOTS] = True
        return slots


def _digest(word: re.Match) -> bytes:
    """Return the word's SHA-256 hex digest, which is longer than any unhashed word and so cannot collide with one."""
    return hashlib.sha256(word[0]).hexdigest().encode()


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _common_phrases(texts: DataFrame, window: int) -> np.ndarray:
    """Return the hashes of the most frequent phrases in a sample of about ``SAMPLE_BYTES``."""

    def compute_phrase_hashes(batch: pa.Array) -> Columns:
        return {
            "phrase": hash_phrases(
                Words.of(batch).hashes().values, min(PHRASE_WORDS, window)
            ).view(np.int64)
        }

    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    sample = texts.select("text").sample(min(1.0, SAMPLE_BYTES / total_bytes), seed=0)
    counts = (
        map_batches(sample, compute_phrase_hashes, "phrase long")
        .groupBy("phrase")
        .count()
    )
    common = (
        counts.where(col("count") >= COMMON_PHRASE_THRESHOLD)
        .orderBy(desc("count"))
        .limit(MAX_COMMON_PHRASES)
    )
    return common.toArrow()["phrase"].to_numpy()


def _find_shared_segments(texts: DataFrame, segmenter: _Segmenter) -> DataFrame:
    """Return the segments whose key occurs in more than one document."""
    keys = materialize(
        map_batches(
            texts.select("doc_id", "text"), segmenter.keys, "doc_id long, key long"
        )
    )
    shared_keys = (
        keys.groupBy("key")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("is_shared"))
        .where("is_shared")
    )
    keys_by_doc = (
        join_group_aggregate(keys, shared_keys, ["key"], "left_semi")
        .groupBy("doc_id")
        .agg(collect_set("key").alias("keys"))
    )
    schema = "key long, doc_id long, text_hash long, start long, text string"
    return map_batches(texts.join(keys_by_doc, "doc_id"), segmenter.extract, schema)


def _confirm_passages(segments: DataFrame, window: int) -> DataFrame:
    """Return the ``key``, ``text`` and ``first_doc_id`` of passages that cover each recurring window exactly once.

    Two windows are merged only if every occurrence of either is adjacent to the other in the same segment. This
    guarantees that wherever one window of a passage occurs, the whole passage does.
    """
    deduplicated = segments.groupBy("key", "text").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    variants = materialize(
        deduplicated.withColumn("variant", monotonically_increasing_id())
    )
    schema = (
        "key long, hash long, first long, last long, place long, before int, after int"
    )
    windows = map_batches(variants, partial(_extract_windows, window), schema)

    def is_constant_nonzero(word: str) -> Column:
        return (F.min(word) == F.max(word)) & (F.min(word) != 0)

    window_stats = windows.groupBy("key", "hash").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("place").alias("place"),
        is_constant_nonzero("before").alias("joins_before"),
        is_constant_nonzero("after").alias("joins_after"),
    )
    recurring = struct(
        (col("place") % MAX_SEGMENT_WINDOWS).alias("offset"),
        "first",
        "joins_before",
        "joins_after",
    )
    windows_by_variant = (
        window_stats.where(col("first") < col("last"))
        .groupBy(expr(f"place div {MAX_SEGMENT_WINDOWS}").alias("variant"))
        .agg(sort_array(collect_list(recurring)).alias("windows"))
    )
    source_segments = variants.join(windows_by_variant, "variant").select(
        "key", "text", "windows"
    )
    return map_batches(
        source_segments,
        partial(_merge_windows, window),
        "key long, text string, first_doc_id long",
    )


def _extract_windows(
    window: int,
    keys: pa.Array,
    texts: pa.Array,
    firsts: pa.Array,
    lasts: pa.Array,
    variants: pa.Array,
) -> Columns:
    """Emit every window of each distinct segment, with hashes of the adjacent words (0 at a segment boundary)."""
    hashes = Words.of(texts).hashes()
    counts = hashes.lengths - window + 1
    starts = concat_ranges(hashes.offsets[:-1], counts)
    rows = np.repeat(np.arange(len(texts)), counts)
    offsets = starts - hashes.offsets[rows]
    context_hashes = np.append(hashes.values.astype(np.int32) | 1, np.int32(0))
    return {
        "key": keys.take(rows),
        "hash": hash_phrases(hashes.values, window)[starts].view(np.int64),
        "first": firsts.take(rows),
        "last": lasts.take(rows),
        "place": variants.to_numpy()[rows] * MAX_SEGMENT_WINDOWS + offsets,
        "before": context_hashes[starts - 1] * (offsets > 0),
        "after": context_hashes[starts + window] * (offsets < counts[rows] - 1),
    }


def _merge_windows(
    window: int, keys: pa.Array, texts: pa.Array, recurring: pa.Array
) -> Columns:
    rows = np.repeat(np.arange(len(texts)), recurring.value_lengths().to_numpy())
    offsets, first_doc_ids, joins_before, joins_after = (
        field.to_numpy(zero_copy_only=False) for field in recurring.flatten().flatten()
    )
    is_passage_start = (
        run_starts(rows, offsets - np.arange(len(rows)))
        | ~joins_before
        | ~np.roll(joins_after, 1)
    )
    boundaries = np.flatnonzero(is_passage_start)
    words = Words.of(texts)
    first_words = words.offsets[rows[boundaries]] + offsets[boundaries]
    last_words = first_words + np.diff(boundaries, append=len(rows)) + window - 2
    passages = words.text.cut(words.starts[first_words] - 1, words.ends[last_words] + 1)
    return {
        "key": keys.take(rows[boundaries]),
        "text": passages.to_bytes().view(pa.string()),
        "first_doc_id": first_doc_ids[boundaries],
    }


def _build_shard_matcher(
    passages: pa.RecordBatch,
) -> Callable[[pa.RecordBatch], Columns]:
    """Compile one shard's automaton and return its scan function. Patterns are space-padded to match whole words."""
    automaton = ahocorasick.Automaton()
    for text, first_doc_id in zip(
        passages["text"].to_pylist(), passages["first_doc_id"].to_pylist()
    ):
        automaton.add_word(text, (text.count(" ") - 1, first_doc_id))
    automaton.make_automaton()

    def scan(segments: pa.RecordBatch) -> Columns:
        matches = [
            (row, text.count(" ", 0, end_index), *passage)
            for row, text in enumerate(segments["text"].to_pylist())
            for end_index, passage in automaton.iter(text)
        ]
        rows, ends, lengths, first_doc_ids = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        ends = ends + segments["start"].to_numpy()[rows]
        return {
            "doc_id": segments["doc_id"].take(rows),
            "text_hash": segments["text_hash"].take(rows),
            "start": ends - lengths,
            "end": ends,
            "first_doc_id": first_doc_ids,
        }

    return scan


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Remove the words in each text's spans, along with their trailing whitespace."""
    words = Words.of(texts)
    rows = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        field.to_numpy() + words.offsets[rows] for field in spans.flatten().flatten()
    )
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[concat_ranges(starts, ends - starts)] = True

    text_ends = np.repeat(words.text.offsets[1:], words.counts)
    whitespace_ends = np.minimum(
        np.append(words.starts, len(words.text.values))[1:], text_ends
    )
    keep_mask = np.ones(len(words.text.values), bool)
    keep_mask[
        concat_ranges(
            words.starts[is_removed], (whitespace_ends - words.starts)[is_removed]
        )
    ] = False
    cleaned = words.text.where(keep_mask).to_bytes().view(pa.string())
    indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return {
        "text": cleaned.take(indices),
        "n_words": words.counts,
        "n_removed": row_sums(is_removed, words.offsets),
    }

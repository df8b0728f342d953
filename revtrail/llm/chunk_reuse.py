"""BPE tokenization with chunk-level deduplication across documents.

Texts are split by content-defined chunking with a rolling hash. Each boundary depends only on the bytes just before
it, so a shared passage is split the same way at any offset. Chunks that occur in multiple documents are encoded once
for the whole corpus, and their token IDs are joined back to those documents.

Chunk boundaries ignore token boundaries, so the token IDs around them can be wrong. Each boundary is repaired by
re-encoding a span across it (a patch), which is widened until its IDs exactly match the chunks on both sides.
"""

import os
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, struct, xxhash64

from revtrail.llm.arrays import Ragged, lengths_to_offsets, row_sums, splitmix64
from revtrail.llm.execution import BATCH_BYTES, Columns, map_batches, materialize
from revtrail.llm.tokens import (
    TOKEN_ID,
    BatchTokenizer,
    codec,
    read_tokenizer_definition,
    find_word_boundaries,
)
from revtrail.operators.combine import join_group_aggregate

CHUNK_BYTES = 512
COMPRESSED_BATCH_BYTES = BATCH_BYTES // 3

# The gear hash shifts by one bit per byte, so its 32 bits depend on the last 32 bytes.
_HASH_BYTES = 32
_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str | os.PathLike,
    chunk_bytes: int = CHUNK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``token_ids`` and ``reused_bytes`` (bytes in shared chunks).

    The token IDs match those from encoding the whole text without special tokens, truncation or padding. Null text is
    treated as empty. All rows are preserved, including duplicates and rows with a null ``doc_id``. Other columns are
    ignored, and empty input produces no rows.

    ``decode`` adds the same output as ``with_decoded_text``, without a second Python worker per task.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    # Row key collisions are harmless, because each row looks up its chunks by digest in the joined data.
    texts_df = docs_df.select(
        xxhash64("doc_id", "text").alias("row"), col("doc_id").cast("long"), "text"
    )
    occurrences_df = materialize(
        _find_shared_chunk_occurrences(texts_df.select("row", "text"), chunk_bytes)
    )

    assignments_df = (
        occurrences_df.where("is_first")
        .groupBy("row")
        .agg(collect_set("digest").alias("digests"))
    )
    sources_df = (
        texts_df.select("row", "text")
        .join(assignments_df, "row")
        .dropDuplicates(["row"])
        .select("text", "digests")
    )
    shared_df = materialize(
        map_batches(
            sources_df,
            partial(_encode_shared_chunks, definition, chunk_bytes),
            "digest binary, ids binary",
        )
    )

    lookup_df = (
        occurrences_df.join(shared_df, "digest")
        .groupBy("row")
        .agg(collect_list(struct("digest", "ids")).alias("known"))
    )
    compressed_df = map_batches(
        texts_df, _compress, "row long, doc_id long, compressed binary"
    )
    joined_df = compressed_df.join(lookup_df, "row", "left").select(
        "doc_id", "compressed", "known"
    )
    schema = "doc_id long, token_ids binary, reused_bytes long" + (
        ", decoded string" if decode else ""
    )
    return map_batches(
        joined_df,
        partial(_assemble_documents, definition, chunk_bytes, decode),
        schema,
        COMPRESSED_BATCH_BYTES,
    )


def split_into_chunks(text: Ragged, chunk_bytes: int) -> Ragged:
    """Split texts at UTF-8 character boundaries into non-empty chunks of about ``chunk_bytes``, one per row."""
    hashes = _GEAR_TABLE.take(text.values)
    window_size = 1
    while window_size < _HASH_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    cut_points = np.flatnonzero(hashes[:-1] < 2**32 // chunk_bytes) + 1
    cut_points = cut_points[text.values[cut_points] & 0xC0 != 0x80]
    # Near the start of a text, the hash window still includes bytes from the previous text in the batch.
    cut_points = cut_points[
        cut_points
        - text.offsets[np.searchsorted(text.offsets, cut_points, "right") - 1]
        >= _HASH_BYTES
    ]
    cut_points = cut_points[
        np.diff(cut_points, prepend=0) >= min(chunk_bytes // 2, _HASH_BYTES)
    ]
    return Ragged(text.values, np.union1d(cut_points, text.offsets))


def repair_chunk_boundaries(
    text: Ragged, chunks: Ragged, ids: Ragged, tokenizer: BatchTokenizer
) -> Ragged:
    """Merge independently encoded chunks into token IDs for each text, re-encoding around chunk boundaries."""
    text_starts = ids.offsets[np.searchsorted(chunks.offsets, text.offsets)]
    boundaries = np.flatnonzero(~np.isin(chunks.offsets, text.offsets))
    if not len(boundaries):
        return Ragged(ids.values, text_starts)
    rows, starts, ends, patches = _find_boundary_patches(
        text, chunks.offsets[boundaries], ids, ids.offsets[boundaries], tokenizer
    )

    # Append the patches after the original IDs, then interleave unchanged ranges with patch ranges.
    combined = Ragged(
        np.concatenate([ids.values, patches.values]), patches.offsets + len(ids.values)
    )
    segment_starts = np.append(0, np.column_stack([combined.offsets[:-1], ends]))
    segment_ends = np.append(
        np.column_stack([starts, combined.offsets[1:]]), len(ids.values)
    )
    length_deltas = row_sums(
        patches.lengths - (ends - starts),
        np.searchsorted(rows, np.arange(len(text) + 1)),
    )
    return Ragged(
        combined.cut(segment_starts, segment_ends).values,
        text_starts + lengths_to_offsets(length_deltas),
    )


def _find_boundary_patches(
    text: Ragged,
    byte_offsets: np.ndarray,
    ids: Ragged,
    token_offsets: np.ndarray,
    tokenizer: BatchTokenizer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, Ragged]:
    """Return each patch's text index, the start and end of the token range it replaces, and its token IDs.

    A patch extends from a word break before a chunk boundary to one after it. Touching or overlapping patches are
    merged. A patch matches a chunk if their overlap encodes to the chunk's existing IDs, and the outermost of those
    IDs is unaffected by the text across the boundary. Otherwise the patch is widened by a step that doubles each
    iteration, up to the bounds of its text.
    """
    word_breaks = find_word_boundaries(text)
    rows = np.searchsorted(text.offsets, byte_offsets, "right") - 1
    text_start, text_end = (
        np.searchsorted(word_breaks, text.offsets[rows + shift]) for shift in (0, 1)
    )
    low = np.searchsorted(word_breaks, byte_offsets) - 1
    high = np.searchsorted(word_breaks, byte_offsets, "right")
    step = 1
    while True:
        is_patch_start = np.append(
            True, (low[1:] > high[:-1]) | (rows[1:] != rows[:-1])
        )
        first = np.flatnonzero(is_patch_start)
        last = np.flatnonzero(np.roll(is_patch_start, -1))
        byte_starts = word_breaks[low[first]]
        byte_ends = word_breaks[high[last]]
        patches = tokenizer.encode(text.cut(byte_starts, byte_ends))
        prefixes = tokenizer.encode(text.cut(byte_starts, byte_offsets[first]))
        suffixes = tokenizer.encode(text.cut(byte_offsets[last], byte_ends))
        starts = token_offsets[first] - prefixes.lengths
        ends = token_offsets[last] + suffixes.lengths
        widen_left = first[
            ~_matches_chunk_ids(prefixes, ids, starts, patches, 0)
            & (low[first] > text_start[first])
        ]
        widen_right = last[
            ~_matches_chunk_ids(suffixes, ids, token_offsets[last], patches, -1)
            & (high[last] < text_end[last])
        ]
        if not len(widen_left) and not len(widen_right):
            return rows[first], starts, ends, patches
        low[widen_left] -= step
        high[widen_right] += step
        low = np.minimum.accumulate(np.maximum(low, text_start)[::-1])[::-1]
        high = np.maximum.accumulate(np.minimum(high, text_end))
        step *= 2


def _matches_chunk_ids(
    overlaps: Ragged, ids: Ragged, starts: np.ndarray, patches: Ragged, edge_index: int
) -> np.ndarray:
    """Check that each overlap matches the chunk IDs from its start offset, and its patch's ID at ``edge_index``."""
    ends = starts + overlaps.lengths
    rows = np.flatnonzero(
        (overlaps.lengths > 0)
        & (patches.lengths > 0)
        & (starts >= 0)
        & (ends <= len(ids.values))
    )
    overlaps, patches = overlaps.take(rows), patches.take(rows)
    mismatch_counts = row_sums(
        overlaps.values != ids.cut(starts[rows], ends[rows]).values, overlaps.offsets
    )
    overlap_edge, patch_edge = (
        tokens.values[tokens.offsets[:-1] + edge_index % tokens.lengths]
        for tokens in (overlaps, patches)
    )
    is_match = np.zeros(len(starts), bool)
    is_match[rows] = (mismatch_counts == 0) & (overlap_edge == patch_edge)
    return is_match


def _hash_chunks(chunks: Ragged) -> pa.Array:
    data = memoryview(chunks.values)
    digests = [
        xxhash.xxh3_128_digest(data[start:end])
        for start, end in pairwise(chunks.offsets.tolist())
    ]
    return pa.array(digests, pa.binary())


def _find_shared_chunk_occurrences(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return distinct ``(row, digest)`` pairs for chunks shared across rows. ``is_first`` flags the lowest row key."""

    def explode_chunks(row_keys: pa.Array, texts: pa.Array) -> Columns:
        text = Ragged.from_bytes(texts)
        chunks = split_into_chunks(text, chunk_bytes)
        row_indices = np.searchsorted(text.offsets, chunks.offsets[:-1], "right") - 1
        return {"row": row_keys.take(row_indices), "digest": _hash_chunks(chunks)}

    occurrences_df = materialize(
        map_batches(texts_df, explode_chunks, "row long, digest binary")
    )
    key_bounds_df = occurrences_df.groupBy("digest").agg(
        F.min("row").alias("first"), F.max("row").alias("last")
    )
    shared_df = join_group_aggregate(
        occurrences_df,
        key_bounds_df.where(col("first") < col("last")),
        ["digest"],
        "inner",
    )
    return shared_df.select(
        "row", "digest", (col("row") == col("first")).alias("is_first")
    ).distinct()


def _encode_shared_chunks(
    definition: str, chunk_bytes: int, texts: pa.Array, duties: pa.Array
) -> Columns:
    chunks = split_into_chunks(Ragged.from_bytes(texts), chunk_bytes)
    assigned_digests = duties.flatten()
    chunk_indices = pc.index_in(assigned_digests, _hash_chunks(chunks))
    ids = codec(definition).encode(chunks.take(chunk_indices.drop_null().to_numpy()))
    return {
        "digest": assigned_digests.filter(chunk_indices.is_valid()),
        "ids": ids.to_bytes(),
    }


def _compress(rows: pa.Array, doc_ids: pa.Array, texts: pa.Array) -> Columns:
    """Compress texts for the shuffle join with shared token IDs, shrinking them a third more than Spark's codec."""
    compressed = list(
        map(zstandard.ZstdCompressor(level=1).compress, Ragged.from_bytes(texts))
    )
    return {"row": rows, "doc_id": doc_ids, "compressed": compressed}


def _assemble_documents(
    definition: str,
    chunk_bytes: int,
    decode: bool,
    doc_ids: pa.Array,
    compressed: pa.Array,
    known: pa.Array,
) -> Columns:
    """Encode unshared chunks, merge them with the pre-encoded shared chunks, and repair the chunk boundaries."""
    tokenizer = codec(definition)
    decompressor = zstandard.ZstdDecompressor()
    text = Ragged.from_bytes(
        pa.array(
            map(decompressor.decompress, compressed.to_pylist()), pa.large_binary()
        )
    )
    chunks = split_into_chunks(text, chunk_bytes)
    shared_digests, shared_ids = known.flatten().flatten()
    lookup_indices = (
        pc.index_in(_hash_chunks(chunks), shared_digests)
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    is_new = lookup_indices < 0
    new_ids = tokenizer.encode(chunks.take(np.flatnonzero(is_new))).to_bytes()
    lookup_indices[is_new] = len(shared_ids) + np.arange(len(new_ids))
    chunk_ids = Ragged.from_bytes(
        pa.concat_arrays([shared_ids, new_ids]).take(lookup_indices), TOKEN_ID
    )
    ids = repair_chunk_boundaries(text, chunks, chunk_ids, tokenizer)
    return {
        "doc_id": doc_ids,
        "token_ids": ids.to_bytes(),
        "decoded": tokenizer.decode(ids) if decode else None,
        "reused_bytes": row_sums(
            chunks.lengths * ~is_new, np.searchsorted(chunks.offsets, text.offsets)
        ),
    }

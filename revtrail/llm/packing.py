"""Pack documents into full training sequences with balanced compute cost.

With attention masked between documents, a piece of ``n`` tokens costs ``n`` in the dense layers plus a multiple of
``n * n`` in attention. Sequences of equal length can therefore vary widely in cost, and the slowest one determines the
duration of a training step. Pieces are assigned longest first, each to the lowest-cost sequence with enough capacity.

Documents are hash-partitioned into pools of a few million tokens, and each pool is packed independently. A pool
allocates the minimum number of sequences for its tokens, so its total unused capacity is less than one sequence.
"""

import heapq
import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from revtrail.llm.arrays import Ragged
from revtrail.llm.execution import (
    Columns,
    repartition_round_robin,
    map_batches,
    map_groups,
    materialize,
    split_batches,
)
from revtrail.llm.tokens import TOKEN_ID, codec, read_tokenizer_definition

POOL_BYTES = 2**22
# Per-row overhead in bytes, and the fraction of a pool above which a row's duplicates are treated as skewed.
ROW_BYTES = 16
SKEW_THRESHOLD = 1 / 8
PIECES_SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """A document slice of ``length`` tokens beginning at ``start``, placed in a sequence at ``offset``."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and cost model for packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: Token ID appended to each document.
        pad_id: Token ID used for padding.
        attention_parity: Length at which attention costs as much as the dense layers. For a causal transformer,
            this is about twelve times the hidden size.
    """

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0
    attention_parity: int = 12 * 768

    def cost(self, length: int) -> float:
        """Estimate the compute cost of a piece, in units of one token's pass through the dense layers."""
        return length + length * length / self.attention_parity

    def place(self, lengths: Sequence[int]) -> Iterator[Piece]:
        """Pack documents of the given lengths into the minimum number of sequences.

        A document is split only if it fits in no sequence. It then fills the sequence with the most free space, and
        the remainder is requeued by length.
        """
        pending = [
            (-length, document, 0) for document, length in enumerate(lengths) if length
        ]
        heapq.heapify(pending)
        # Lengths never increase, so a sequence that fits one piece fits any later piece until it is next assigned one.
        space_heap = [
            (-self.capacity, 0.0, sequence)
            for sequence in range(math.ceil(sum(lengths) / self.capacity))
        ]
        cost_heap: list[tuple[float, int, int]] = []
        while pending:
            neg_length, document, start = heapq.heappop(pending)
            while space_heap and space_heap[0][0] <= neg_length:
                neg_free_space, cost, sequence = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, sequence, neg_free_space))
            if cost_heap:
                cost, sequence, neg_free_space = heapq.heappop(cost_heap)
            else:
                neg_free_space, cost, sequence = heapq.heappop(space_heap)
                heapq.heappush(
                    pending,
                    (neg_length - neg_free_space, document, start - neg_free_space),
                )
            length = min(-neg_length, -neg_free_space)
            yield Piece(
                document, start, length, sequence, self.capacity + neg_free_space
            )
            heapq.heappush(
                space_heap,
                (neg_free_space + length, cost + self.cost(length), sequence),
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    packing: PackingConfig = PackingConfig(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id`` and assign every token to exactly one piece of a sequence.

    Null text is treated as empty and yields only the end token. Duplicate rows are packed once per occurrence, and
    rows with a null ``doc_id`` are packed normally. Ties are broken by ascending ``doc_id``, so the result is
    independent of input order and partitioning. Other columns are ignored, and empty input returns no rows.

    Returns:
        One row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
        ``token_ids``, and its ``offset`` in the sequence ``sequence_id``. Sequence IDs are not consecutive.
    """
    pooled_docs = _assign_pools(
        docs.select(col("doc_id").cast("long"), "text"), pool_bytes
    )
    pack_fn = partial(_pack_pool, read_tokenizer_definition(tokenizer_path), packing)
    return map_groups(
        repartition_round_robin(pooled_docs, "pool"), "pool", pack_fn, PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``token_ids`` and the ``piece_lengths`` for its attention mask.

    A sequence is padded to capacity unless its length is already a power of two.
    """

    def concat_and_pad(sequence_ids: pa.Array, parts: pa.Array) -> Columns:
        sequences = []
        for token_bytes in map(b"".join, parts.to_pylist()):
            length = len(token_bytes) // TOKEN_ID.itemsize
            padding = 0 if length.bit_count() == 1 else packing.capacity - length
            sequences.append(
                token_bytes + np.full(padding, packing.pad_id, TOKEN_ID).tobytes()
            )
        lengths = Ragged.from_bytes(parts.flatten(), TOKEN_ID).lengths
        piece_lengths = Ragged.from_lengths(
            lengths, parts.value_lengths().to_numpy()
        ).to_lists()
        return {
            "sequence_id": sequence_ids,
            "token_ids": sequences,
            "piece_lengths": piece_lengths,
        }

    sorted_parts = sort_array(collect_list(struct("offset", "token_ids")))["token_ids"]
    grouped = pieces.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return map_batches(
        grouped,
        concat_and_pad,
        "sequence_id long, token_ids binary, piece_lengths array<long>",
    )


def _assign_pools(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Assign each row a ``pool`` and the number of ``copies`` to pack in that pool.

    Hash partitioning would send all duplicates of a row to one pool. To avoid skew, rows whose duplicates exceed the
    threshold are counted map-side, and each count is distributed across consecutive pools.
    """
    keyed = texts.withColumn("key", xxhash64("doc_id", "text"))
    copies = col("copies")
    size_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES).alias("size")
    key_stats = materialize(
        keyed.groupBy("key").agg(size_bytes, count("*").alias("copies"))
    )
    num_pools = math.ceil((key_stats.agg(F.sum("size")).first()[0] or 1) / pool_bytes)
    hot_keys = materialize(
        key_stats.where(
            (copies > 1) & (col("size") > pool_bytes * SKEW_THRESHOLD)
        ).select("key")
    )

    regular_rows = keyed.join(hot_keys, "key", "left_anti").withColumns(
        {"turn": lit(0), "copies": lit(1)}
    )
    hot_groups = keyed.join(hot_keys, "key", "left_semi").groupBy("doc_id", "text")
    salts = explode(F.sequence(lit(0), least(copies, lit(num_pools)) - 1))
    salted_rows = (
        hot_groups.agg(F.min("key").alias("key"), count("*").alias("copies"))
        .withColumn("turn", salts)
        .withColumn("copies", ceil((copies - col("turn")) / num_pools))
    )
    pool = (
        ((pmod("key", lit(num_pools)) + col("turn")) % num_pools)
        .cast("int")
        .alias("pool")
    )
    return regular_rows.unionByName(salted_rows).select(
        pool, "doc_id", "text", "copies"
    )


def _pack_pool(
    definition: str,
    packing: PackingConfig,
    pools: pa.Array,
    doc_ids: pa.Array,
    texts: pa.Array,
    copies: pa.Array,
) -> Columns:
    docs = pa.record_batch({"doc_id": doc_ids, "text": texts})
    order = pc.sort_indices(
        docs, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    docs = docs.take(np.repeat(order, copies.to_numpy()[order]))
    encoded = [
        codec(definition).encode(Ragged.from_bytes(batch["text"])).to_bytes()
        for batch in split_batches([docs])
    ]
    raw_ids = Ragged.from_bytes(pa.concat_arrays(encoded), TOKEN_ID)
    token_ids = Ragged.from_lengths(
        np.insert(raw_ids.values, raw_ids.offsets[1:], packing.end_id),
        raw_ids.lengths + 1,
    )
    doc_indices, starts, lengths, sequences, offsets = np.array(
        list(packing.place(token_ids.lengths.tolist()))
    ).T
    flat_starts = token_ids.offsets[doc_indices] + starts
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "token_ids": token_ids.cut(flat_starts, flat_starts + lengths).to_bytes(),
        "doc_tokens": token_ids.lengths[doc_indices],
        "sequence_id": (pools[0].as_py() << 32) + sequences,
        "offset": offsets,
    }

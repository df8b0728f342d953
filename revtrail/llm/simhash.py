"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and covering LSH (Pagh, SODA 2016).

Each fingerprint bit is a majority vote over a text's shingle hashes, so similar texts have a small Hamming distance.
Each hash table buckets fingerprints by the bits under its mask. The masks are built so that any ``radius`` bits are all
excluded by at least one mask. Two fingerprints within the radius therefore always share a bucket (no false negatives).

Fingerprints are deduplicated before the search. An oversized bucket is split with a further covering of the bits that
still vary in it, which roughly halves those bits each time, until it is small enough to compare pairwise in one task.
Each bucket emits at most one edge per member, and connected components are computed with large-star and small-star.
"""

from dataclasses import dataclass
from functools import partial
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    lit,
)

from revtrail.llm.arrays import (
    Ragged,
    connected_components,
    pairs_in_ranges,
    concat_ranges,
    row_sums,
)
from revtrail.llm.execution import (
    Columns,
    map_batches,
    materialize,
    with_computed_columns,
)
from revtrail.llm.stars import star_components, with_component
from revtrail.llm.words import Words
from revtrail.operators.combine import join_group_aggregate, union_by_name

BITS = 64
# Buckets with more distinct fingerprints than this are split further.
BUCKET_SIZE = 512
# Splitting only makes progress if more bits vary than the radius. This limit guarantees that for oversized buckets.
MAX_RADIUS = BUCKET_SIZE.bit_length() - 1


@dataclass(frozen=True)
class SimHashConfig:
    """Parameters for SimHash near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text is treated as a single shingle.
        radius: Maximum Hamming distance between matching fingerprints. Requires ``2**(radius + 1) - 1`` hash tables.
        seed: Seed for XXH64.
    """

    shingle_words: int = 5
    radius: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius <= MAX_RADIUS:
            raise ValueError(
                f"A shingle needs a word, and the radius must be from 0 to {MAX_RADIUS}."
            )

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return each text's SimHash as a signed integer. A bit is set if over half of the shingle hashes set it."""
        hashes = self._shingle_hashes(texts)
        fingerprints = np.zeros(len(texts), np.uint64)
        for bit in range(BITS):
            votes = row_sums((hashes.values >> bit) & 1, hashes.offsets)
            fingerprints |= (2 * votes > hashes.lengths).astype(np.uint64) << bit
        return fingerprints.view(np.int64)

    def _shingle_hashes(self, texts: pa.Array) -> Ragged:
        """Hash every shingle, including duplicates, after lowercasing ASCII letters and collapsing whitespace."""
        words = Words.of(pc.ascii_lower(texts))
        normalized = words.single_spaced()
        widths = np.minimum(words.counts, self.shingle_words)
        counts = (words.counts - widths + 1) * (widths > 0)
        first_words = concat_ranges(words.offsets[:-1], counts)
        starts = normalized.offsets[first_words] + 1
        ends = normalized.offsets[first_words + np.repeat(widths, counts)]
        shingles = map(
            normalized.values.tobytes().__getitem__,
            map(slice, memoryview(starts), memoryview(ends)),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(self.seed))
        return Ragged.from_lengths(
            np.fromiter(hashes, np.uint64, len(first_words)), counts
        )


def simhash_components(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` flag.

    The component ID is the smallest ``doc_id`` in the connected component, and that document is the one kept. Tied
    fingerprint bits are 0. A null text or one without words has fingerprint 0, which is matched like any other. Every
    input row is returned, including duplicates, and is evaluated on its own text. A row with a null ``doc_id`` is still
    matched, but never supplies a component ID. Other columns are ignored, and empty input produces empty output.
    """

    def fingerprint_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        return {"doc_id": doc_ids, "fingerprint": config.fingerprints(texts)}

    texts = docs.select(col("doc_id").cast("long"), "text")
    fingerprints = materialize(
        map_batches(texts, fingerprint_batch, "doc_id long, fingerprint long")
    )
    components = hamming_components(fingerprints.select("fingerprint"), config.radius)
    clustered = materialize(
        with_component(fingerprints, components, "fingerprint", "class")
    )
    component_ids = clustered.groupBy("class").agg(
        F.min("doc_id").alias("component_id")
    )
    labeled = join_group_aggregate(clustered, component_ids, ["class"]).drop("class")
    return labeled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def hamming_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Find connected components of ``fingerprint`` values, linking pairs within Hamming distance ``radius``.

    Returns ``node`` and ``component`` for every fingerprint except the smallest in each component.
    """
    masks = lit(covering_masks(radius).tolist()).cast("array<long>")
    entries = materialize(fingerprints.distinct()).select(
        "fingerprint", explode(masks).alias("mask")
    )
    edge_dfs = []
    is_oversized = col("size") > BUCKET_SIZE
    while True:
        members = materialize(_filter_shared_buckets(entries))
        buckets = (
            members.where(~is_oversized)
            .groupBy("mask", "key")
            .agg(collect_list("fingerprint").alias("members"))
        )
        edge_dfs.append(
            map_batches(
                buckets.select("members"),
                partial(_link_buckets, radius),
                "a long, b long",
            )
        )
        if members.where(is_oversized).isEmpty():
            return star_components(union_by_name(edge_dfs))
        oversized = with_computed_columns(
            members.where(is_oversized),
            partial(_compute_covering_masks, radius),
            "masks array<long>",
            "varying",
        )
        exploded = oversized.select(
            "fingerprint", "mask", explode("masks").alias("added")
        )
        entries = exploded.select(
            "fingerprint", col("mask").bitwiseOR(col("added")).alias("mask")
        ).distinct()


def covering_masks(radius: int, bits: int = -1) -> np.ndarray:
    """Return submasks of ``bits``, as signed integers, such that any ``radius`` bits are all excluded by some mask.

    Each bit and each hash table is assigned a non-zero binary vector of length ``radius + 1``. A table's mask contains
    the bits whose vector has an odd dot product with its own. The vectors of ``radius`` bits cannot span that space, so
    some table's vector is orthogonal to all of them. Unit vectors are assigned first, so no mask is empty as long as
    more than ``radius`` bits are set.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_vectors = list(
        zip(
            (1 << position for position in range(BITS) if bits >> position & 1),
            cycle(vectors),
        )
    )
    masks = [
        sum(bit for bit, vector in bit_vectors if (vector & table).bit_count() % 2)
        for table in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Drop entries in singleton buckets and add each bucket's ``key``, ``size`` and ``varying`` bits."""
    keyed = entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
    varying = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    bucket_stats = keyed.groupBy("mask", "key").agg(
        count("*").alias("size"), varying.alias("varying")
    )
    return join_group_aggregate(
        keyed, bucket_stats.where(col("size") > 1), ["mask", "key"], "inner"
    )


def _compute_covering_masks(radius: int, varying: pa.Array) -> Columns:
    encoded = varying.dictionary_encode()
    masks = pa.array(
        [covering_masks(radius, bits) for bits in encoded.dictionary.to_pylist()]
    )
    return {"masks": masks.take(encoded.indices)}


def _link_buckets(radius: int, members: pa.Array) -> Columns:
    """Find connected components within each bucket and emit edges to each component's first member."""
    buckets = Ragged.from_lists(members)
    values = buckets.values

    def filter_within_radius(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64)) <= radius
        )
        return left[is_match], right[is_match]

    candidates = pairs_in_ranges(
        np.arange(len(values)) + 1, buckets.offsets[1:][buckets.owners]
    )
    roots = values[
        connected_components(
            len(values), (filter_within_radius(*pairs) for pairs in candidates)
        )
    ]
    return {"a": values[roots != values], "b": roots[roots != values]}

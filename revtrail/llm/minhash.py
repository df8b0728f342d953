"""Near-duplicate document detection with MinHash LSH.

A document's signature is the minimum of each of many universal hash functions over its word shingles. Documents that
match on a whole band are candidates. Candidates are checked by signature, verified on the full sets, and grouped into
connected components with the large-star/small-star algorithm (see ``linking`` and ``stars``).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from revtrail.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, splitmix64
from revtrail.llm.execution import Columns, map_batches, materialize
from revtrail.llm.linking import Banding, SimilarityConfig, similarity_components
from revtrail.llm.stars import with_component
from revtrail.llm.words import Words, hash_phrases


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and accuracy settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text becomes a single shingle.
        threshold: Minimum Jaccard similarity between the shingle sets of two linked documents.
        hashes: Signature length.
        miss_chance: False negative rate allowed at the threshold, for each of banding, finer banding and verification.
        seed: Random seed for the hash functions.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 160
    miss_chance: float = 1e-5
    seed: int = 0

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``miss_chance``, which minimizes false positives."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.hashes // rows)
            for rows in range(1, self.hashes + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_chance),
            default=1,
        )

    @property
    def similarity(self) -> SimilarityConfig:
        """The threshold, and a minimum signature agreement whose false negative rate is at most ``miss_chance``."""
        n, p = self.hashes, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        min_agreement = sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))
        return SimilarityConfig(Fraction(p).limit_denominator(), min_agreement)

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the distinct 64-bit shingle hashes of each text, after ASCII lowercasing."""
        words = Words.of(pc.ascii_lower(texts)).hashes()
        lengths = np.maximum(words.lengths, self.shingle_words)
        starts = lengths_to_offsets(lengths)[:-1]
        padded = np.zeros(lengths.sum(), np.uint64)
        padded[concat_ranges(starts, words.lengths)] = words.values
        counts = (lengths - self.shingle_words + 1) * (words.lengths > 0)
        return Ragged.from_lengths(
            hash_phrases(padded, self.shingle_words)[concat_ranges(starts, counts)],
            counts,
        ).distinct()

    def signatures(self, shingles: Ragged) -> np.ndarray:
        """Compute one MinHash signature per set using multiply-add-shift hashing. An empty set gets zeros."""
        factors, addends = np.random.default_rng(self.seed).integers(
            2**64, size=(2, self.hashes), dtype=np.uint64
        )
        keys = shingles.values >> 32
        non_empty_rows = np.flatnonzero(shingles.lengths)
        min_hashes = np.zeros((len(shingles), self.hashes), np.uint64)
        hashed = np.empty_like(keys)
        for index, (factor, addend) in enumerate(zip(factors, addends)):
            np.multiply(keys, factor, out=hashed)
            hashed += addend
            min_hashes[non_empty_rows, index] = np.minimum.reduceat(
                hashed, shingles.offsets[non_empty_rows]
            )
        return min_hashes >> 32

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature into one bucket per band. Different bands never share a bucket."""
        rows = self.band_rows
        bands = self.hashes // rows
        buckets = splitmix64(np.arange(bands, dtype=np.uint64))
        for row in range(rows):
            buckets = splitmix64(
                buckets + signatures[:, row * bands : (row + 1) * bands]
            )
        return buckets

    def finer_bandings(self) -> Iterator[Banding]:
        """Yield progressively longer bands of new hash functions. Their false negative rates sum to ``miss_chance``."""
        for depth in count(1):
            rows = (depth + 1) * self.band_rows
            bands = math.ceil(
                -math.log(self.miss_chance / 2**depth) / self.threshold**rows
            )
            yield Banding(bands, partial(self._fresh_bands, rows, bands))

    def _fresh_bands(self, rows: int, bands: int, sets: Ragged) -> np.ndarray:
        shingles = Ragged(sets.values.view(np.uint64), sets.offsets)
        buckets = []
        for seed in np.random.default_rng([self.seed, rows]).integers(
            2**64, size=bands, dtype=np.uint64
        ):
            min_hashes = replace(self, hashes=rows, seed=int(seed)).signatures(shingles)
            buckets.append(
                reduce(
                    lambda acc, min_hash: splitmix64(acc + min_hash), min_hashes.T, seed
                )
            )
        return np.column_stack(buckets).view(np.int64)


def near_duplicate_components(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the smallest ``doc_id`` in the connected component, and that document is the one kept. A text
    that is null or has no words is never linked. Rows that share a ``doc_id`` form one node with the links of all their
    texts. A row with a null ``doc_id`` has no component and is kept. Other columns are ignored, and empty input returns
    no rows.
    """

    def compute_sketches(ids: pa.Array, texts: pa.Array) -> Columns:
        shingles = minhash.shingles(texts)
        signatures = minhash.signatures(shingles)
        return {
            "id": ids,
            "size": shingles.lengths,
            "digest": [xxhash.xxh3_128_digest(row) for row in shingles],
            # 16 bits per hash are enough for verification: truncation can only increase agreement.
            "signature": list(signatures.astype(np.int16)),
            "buckets": list(minhash.bands(signatures).view(np.int64)),
        }

    def build_sets(ids: pa.Array, texts: pa.Array) -> Columns:
        return {"id": ids, "elements": minhash.shingles(texts).to_lists()}

    def load_sets(ids: DataFrame) -> DataFrame:
        return map_batches(
            corpus.join(ids, "id", "left_semi").distinct(),
            build_sets,
            "id long, elements array<long>",
        )

    corpus = docs.select(col("doc_id").cast("long").alias("id"), "text")
    schema = (
        "id long, size long, digest binary, signature array<short>, buckets array<long>"
    )
    sketches = materialize(map_batches(corpus, compute_sketches, schema))
    components = similarity_components(
        sketches, load_sets, minhash.similarity, minhash.finer_bandings()
    )
    shingle_counts = sketches.select(
        col("id").alias("doc_id"), col("size").alias("n_shingles")
    )
    labelled = with_component(shingle_counts, components, "doc_id", "component_id")
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the full rows that ``near_duplicate_components`` keeps, deduplicated on ``doc_id`` and ``text``."""
    dropped = (
        near_duplicate_components(docs, minhash).where(~col("kept")).select("doc_id")
    )
    return docs.join(
        dropped, docs["doc_id"] == dropped["doc_id"], "left_anti"
    ).dropDuplicates(["doc_id", "text"])

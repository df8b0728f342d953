"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, SIGIR 2008).

Stopwords are frequent in prose and rare in menus, tables and advertisements. Each stopword occurrence is an anchor,
and its signature combines the anchor with the chain of content words that follow. A fingerprint is the set of a
text's signatures, so an edit changes only nearby signatures.

Two sets can be similar only if their sizes are similar. Matching therefore partitions the sets by size, indexes only
each set's rarest signatures (prefix filtering), and computes Jaccard similarity only for pairs that pass both filters.
"""

import base64
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    expr,
    flatten,
    floor,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from revtrail.functions.columns import column
from revtrail.llm.arrays import Ragged, lengths_to_offsets, row_sums, splitmix64
from revtrail.llm.execution import (
    Columns,
    map_batches,
    materialize,
    with_computed_columns,
)
from revtrail.llm.linking import SimilarityConfig, similarity_components
from revtrail.llm.stars import with_component
from revtrail.llm.words import Words, hash_strings
from revtrail.operators.combine import join_group_aggregate

ANCHOR_COUNT = 100
SIGNATURE_DTYPE = np.dtype("<u8")

_FINGERPRINT_SCHEMA = "fingerprint string"


@dataclass(frozen=True)
class SpotSigsConfig:
    """Parameters for SpotSigs signature extraction.

    Attributes:
        anchors: Lowercase stopwords that start a signature. All other words are content words.
        chain_length: Number of content words per signature. Chains truncated by the end of the text are kept.
        spot_distance: Stride between the content words in a chain.
    """

    anchors: tuple[str, ...]
    chain_length: int = 2
    spot_distance: int = 1

    def signatures(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct signatures of each text, ignoring case and punctuation around words.

        If a text has no stopwords, every word is used as an anchor, so only a text without words has no signatures.
        """
        vocabulary, words = Words.of(texts).vocabulary()
        hashes = hash_strings(vocabulary)[words.values]
        row_indices = words.owners
        in_anchors = pc.is_in(vocabulary, pa.array(self.anchors, pa.string())).to_numpy(
            zero_copy_only=False
        )
        is_stopword = in_anchors[words.values]
        spots = np.flatnonzero(
            is_stopword | (row_sums(is_stopword, words.offsets) == 0)[row_indices]
        )

        content = np.append(hashes[~is_stopword], np.uint64(0))
        content_offsets = lengths_to_offsets(~is_stopword)
        positions = content_offsets[spots + 1] - 1
        limits = content_offsets[words.offsets[1:]][row_indices[spots]]
        signatures = hashes[spots]
        for _ in range(self.chain_length):
            positions = positions + self.spot_distance
            signatures = (
                splitmix64(signatures)
                + content[np.where(positions < limits, positions, -1)]
            )
        return Ragged(
            signatures.astype(SIGNATURE_DTYPE), np.searchsorted(spots, words.offsets)
        ).distinct()


def common_words(docs: DataFrame, count: int = ANCHOR_COUNT) -> tuple[str, ...]:
    """Return the most frequent words in the ``text`` column for use as anchors, breaking ties alphabetically."""

    def count_words(texts: pa.Array) -> Columns:
        vocabulary, words = Words.of(texts).vocabulary()
        return {
            "word": vocabulary,
            "uses": np.bincount(words.values, minlength=len(vocabulary)),
        }

    batch_counts = map_batches(
        docs.select("text"), count_words, "word string, uses long"
    ).where(col("word") != "")
    word_counts = batch_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    top_words = materialize(
        word_counts.orderBy(desc("uses"), "word").limit(count)
    ).collect()
    return tuple(
        row.word for row in sorted(top_words, key=lambda row: (-row.uses, row.word))
    )


def with_fingerprint(docs: DataFrame, config: SpotSigsConfig) -> DataFrame:
    """Add or replace ``fingerprint``, the Base64-encoded signatures of ``text`` (empty if null or without words)."""
    return with_computed_columns(
        docs,
        lambda texts: {"fingerprint": _encode_base64(config.signatures(texts))},
        _FINGERPRINT_SCHEMA,
        "text",
    )


def compare_texts(
    df: DataFrame, config: SpotSigsConfig, *other_cols: str, at_least: float = 0.0
) -> DataFrame:
    """Fingerprint ``text`` and each column in ``other_cols``, and compute the similarity of ``text`` to each.

    Adds or replaces ``fingerprint``, plus ``<name>_fingerprint`` and ``near_<name>`` for each other column. The latter
    is the Jaccard similarity of the two signature sets, or 0 if it is below ``at_least``. Nulls are treated as empty
    text, and two texts without words have similarity 1. All rows and other columns are preserved, so empty input
    produces empty output.
    """

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> Columns:
        signatures = config.signatures(texts)
        result = {"fingerprint": _encode_base64(signatures)}
        for name, other in zip(other_cols, map(config.signatures, other_texts)):
            result[f"{name}_fingerprint"] = _encode_base64(other)
            result[f"near_{name}"] = [
                pruned_jaccard(left, right, at_least)
                for left, right in zip(signatures, other)
            ]
        return result

    schema = ", ".join(
        [
            _FINGERPRINT_SCHEMA,
            *(
                f"`{name}_fingerprint` string, `near_{name}` double"
                for name in other_cols
            ),
        ]
    )
    return with_computed_columns(
        df, compare_batch, schema, "text", *map(column, other_cols)
    )


def pruned_jaccard(left: np.ndarray, right: np.ndarray, at_least: float = 0.0) -> float:
    """Return the Jaccard similarity of two sorted sets, or 0 if below ``at_least``. Prunes by size ratio first."""
    small, large = sorted([left, right], key=len)
    if not len(large):
        return 1.0
    if len(small) / len(large) < at_least:
        return 0.0
    intersection_size = np.count_nonzero(
        large.take(np.searchsorted(large, small), mode="clip") == small
    )
    similarity = intersection_size / (len(small) + len(large) - intersection_size)
    return similarity if similarity >= at_least else 0.0


def match_documents(
    docs: DataFrame, config: SpotSigsConfig, threshold: float = 0.8
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``n_signatures`` and ``class_id``.

    Two documents match if their fingerprint similarity is at least ``threshold``, with no false negatives. The class ID
    is the smallest ``doc_id`` in the connected component. Rows with a null ``doc_id``, null text or no words match
    nothing. Rows that share a ``doc_id`` are treated as one document with the matches of all their texts. Other columns
    are ignored, and empty input produces empty output.
    """

    def compute_signatures(ids: pa.Array, texts: pa.Array) -> Columns:
        return {"id": ids, "elements": config.signatures(texts).to_lists()}

    similarity_config = SimilarityConfig(Fraction(threshold).limit_denominator())
    texts = docs.select(col("doc_id").cast("long"), "text")
    digest = struct(
        xxhash64("elements").alias("high"), xxhash64(lit(1), "elements").alias("low")
    )
    sets = map_batches(texts, compute_signatures, "id long, elements array<long>")
    sets = materialize(
        sets.withColumns({"size": size("elements").cast("long"), "digest": digest})
    )
    components = similarity_components(
        materialize(_index_entries(sets, similarity_config.threshold)),
        lambda requested_ids: sets.join(requested_ids, "id", "left_semi")
        .select("id", "elements")
        .distinct(),
        similarity_config,
    )
    signature_counts = sets.select(
        col("id").alias("doc_id"), col("size").alias("n_signatures")
    )
    return with_component(signature_counts, components, "doc_id", "class_id")


def _index_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign ``buckets`` to each set by hashing its rarest signatures with its size partition and the next one.

    Partition bounds grow by a factor of more than ``1 / threshold``, so matching sets fall in the same or adjacent
    partitions. At most a fraction ``1 - threshold`` of a set can be missing from a match. With signatures ordered
    rarest first, prefixes of that length plus one must therefore overlap.
    """
    postings = sets.select("id", "size", "digest", explode("elements").alias("element"))
    with_counts = join_group_aggregate(
        postings, postings.groupBy("element").count(), ["element"], "inner"
    )
    by_frequency = sort_array(collect_set(struct("count", "element")))["element"]
    sorted_sets = with_counts.groupBy("id", "size", "digest").agg(
        by_frequency.alias("elements")
    )
    max_missing = expr(
        f"size * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )
    prefix = F.slice("elements", 1, (max_missing + 1).cast("int"))
    partition = floor(log("size") / math.log(1.01 / threshold))
    buckets = transform(
        prefix, lambda x: array(xxhash64(x, partition), xxhash64(x, partition + 1))
    )
    empty_signature = array().cast("array<short>").alias("signature")
    return sorted_sets.select(
        "id", "size", "digest", empty_signature, flatten(buckets).alias("buckets")
    )


def _encode_base64(signatures: Ragged) -> list[bytes]:
    return [base64.b64encode(row) for row in signatures]

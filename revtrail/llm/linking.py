"""Cluster similar sets from candidate buckets without enumerating every pair in a bucket.

Two sets are linked if their Jaccard similarity meets a threshold, and a class is a connected component of links.

1. Identical sets are linked by digest and deduplicated to one representative.
2. Each bucket member is compared with the bucket's leader (its smallest id). This resolves groups of near duplicates
   in linear time.
3. A bucket that still contains several classes may be missing a link. Sets that share too few elements with other
   classes are pruned, which removes the many that only have boilerplate in common.
4. Pages from the same template can still produce oversized buckets. These are repeatedly rehashed into finer buckets
   while that is cheaper than comparing their members.
5. Bucket members are prefiltered with small bitmaps (see ``bitmaps``), with no false negatives and few false positives.
6. Only the sets that pass are fetched and compared in full, each within its area (its component of candidate links).

The last two steps run inside tasks, in tiles of bounded size. A tile returns at most one link per member, and the
members of the majority class of a bucket or area are never compared with each other.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from revtrail.llm.arrays import Ragged, row_sums
from revtrail.llm.bitmaps import BITMAP_SCHEMA, screen_tiles, set_bitmaps
from revtrail.llm.execution import (
    BATCH_BYTES,
    Columns,
    map_batches,
    map_groups,
    materialize,
    shuffle_tasks,
)
from revtrail.llm.stars import star_components, with_component
from revtrail.operators.combine import join_group_aggregate, union_by_name

# A tile holds two blocks of about this many elements. Each set counts as at least MIN_SET_WEIGHT to cap sets per block.
BLOCK_ELEMENTS = 2**18
MIN_SET_WEIGHT = 256
# The equivalent limits for bitmap tiles, in bytes.
BLOCK_BYTES = 2**18
MIN_BITMAP_WEIGHT = 64

# A bucket is oversized if it has more than this many sets outside its largest class.
CROWDED_BUCKET = 512
# Prefiltering this many pairs costs about as much as adding one set to one more bucket.
PAIRS_PER_ENTRY = 200

Count = Column | np.ndarray | int


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for linking two sets.

    Attributes:
        threshold: Minimum Jaccard similarity. Comparisons use integer arithmetic, so ties are exact.
        min_agreement: Minimum number of matching signature positions for two sets to be compared.
    """

    threshold: Fraction
    min_agreement: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    def is_reached(self, numerator: Count, denominator: Count) -> Column | np.ndarray:
        """Return whether ``numerator / denominator`` meets the threshold."""
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )


class Banding(NamedTuple):
    """An LSH banding scheme. ``buckets`` returns one row of ``bands`` bucket keys per set."""

    bands: int
    buckets: Callable[[Ragged], np.ndarray]


def similarity_components(
    sketches: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    finer_bandings: Iterable[Banding] = (),
) -> DataFrame:
    """Return the ``node`` and ``component`` of each id that is connected to a smaller id.

    Args:
        sketches: A materialized table with one row per set: its ``id``, ``size``, ``digest``, ``signature`` and the
            ``buckets`` to search for candidates. Empty sets and null ids are never linked.
        load_sets: Returns the ``id`` and ``elements`` of the sets with the given ids.
        similarity: Criteria for linking two sets.
        finer_bandings: Progressively finer bandings for oversized buckets. Linked sets must share a bucket in each.
    """
    sketches = sketches.where(col("id").isNotNull() & (col("size") > 0))
    duplicates = materialize(
        _pair_with_leaders(sketches.select("id", "digest"), "digest")
    )
    deduplicated = sketches.join(duplicates, ["id", "digest"], "left_anti")
    pairs = materialize(
        _pair_with_leaders(
            deduplicated.select("id", explode("buckets").alias("bucket")), "bucket"
        )
    )
    sets = materialize(
        load_sets(pairs.select(explode(array("id", "leader")).alias("id")).distinct())
    )

    candidates = _verify_signatures(
        pairs.select("id", "leader").distinct(), sketches, similarity
    )
    classes = star_components(
        duplicates.select("id", "leader").union(
            _verify_jaccard(candidates, sets, similarity)
        )
    )

    unresolved = materialize(
        _filter_mixed_groups(with_component(pairs, classes, "id", "class"), "bucket")
    )
    if not unresolved.isEmpty():
        linkable = unresolved.join(
            _find_linkable_ids(unresolved, sets, similarity), "id", "left_semi"
        )
        unresolved = materialize(_filter_mixed_groups(materialize(linkable), "bucket"))
    if unresolved.isEmpty():
        return classes
    members = materialize(
        _find_candidate_members(unresolved, sets, similarity, finer_bandings)
    )
    if members.isEmpty():
        return classes
    members = materialize(
        members.join(sketches.select("id", "size", "signature"), "id")
    )
    tiles = _tiles(
        members, "area", greatest("size", lit(MIN_SET_WEIGHT)), BLOCK_ELEMENTS
    ).join(sets, "id")
    tiles = tiles.select("tile", "side", "class", "signature", "elements")
    merges = star_components(
        map_groups(tiles, "tile", partial(_link_tile, similarity), "a long, b long")
    )
    return with_component(classes, merges, "component", "component").union(merges)


def _pair_with_leaders(members: DataFrame, group: str) -> DataFrame:
    """Pair each member with its group's smallest id as ``leader``, excluding the leaders themselves."""
    leaders = members.groupBy(group).agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    multi_member_groups = leaders.where(col("leader") < col("last")).drop("last")
    return join_group_aggregate(members, multi_member_groups, [group], "inner").where(
        col("id") != col("leader")
    )


def _filter_mixed_groups(members: DataFrame, group: str) -> DataFrame:
    """Keep the members of groups that contain more than one class."""
    groups = members.groupBy(group).agg(
        (F.min("class") < F.max("class")).alias("is_mixed")
    )
    return join_group_aggregate(members, groups.where("is_mixed"), [group], "left_semi")


def _join_pair_columns(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Join the given columns onto both sides of each pair, naming the leader's ``leader_<name>``."""
    lookup = table.select("id", *columns)
    return pairs.join(lookup, "id").join(
        lookup.toDF("leader", *(f"leader_{name}" for name in columns)), "leader"
    )


def _verify_signatures(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that pass the size ratio and signature agreement checks."""
    size_ratio_ok = similarity.is_reached(
        least("size", "leader_size"), greatest("size", "leader_size")
    )
    matches = F.filter(
        zip_with("signature", "leader_signature", lambda a, b: a == b),
        lambda is_match: is_match,
    )
    is_candidate = size_ratio_ok & (F.size(matches) >= similarity.min_agreement)
    return (
        _join_pair_columns(pairs, sketches, "size", "signature")
        .where(is_candidate)
        .select("id", "leader")
    )


def _verify_jaccard(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold."""
    overlap = F.size(array_intersect("elements", "leader_elements")).cast("long")
    is_linked = similarity.is_reached(
        overlap, F.size("elements") - overlap + F.size("leader_elements")
    )
    return (
        _join_pair_columns(pairs, sets, "elements")
        .where(is_linked)
        .select("id", "leader")
    )


def _find_linkable_ids(
    unresolved: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of sets that share enough elements with other classes to possibly meet the threshold."""
    members = unresolved.select("id", "class").distinct().join(sets, "id")
    size = F.size("elements").cast("long").alias("size")
    elements = members.select("id", "class", size, explode("elements").alias("element"))
    overlap_counts = (
        _filter_mixed_groups(elements, "element").groupBy("id", "size").count()
    )
    return overlap_counts.where(
        similarity.is_reached(col("count"), col("size"))
    ).select("id")


def _refine_buckets(
    members: DataFrame, sets: DataFrame, bandings: Iterable[Banding]
) -> DataFrame:
    """Rehash the members of oversized buckets with successive bandings while that lowers the estimated cost."""
    finalized = []
    for banding in bandings:
        main_count = F.max("count").alias("main")
        rest_count = (F.sum("count") - F.max("count")).alias("rest")
        buckets = (
            members.groupBy("bucket", "class")
            .count()
            .groupBy("bucket")
            .agg(main_count, rest_count)
        )
        oversized = materialize(buckets.where(col("rest") > CROWDED_BUCKET))
        pair_count = oversized.agg(
            F.sum(col("rest") * (col("rest") / 2 + col("main")))
        ).first()[0]
        to_rehash = (
            join_group_aggregate(members, oversized, ["bucket"], "left_semi")
            .select("id", "class")
            .distinct()
        )
        if (
            not pair_count
            or pair_count <= PAIRS_PER_ENTRY * banding.bands * to_rehash.count()
        ):
            break
        finalized.append(
            join_group_aggregate(members, oversized, ["bucket"], "left_anti")
        )
        # A small set's buckets take far more memory than the set itself.
        schema = "id long, class long, finer array<long>"
        batch_bytes = 64 * BATCH_BYTES // max(banding.bands, 64)
        banded = map_batches(
            to_rehash.join(sets, "id"),
            partial(_apply_banding, banding),
            schema,
            batch_bytes,
        )
        entries = materialize(banded).select(
            "id", "class", explode("finer").alias("bucket")
        )
        members = materialize(_filter_mixed_groups(entries, "bucket"))
    return union_by_name([*finalized, members])


def _apply_banding(
    banding: Banding, ids: pa.Array, classes: pa.Array, elements: pa.Array
) -> Columns:
    return {
        "id": ids,
        "class": classes,
        "finer": list(banding.buckets(Ragged.from_lists(elements))),
    }


def _find_candidate_members(
    unresolved: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    bandings: Iterable[Banding],
) -> DataFrame:
    """Return each set that may link to another class, with its connected component of candidate links as ``area``."""
    id_classes = materialize(unresolved.select("id", "class").distinct())
    unresolved_sets = sets.join(id_classes, "id", "left_semi")
    bitmaps = materialize(
        map_batches(
            unresolved_sets, partial(set_bitmaps, similarity.threshold), BITMAP_SCHEMA
        )
    )
    members = _refine_buckets(
        unresolved.select("id", "class", "bucket"), sets, bandings
    ).join(bitmaps, "id")
    members = members.withColumn("shelf", xxhash64("bucket", "width"))
    tiles = _tiles(
        members, "shelf", greatest("width", lit(MIN_BITMAP_WEIGHT)), BLOCK_BYTES
    )
    sorted_members = sort_array(
        collect_list(struct("side", "id", "class", "size", "bitmap"))
    )
    # Tiles are compute-heavy for their size, so their shuffle partitions must not be coalesced into a few tasks.
    tiles = tiles.repartition(shuffle_tasks(sets.sparkSession), "tile")
    tiles = (
        tiles.groupBy("tile", "width").agg(sorted_members.alias("members")).drop("tile")
    )
    links = map_batches(
        tiles, partial(screen_tiles, similarity.threshold), "a long, b long"
    )
    areas = star_components(links).select(
        explode(array("node", "component")).alias("id"), "component"
    )
    return id_classes.join(areas.toDF("id", "area").distinct(), "id")


def _tiles(
    members: DataFrame, group: str, weight: Column, block_weight: int
) -> DataFrame:
    """Hash-partition each group into blocks, and replicate each block to one ``side`` of a ``tile`` per block pair.

    The group's largest class gets the last blocks, which are paired only with the remaining blocks. If it is less than
    half of the group, separating it would save little and cost a copy of the rest, so it is partitioned with the rest.
    """
    weights = members.groupBy(group, "class").agg(F.sum(weight).alias("weight"))
    has_main = 2 * F.max("weight") >= F.sum("weight")
    main_weight = when(has_main, F.max("weight")).otherwise(0)
    layouts = weights.groupBy(group).agg(
        when(has_main, max_by("class", struct("weight", "class"))).alias("main_class"),
        ceil(main_weight / block_weight).alias("main_blocks"),
        ceil((F.sum("weight") - main_weight) / block_weight).alias("rest_blocks"),
    )
    is_main = col("class") == col("main_class")
    rest_blocks = col("rest_blocks")
    id_hash = xxhash64("id")
    block = when(is_main, rest_blocks + pmod(id_hash, "main_blocks")).otherwise(
        pmod(id_hash, rest_blocks)
    )
    fanout = when(is_main, rest_blocks).otherwise(rest_blocks + col("main_blocks"))
    joined = join_group_aggregate(
        members, layouts.where(rest_blocks > 0), [group], "inner"
    )
    replicated = joined.select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), fanout - 1)).alias("partner"),
    )
    tile = concat_ws(
        "/", group, least("block", "partner"), greatest("block", "partner")
    )
    side = signum(col("block") - col("partner"))
    return replicated.select(tile.alias("tile"), side.alias("side"), *members.columns)


def _link_tile(
    similarity: SimilarityConfig,
    _: pa.Array,
    sides: pa.Array,
    classes: pa.Array,
    signatures: pa.Array,
    elements: pa.Array,
) -> Columns:
    """Merge the linked classes in one tile. Side -1 is compared with side 1, and side 0 with itself."""
    sides = sides.to_numpy()
    original = classes.to_numpy()
    signatures = Ragged.from_lists(signatures).values.reshape(
        len(original), len(signatures[0])
    )
    sets = Ragged.from_lists(elements)
    vocabulary, element_indices = np.unique(sets.values, return_inverse=True)
    sets, sizes = Ragged(element_indices, sets.offsets), sets.lengths
    merged, is_pending = original.copy(), sides >= 0
    for row in np.flatnonzero(sides <= 0):
        is_pending[row] = False
        size_ratio_ok = similarity.is_reached(
            np.minimum(sizes, sizes[row]), np.maximum(sizes, sizes[row])
        )
        candidates = np.flatnonzero(
            is_pending & size_ratio_ok & (merged != merged[row])
        )
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1)
            >= similarity.min_agreement
        ]
        in_row = np.zeros(len(vocabulary), bool)
        in_row[sets[row]] = True
        candidate_sets = sets.take(candidates)
        overlap = row_sums(in_row[candidate_sets.values], candidate_sets.offsets)
        linked_rows = candidates[
            similarity.is_reached(overlap, sizes[candidates] + sizes[row] - overlap)
        ]
        linked_classes = merged[[row, *linked_rows]]
        merged[np.isin(merged, linked_classes)] = linked_classes.min()
    edges = np.unique(np.column_stack([original, merged])[original != merged], axis=0)
    return {"a": edges[:, 0], "b": edges[:, 1]}

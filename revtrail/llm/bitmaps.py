"""Bitmap filter that prunes dissimilar set pairs using a few bytes per set, with no false negatives.

Each element toggles one bit of its set's bitmap. Shared elements toggle the same bits, so the Hamming distance between
two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter",
Information Systems 2020). The bound is nearly tight with several bits per element in which similar sets may differ.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revtrail.llm.arrays import (
    Pairs,
    Ragged,
    connected_components,
    lengths_to_offsets,
    pairs_in_ranges,
    concat_ranges,
    row_sums,
    splitmix64,
)
from revtrail.llm.execution import Columns

BITS_PER_DIFFERENCE = 8
BITMAP_SCHEMA = "id long, size long, width long, bitmap binary"


def set_bitmaps(threshold: Fraction, ids: pa.Array, elements: pa.Array) -> Columns:
    """Build each set's ``bitmap`` at every ``width`` (in bytes) used by its own size or by smaller possible matches."""

    def log2_num_bits(sizes: np.ndarray) -> np.ndarray:
        max_differences = 2 * sizes * float((1 - threshold) / (1 + threshold))
        return np.ceil(
            np.log2(np.maximum(BITS_PER_DIFFERENCE * max_differences, 64))
        ).astype(np.int64)

    sets = Ragged.from_lists(elements)
    min_exp = log2_num_bits(np.floor(sets.lengths * float(threshold)))
    max_exp = log2_num_bits(sets.lengths)
    rows = np.repeat(np.arange(len(sets)), max_exp - min_exp + 1)
    num_bits = 2 ** concat_ranges(min_exp, max_exp - min_exp + 1)
    copies = sets.take(rows)
    bit_offsets = lengths_to_offsets(num_bits)
    bit_indices = splitmix64(copies.values.view(np.uint64)).view(np.int64) & np.repeat(
        num_bits - 1, copies.lengths
    )
    flip_counts = np.bincount(
        np.repeat(bit_offsets[:-1], copies.lengths) + bit_indices,
        minlength=bit_offsets[-1],
    )
    bitmaps = Ragged(np.packbits(flip_counts & 1), bit_offsets // 8)
    return {
        "id": ids.take(rows),
        "size": copies.lengths,
        "width": bitmaps.lengths,
        "bitmap": bitmaps.to_bytes(),
    }


def screen_tiles(threshold: Fraction, widths: pa.Array, tiles: pa.Array) -> Columns:
    """Connect members of different classes that pass the bitmap filter, emitting at most one edge per member.

    A tile lists the ``side``, ``id``, ``class``, ``size`` and ``bitmap`` of its members, sorted by side. Side -1 is
    cross-joined with side 1, and side 0 is self-joined.
    """
    edges = [
        _screen_tiles(threshold, tiles.filter(pc.equal(widths, width)))
        for width in widths.unique()
    ]
    return dict(zip("ab", np.concatenate(edges, axis=1)))


def _screen_tiles(threshold: Fraction, tiles: pa.Array) -> Pairs:
    members = tiles.flatten()
    sides, ids, classes, sizes = (
        members.field(name).to_numpy() for name in ("side", "id", "class", "size")
    )
    words = Ragged.from_bytes(members.field("bitmap"), np.uint64).values.reshape(
        len(ids), -1
    )

    def filter_candidates(left: np.ndarray, right: np.ndarray) -> Pairs:
        popcounts = np.bitwise_count(
            words.take(left, axis=0) ^ words.take(right, axis=0)
        )
        hamming = np.einsum("ij->i", popcounts, dtype=np.int64)
        total_size = sizes[left] + sizes[right]
        is_candidate = (total_size - hamming) * threshold.denominator >= (
            total_size + hamming
        ) * threshold.numerator
        left = left[is_candidate]
        right = right[is_candidate]
        return (
            left[classes[left] != classes[right]],
            right[classes[left] != classes[right]],
        )

    by_tile = Ragged.from_lengths(sides, tiles.value_lengths().to_numpy())
    ends = by_tile.offsets[1:][by_tile.owners]
    right_starts = ends - row_sums(sides > 0, by_tile.offsets)[by_tile.owners]
    starts = np.select(
        [sides < 0, sides == 0], [right_starts, np.arange(len(ids)) + 1], ends
    )
    root_ids = ids[
        connected_components(
            len(ids),
            (filter_candidates(*pairs) for pairs in pairs_in_ranges(starts, ends)),
        )
    ]
    return ids[root_ids != ids], root_ids[root_ids != ids]

"""Ragged arrays stored as two flat NumPy arrays, for vectorized processing of a batch of texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

PAIRS_PER_BATCH = 2**16

# Index pairs, stored as parallel arrays of left and right indices.
Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> "Ragged":
        """Split flat values into consecutive rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """Reinterpret the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls.from_lengths(np.empty(0, dtype), [])
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list column. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(
            column.flatten().to_numpy(zero_copy_only=False), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Return one row for each ``[start, end)`` slice of the flat values."""
        return Ragged.from_lengths(
            self.values[concat_ranges(starts, ends - starts)], ends - starts
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        return self.cut(self.offsets[indices], self.offsets[indices + 1])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        return sorted_rows.where(run_starts(sorted_rows.values, self.owners))

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary column containing each row's raw bytes."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64) * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column. Unsigned values are bit-cast to signed, as Spark has no unsigned types."""
        values = (
            self.values.view(f"i{self.values.itemsize}")
            if self.values.dtype.kind == "u"
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def pairs_in_ranges(starts: np.ndarray, ends: np.ndarray) -> Iterator[Pairs]:
    """Yield all pairs ``(i, j)`` with ``starts[i] <= j < ends[i]``, in batches of about ``PAIRS_PER_BATCH``."""
    lengths = ends - starts
    batch_starts = np.flatnonzero(
        run_starts(lengths_to_offsets(lengths)[:-1] // PAIRS_PER_BATCH)
    )
    for lo, hi in pairwise([*batch_starts, len(starts)]):
        yield np.repeat(np.arange(lo, hi), lengths[lo:hi]), concat_ranges(
            starts[lo:hi], lengths[lo:hi]
        )


def connected_components(num_nodes: int, edges: Iterable[Pairs]) -> np.ndarray:
    """Return the smallest node index in each node's connected component. Edges are streamed, not stored."""
    roots = np.arange(num_nodes)
    for left, right in edges:
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of consecutive equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum along the last axis between consecutive offsets. An empty row sums to 0."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.add.reduceat(values, offsets[nonempty_rows], axis=-1)
    result = np.zeros((*values.shape[:-1], len(offsets) - 1), sums.dtype)
    result[..., nonempty_rows] = sums
    return result


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixer, using its published constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

"""Integer quantization of embeddings, so that dot products and distances are exact on every machine."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    greatest,
    lit,
    size,
)

from revtrail.llm.arrays import Ragged


@dataclass(frozen=True)
class Grid:
    """A quantization grid that maps each component ``x`` to ``floor(scale * x)`` and zero-pads shorter vectors."""

    scale: int
    dimensions: int

    @classmethod
    def covering(cls, vectors: DataFrame, scale: int, multiple_of: int = 1) -> "Grid":
        """Create a grid with enough dimensions for the longest ``embedding``."""
        max_length = vectors.agg(F.max(size("embedding"))).first()[0] or 0
        return cls(scale, math.ceil(max_length / multiple_of) * multiple_of)

    def points(self, embeddings: pa.Array) -> np.ndarray:
        """Quantize finite vectors into an int64 matrix with one row per vector.

        Raises:
            ValueError: A vector has more dimensions than the grid, or is so large a squared distance could overflow.
        """
        vectors = Ragged.from_lists(embeddings)
        if vectors.lengths.max(initial=0) > self.dimensions:
            raise ValueError(f"A vector has more than {self.dimensions} components.")
        quantized = np.floor(self.scale * vectors.values.astype(np.float64))
        if np.abs(quantized).max(initial=0) * math.sqrt(self.dimensions) >= 2**30 - 1:
            raise ValueError(
                f"A vector is too large for 64-bit arithmetic at a scale of {self.scale}."
            )
        points = np.zeros((len(vectors), self.dimensions), np.int64)
        points[np.arange(self.dimensions) < vectors.lengths[:, None]] = quantized
        return points


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    has_no_nulls = array_size(array_compact(vector_col)) == array_size(vector_col)
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return has_no_nulls & (max_abs_component(vector_col) < float("inf"))


def max_abs_component(vector_col: str) -> Column:
    """Return the maximum absolute value in a vector, or 0 if it has no values."""
    return greatest(
        F.abs(array_max(vector_col)), F.abs(array_min(vector_col)), lit(0.0)
    )

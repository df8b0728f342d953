"""Compress vectors to a few bytes with product quantization (Jégou, Douze and Schmid, TPAMI 2011).

Each vector is split into equal-length subvectors, and each subvector is encoded as the index of the nearest centroid
in its subspace's codebook. The nearest centroid is found with a tree index (see ``gnat``).

Codebooks are trained on all vectors with Lloyd's algorithm. Integer arithmetic makes the result independent of
partitioning. Each iteration shuffles only per-task centroid sums, and only the codebooks are collected to the driver.
"""

import hashlib
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from revtrail.llm.arrays import Ragged
from revtrail.llm.execution import Columns, map_batches, with_computed_columns
from revtrail.llm.gnat import Gnat
from revtrail.llm.vectors import Grid, is_finite


@dataclass(frozen=True)
class QuantizationConfig:
    """Code size and codebook training settings for product quantization.

    Attributes:
        parts: Number of subvectors, which is also the code size in bytes.
        entries: Number of centroids per codebook, at most 256 so that an index fits in one byte.
        passes: Number of k-means iterations, each moving every centroid to the mean of its assigned subvectors.
        scale: Fixed-point scale factor. A component ``x`` is represented as ``floor(scale * x)``.
    """

    parts: int = 4
    entries: int = 256
    passes: int = 4
    scale: int = 1024

    def __post_init__(self) -> None:
        if min(self.parts, self.scale) < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "Parts and scale must be at least 1, and a codebook has from 1 to 256 entries."
            )


@dataclass(frozen=True)
class Codebooks:
    """Centroids (``entries``), indexed by subspace, centroid and component, and their fixed-point ``grid``."""

    entries: np.ndarray
    grid: Grid

    @property
    def digest(self) -> str:
        """SHA-256 of all components as comma-separated decimals. Decoding requires codebooks with the same digest."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


class _Encoder:
    """Codebooks and their search trees, serialized to executor tasks."""

    def __init__(self, codebooks: Codebooks):
        self._grid = codebooks.grid
        self._shape = codebooks.entries.shape
        self._trees = [
            Gnat(centroids) for centroids in codebooks.entries if len(centroids)
        ]

    def encode(self, embeddings: pa.Array) -> Columns:
        _, indices, errors = self._assign(embeddings)
        return {
            "code": [code.tobytes() for code in indices.astype(np.uint8)],
            "error": errors,
        }

    def tally(self, embeddings: pa.Array) -> Columns:
        """Return each centroid's componentwise subvector sum and count as sparse (flat index, total) pairs."""
        subvectors, indices, _ = self._assign(embeddings)
        num_subspaces, num_centroids, subvector_dim = self._shape
        totals = np.zeros((num_subspaces, num_centroids, subvector_dim + 1), np.int64)
        np.add.at(
            totals,
            (np.arange(num_subspaces), indices),
            np.pad(subvectors, [(0, 0), (0, 0), (0, 1)], constant_values=1),
        )
        flat_indices = np.flatnonzero(totals)
        return {"slot": flat_indices, "total": totals.flat[flat_indices]}

    def _assign(
        self, embeddings: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's subvectors, their nearest centroid indices, and the total squared error."""
        if not self._trees:
            raise ValueError(
                "These codebooks were trained without any vector, and cannot encode one."
            )
        num_subspaces, _, subvector_dim = self._shape
        subvectors = self._grid.points(embeddings).reshape(
            len(embeddings), num_subspaces, subvector_dim
        )
        matches = [
            tree.nearest(subvectors[:, subspace])
            for subspace, tree in enumerate(self._trees)
        ]
        return (
            subvectors,
            np.column_stack([match.indices for match in matches]),
            sum(match.errors for match in matches),
        )


def train_codebooks(
    vectors: DataFrame, config: QuantizationConfig = QuantizationConfig()
) -> Codebooks:
    """Train one codebook per subspace on every ``embedding``, initialized from the rows with the smallest ``vec_id``.

    Means are rounded down, ties go to the lower index, and centroids of empty clusters are left unchanged.

    Rows whose vector is null or has a null or non-finite component are excluded. Vectors are zero-padded to the
    smallest common length divisible by the number of subvectors. Duplicate rows count once per occurrence. During
    initialization, equal IDs are ordered by vector and null IDs sort last. The codebook size is capped at the number
    of rows, so empty input yields empty codebooks. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding").where(is_finite("embedding"))
    grid = Grid.covering(vectors, config.scale, multiple_of=config.parts)
    seed_rows = (
        vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(config.entries)
        .toArrow()
    )
    initial_centroids = np.split(
        grid.points(seed_rows["embedding"].combine_chunks()), config.parts, axis=1
    )
    codebooks = Codebooks(np.stack(initial_centroids), grid)
    for _ in range(config.passes):
        codebooks = _update_centroids(codebooks, vectors.select("embedding"))
    return codebooks


def compress_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Encode each ``embedding``, adding or replacing ``code`` and ``error``.

    The code has one byte per subvector, and the error is the squared quantization error in grid units. Rows whose
    vector is null or has a null or non-finite component are dropped. Duplicate rows and other columns are preserved.
    """
    valid_vectors = vectors.where(is_finite("embedding"))
    return with_computed_columns(
        valid_vectors,
        _Encoder(codebooks).encode,
        "code binary, error long",
        "embedding",
    )


def restore_vectors(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace ``embedding`` with the vector decoded from ``code``. A null code yields an empty vector."""
    num_subspaces, _, subvector_dim = codebooks.entries.shape

    def decode_batch(codes: pa.Array) -> Columns:
        indices = Ragged.from_bytes(codes)
        points = codebooks.entries[
            np.arange(num_subspaces), indices.values.reshape(-1, num_subspaces)
        ]
        return {
            "embedding": Ragged(
                points.ravel() / codebooks.grid.scale, indices.offsets * subvector_dim
            ).to_lists()
        }

    return with_computed_columns(
        encoded, decode_batch, "embedding array<double>", "code"
    )


def _update_centroids(codebooks: Codebooks, embeddings: DataFrame) -> Codebooks:
    partial_sums = map_batches(
        embeddings, _Encoder(codebooks).tally, "slot long, total long"
    )
    global_sums = (
        partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    )
    num_subspaces, num_centroids, subvector_dim = codebooks.entries.shape
    totals = np.zeros((num_subspaces, num_centroids, subvector_dim + 1), np.int64)
    totals.flat[global_sums["slot"].to_numpy()] = global_sums["total"].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )

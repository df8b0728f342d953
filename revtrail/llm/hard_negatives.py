"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor and scores almost as high as a positive. Rows that score higher
are often mislabelled, so negatives are the top-scoring rows within a score window just below each positive's score.

Both searches are exact. Rows are partitioned into blocks whose size is bounded even under label skew. Anchors are
streamed through each relevant block, which is searched with the threshold algorithm (see ``sorted_lists``). Each block
returns only its top k per window, so the full score matrix is never shuffled and nothing is collected to the driver.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    col,
    collect_list,
    desc,
    flatten,
    floor,
    lit,
    sort_array,
    struct,
)

from revtrail.llm.arrays import Ragged
from revtrail.llm.execution import Columns, materialize, shuffle_tasks
from revtrail.llm.shards import assign_cells, search_shards
from revtrail.llm.sorted_lists import SortedLists
from revtrail.llm.vectors import Grid, is_finite
from revtrail.operators.combine import get_top_n_per_group

# Maximum vector components per block. Blocks shrink to increase parallelism, but not below MIN_BLOCK_ROWS.
BLOCK_COMPONENTS = 2**21
MIN_BLOCK_ROWS = 256
ANCHORS_PER_SLICE = 20_000

_FULL_SCORE_RANGE = (-(2**63), 2**63 - 1)
_MATCH_SCHEMA = "anchor_id long, window long, id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        positives: Number of top-scoring rows with the same label to pair with each anchor, excluding itself.
        negatives: Number of rows with a different label to select per anchor-positive pair.
        min_percent: Minimum score of a negative, as a percentage of the positive's score.
        max_percent: Maximum score of a negative, as a percentage of the positive's score.
        scale: Quantization factor. A component ``x`` becomes ``floor(scale * x)``, so scores and ties are exact.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError(
                "The numbers of positives and negatives, and the scale, must be at least 1."
            )

    def window(self, positive_score: Column) -> Column:
        """Return the inclusive integer bounds on a negative's score."""
        one_percent = positive_score.cast("decimal(19, 0)") / 100
        return array(
            ceil(one_percent * self.min_percent), floor(one_percent * self.max_percent)
        ).cast("array<long>")


def mine_hard_negatives(
    vectors_df: DataFrame, anchors: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets.

    Rows are ranked by descending inner product with the anchor, with ties broken by lowest ``vec_id``. Fewer positives
    or negatives are returned only if too few qualify; a positive with a score below zero has an empty score window.

    Rows are dropped if the ID, label or vector is null, or if any component is null or non-finite. Short or empty
    vectors are zero-padded. Rows are deduplicated by ID, keeping the one with the smallest label (as a string) and
    then the smallest vector. Other columns are ignored, and empty input produces no rows.

    Args:
        vectors_df: DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.
        anchors: DataFrame with the ``vec_id`` of each anchor.
        config: Mining configuration.

    Returns:
        ``anchor_id``, ``positive_id``, one-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    valid_df = materialize(_clean_vectors(vectors_df).withColumn("everywhere", lit("")))
    anchors = materialize(
        valid_df.join(anchors.select(col("vec_id").alias("id")), "id", "left_semi")
    )
    grid = Grid.covering(valid_df, config.scale)
    rows_per_task = max(
        math.ceil(valid_df.count() / shuffle_tasks(valid_df.sparkSession)),
        MIN_BLOCK_ROWS,
    )
    search = partial(
        _search,
        valid_df,
        grid,
        min(rows_per_task, math.ceil(BLOCK_COMPONENTS / max(grid.dimensions, 1))),
    )

    unbounded_df = anchors.withColumn("windows", lit(list(_FULL_SCORE_RANGE)))
    positives_df = search(
        unbounded_df, config.positives, within="label", unlike="id"
    ).select(
        "anchor_id",
        (col("rank") - 1).alias("window"),
        col("id").alias("positive_id"),
        col("score").alias("positive_score"),
    )
    positives_df = materialize(positives_df)
    sorted_windows = sort_array(
        collect_list(
            struct("window", config.window(col("positive_score")).alias("bounds"))
        )
    )
    windows_df = positives_df.groupBy(col("anchor_id").alias("id")).agg(
        flatten(sorted_windows["bounds"]).alias("windows")
    )
    negatives_df = search(
        materialize(anchors.join(windows_df, "id")),
        config.negatives,
        within="everywhere",
        unlike="label",
    )
    return negatives_df.join(positives_df, ["anchor_id", "window"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long").alias("id"), col("label").cast("string"), "embedding"
    )
    valid_df = typed_df.dropna().where(is_finite("embedding"))
    return (
        valid_df.groupBy("id")
        .agg(F.min(struct("label", "embedding")).alias("row"))
        .select("id", "row.*")
    )


def _search(
    rows: DataFrame,
    grid: Grid,
    block_rows: int,
    anchors: DataFrame,
    count: int,
    within: str,
    unlike: str,
) -> DataFrame:
    """Return the top ``count`` rows per score window that match the anchor on ``within`` and differ on ``unlike``."""
    common_cols = [
        col(within).alias("key"),
        "id",
        col(unlike).alias("kin"),
        "embedding",
    ]
    entries_df = rows.select(common_cols)
    probes_df = anchors.select(*common_cols, "windows")
    entries_df, probes_df = assign_cells(
        entries_df, probes_df, block_rows, ANCHORS_PER_SLICE
    )
    matches_df = search_shards(
        entries_df.drop("key"),
        probes_df.drop("key"),
        partial(_build_shard, grid, count),
        _MATCH_SCHEMA,
    )
    return get_top_n_per_group(
        matches_df, ["anchor_id", "window"], [desc("score"), asc("id")], count, "rank"
    )


def _build_shard(
    grid: Grid, count: int, entries: pa.RecordBatch
) -> Callable[[pa.RecordBatch], Columns]:
    entries = entries.sort_by([("cell", "ascending"), ("id", "ascending")])
    cells = entries["cell"].to_numpy()
    ids = entries["id"].to_numpy()
    points = grid.points(entries["embedding"])
    exclusion_keys = entries["kin"].dictionary_encode()
    key_codes = exclusion_keys.indices.to_numpy()
    code_by_key = {
        key: code for code, key in enumerate(exclusion_keys.dictionary.to_pylist())
    }

    @cache
    def get_block_index(cell: int) -> tuple[slice, SortedLists]:
        row_slice = slice(
            np.searchsorted(cells, cell), np.searchsorted(cells, cell, "right")
        )
        return row_slice, SortedLists(points[row_slice])

    def search_batch(anchors: pa.RecordBatch) -> Columns:
        matches = []
        windows = Ragged.from_lists(anchors["windows"])
        anchor_records = anchors.select(["id", "cell", "kin"]).to_pylist()
        for anchor, point, bounds in zip(
            anchor_records, grid.points(anchors["embedding"]), windows
        ):
            row_slice, index = get_block_index(anchor["cell"])
            top_k = index.best(
                point,
                key_codes[row_slice] != code_by_key.get(anchor["kin"], -1),
                bounds.reshape(-1, 2),
                count,
            )
            matches.append(
                [
                    np.full(len(top_k.rows), anchor["id"]),
                    top_k.windows,
                    ids[row_slice][top_k.rows],
                    top_k.scores,
                ]
            )
        return dict(
            zip(["anchor_id", "window", "id", "score"], np.concatenate(matches, axis=1))
        )

    return search_batch

"""Sharded search for an index too large for one task. Each task builds a shard and streams probes against it.

Entries and probes are joined on ``key``. Hot keys are salted: entries are split into parts and probes into slices.
Every part is paired with every slice, so no match is lost and key skew does not drive per-task memory or work.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from revtrail.llm.arrays import run_starts
from revtrail.llm.execution import (
    Columns,
    repartition_round_robin,
    materialize,
    prepare_workers,
    shuffle_tasks,
    split_batches,
    to_batch,
)
from revtrail.operators.combine import union_by_name

# Caps the broadcast size. Keys beyond this limit are not salted, but each has under 1 / MAX_HOT_KEYS of the load.
MAX_HOT_KEYS = 100_000

# Takes a shard's entries and returns a function that searches them for a batch of probes.
ShardBuilder = Callable[[pa.RecordBatch], Callable[[pa.RecordBatch], Columns]]


def assign_shards(
    entries: DataFrame, probes: DataFrame, entries_per_shard: int, probes_per_slice: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``shard`` column to both DataFrames, co-locating each probe with every entry that has the same ``key``.

    Rows with hot keys are replicated to each shard that needs them. The shard count allows for these replicas, and
    is high enough to spread the slices across all tasks even if the whole index would fit in one shard.
    """
    entries, probes = assign_cells(entries, probes, entries_per_shard, probes_per_slice)
    return entries.drop("cell"), probes.drop("cell")


def assign_cells(
    entries: DataFrame, probes: DataFrame, entries_per_shard: int, probes_per_slice: int
) -> tuple[DataFrame, DataFrame]:
    """Like ``assign_shards``, but also add a ``cell``. A probe and entry with the same key share exactly one cell."""
    keys = union_by_name(
        [
            entries.select("key", lit(1).alias("entry")),
            probes.select("key", lit(1).alias("probe")),
        ]
    )
    key_stats = keys.groupBy("key").agg(
        count("entry").alias("entries"),
        ceil(count("entry") / entries_per_shard).alias("parts"),
        ceil(count("probe") / probes_per_slice).alias("slices"),
    )
    num_cells = col("parts") * col("slices")
    hot_keys = materialize(
        key_stats.where(num_cells > 1)
        .orderBy(num_cells.desc(), "key")
        .limit(MAX_HOT_KEYS)
    )
    num_replicas, total_cells = (
        hot_keys.agg(F.sum(col("entries") * (col("slices") - 1)), F.sum(num_cells))
        .fillna(0)
        .first()
    )
    min_shards = math.ceil((entries.count() + num_replicas) / entries_per_shard)
    num_shards = max(
        1, min_shards, min(total_cells, shuffle_tasks(entries.sparkSession))
    )

    def add_shard_and_cell(df: DataFrame, part: Column, slice_: Column) -> DataFrame:
        with_counts = df.join(broadcast(hot_keys), "key", "left").fillna(
            1, ["parts", "slices"]
        )
        salted = with_counts.select(
            *df.columns, "slices", part.alias("part"), slice_.alias("slice")
        )
        # Assign a key's cells to consecutive shards. Hashing each cell could put several in the same shard.
        shard_index = (
            pmod(xxhash64("key"), lit(num_shards))
            + col("part") * col("slices")
            + col("slice")
        )
        cell = xxhash64("key", "part", "slice").alias("cell")
        return salted.select(
            (shard_index % num_shards).cast("int").alias("shard"), cell, *df.columns
        )

    def compute_salt(df: DataFrame, count_col: str) -> Column:
        return when(
            col(count_col) > 1, pmod(xxhash64(*df.columns), count_col)
        ).otherwise(0)

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    return (
        add_shard_and_cell(
            entries, compute_salt(entries, "parts"), explode_salts("slices")
        ),
        add_shard_and_cell(
            probes, explode_salts("parts"), compute_salt(probes, "slices")
        ),
    )


def search_shards(
    entries: DataFrame, probes: DataFrame, build_shard: ShardBuilder, schema: str
) -> DataFrame:
    """Build each ``shard`` from its entries and stream its probes against it. Shards with no entries yield no rows."""
    arrow_schema = prepare_workers(entries.sparkSession, schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, search_fn = None, None
        for (shard, is_probe), group in groupby(
            _split_by_shard_and_side(batches), itemgetter(0)
        ):
            if not is_probe:
                current_shard, search_fn = shard, build_shard(
                    pa.concat_batches([batch for _, batch in group])
                )
            elif shard == current_shard:
                yield from (
                    to_batch(search_fn(batch), arrow_schema) for _, batch in group
                )

    combined = union_by_name(
        [entries.withColumn("is_probe", lit(0)), probes.withColumn("is_probe", lit(1))]
    )
    return (
        repartition_round_robin(combined, "shard")
        .sortWithinPartitions("shard", "is_probe")
        .mapInArrow(search_partition, schema)
    )


def _split_by_shard_and_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches wherever ``shard`` or ``is_probe`` changes."""
    for batch in split_batches(batches):
        shards = batch["shard"].to_numpy()
        sides = batch["is_probe"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(shards, sides)), len(batch)]
        ):
            yield (shards[start], sides[start]), batch.slice(start, end - start)

"""Test that shards stay small and balanced under key skew, and that every matching entry and probe share a shard."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from revtrail.llm.shards import assign_shards

ENTRIES_PER_SHARD = 50
PROBES_PER_SLICE = 20
PROBES = 800


def create_single_key_df(spark, num_rows):
    return spark.range(num_rows).withColumn("key", lit(7))


def shards_by_id(rows):
    shards = defaultdict(set)
    for row in rows:
        shards[row.id].add(row.shard)
    return list(shards.values())


@pytest.mark.parametrize(
    "entry_count", [1, 10 * ENTRIES_PER_SHARD], ids=["small index", "large index"]
)
def test_hot_key_is_distributed_across_shards(spark, entry_count):
    input_dfs = create_single_key_df(spark, entry_count), create_single_key_df(
        spark, PROBES
    )
    entries, probes = (
        df.collect()
        for df in assign_shards(*input_dfs, ENTRIES_PER_SHARD, PROBES_PER_SLICE)
    )
    assert max(Counter(row.shard for row in entries).values()) <= 8 * ENTRIES_PER_SHARD
    assert max(Counter(row.shard for row in probes).values()) <= PROBES // 3

    entry_shards = shards_by_id(entries)
    probe_shards = shards_by_id(probes)
    assert (len(entry_shards), len(probe_shards)) == (entry_count, PROBES)
    assert all(entry & probe for entry in entry_shards for probe in probe_shards)

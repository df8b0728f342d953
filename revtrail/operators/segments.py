"""Split skewed groups into contiguous segments that can be processed in parallel.

Spark assigns each window partition to one task, and adaptive query execution does not split it. A single sync account
that repeatedly saves one entity can therefore stall a cluster. Sampling detects these hot groups and selects their
segment boundaries. It only affects how work is distributed: results are the same for any choice of boundaries.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from revtrail.functions.columns import column, columns, get_column_type

SEGMENT = "_segment"
IS_CUT = "_is_cut"
# Partition column for staged data, so that scans for hot rows can prune the other partition.
IN_HOT_GROUP = "in_hot_group"

# Minimum row count for a group to be worth splitting.
HOT_GROUP_ROWS_SETTING = "spark.revtrail.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000

# These two limits bound the data collected to the driver. A group outside the largest MAX_HOT_GROUPS is not split,
# but holds less than 1 / MAX_HOT_GROUPS of the rows.
MAX_HOT_GROUPS = 4_096
MAX_SEGMENTS = 16_384

SEGMENTS_PER_PARTITION = 16
SAMPLES_PER_HOT_GROUP = 100
SAMPLES_PER_SEGMENT = 16
SAMPLE_SEED = 17

# Samples rows given a fraction and a seed, like ``DataFrame.sample``.
Sampler = Callable[[float, int], DataFrame]
Projection = dict[str, Column]

_PASSED = "_cuts_passed"
_POSITION = "_position"
_IS_DIVISIBLE = "_is_divisible"
_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True, eq=False)
class HotGroups:
    """Groups large enough to split. ``is_hot`` matches their rows, and ``rows`` is their estimated total row count."""

    is_hot: Column
    rows: float


@dataclass(frozen=True, eq=False)
class Segmentation:
    """A plan for splitting a table's hot groups into segments.

    Attributes:
        is_hot: Whether a row belongs to a hot group.
        position: A row's sort key within its group, as a single comparable value.
        search: Projections that compute a row's segment when applied in order.
        has_mass_copies: Whether a single sort key has more rows than the target segment size.
    """

    is_hot: Column
    position: Column
    search: Sequence[Projection]
    has_mass_copies: bool

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``SEGMENT`` column, which is non-decreasing within a hot group and 0 in all other groups."""
        df = df.withColumns({SEGMENT: lit(0).cast("long"), _IS_DIVISIBLE: self.is_hot})
        for projection in self.search:
            df = df.withColumns(projection)
        return df.drop(_PASSED, _IS_DIVISIBLE)


@dataclass(frozen=True, eq=False)
class SegmentBoundaries:
    """A plan for splitting hot groups at sampled rows, so that the last row of each segment is known in advance.

    Attributes:
        is_hot: Whether a row belongs to a hot group.
        is_drawn: Whether a row was sampled as a boundary. Spark pushes this predicate down through joins to the scans.
        has_mass_copies: Whether a single sort key has too many rows for one task.
    """

    is_hot: Column
    is_drawn: Column
    has_mass_copies: bool

    def assign(self, df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
        """Add consecutive ``SEGMENT`` numbers and an ``IS_CUT`` flag for the boundary rows that end a segment."""
        sort_key = _position(sort_cols)
        sampled_df = df.where(self.is_hot & self.is_drawn).select(sort_key.alias("cut"))
        key_type = get_column_type(sampled_df, "cut")
        key_json = to_json("cut", _EXACT_TIMES)
        # A sort key that does not round-trip through JSON would produce a boundary with no matching row.
        valid_df = sampled_df.where(
            from_json(key_json, key_type, _EXACT_TIMES) == col("cut")
        ).distinct()
        json_keys = [row[0] for row in valid_df.select(key_json).collect()]
        boundaries = sort_array(
            from_json(
                lit(f"[{','.join(json_keys)}]"), ArrayType(key_type), _EXACT_TIMES
            )
        )
        offset, row_key = col(_PASSED), col(_POSITION)
        df = df.withColumns({_PASSED: lit(0), _POSITION: when(self.is_hot, sort_key)})
        for power in reversed(range(len(json_keys).bit_length())):
            is_below = get(boundaries, offset + (2**power - 1)) < row_key
            df = df.withColumn(
                _PASSED, when(is_below, offset + 2**power).otherwise(offset)
            )
        is_boundary = coalesce(get(boundaries, offset) == row_key, lit(False))
        return df.withColumns({SEGMENT: offset.cast("long"), IS_CUT: is_boundary}).drop(
            _PASSED, _POSITION
        )


def find_hot_groups(
    spark: SparkSession, keys: Sequence[str], sampler: Sampler
) -> HotGroups | None:
    """Detect hot groups by sampling. Return None if there are none."""
    min_rows = int(spark.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))
    group_hash = xxhash64(lit(0), *columns(keys))
    sizes = _estimate_hot_group_sizes(
        sampler, group_hash, min_rows, _get_shuffle_partitions(spark)
    )
    return (
        HotGroups(group_hash.isin(list(sizes)), sum(sizes.values())) if sizes else None
    )


def plan_segments(
    df: DataFrame, order_cols: Sequence[str], hot_groups: HotGroups
) -> Segmentation:
    """Choose segment boundaries for the hot groups in ``df``."""
    num_segments = min(
        MAX_SEGMENTS, SEGMENTS_PER_PARTITION * _get_shuffle_partitions(df.sparkSession)
    )
    fraction = min(1.0, num_segments * SAMPLES_PER_SEGMENT / hot_groups.rows)
    boundaries = _select_range_boundaries(
        filter_hot_rows(df, hot_groups.is_hot).sample(fraction, SAMPLE_SEED), order_cols
    )
    has_duplicate_skew = len(set(boundaries)) < len(boundaries)
    return Segmentation(
        hot_groups.is_hot,
        _position(order_cols),
        _search(df, order_cols, boundaries),
        has_duplicate_skew,
    )


def sample_segment_boundaries(
    spark: SparkSession, id_cols: Sequence[str], hot_groups: HotGroups, sampler: Sampler
) -> SegmentBoundaries | None:
    """Sample about one boundary row per segment, identified by ``id_cols``. Return None if no hot row is sampled."""
    num_segments = min(
        MAX_SEGMENTS, SEGMENTS_PER_PARTITION * _get_shuffle_partitions(spark)
    )
    # A predicate on a single ID column is also pushed down to the tables joined on that column.
    hash_exprs = [f"xxhash64({names})" for names in (*id_cols, ", ".join(id_cols))]
    samples = (
        sampler(min(1.0, num_segments / hot_groups.rows), SAMPLE_SEED)
        .where(hot_groups.is_hot)
        .selectExpr(hash_exprs)
        .collect()
    )
    if not samples:
        return None
    predicates = (
        f"{expr} IN ({', '.join(map(str, set(values)))})"
        for expr, values in zip(hash_exprs, zip(*samples))
    )
    return SegmentBoundaries(
        hot_groups.is_hot,
        F.expr(" AND ".join(predicates)),
        max(Counter(samples).values()) > SEGMENTS_PER_PARTITION,
    )


def filter_hot_rows(df: DataFrame, is_hot: Column) -> DataFrame:
    """Return the rows that belong to hot groups."""
    return df.where(IN_HOT_GROUP if IN_HOT_GROUP in df.columns else is_hot)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_hot_group_sizes(
    sampler: Sampler, group_hash: Column, min_rows: int, num_partitions: int
) -> dict[int, float]:
    """Estimate the size of each group that has at least ``min_rows`` rows and fills half an average partition."""
    fraction = min(1.0, SAMPLES_PER_HOT_GROUP / min_rows)
    largest_groups = (
        sampler(fraction, SAMPLE_SEED)
        .select(group_hash.alias("group"))
        .rollup("group")
        .agg((count("*") / fraction).alias("size"))
        .where(col("size") >= min_rows)
        .orderBy(desc("size"))
        .take(MAX_HOT_GROUPS + 1)
    )
    sizes = dict(largest_groups)
    total_rows = sizes.pop(None, 0)
    return {
        group_hash: size
        for group_hash, size in sizes.items()
        if size >= total_rows / (2 * num_partitions)
    }


def _position(order_cols: Sequence[str]) -> Column:
    """Build a struct sort key. Structs sort nulls first, so a null flag before each value makes them sort last."""
    fields = []
    for depth, value in enumerate(columns(order_cols)):
        fields += [
            value.isNull().alias(f"is_null_{depth}"),
            value.alias(f"value_{depth}"),
        ]
    return struct(fields)


def _select_range_boundaries(
    sample_df: DataFrame, order_cols: Sequence[str]
) -> list[tuple[str, ...]]:
    """Select evenly spaced sort keys from a sample of up to roughly MAX_SEGMENTS * SAMPLES_PER_SEGMENT rows.

    Values are returned as JSON strings, which Spark can parse back into any type.
    """
    sorted_keys = sort_array(collect_list(_position(order_cols)))
    boundaries = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_SEGMENT == 0
    )
    boundary_keys = json.loads(
        sample_df.agg(to_json(boundaries, _EXACT_TIMES)).first()[0]
    )
    return [
        tuple(json.dumps(key.get(f"value_{depth}")) for depth in range(len(order_cols)))
        for key in boundary_keys
    ]


def _search(
    df: DataFrame, order_cols: Sequence[str], boundaries: Sequence[tuple[str, ...]]
) -> list[Projection]:
    """Build projections that bucket by each order column in turn, until no boundaries tie or IDs would overflow."""
    projections, num_segment_ids = [], 1
    for depth, name in enumerate(order_cols):
        values = sorted({boundary[depth] for boundary in boundaries} - {"null"})
        num_segment_ids *= _count_buckets(len(values))
        if not boundaries or num_segment_ids >= 2**63:
            break
        boundary_array = from_json(
            lit(f"[{','.join(values)}]"),
            ArrayType(get_column_type(df, name)),
            _EXACT_TIMES,
        )
        projections += _subdivide_segments(
            column(name), sort_array(boundary_array), len(values)
        )
        prefix_counts = Counter(boundary[: depth + 1] for boundary in boundaries)
        boundaries = [
            boundary
            for boundary in boundaries
            if prefix_counts[boundary[: depth + 1]] > 1
        ]
    return projections


def _subdivide_segments(
    value: Column, boundaries: Column, num_boundaries: int
) -> Iterator[Projection]:
    """Yield projections that split divisible segments by bucketing ``value`` on sorted ``boundaries``, nulls last.

    The binary search uses one projection per step to stay within generated code. Only rows exactly on a boundary
    are guaranteed to tie on this column, so only they can be subdivided by the next one.
    """
    offset = col(_PASSED)
    is_divisible = col(_IS_DIVISIBLE)
    yield {_PASSED: lit(0)}
    for power in reversed(range(num_boundaries.bit_length())):
        probe_index = offset + (2**power - 1)
        is_below = coalesce(
            get(boundaries, probe_index) < value, probe_index < num_boundaries
        )
        yield {_PASSED: when(is_below, probe_index + 1).otherwise(offset)}
    is_boundary = get(boundaries, offset).eqNullSafe(value)
    bucket = when(is_divisible, 2 * offset + is_boundary.cast("int")).otherwise(0)
    yield {
        SEGMENT: col(SEGMENT) * _count_buckets(num_boundaries) + bucket,
        _IS_DIVISIBLE: is_divisible & is_boundary,
    }


def _count_buckets(num_boundaries: int) -> int:
    """Count buckets: one per boundary, one per range before, between or after the boundaries, and one for null."""
    return 2 * num_boundaries + 2

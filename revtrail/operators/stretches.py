"""Operations on integer validity intervals, such as revision ranges.

Intervals are half-open, [``START``, ``END``), and a null end is unbounded. No operation cross joins the intervals of a
key, and hot keys are split into segments as in any timeline.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from revtrail.functions.columns import column, columns
from revtrail.functions.values import is_distinct_from
from revtrail.operators.as_of import as_of_join
from revtrail.operators.timeline import Timeline, after, before, running_count
from revtrail.sources.workspace import stage

START, END = "_start", "_end"

# An interval with more overlaps than this has its lookups split across multiple tasks.
OVERLAPS_PER_BLOCK = 4_096

_LAST_POSITION = 2**63 - 1


def build_intervals(
    points_df: DataFrame, key: str, order_col: str, value_col: str
) -> DataFrame:
    """Build the maximal intervals over which each ``key`` has a constant, non-null ``value_col``.

    A point's value applies from its ``order_col`` until the key's next point. Points with the same ``key`` and
    ``order_col`` must be duplicates.
    """
    timeline = Timeline.of(points_df, [key], [order_col])
    changes_df = timeline.with_previous(points_df, [value_col]).where(
        is_distinct_from(before(value_col), column(value_col))
    )
    intervals_df = timeline.with_neighbours(
        timeline.for_next_pass(changes_df.select(columns([key, order_col, value_col]))),
        following=[order_col],
    )
    non_null_df = intervals_df.where(column(value_col).isNotNull())
    return non_null_df.select(
        *columns([key, value_col]),
        column(order_col).alias(START),
        after(order_col).alias(END),
    )


def merge_adjacent_intervals(
    intervals_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Merge each key's adjacent intervals that have the same ``value_col``. Input intervals must not overlap."""
    start_point = struct(col(START).alias("_at"), column(value_col).alias(value_col))
    end_point = struct(col(END).alias("_at"), lit(None).alias(value_col))
    endpoints_df = intervals_df.select(
        column(key), inline(array(start_point, end_point))
    ).where(col("_at").isNotNull())
    points_df = endpoints_df.groupBy(column(key), "_at").agg(
        F.max(column(value_col)).alias(value_col)
    )
    return build_intervals(stage(points_df), key, "_at", value_col)


def overlap_join(rows: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """Intersect each distinct row's interval with each period of the same ``key``, keeping the columns of both sides.

    A key's periods must not overlap, so that they can be numbered in order. An as-of join finds the period numbers at
    both endpoints of a row, and an equi-join on the number fetches the periods in that range. The cost therefore scales
    with the output size, whereas a range join would compare every row with every period of the same key.
    """
    numbered_df = Timeline.of(periods, [key], [START]).with_running(
        periods, {"_number": running_count()}
    )
    numbered_df = stage(
        numbered_df.withColumnsRenamed({START: "_period_start", END: "_period_end"})
    )

    inclusive_end = coalesce(col(END) - 1, lit(_LAST_POSITION))
    endpoints_df = rows.withColumn(
        "_period_start", explode(array(START, inclusive_end))
    )
    non_key_cols = [name for name in rows.columns if name != key]
    matched_df = as_of_join(
        endpoints_df,
        numbered_df.select(column(key), "_period_start", "_number"),
        key,
        "_period_start",
        non_key_cols,
    )
    first = F.min(coalesce("_number", lit(1))).alias("_first")
    last = F.max("_number").alias("_last")
    ranges_df = matched_df.groupBy(columns(rows.columns)).agg(first, last)

    blocks_df = ranges_df.withColumn(
        "_first", explode(sequence("_first", "_last", lit(OVERLAPS_PER_BLOCK)))
    )
    period_numbers = sequence(
        "_first", least(col("_first") + OVERLAPS_PER_BLOCK - 1, "_last")
    )
    candidates_df = blocks_df.repartition(*columns(blocks_df.columns)).withColumn(
        "_number", explode(period_numbers)
    )
    intersection = {
        START: greatest(START, "_period_start"),
        END: least(END, "_period_end"),
    }
    joined_df = candidates_df.join(numbered_df, [key, "_number"]).withColumns(
        intersection
    )
    overlapping_df = joined_df.where(col(END).isNull() | (col(START) < col(END)))
    return overlapping_df.select(
        columns(dict.fromkeys([*rows.columns, *periods.columns]))
    )

"""Ordered window operations that stay parallel on skewed data.

Without hot groups, every operation is a plain window: one shuffle and one sort. A hot group is split into
segments (see ``segments``), and each segment is padded with context rows from outside its boundaries: the adjacent
row, or the running aggregates so far. The same window then runs per segment, and the context rows are dropped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode_outer,
    inline_outer,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from revtrail.functions.columns import column, columns, require_columns
from revtrail.operators.combine import join_group_aggregate, deduplicate_skewed
from revtrail.operators.segments import (
    IN_HOT_GROUP,
    IS_CUT,
    SEGMENT,
    SegmentBoundaries,
    Sampler,
    Segmentation,
    find_hot_groups,
    filter_hot_rows,
    plan_segments,
)
from revtrail.sources.workspace import stage

HAS_PREVIOUS = "_has_previous"
HAS_NEXT = "_has_next"

# The segment over which a row's subtotals are accumulated. Null for groups that were not split.
SUBTOTAL_SEGMENT = "_subtotal_segment"

_IS_DUPLICATE = "_is_copy"

# Sorts context rows before and after a segment's own rows.
_EDGE = "_edge"
_LEADING, _OWN, _TRAILING = -1, 0, 1


def previous_column_name(name: str) -> str:
    """Return the name of the lag column that ``Timeline.with_previous`` adds for ``name``."""
    return f"_before_{name}"


def before(name: str) -> Column:
    """Return the previous row's value of a column that was passed to ``Timeline.with_previous``."""
    return column(previous_column_name(name))


def after(name: str) -> Column:
    """Return the next row's value of a column that was passed to ``Timeline.with_neighbours``."""
    return column(_next_column_name(name))


def _next_column_name(name: str) -> str:
    return f"_after_{name}"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over a group's rows up to and including the current one.

    Attributes:
        value: The input expression evaluated for each row.
        in_order: The aggregate function for sorted values.
        in_any_order: The equivalent function for unsorted values, given their sort keys.
    """

    value: Column
    in_order: Callable[[Column], Column]
    in_any_order: Callable[[Column, Column], Column]


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Build a running count of rows matching ``condition``. Without a condition, this numbers the rows from 1."""
    value = lit(1) if condition is None else when(condition, 1).otherwise(0)
    return running_sum(value.cast("long"))


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum of ``value``."""
    return RunningAggregate(value, F.sum, lambda values, _: F.sum(values))


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value``."""
    return RunningAggregate(value, F.max, lambda values, _: F.max(values))


def running_last_non_null(value: Column) -> RunningAggregate:
    """Build a running aggregate that forward-fills the last non-null ``value``."""
    return RunningAggregate(
        value,
        lambda values: last(values, ignorenulls=True),
        lambda values, sort_key: max_by(values, when(values.isNotNull(), sort_key)),
    )


def with_group_running_total(
    staged_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Convert a per-segment subtotal from ``Timeline.with_previous`` into a running total over the whole group.

    Only one row per segment is shuffled and broadcast. The input rows are not shuffled.
    """
    segment_keys = [*keys, SUBTOTAL_SEGMENT]
    totals_df = (
        staged_df.dropna(subset=SUBTOTAL_SEGMENT)
        .groupBy(columns(segment_keys))
        .agg(F.max(column(name)).alias("_total"))
    )
    preceding_window = (
        Window.partitionBy(columns(keys))
        .orderBy(SUBTOTAL_SEGMENT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = totals_df.select(
        *columns(segment_keys), F.sum("_total").over(preceding_window).alias("_carried")
    )
    df = join_group_aggregate(staged_df, broadcast(offsets_df), segment_keys)
    return df.withColumn(name, column(name) + coalesce("_carried", lit(0))).drop(
        "_carried"
    )


@dataclass(frozen=True)
class Timeline:
    """A window plan that partitions by ``keys`` and sorts by ``order``, ascending with nulls last.

    Rows are deduplicated on the key and order columns. A timeline can be applied to any DataFrame with those
    columns, so later steps on derived DataFrames do not need to detect hot groups again.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    segments: Segmentation | None = None
    sorts_results: bool = False
    lookups: Mapping[str, DataFrame] = field(default_factory=dict)
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        sampler: Sampler | None = None,
    ) -> "Timeline":
        """Plan a timeline for ``df``, using one pass over a sample of the key columns to detect hot groups.

        Args:
            df: The input DataFrame.
            keys: The grouping columns. Null keys form their own group; with no keys, the whole table is one group.
            order_cols: The columns to sort by within each group.
            sampler: A cheaper alternative to ``df.sample`` for sampling the keys, such as sampling before joins.
        """
        require_columns(df, [*keys, *order_cols])
        hot_groups = find_hot_groups(df.sparkSession, keys, sampler or df.sample)
        return cls(
            tuple(keys),
            tuple(order_cols),
            hot_groups and plan_segments(df, order_cols, hot_groups),
        )

    @classmethod
    def of_joined(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        sampler: Sampler | None = None,
    ) -> tuple["Timeline", DataFrame]:
        """Like ``of``, for input that is expensive to compute. Return the timeline and the DataFrame to use with it.

        With hot groups, the input is read for the boundaries, the context rows and the window. It is therefore computed
        once and staged in hot and non-hot partitions, and only the window reads both.
        """
        hot_groups = find_hot_groups(df.sparkSession, keys, sampler or df.sample)
        if hot_groups:
            df = stage(
                df.withColumn(IN_HOT_GROUP, hot_groups.is_hot),
                partition_by=IN_HOT_GROUP,
            )
        return (
            cls(
                tuple(keys),
                tuple(order_cols),
                hot_groups and plan_segments(df, order_cols, hot_groups),
            ),
            df,
        )

    def sorting(self) -> "Timeline":
        """Return a copy that sorts its output by the key and order columns, reusing the window's shuffle and sort."""
        return replace(self, sorts_results=True)

    def looking_up(self, lookups: Mapping[str, DataFrame]) -> "Timeline":
        """Return a copy that joins small lookup tables after the shuffle. ``lookups`` maps each join key to its table.

        Their columns are available to the window, but are broadcast once instead of being shuffled with every row.
        """
        return replace(self, lookups=lookups)

    def in_tasks(self, num_partitions: int) -> "Timeline":
        """Return a copy that shuffles into ``num_partitions`` partitions, for rows that fan out after the shuffle."""
        return replace(self, tasks=num_partitions)

    def within(self, *keys: str) -> "Timeline":
        """Return a copy with ``keys`` appended to the grouping columns."""
        return replace(
            self, keys=(*self.keys, *keys), tasks=self.tasks if self.segments else None
        )

    def for_next_pass(self, df: DataFrame) -> DataFrame:
        """Prepare the output of one operation on this timeline as the input to another.

        Without hot groups this is a no-op, because the next window reuses the shuffle. With hot groups the input is
        staged, because each operation reads it twice and every chained operation would otherwise double the work.
        """
        return stage(df) if self.segments else df

    def with_previous(
        self,
        df: DataFrame,
        col_names: Sequence[str],
        subtotals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Deduplicate rows, then add ``HAS_PREVIOUS`` and a ``before(name)`` column for each of ``col_names``.

        ``subtotals`` are counts accumulated in the same sort over rows that have a previous row. They reset in
        each ``SUBTOTAL_SEGMENT``; use ``with_group_running_total`` to convert them to group-level running totals.
        """
        df = self._dealt(df, lambda: self._adjacent_rows(df, [_LEADING], col_names))
        flagged_df = df.withColumns(
            {**self._previous_values(col_names), _IS_DUPLICATE: self._is_copy()}
        )
        distinct_df = flagged_df.where(~col(_IS_DUPLICATE)).drop(_IS_DUPLICATE)
        return self._own_rows(
            distinct_df.withColumns(self._subtotals(subtotals))
            if subtotals
            else distinct_df
        )

    def with_neighbours(
        self, df: DataFrame, previous: Sequence[str] = (), following: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``with_previous``, but also add ``HAS_NEXT`` and an ``after(name)`` column for each of ``following``."""
        df = self._dealt(
            df,
            lambda: self._adjacent_rows(
                df, [_LEADING, _TRAILING], [*previous, *following]
            ),
        )
        df = self._first_of_copies(df)
        window = self._window()
        lead_cols = {
            _next_column_name(name): lead(column(name)).over(window)
            for name in following
        }
        lead_cols[HAS_NEXT] = lead(lit(True), 1, False).over(window)
        return self._own_rows(
            df.withColumns({**self._previous_values(previous), **lead_cols})
        )

    def with_running(
        self,
        df: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        has_copies: bool = True,
    ) -> DataFrame:
        """Deduplicate rows and add a column for each running aggregate.

        Pass ``has_copies=False`` to skip deduplication when the rows are known to be distinct.
        """
        df = df.withColumns(
            {name: aggregate.value for name, aggregate in aggregates.items()}
        )
        df = self._dealt(df, lambda: self._carried_values(df, aggregates, has_copies))
        if has_copies:
            df = self._first_of_copies(df)
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        results = {
            name: aggregate.in_order(column(name)).over(running_window)
            for name, aggregate in aggregates.items()
        }
        return self._own_rows(df.withColumns(results))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(self._window_keys()).orderBy(self._window_order())

    def _window_keys(self) -> list[Column]:
        return columns([*self.keys, SEGMENT] if self.segments else self.keys)

    def _window_order(self) -> list[Column]:
        return [value.asc_nulls_last() for value in self._sort_values()]

    def _sort_values(self) -> list[Column]:
        return columns([_EDGE, *self.order] if self.segments else self.order)

    def _previous_values(self, col_names: Sequence[str]) -> dict[str, Column]:
        window = self._window()
        lag_cols = {
            previous_column_name(name): lag(column(name)).over(window)
            for name in col_names
        }
        return {**lag_cols, HAS_PREVIOUS: lag(lit(True), 1, False).over(window)}

    def _subtotals(self, counts: Mapping[str, Column]) -> dict[str, Column]:
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {
            name: F.sum(when(col(HAS_PREVIOUS), count)).over(running_window)
            for name, count in counts.items()
        }
        segment = (
            when(self.segments.is_hot, col(SEGMENT))
            if self.segments
            else lit(None).cast("long")
        )
        return {**sums, SUBTOTAL_SEGMENT: segment}

    def _is_copy(self) -> Column:
        """Flag duplicates of the previous row. Duplicates are adjacent after sorting, so no extra shuffle is needed."""
        window = self._window()
        is_duplicate = lag(lit(True), 1, False).over(window)
        for value in self._sort_values():
            is_duplicate &= value.eqNullSafe(lag(value).over(window))
        return is_duplicate

    def _first_of_copies(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_IS_DUPLICATE, self._is_copy())
            .where(~col(_IS_DUPLICATE))
            .drop(_IS_DUPLICATE)
        )

    def _adjacent_rows(
        self, df: DataFrame, edges: Sequence[int], col_names: Sequence[str]
    ) -> DataFrame:
        """Build each segment's context rows, taking ``col_names`` from the row just outside each of its ``edges``."""
        lookup_cols = [
            name
            for key, lookup_df in self.lookups.items()
            for name in lookup_df.columns
            if name != key
        ]
        context_cols = columns(
            name
            for name in dict.fromkeys([*col_names, *self.lookups])
            if name not in (*self.keys, *lookup_cols)
        )
        boundary_aggs, assignments = [], []
        for index, edge in enumerate(edges):
            agg_fn, offset_fn = (max_by, lead) if edge == _LEADING else (min_by, lag)
            context_row = struct(lit(edge).alias(_EDGE), *context_cols)
            boundary_aggs.append(
                agg_fn(context_row, self.segments.position).alias(f"_end_{index}")
            )
            target_segment = offset_fn(SEGMENT).over(self._across_segments())
            assignments.append(
                struct(
                    target_segment.alias(SEGMENT), col(f"_end_{index}").alias("_row")
                )
            )
        keys = columns(self.keys)
        assignments_df = self._per_segment(df, boundary_aggs).select(
            *keys, array(assignments).alias("_offers")
        )
        return (
            assignments_df.select(*keys, inline_outer("_offers"))
            .dropna(subset=SEGMENT)
            .select(*keys, SEGMENT, "_row.*")
        )

    def _carried_values(
        self,
        df: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        has_copies: bool,
    ) -> DataFrame:
        """Build a context row per segment with the aggregates over all preceding segments in its group."""
        if has_copies:
            df = deduplicate_skewed(
                filter_hot_rows(df, self.segments.is_hot), [*self.keys, *self.order]
            )
        preceding_window = self._across_segments().rowsBetween(
            Window.unboundedPreceding, -1
        )
        segment_aggs, prefix_aggs = [], []
        for name, aggregate in aggregates.items():
            segment_aggs.append(
                aggregate.in_any_order(column(name), self.segments.position).alias(name)
            )
            prefix_aggs.append(
                aggregate.in_order(column(name)).over(preceding_window).alias(name)
            )
        return self._per_segment(df, segment_aggs).select(
            *columns(self.keys), SEGMENT, lit(_LEADING).alias(_EDGE), *prefix_aggs
        )

    def _per_segment(self, df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        segmented_df = self.segments.assign(filter_hot_rows(df, self.segments.is_hot))
        return segmented_df.groupBy(*columns(self.keys), SEGMENT).agg(*aggregates)

    def _across_segments(self) -> WindowSpec:
        """Return a window over one row per segment, which stays small regardless of group size."""
        return Window.partitionBy(columns(self.keys)).orderBy(SEGMENT)

    def _dealt(
        self, df: DataFrame, build_context_rows: Callable[[], DataFrame]
    ) -> DataFrame:
        """Prepare the window input: add context rows if segmented, repartition as needed and join the lookup tables."""
        if self.segments:
            if self.segments.has_mass_copies:
                # Rows with the same sort key cannot be split across segments, so deduplicate them map-side first.
                df = deduplicate_skewed(df, [*self.keys, *self.order])
            df = self._in_segments(df, build_context_rows)
        partitioning = (
            [self.tasks, *self._window_keys()] if self.tasks else self._window_keys()
        )
        if self.sorts_results and self._window_keys():
            df = df.repartitionByRange(*partitioning)
        elif self.segments or self.lookups or self.tasks:
            # Input already partitioned by the keys alone would satisfy the window, leaving each group in one task.
            df = df.repartition(*partitioning)
        for key, lookup_df in self.lookups.items():
            df = df.join(broadcast(lookup_df), key, "left")
        return df

    def _in_segments(
        self, df: DataFrame, build_context_rows: Callable[[], DataFrame]
    ) -> DataFrame:
        df = self.segments.assign(df.drop(IN_HOT_GROUP)).withColumn(_EDGE, lit(_OWN))
        return df.unionByName(build_context_rows(), allowMissingColumns=True)

    def _own_rows(self, df: DataFrame) -> DataFrame:
        if self.sorts_results:
            df = df.sortWithinPartitions(*self._window_keys(), *self._window_order())
        return (
            df.where(col(_EDGE) == _OWN).drop(SEGMENT, _EDGE) if self.segments else df
        )


@dataclass(frozen=True)
class SinglePassTimeline(Timeline):
    """A timeline that reads its input once, so expensive input needs no staging. Supports only ``with_previous``.

    Hot groups are split at sampled rows. Each boundary row is replicated to the next segment as its context row.
    """

    segments: SegmentBoundaries | None = None

    def with_neighbours(self, *_, **__) -> DataFrame:
        """Not supported: the row after a segment boundary is unknown."""
        raise TypeError("A one-pass timeline cannot look ahead.")

    def with_running(self, *_, **__) -> DataFrame:
        """Not supported: the totals of preceding segments are unknown."""
        raise TypeError("A one-pass timeline cannot carry running values.")

    def _in_segments(
        self, df: DataFrame, build_context_rows: Callable[[], DataFrame]
    ) -> DataFrame:
        df = self.segments.assign(df, [*self.keys, *self.order])
        edges = when(col(IS_CUT), lit([_OWN, _LEADING])).otherwise(lit([_OWN]))
        df = df.withColumn(_EDGE, explode_outer(edges)).drop(IS_CUT)
        return df.withColumn(
            SEGMENT, col(SEGMENT) + (col(_EDGE) == _LEADING).cast("long")
        )

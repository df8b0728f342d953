"""Column layouts, sort orders and builders for the protocol, event, requirement and combined change reports."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
)

from revtrail.functions.columns import column
from revtrail.functions.values import digest_if_long
from revtrail.model import BY_TIME, EVENT, LEVELS, PROTOCOL, Level
from revtrail.operators.changes import CHANGE_COLUMNS, explode_packed_changes
from revtrail.operators.combine import join_group_aggregate, union_by_name
from revtrail.operators.fill import fill_missing
from revtrail.operators.timeline import Timeline, running_sum
from revtrail.plans import histories
from revtrail.plans.comparisons import (
    BY_SEQUENCE,
    CHANGES,
    CHANGES_KEPT,
    CUMULATIVE_CHANGES,
    COMBINED_SKIP_TERMS,
    Comparison,
    compare_protocols,
    compare_within_protocols,
    number_within_protocols,
    summarize_comparisons,
)
from revtrail.plans.histories import History
from revtrail.plans.lookups import look_up
from revtrail.plans.scopes import Scope, filter_tables_to_scope
from revtrail.session import run_concurrently
from revtrail.sources.tables import Tables
from revtrail.sources.workspace import is_small, stage

ID_COLUMNS = ("cp_id", "cpe_id", "sr_id")
EVENT_COLUMNS = ("cp_id", "cp_short_title", "cpe_id", "collection_point_label")

PROTOCOL_LAYOUT = (*ID_COLUMNS, "rev", *CHANGE_COLUMNS, "user_name", "revtstmp")
EVENT_LAYOUT = (
    *EVENT_COLUMNS,
    "sr_id",
    *CHANGE_COLUMNS,
    "rev",
    "user_name",
    "revtstmp",
)
REQUIREMENT_LAYOUT = (*ID_COLUMNS, *CHANGE_COLUMNS, "rev", "user_name", "revtstmp")
COMBINED_LAYOUT = (
    *EVENT_COLUMNS,
    "sr_id",
    "sr_name",
    "rev",
    *CHANGE_COLUMNS,
    "user_name",
    "revtstmp",
)

# Maps report columns to CSV headers. Unlisted columns keep their names.
CSV_HEADERS = {
    "cp_id": "CP_ID",
    "cp_short_title": "CP Short Title",
    "cpe_id": "CPE_ID",
    "collection_point_label": "Collection Point Label",
    "sr_id": "SR_ID",
    "sr_name": "SR Name",
    "rev": "REV",
    "user_name": "user",
    "revtstmp": "timestamp",
}

# Takes one row per (``cp_id``, ``cpe_id``) and the event edits, and adds the columns that requirements inherit.
ContextProvider = Callable[[DataFrame, DataFrame], DataFrame]

_KEY_SUFFIXES = ("identifier", "rev", "_id")
_INHERITED_PREFIX = "_lent_"
_LINE_OFFSET = "_lines_above"
_TIME_ORDER = ("revtstmp", "rev", "_entity")
_LEVEL_ORDER = ("cp_id", "_level", *_TIME_ORDER)


@dataclass(frozen=True)
class Report:
    """A change report, stored as one row per edit with its changes packed into a single string.

    Joins, sorts and numbering operate on the edits, and the changes are exploded last. An edit's context is therefore
    shuffled once rather than once per changed field.

    A large report is sorted in ``tasks`` partitions, the same number used to join its history. If the small ``authors``
    lookup is provided, the sort shuffles only ``user_id`` and the user name is joined back afterwards.
    """

    edits: DataFrame
    layout: Sequence[str]
    order: Sequence[str]
    tasks: int | None = None
    authors: DataFrame | None = None

    def rows(self) -> DataFrame:
        """Return one row per change, in no particular order."""
        return _explode_edits(self._changing()).select(*self.layout)

    def sorted_rows(self) -> DataFrame:
        """Return one row per change in report order. Changes within an edit follow the history's column order."""
        edits = self._changing()
        sort_order = [asc_nulls_last(name) for name in self.order]
        if not self.tasks:
            return _explode_edits(edits.orderBy(sort_order)).select(*self.layout)
        edits = edits.repartitionByRange(self.tasks, *sort_order)
        if self.authors is not None:
            user_names = broadcast(self.authors.dropDuplicates(["user_id"]))
            edits = look_up(edits.drop("user_name"), user_names, "user_id", "left")
        return _explode_edits(edits.sortWithinPartitions(sort_order)).select(
            *self.layout
        )

    def numbered_rows(self, per: Sequence[str] = ()) -> DataFrame:
        """Return ``sorted_rows`` with a 1-based ``line_no`` prepended, partitioned by the leading sort keys in ``per``.

        The edits are read several times, though mostly just their keys and counts, so stage the comparisons first.
        """
        edits = self._changing()
        timeline = Timeline.of(
            edits.select(*self.order),
            per,
            [name for name in self.order if name not in per],
        )
        running_totals = {"_last_line": running_sum(col(CHANGES_KEPT))}
        cumulative_df = timeline.sorting().with_running(
            edits, running_totals, has_copies=False
        )
        return _explode_with_line_numbers(cumulative_df, col("_last_line")).select(
            "line_no", *self.layout
        )

    def _changing(self) -> DataFrame:
        return self.edits.where(col(CHANGES_KEPT) > 0)


class LevelComparisons(NamedTuple):
    """The per-level comparisons used to build the combined report."""

    protocol: Comparison
    event: Comparison
    requirement: Comparison


def protocol_report(protocols: Comparison) -> Report:
    """Build a chronological report of protocol changes."""
    return Report(
        protocols.edits(cp_id="identifier", _entity="identifier"),
        PROTOCOL_LAYOUT,
        _TIME_ORDER,
    )


def event_report(events: Comparison) -> Report:
    """Build a chronological report of event changes, with the current protocol title and event label."""
    edits = events.edits(
        cp_id="cpid",
        cp_short_title="short_title",
        cpe_id="cpe_id",
        collection_point_label="collection_point_label",
        _entity="identifier",
    )
    return Report(edits, EVENT_LAYOUT, _TIME_ORDER)


def requirement_report(requirements: Comparison) -> Report:
    """Build a chronological report of requirement changes, with the current event and protocol."""
    runs = requirements.history.runs
    authors = requirements.history.texts.get("user_id")
    edits = _get_requirement_edits(
        requirements, **({} if authors is None else {"user_id": "user_id"})
    )
    return Report(
        edits, REQUIREMENT_LAYOUT, (*BY_TIME, "sr_id"), runs and runs.tasks, authors
    )


def compare_levels(
    tables: Tables,
    protocols: Scope = None,
    compare_mode: str = BY_SEQUENCE,
    skip_terms: Sequence[str] = COMBINED_SKIP_TERMS,
    include_creations: bool = False,
    lookup_join: str = "inner",
    staged: Collection[Level] = LEVELS,
    lend: ContextProvider | None = None,
    lent_filter: Column | None = None,
) -> LevelComparisons:
    """Run the comparisons for the three levels concurrently, for some or all protocols.

    Only levels that are read more than once need to be ``staged``. The event context returned by ``lend`` is joined to
    the narrow live requirements table before the comparison, so the resulting edits need no join. ``lent_filter`` is a
    predicate on those inherited columns that selects the protocols whose requirements are compared. It must match
    either all events of a protocol or none.
    """
    tables = filter_tables_to_scope(tables, LEVELS, protocols)

    def build_comparison(
        build_history: Callable[..., History], condition: Column | None = None
    ) -> Comparison:
        history = build_history(tables, lookup_join=lookup_join)
        comparison = _compare_level_history(
            history if condition is None else history.where(condition),
            compare_mode,
            skip_terms,
            include_creations,
        )
        return comparison.staged() if comparison.history.level in staged else comparison

    if lend is None:
        builders = (
            histories.protocol_history,
            histories.event_history,
            histories.requirement_history,
        )
        return LevelComparisons(
            *run_concurrently(
                tables.spark,
                *(partial(build_comparison, builder) for builder in builders)
            )
        )

    def compare_child_levels() -> tuple[Comparison, Comparison]:
        events = build_comparison(histories.event_history)
        context = _build_event_context(_get_live_events(tables), events, lend)
        return events, build_comparison(
            partial(histories.requirement_history, event_context=context), lent_filter
        )

    protocol, child_levels = run_concurrently(
        tables.spark,
        partial(build_comparison, histories.protocol_history),
        compare_child_levels,
    )
    return LevelComparisons(protocol, *child_levels)


def compute_level_counts(tables: Tables) -> DataFrame:
    """Compute per-level counts for the combined report. No values are output, so long strings are compared by hash."""

    def hash_long_strings(audit_df: DataFrame) -> DataFrame:
        string_columns = [
            name
            for name, dtype in audit_df.dtypes
            if dtype == "string" and not name.endswith(_KEY_SUFFIXES)
        ]
        return audit_df.withColumns(
            {name: digest_if_long(column(name)) for name in string_columns}
        )

    tables = tables.replacing(
        **{
            level.audit_table: hash_long_strings(tables[level.audit_table])
            for level in LEVELS
        }
    )
    return summarize_comparisons(
        compare_levels(tables, staged=())._asdict(), "entity_type"
    )


def compare_histories(
    spark: SparkSession,
    get_history: Callable[[Level], History],
    compare_mode: str,
    skip_terms: Sequence[str],
    include_creations: bool = False,
) -> LevelComparisons:
    """Compare and stage each level's history using the same rules as the combined report."""

    def build_comparison(level: Level) -> Comparison:
        return _compare_level_history(
            get_history(level), compare_mode, skip_terms, include_creations
        ).staged()

    return LevelComparisons(
        *run_concurrently(
            spark, *(partial(build_comparison, level) for level in LEVELS)
        )
    )


def title_and_label(owners: DataFrame, events: DataFrame) -> DataFrame:
    """Add protocol titles and event labels to ``owners``. This is the combined report's ``ContextProvider``."""
    labels = events.select("cpe_id", "collection_point_label").distinct()
    return _fill_missing_titles(fill_missing(owners, labels, ["cpe_id"]), events)


def build_union_report(levels: LevelComparisons) -> Report:
    """Union the three levels into one report, in which only event rows have a title and label."""
    return _union_level_edits(*_get_level_edits(levels))


def build_numbered_rows(tables: Tables) -> DataFrame:
    """Return the union report's rows, in no particular order, with a per-protocol ``line_no`` prepended.

    Requirements are compared in report order, so they are numbered during the comparison and need no second sort. The
    event context supplies their offset, which is the number of preceding protocol and event lines.
    """

    def build_comparison(build_history: Callable[..., History]) -> Comparison:
        return (
            _compare_level_history(
                build_history(tables), BY_SEQUENCE, COMBINED_SKIP_TERMS, False
            )
            .for_edits()
            .staged()
        )

    builders = (histories.protocol_history, histories.event_history)
    protocols, events = run_concurrently(
        tables.spark, *(partial(build_comparison, builder) for builder in builders)
    )
    parent_report = _union_level_edits(
        protocol_report(protocols).edits, event_report(events).edits
    )
    parent_report = replace(
        parent_report,
        layout=[name for name in parent_report.layout if name != "sr_name"],
    )
    line_offsets = parent_report.edits.groupBy("cp_id").agg(
        F.sum(CHANGES_KEPT).alias(_LINE_OFFSET)
    )
    context = join_group_aggregate(
        _get_live_events(tables).distinct(), line_offsets, ["cp_id"]
    )
    context = stage(context.select(col("cpe_id").alias("cpeid"), _LINE_OFFSET))

    history = histories.requirement_history(tables, event_context=context)
    requirements = number_within_protocols(history, COMBINED_SKIP_TERMS)
    edits = _get_requirement_edits(
        requirements, sr_name="sr_name", _above=_LINE_OFFSET, _so_far=CUMULATIVE_CHANGES
    )
    requirement_rows = _explode_with_line_numbers(
        edits.where(col(CHANGES_KEPT) > 0), coalesce("_above", lit(0)) + col("_so_far")
    )
    return union_by_name(
        [parent_report.numbered_rows(per=["cp_id"]), requirement_rows]
    ).select("line_no", *COMBINED_LAYOUT)


def combined_report(levels: LevelComparisons) -> Report:
    """Union the three levels into one report, filling in titles and labels from the event rows.

    An event that was never compared provides no context, so its requirements have no label, and a protocol with no
    compared event has no title. Comparing the levels with ``lend=title_and_label`` avoids a shuffle.
    """
    if not levels.requirement.history.lent:
        levels = levels._replace(
            requirement=_join_event_context(levels.requirement, levels.event)
        )
    protocols, events, requirements = _get_level_edits(levels)
    return _union_level_edits(
        _fill_missing_titles(protocols, events), events, requirements
    )


def build_combined_rows(tables: Tables, protocols: Scope = None) -> DataFrame:
    """Return the combined report's rows, for callers that read them once and do not need the histories."""
    return combined_report(
        compare_levels(tables, protocols, staged=[EVENT], lend=title_and_label)
    ).rows()


def find_unlabelled_rows(tables: Tables) -> DataFrame:
    """Return the combined report's requirement rows that have no label.

    Requirements are compared within their protocol, so protocols whose events all provide a label can be skipped. That
    part of the filter is applied before the comparison's shuffle.
    """

    def add_context_with_gap_flag(owners: DataFrame, events: DataFrame) -> DataFrame:
        context = stage(
            title_and_label(owners, stage(events.select(*EVENT_COLUMNS).distinct()))
        )
        gap_flags = context.groupBy("cp_id").agg(
            bool_or(isnull("collection_point_label")).alias("has_gap")
        )
        return join_group_aggregate(context, gap_flags, ["cp_id"])

    levels = compare_levels(
        tables,
        staged=(),
        lend=add_context_with_gap_flag,
        lent_filter=col(_INHERITED_PREFIX + "has_gap"),
    )
    is_requirement = col("cpe_id").isNotNull() & col("sr_id").isNotNull()
    return (
        combined_report(levels)
        .rows()
        .where(is_requirement & isnull("collection_point_label"))
    )


def build_filled_report(
    tables: Tables, fill: Callable[[DataFrame], DataFrame]
) -> Report:
    """Build the union report, using ``fill`` to populate titles and labels from rows of the same protocol or event.

    Requirement rows have neither value, so all of an event's requirements are filled identically. One placeholder row
    represents them, and another represents each protocol's own rows. Event rows that have both values serve only as
    fill sources, so their changes are not shuffled either.
    """

    def fill_from_events(incomplete_df: DataFrame, events: DataFrame) -> DataFrame:
        df = union_by_name(
            [
                events.select(*EVENT_COLUMNS),
                incomplete_df.withColumn("_is_lacking", lit(True)),
            ]
        )
        return fill(df).where("_is_lacking").drop("_is_lacking")

    protocols, events, requirements = _get_level_edits(
        compare_levels(tables, staged=[EVENT], lend=fill_from_events)
    )
    titles = fill_from_events(events.select("cp_id").distinct(), events).select(
        "cp_id", "cp_short_title"
    )
    is_complete = (
        col("cp_short_title").isNotNull() & col("collection_point_label").isNotNull()
    )
    filled_events = union_by_name(
        [
            events.where(is_complete),
            fill_from_events(events.where(~is_complete), events),
        ]
    )
    return _union_level_edits(
        look_up(protocols, titles.hint("shuffle_hash"), "cp_id", "left"),
        filled_events,
        requirements,
    )


def _compare_level_history(
    history: History,
    compare_mode: str,
    skip_terms: Sequence[str],
    include_creations: bool,
) -> Comparison:
    if history.level == PROTOCOL:
        return compare_protocols(history, skip_terms, False, include_creations)
    return compare_within_protocols(history, skip_terms, compare_mode)


def _fill_missing_titles(df: DataFrame, events: DataFrame) -> DataFrame:
    return fill_missing(
        df, events.select("cp_id", "cp_short_title").distinct(), ["cp_id"]
    )


def _get_live_events(tables: Tables) -> DataFrame:
    return (
        tables[EVENT.live_table]
        .select("collection_protocol_id", "identifier")
        .toDF("cp_id", "cpe_id")
    )


def _build_event_context(
    owners: DataFrame, events: Comparison, lend: ContextProvider
) -> DataFrame:
    """Build and stage the columns that requirements inherit from each ``cpeid`` in ``owners``."""
    context = lend(owners.distinct(), event_report(events).edits)
    inherited_columns = [
        col(name).alias(_INHERITED_PREFIX + name)
        for name in context.columns
        if name not in ID_COLUMNS
    ]
    return stage(context.select(col("cpe_id").alias("cpeid"), *inherited_columns))


def _join_event_context(requirements: Comparison, events: Comparison) -> Comparison:
    """Join titles and labels to the compared requirements, shuffling them at most once, as unpacked columns."""
    owners = requirements.successors().select("cpid", "cpeid").toDF("cp_id", "cpe_id")
    context = _build_event_context(owners, events, title_and_label)
    inherited_columns = tuple(context.drop("cpeid").columns)
    requirements = replace(
        requirements, history=replace(requirements.history, lent=inherited_columns)
    )
    if is_small(context):
        return replace(
            requirements,
            rows=look_up(requirements.rows, broadcast(context), "cpeid", "left"),
        )
    return replace(
        requirements, rows=look_up(requirements.rows, context, "cpeid", "left")
    ).staged()


def _get_requirement_edits(requirements: Comparison, **context: str) -> DataFrame:
    return requirements.edits(
        cp_id="cpid",
        cpe_id="cpeid",
        sr_id="identifier",
        _entity="identifier",
        **context
    )


def _get_level_edits(
    levels: LevelComparisons,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inherited_columns = {
        name.removeprefix(_INHERITED_PREFIX): name
        for name in levels.requirement.history.lent
    }
    return (
        protocol_report(levels.protocol).edits,
        event_report(levels.event).edits,
        _get_requirement_edits(
            levels.requirement, sr_name="sr_name", **inherited_columns
        ),
    )


def _union_level_edits(*level_edits: DataFrame) -> Report:
    edits = union_by_name(
        edits.withColumn("_level", lit(level))
        for level, edits in enumerate(level_edits)
    )
    return Report(edits, COMBINED_LAYOUT, _LEVEL_ORDER)


def _explode_with_line_numbers(edits: DataFrame, last_line: Column) -> DataFrame:
    return _explode_edits(edits).withColumn(
        "line_no", last_line - col(CHANGES_KEPT) + col("_place") + 1
    )


def _explode_edits(edits: DataFrame) -> DataFrame:
    return _with_all_ids(explode_packed_changes(edits, col(CHANGES), "_place"))


def _with_all_ids(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(None).cast("long") for name in ID_COLUMNS if name not in df.columns}
    )

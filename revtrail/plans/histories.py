"""Build histories by enriching audit snapshots with author, timestamp, current owners and decoded values.

By default, a snapshot is included only if all of its references resolve. With ``lookup_join="left"``, an unmatched
author, investigator or code yields null instead, so the snapshot's edits stay attributed to their own revision.

With ``in_runs``, a large audit table is partitioned by entity and sorted by revision for the joins (see ``runs``).
This is only worthwhile if the history is sorted afterwards.
"""

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from revtrail.functions.audit_names import AUDIT_PREFIX, stored_name
from revtrail.functions.columns import columns, require_columns, get_column_type
from revtrail.model import BY_TIME, EVENT, PROTOCOL, REQUIREMENT, SNAPSHOT_KEY, Level
from revtrail.operators.combine import is_single_split
from revtrail.operators.segments import sample_segment_boundaries, find_hot_groups
from revtrail.operators.timeline import SinglePassTimeline, Timeline, running_count
from revtrail.plans import lookups
from revtrail.plans.lookups import look_up
from revtrail.plans.runs import Runs
from revtrail.plans.scopes import Scope, filter_tables_to_scope
from revtrail.sources.tables import Tables
from revtrail.sources.workspace import is_large, is_small, stage

HISTORY_ORDER = ("revtstmp", "rev", "identifier")
LOOKUP_JOINS = ("inner", "left")
ROW_NUMBER = "row_no"
LIVE_PARENT = "live_parent_id"

# Context columns that each level adds before and after the audit table's columns.
CONTEXT = {
    PROTOCOL: ((), ("user_id", "user_name", "revtstmp", "principal_investigator")),
    EVENT: (
        ("short_title", "cpid", "collection_point_label", "cpe_id"),
        ("user_name", "revtstmp"),
    ),
    REQUIREMENT: (
        (),
        (
            "user_id",
            "revtstmp",
            "sr_name",
            "cpeid",
            "cpid",
            "user_name",
            "value",
            "specimen_type",
        ),
    ),
}

# Report label overrides. Other context columns keep their names, and audit column names are uppercased.
CONTEXT_LABELS = {
    "user_name": "User",
    "principal_investigator": "Principal Investigator",
}

_HEADER_PREFIX = AUDIT_PREFIX.upper()
_DECODED_COLUMNS = {
    "pathological_status_id": "value",
    "specimen_type_id": "specimen_type",
}


@dataclass(frozen=True)
class History:
    """The enriched audit snapshots of one entity level.

    Attributes:
        level: The entity level (protocol, event or requirement).
        rows: The joined snapshots. May contain duplicates, which are removed when the rows are ordered.
        labels: Ordered mapping from column name to report label.
        snapshots: The audit rows before any join.
        owners: Owner lookup keyed by ``identifier``, if the snapshots do not identify their owners.
        fits_one_task: Whether the snapshots are known to be small enough that no group needs splitting.
        carried: Passthrough columns that are saved with the history but never compared.
        lent: Inherited columns for display in reports, which are neither saved nor compared.
        texts: Small ID-to-text lookup tables, keyed by ID column. The text columns are dropped before shuffling.
        runs: The partitioning of the rows, if they were joined with ``in_runs``.
    """

    level: Level
    rows: DataFrame
    labels: dict[str, str]
    snapshots: DataFrame
    owners: DataFrame | None = None
    fits_one_task: bool = False
    carried: tuple[str, ...] = ()
    lent: tuple[str, ...] = ()
    texts: dict[str, DataFrame] = field(default_factory=dict)
    runs: Runs | None = None

    @property
    def saved_columns(self) -> list[str]:
        """The columns written to the history's files."""
        return [*self.labels, *self.carried]

    def with_csv_headers(self, df: DataFrame) -> DataFrame:
        """Rename columns to their report labels, prefixing ``AUD_`` to any that conflict with an added column."""
        labels = (self.labels.get(name, name) for name in df.columns)
        return df.toDF(
            *(
                (
                    _HEADER_PREFIX + label
                    if _is_conflicting_label(self.level, label)
                    else label
                )
                for label in labels
            )
        )

    def where(self, condition: Column) -> "History":
        """Filter the history by a condition on its owner columns."""
        owners = None if self.owners is None else self.owners.where(condition)
        return replace(self, rows=self.rows.where(condition), owners=owners)

    def without(self, column_name: str) -> "History":
        """Return the history with the given column excluded from its labels."""
        return replace(
            self,
            labels={
                name: label
                for name, label in self.labels.items()
                if name != column_name
            },
        )

    def in_order(
        self, group_key: str, previous_only: bool = False
    ) -> tuple[Timeline, DataFrame]:
        """Return a timeline partitioned by ``group_key`` and ordered by time, revision and entity, plus its input rows.

        The rows exclude the ``texts`` columns, which the timeline joins back. Set ``previous_only`` if only
        ``with_previous`` will be called, to avoid staging a large history with hot groups.
        """
        order_columns = tuple(name for name in HISTORY_ORDER if name != group_key)
        df = self._without_texts(group_key)
        if self.fits_one_task:
            return Timeline((group_key,), order_columns).looking_up(self.texts), df

        def sample_snapshots(fraction: float, seed: int) -> DataFrame:
            sampled_df = self.snapshots.sample(fraction, seed)
            return (
                sampled_df
                if group_key in sampled_df.columns
                else look_up(sampled_df, self.owners, "identifier")
            )

        if self.runs and previous_only:
            hot_groups = find_hot_groups(df.sparkSession, [group_key], sample_snapshots)
            boundaries = hot_groups and sample_segment_boundaries(
                df.sparkSession, SNAPSHOT_KEY, hot_groups, sample_snapshots
            )
            timeline = SinglePassTimeline((group_key,), order_columns, boundaries)
        else:
            timeline, df = Timeline.of_joined(
                df, [group_key], order_columns, sample_snapshots
            )
        if self.runs:
            # Spark coalesces partitions by compressed size, which would put too many of these rows in one task.
            timeline = timeline.in_tasks(self.runs.tasks)
        return timeline.looking_up(self.texts), df

    def parts_in_order(
        self, group_key: str, previous_only: bool = False
    ) -> list[tuple[Timeline, DataFrame]]:
        """Like ``in_order``, but split into disjoint sets of groups to avoid reshuffling single-partition entities."""
        if group_key != "identifier" or not self.runs or not self.runs.hot:
            return [self.in_order(group_key, previous_only)]
        is_hot = self.runs.hot.is_hot
        partition_keys = self.runs.keys
        colocated_timeline = (
            Timeline(partition_keys, BY_TIME)
            .in_tasks(self.runs.tasks)
            .looking_up(self.texts)
        )
        hot_part = self.where(is_hot).in_order(group_key, previous_only)
        return [
            (colocated_timeline, self.where(~is_hot)._without_texts(*partition_keys)),
            hot_part,
        ]

    def laid_out(self) -> DataFrame:
        """Select the history's columns in output order."""
        return self.rows.select(columns(self.labels))

    def numbered(self) -> DataFrame:
        """Deduplicate the rows, sort by protocol and time, and add a 1-based ``row_no`` within each protocol."""
        timeline, df = self.in_order("identifier" if self.level == PROTOCOL else "cpid")
        # A global sort samples its input before shuffling, so stage it to avoid recomputing the joins.
        df = df if timeline.segments else stage(df)
        numbered_df = timeline.sorting().with_running(df, {ROW_NUMBER: running_count()})
        return numbered_df.select(*columns(self.saved_columns), ROW_NUMBER)

    def _without_texts(self, *keys: str) -> DataFrame:
        df = self.rows.select(
            columns(
                dict.fromkeys([*self.saved_columns, *self.lent, *self.texts, *keys])
            )
        )
        return df.drop(*(lookup_df.columns[1] for lookup_df in self.texts.values()))


def protocol_history(
    tables: Tables,
    protocols: Scope = None,
    lookup_join: str = "inner",
    in_runs: bool = True,
) -> History:
    """Enrich protocol snapshots with author, timestamp and principal investigator. The protocol need not be live."""
    tables = filter_tables_to_scope(tables, [PROTOCOL], protocols)
    history = _build_base_history(tables, PROTOCOL, "principal_investigator_id")
    history = _with_context(history, None, tables, lookup_join, in_runs)
    history = replace(
        history, rows=with_investigator(history.rows, tables, lookup_join)
    )
    return _with_broadcast_lookups(
        history, lookups.get_user_names(tables), _get_investigator_names(tables)
    )


def event_history(
    tables: Tables,
    protocols: Scope = None,
    lookup_join: str = "inner",
    in_runs: bool = True,
) -> History:
    """Enrich event snapshots with author, timestamp, and the event's current label and protocol."""
    tables = filter_tables_to_scope(tables, [EVENT], protocols)
    history = _with_context(
        _build_base_history(tables, EVENT),
        lookups.get_event_owners(tables),
        tables,
        lookup_join,
        in_runs,
    )
    history = replace(
        history, rows=history.rows.withColumn("cpe_id", col("identifier"))
    )
    return _with_broadcast_lookups(history, lookups.get_user_names(tables))


def requirement_history(
    tables: Tables,
    protocols: Scope = None,
    parents: Scope = None,
    lookup_join: str = "inner",
    event_context: DataFrame | None = None,
    in_runs: bool = True,
) -> History:
    """Enrich requirement snapshots with author, timestamp, current owners and decoded values.

    ``parents`` filters to the direct children of the given requirements. The rows also include ``live_parent_id``
    and inherit the columns of ``event_context``, which has one row per ``cpeid``.
    """
    tables = filter_tables_to_scope(tables, [REQUIREMENT], protocols, parents)
    history = _build_base_history(
        tables, REQUIREMENT, "pathological_status_id", "specimen_type_id"
    )
    history = _with_context(
        history,
        lookups.get_requirement_owners(tables, event_context),
        tables,
        lookup_join,
        in_runs,
    )
    inherited_columns = (
        () if event_context is None else tuple(event_context.drop("cpeid").columns)
    )
    history = replace(
        history,
        rows=with_decoded_values(history.rows, tables, lookup_join),
        lent=inherited_columns,
    )
    code_lookups = (
        lookups.get_code_lookup(tables, id_column, text_column)
        for id_column, text_column in _DECODED_COLUMNS.items()
    )
    return _with_broadcast_lookups(
        history, lookups.get_user_names(tables), *code_lookups
    )


def sort_by_time(staged_df: DataFrame, group_key: str) -> DataFrame:
    """Sort staged history rows by ``group_key`` and then by time, with nulls last."""
    sort_order = [
        asc_nulls_last(name) for name in dict.fromkeys([group_key, *HISTORY_ORDER])
    ]
    return (
        staged_df.sortWithinPartitions(sort_order)
        if is_single_split(staged_df)
        else staged_df.orderBy(sort_order)
    )


def header_to_label(level: Level, header: str) -> str:
    """Convert a CSV header to its label by removing any prefix added by ``History.with_csv_headers``."""
    return (
        header.removeprefix(_HEADER_PREFIX)
        if _is_conflicting_label(level, header)
        else header
    )


def with_investigator(
    snapshots: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Add the ``principal_investigator`` name to protocol snapshots."""
    return lookups.join_text_lookup(snapshots, _get_investigator_names(tables), how)


def with_decoded_values(
    snapshots: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Add the decoded pathological status (``value``) and ``specimen_type`` to requirement snapshots."""
    for id_column, text_column in _DECODED_COLUMNS.items():
        snapshots = lookups.join_text_lookup(
            snapshots, lookups.get_code_lookup(tables, id_column, text_column), how
        )
    return snapshots


def _get_investigator_names(tables: Tables) -> DataFrame:
    return lookups.get_user_names(
        tables, "principal_investigator_id", "principal_investigator"
    )


def _with_broadcast_lookups(history: History, *lookup_dfs: DataFrame) -> History:
    """If the history is large, register the text lookups that are small enough to broadcast."""
    if not is_large(history.rows):
        return history
    return replace(
        history, texts={df.columns[0]: df for df in lookup_dfs if is_small(df)}
    )


def _build_base_history(
    tables: Tables, level: Level, *required_columns: str
) -> History:
    """Build a level's unjoined history, prefixing ``aud_`` to audit columns that collide with context columns."""
    audit_df, (leading, trailing) = tables[level.audit_table], CONTEXT[level]
    require_columns(audit_df, required_columns, level.audit_table)
    column_names = [
        AUDIT_PREFIX + name if name.lower() in (*leading, *trailing) else name
        for name in audit_df.columns
    ]
    labels = {
        **{name: CONTEXT_LABELS.get(name, name) for name in leading},
        **{
            name: stored_name(source_name).upper()
            for name, source_name in zip(column_names, audit_df.columns)
        },
        **{name: CONTEXT_LABELS.get(name, name) for name in trailing},
    }
    snapshots = audit_df.toDF(*column_names)
    return History(
        level,
        snapshots,
        labels,
        snapshots,
        fits_one_task=level.audit_table in tables.small,
    )


def _is_conflicting_label(level: Level, label: str) -> bool:
    """Return whether a label, ignoring any ``AUD_`` prefixes, matches an added column's uppercased label."""
    reserved_labels = [
        ROW_NUMBER,
        LIVE_PARENT,
        *(CONTEXT_LABELS.get(name, name) for names in CONTEXT[level] for name in names),
    ]
    return re.sub(f"^({_HEADER_PREFIX})+", "", label) in map(str.upper, reserved_labels)


def _with_context(
    history: History, owners: DataFrame | None, tables: Tables, how: str, in_runs: bool
) -> History:
    """Join authors, timestamps and, if provided, owners to the history."""
    snapshots = history.snapshots
    # Hash partitioning depends on the data type, so the join keys must have the same type on both sides.
    id_types_match = owners is None or get_column_type(
        owners, "identifier"
    ) == get_column_type(snapshots, "identifier")
    if not (in_runs and id_types_match and is_large(snapshots)):
        df = snapshots if owners is None else look_up(snapshots, owners, "identifier")
        return replace(history, rows=_with_author(df, tables, how), owners=owners)
    keys_with_authors = _with_author(snapshots.select(SNAPSHOT_KEY), tables, how)
    runs = Runs.of(snapshots)
    df = runs.with_snapshots(keys_with_authors, snapshots)
    return replace(
        history,
        rows=df if owners is None else runs.with_owners(df, owners),
        owners=owners,
        runs=runs,
    )


def _with_author(snapshots: DataFrame, tables: Tables, how: str) -> DataFrame:
    if how not in LOOKUP_JOINS:
        raise ValueError(f"lookup_join must be one of {LOOKUP_JOINS}, not {how!r}")
    return look_up(snapshots, lookups.get_revisions_with_authors(tables, how), "rev")

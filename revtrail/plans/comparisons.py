"""Change detection between consecutive history rows, shared by all reports."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from revtrail.functions.columns import column, columns, exclude_labels_with_terms
from revtrail.functions.values import as_flag_text, as_text, count_true
from revtrail.model import SNAPSHOT_KEY
from revtrail.operators.changes import (
    Field,
    count_changed,
    has_changed,
    normalize_missing,
    pack_changes,
)
from revtrail.operators.combine import union_by_name
from revtrail.operators.timeline import (
    HAS_NEXT,
    HAS_PREVIOUS,
    SUBTOTAL_SEGMENT,
    Timeline,
    before,
    previous_column_name,
    with_group_running_total,
)
from revtrail.plans.histories import LIVE_PARENT, History, sort_by_time
from revtrail.sources.workspace import stage

# Each report excludes columns whose names contain any of its skip terms (case-insensitive).
PROTOCOL_SKIP_TERMS = ("mod", "rev")
EVENT_SKIP_TERMS = ("mod", "rev", "time")
REQUIREMENT_SKIP_TERMS = ("mod", "rev", "time", "user", "identifier")
COMBINED_SKIP_TERMS = ("mod", "rev", "time", "identifier", "cpe_id")

# Metadata columns that are always excluded from a new entity's reported values, regardless of the skip terms.
SYSTEM_COLUMNS = ("identifier", "user_id")
SYSTEM_PREFIXES = ("mod", "rev")

# Comparison modes: compare with the previous row of the same owner, or with the previous row of the same entity.
BY_SEQUENCE = "sequence"
BY_ENTITY = "entity"

CHANGES = "_changes"
CHANGES_KEPT = "_changes_kept"
CUMULATIVE_CHANGES = "_changes_so_far"

_IS_NEW = "_is_new"
_SKIPPED = "_changes_skipped"


@dataclass(frozen=True)
class Comparison:
    """Deduplicated history rows, each paired with the previous row's values.

    Attributes:
        rows: The history columns with empty strings normalized to null, plus previous values of the reported columns.
        history: The source history.
        group: The grouping column within which rows were compared.
        fields: The reported columns.
        with_creations: Whether an entity with a single row is reported with all its values.
    """

    rows: DataFrame
    history: History
    group: str
    fields: Sequence[Field]
    with_creations: bool

    def staged(self) -> "Comparison":
        """Materialize this comparison so that the history, report and counts each need only a scan.

        Most values are unchanged between an entity's snapshots, so an edit history stores only changed previous values.
        """
        if self.group != "identifier":
            return replace(self, rows=stage(self.rows))
        delta_cols, restored_cols = {}, {}
        for name in (field.name for field in self.fields):
            delta_cols[previous_column_name(name)] = when(
                has_changed(name), struct(before(name).alias("value"))
            )
            restored_cols[previous_column_name(name)] = when(
                before(name).isNull(), column(name)
            ).otherwise(before(name)["value"])
        return replace(
            self,
            rows=stage(self.rows.withColumns(delta_cols)).withColumns(restored_cols),
        )

    def for_edits(self) -> "Comparison":
        """Return a copy without the audit columns that only the history and counts need, to avoid shuffling them."""
        required_cols = {*SNAPSHOT_KEY, *(field.name for field in self.fields)}
        unused_cols = [
            name for name in self.history.snapshots.columns if name not in required_cols
        ]
        return replace(self, rows=self.rows.drop(_SKIPPED, *unused_cols))

    def history_rows(self, in_order: bool) -> DataFrame:
        """Return the deduplicated history rows. ``in_order`` sorts them in comparison order, which costs a shuffle."""
        df = sort_by_time(self.rows, self.group) if in_order else self.rows
        return df.select(columns(self.history.saved_columns))

    def successors(self) -> DataFrame:
        """Return the rows that have a previous row. Each produces ``CHANGES_KEPT`` report rows."""
        return self.rows.where(HAS_PREVIOUS)

    def new_rows(self) -> DataFrame:
        """Return the rows of single-row groups. The result is empty unless ``with_creations`` is set."""
        return self.rows.where(_IS_NEW)

    def edits(self, **context: str) -> DataFrame:
        """Return each compared row's packed ``CHANGES``, with the ``context`` columns aliased to their report names.

        ``CHANGES_KEPT`` holds the number of changes in each row.
        """
        context_cols = [
            *(column(source).alias(name) for name, source in context.items()),
            "rev",
            "user_name",
            "revtstmp",
        ]
        edits_df = self.successors().select(
            *context_cols,
            CHANGES_KEPT,
            pack_changes(self.rows, self.fields).alias(CHANGES),
        )
        if not self.with_creations:
            return edits_df
        fields = exclude_system_fields(self.fields)
        change_count = count_changed(field.name for field in fields).alias(CHANGES_KEPT)
        return edits_df.unionByName(
            self.new_rows().select(
                *context_cols,
                change_count,
                pack_changes(self.rows, fields).alias(CHANGES),
            )
        )

    def counts(self) -> DataFrame:
        """Return one summary row: ``history_rows``, ``changes_found``, ``changes_kept`` and ``creation_rows``."""
        non_null_count = count_true(
            column(field.name).isNotNull()
            for field in exclude_system_fields(self.fields)
        )
        return self.rows.agg(
            F.count("*").alias("history_rows"),
            _total(col(CHANGES_KEPT) + col(_SKIPPED), HAS_PREVIOUS).alias(
                "changes_found"
            ),
            _total(col(CHANGES_KEPT), HAS_PREVIOUS).alias("changes_kept"),
            _total(non_null_count if self.with_creations else lit(0), _IS_NEW).alias(
                "creation_rows"
            ),
        )


def compare_history(
    history: History,
    group_key: str,
    skip_terms: Sequence[str],
    recode_flags: bool | Collection[str] = False,
    with_creations: bool = False,
    with_subtotals: bool = False,
) -> Comparison:
    """Compare each history row with the previous row that has the same ``group_key``.

    Args:
        history: The history to compare.
        group_key: The entity ID column for an edit history, or the owner ID column to compare across siblings.
        skip_terms: Columns whose report name contains any of these terms are excluded.
        recode_flags: Whether to render numeric 0 and 1 as False and True, or the report names of columns to recode.
        with_creations: Whether a group with a single row is reported with all its values.
        with_subtotals: Whether to add per-segment ``CUMULATIVE_CHANGES``. Mutually exclusive with ``with_creations``.
    """
    col_names = list(history.labels)
    flag_labels = (
        history.labels.values() if recode_flags is True else recode_flags or ()
    )
    recoded_labels = {label.lower() for label in flag_labels}
    reported_labels = exclude_labels_with_terms(history.labels, skip_terms)
    fields = [
        Field(name, label, as_flag_text if label.lower() in recoded_labels else as_text)
        for name, label in reported_labels.items()
    ]
    text_lookups = {
        key: normalize_missing(lookup_df, lookup_df.columns[1:])
        for key, lookup_df in history.texts.items()
    }
    lookup_cols = [lookup_df.columns[1] for lookup_df in text_lookups.values()]
    subtotals = (
        {CUMULATIVE_CHANGES: count_changed(reported_labels)} if with_subtotals else {}
    )

    def compare_rows(timeline: Timeline, df: DataFrame) -> DataFrame:
        df = normalize_missing(
            df, [name for name in col_names if name not in lookup_cols]
        )
        if with_creations:
            df = timeline.with_neighbours(df, col_names)
            is_new = ~col(HAS_PREVIOUS) & ~col(HAS_NEXT)
        else:
            df = timeline.with_previous(df, col_names, subtotals)
            is_new = lit(False)
        return df.select(
            *columns(dict.fromkeys([*history.saved_columns, *history.lent, group_key])),
            *(before(field.name) for field in fields),
            HAS_PREVIOUS,
            is_new.alias(_IS_NEW),
            count_changed(reported_labels).alias(CHANGES_KEPT),
            count_changed(
                name for name in col_names if name not in reported_labels
            ).alias(_SKIPPED),
            *([CUMULATIVE_CHANGES, SUBTOTAL_SEGMENT] if with_subtotals else []),
        )

    parts = replace(history, texts=text_lookups).parts_in_order(
        group_key, previous_only=not with_creations
    )
    df = union_by_name(compare_rows(*part) for part in parts)
    return Comparison(df, history, group_key, fields, with_creations)


def compare_protocols(
    history: History,
    skip_terms: Sequence[str] = PROTOCOL_SKIP_TERMS,
    recode_flags: bool | Collection[str] = True,
    with_creations: bool = True,
) -> Comparison:
    """Compare each protocol snapshot with that protocol's previous one."""
    return compare_history(
        history, "identifier", skip_terms, recode_flags, with_creations
    )


def compare_within_protocols(
    history: History,
    skip_terms: Sequence[str] = EVENT_SKIP_TERMS,
    mode: str = BY_SEQUENCE,
) -> Comparison:
    """Compare the event or requirement snapshots of each protocol. Snapshots without a protocol are excluded."""
    return compare_history(
        history.where(col("cpid").isNotNull()), _get_group_key(mode, "cpid"), skip_terms
    )


def number_within_protocols(history: History, skip_terms: Sequence[str]) -> Comparison:
    """Like ``compare_within_protocols``, but stage the result for ``edits`` and add per-protocol ``CUMULATIVE_CHANGES``."""
    filtered_history = history.where(col("cpid").isNotNull())
    comparison = (
        compare_history(filtered_history, "cpid", skip_terms, with_subtotals=True)
        .for_edits()
        .staged()
    )
    return replace(
        comparison,
        rows=with_group_running_total(comparison.rows, ["cpid"], CUMULATIVE_CHANGES),
    )


def compare_within_parents(
    history: History,
    skip_terms: Sequence[str] = REQUIREMENT_SKIP_TERMS,
    mode: str = BY_SEQUENCE,
) -> Comparison:
    """Compare the snapshots of each requirement's direct children. Primary requirements are excluded."""
    children = history.where(col(LIVE_PARENT).isNotNull()).without("sr_name")
    return compare_history(
        replace(children, carried=(LIVE_PARENT,)),
        _get_group_key(mode, LIVE_PARENT),
        skip_terms,
    )


def summarize_comparisons(
    comparisons: Mapping[str, Comparison], name_col: str
) -> DataFrame:
    """Union the ``counts`` of several comparisons, with each comparison's name in ``name_col``."""
    return union_by_name(
        comparison.counts().select(lit(name).alias(name_col), "*")
        for name, comparison in comparisons.items()
    )


def exclude_system_fields(fields: Sequence[Field]) -> list[Field]:
    """Return the entity's own fields, excluding system metadata."""
    return [
        field
        for field in fields
        if field.name.lower() not in SYSTEM_COLUMNS
        and not field.label.lower().startswith(SYSTEM_PREFIXES)
    ]


def _get_group_key(mode: str, owner_key: str) -> str:
    if mode not in (BY_SEQUENCE, BY_ENTITY):
        raise ValueError(
            f"compare must be {BY_SEQUENCE!r} or {BY_ENTITY!r}, not {mode!r}"
        )
    return owner_key if mode == BY_SEQUENCE else "identifier"


def _total(count: Column, flag_col: str) -> Column:
    return coalesce(F.sum(when(col(flag_col), count)), lit(0))

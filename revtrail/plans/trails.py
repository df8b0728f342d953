"""Audit trails: each entity's deduplicated snapshots, ordered and paired with the previous snapshot."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from revtrail.functions.columns import column
from revtrail.functions.times import TimestampLike, timestamp_literal
from revtrail.model import (
    BY_REVISION,
    BY_TIME,
    LEVELS,
    Level,
    get_audited_fields,
    is_deletion,
)
from revtrail.operators.changes import changed_fields, normalize_missing
from revtrail.operators.combine import get_latest_rows, union_by_name
from revtrail.operators.timeline import HAS_PREVIOUS, Timeline
from revtrail.plans.lookups import look_up, get_timestamped_revisions
from revtrail.session import run_concurrently
from revtrail.sources.tables import Tables

ENTITY_KEY = ["entity_type", "identifier"]


@dataclass(frozen=True)
class Trail:
    """The snapshots of one audit table, with empty strings normalized to null, and their comparison order."""

    snapshots: DataFrame
    fields: Sequence[str]
    timeline: Timeline

    def compared(self, *extra_cols: str) -> DataFrame:
        """Return deduplicated snapshots with the previous values of ``rev``, the fields and ``extra_cols``."""
        return self.timeline.with_previous(
            self.snapshots, ["rev", *self.fields, *extra_cols]
        )

    def successors(self, *extra_cols: str) -> DataFrame:
        """Return the result of ``compared``, excluding each entity's first snapshot."""
        return self.compared(*extra_cols).where(HAS_PREVIOUS)

    def changes(self, *passthrough_cols: str | Column) -> DataFrame:
        """Return one row per changed field, with the snapshot key, ``passthrough_cols`` and the change columns."""
        return changed_fields(
            self.successors(), self.fields, ["identifier", "rev", *passthrough_cols]
        )

    def successive_changes(
        self, lag_cols: Sequence[str], *passthrough_cols: str
    ) -> DataFrame:
        """Return each field's ``changes`` after its first, with ``lag_cols`` from the preceding change."""
        changes_df = self.timeline.for_next_pass(self.changes(*passthrough_cols))
        return (
            self.timeline.within("column_name")
            .with_previous(changes_df, lag_cols)
            .where(HAS_PREVIOUS)
        )

    def with_empty_deletions(self) -> "Trail":
        """Return a copy of this trail with every field set to null in deletion snapshots."""
        masked_cols = {name: when(~is_deletion(), column(name)) for name in self.fields}
        return replace(self, snapshots=self.snapshots.withColumns(masked_cols))


def build_revision_trail(
    audit_df: DataFrame, fields: Sequence[str] | None = None
) -> Trail:
    """Build a trail of all snapshots in commit order, compared on ``fields`` (all audited fields by default)."""
    fields = get_audited_fields(audit_df) if fields is None else fields
    return Trail(
        normalize_missing(audit_df, fields),
        fields,
        Timeline.of(audit_df, ["identifier"], BY_REVISION),
    )


def build_time_trail(
    audit_df: DataFrame, revisions_df: DataFrame, fields: Sequence[str] | None = None
) -> Trail:
    """Build a trail of snapshots joined to the given revisions, in timestamp order."""
    fields = get_audited_fields(audit_df) if fields is None else fields
    snapshots_df = look_up(normalize_missing(audit_df, fields), revisions_df, "rev")
    timeline, snapshots_df = Timeline.of_joined(
        snapshots_df, ["identifier"], BY_TIME, audit_df.sample
    )
    return Trail(snapshots_df, fields, timeline)


def get_states_before(
    tables: Tables, level: Level, cutoff: TimestampLike, fields: Sequence[str]
) -> DataFrame:
    """Return the key and ``fields`` of each entity's latest snapshot before ``cutoff``, excluding deleted entities."""
    prior_revisions_df = (
        get_timestamped_revisions(tables)
        .where(col("revtstmp") < timestamp_literal(cutoff))
        .drop("user_id")
    )
    snapshots_df = look_up(
        tables[level.audit_table].select("identifier", "rev", "revtype", *fields),
        prior_revisions_df,
        "rev",
    )
    return (
        get_latest_rows(snapshots_df, ["identifier"], BY_TIME)
        .where(~is_deletion())
        .drop("revtype", "revtstmp")
    )


def union_per_level(
    tables: Tables, transform: Callable[[Level, DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each level and its audit table, prepend ``entity_type``, and union the results."""

    def transform_level(level: Level) -> DataFrame:
        return transform(level, tables[level.audit_table]).select(
            lit(level.name).alias("entity_type"), "*"
        )

    return union_by_name(
        run_concurrently(
            tables.spark, *(partial(transform_level, level) for level in LEVELS)
        )
    )


def union_all_snapshots(tables: Tables, *extra_cols: str) -> DataFrame:
    """Union ``entity_type``, ``identifier``, ``rev`` and ``extra_cols`` from all audit tables, keeping duplicates."""
    return union_per_level(
        tables, lambda _, audit_df: audit_df.select("identifier", "rev", *extra_cols)
    )

"""Rollback planning for an account's changes, for example after an account compromise or a faulty sync."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, when

from revtrail.functions.times import TimestampLike, timestamp_literal
from revtrail.functions.values import is_distinct_from
from revtrail.model import SNAPSHOT_KEY, Level, is_deletion
from revtrail.operators.changes import changed_fields
from revtrail.operators.combine import join_group_aggregate
from revtrail.operators.timeline import HAS_NEXT, HAS_PREVIOUS, after
from revtrail.plans import lookups
from revtrail.plans.lookups import look_up
from revtrail.plans.scopes import filter_to_scope
from revtrail.plans.trails import ENTITY_KEY, union_per_level, build_revision_trail
from revtrail.sources.tables import Source, open_tables
from revtrail.sources.workspace import is_large, stage

# Spark sizes tasks by shuffle bytes, a poor estimate of how many changes a task will explode and sort.
CHANGES_PER_TASK = 1_000_000

_FIELD_KEY = [*ENTITY_KEY, "column_name"]


def rollback_plan(
    spark: SparkSession,
    source: Source,
    since: TimestampLike = "2024-07-01",
    user_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Plan a rollback of the edits and deletions that some or all accounts have made since a timestamp.

    Each account and field is evaluated independently, in commit order. A deletion clears every field, and a creation is
    not rolled back. ``restore_value`` is the field's value before the account's first in-scope change, and
    ``conflict_rev`` is the first later revision that changes the field and is not one of that account's in-scope
    changes. The ``action`` is ``keep`` if the current value equals ``restore_value``, ``review`` if there is a
    conflict, and otherwise ``restore``. This job does not apply the rollback.
    """
    tables = open_tables(spark, source)
    recent_revisions = lookups.get_revisions_with_time_and_user(tables).where(
        col("revtstmp") >= timestamp_literal(since)
    )
    suspect_revisions = stage(
        filter_to_scope(recent_revisions, "user_id", user_ids).select("rev", "user_id")
    )

    def get_level_changes(_: Level, audit: DataFrame) -> DataFrame:
        return _changes_with_successors(
            _get_affected_snapshots(audit, suspect_revisions), suspect_revisions
        )

    changes = stage(union_per_level(tables, get_level_changes))
    next_user_differs = is_distinct_from(col("user_id"), col("next_user_id"))
    rollback_fields = (
        changes.where(col("user_id").isNotNull())
        .groupBy("user_id", *_FIELD_KEY)
        .agg(
            count("*").alias("change_count"),
            F.min("rev").alias("first_rev"),
            min_by("old_value", "rev").alias("restore_value"),
            F.min(when(next_user_differs, col("next_rev"))).alias("conflict_rev"),
        )
    )
    current_values = changes.where(col("next_rev").isNull()).select(
        *_FIELD_KEY, col("new_value").alias("current_value")
    )
    action = (
        when(col("restore_value").eqNullSafe(col("current_value")), "keep")
        .when(col("conflict_rev").isNotNull(), "review")
        .otherwise("restore")
    )
    plan_columns = [
        "change_count",
        "first_rev",
        "restore_value",
        "current_value",
        "conflict_rev",
        action.alias("action"),
    ]
    num_partitions = _estimate_num_partitions(changes)
    rollback_fields, current_values = (
        df.repartition(num_partitions, *_FIELD_KEY)
        for df in (rollback_fields, current_values)
    )
    return rollback_fields.join(current_values, _FIELD_KEY).select(
        "user_id", *_FIELD_KEY, *plan_columns
    )


def _get_affected_snapshots(
    audit: DataFrame, suspect_revisions: DataFrame
) -> DataFrame:
    """Return each entity's snapshots from its first suspect revision onward, plus the preceding one as a baseline.

    The baseline is found using only the key columns, so only recent snapshots are sorted and compared.
    """
    first_suspect_revs = (
        audit.join(suspect_revisions, "rev", "left_semi")
        .groupBy("identifier")
        .agg(F.min("rev").alias("first"))
    )
    baseline_rev = coalesce(
        F.max(when(col("rev") < col("first"), col("rev"))), F.min("first")
    ).alias("first")
    baselines = (
        _join_entity_rows(audit.select(*SNAPSHOT_KEY), first_suspect_revs)
        .groupBy("identifier")
        .agg(baseline_rev)
    )
    return stage(
        _join_entity_rows(audit, baselines)
        .where(col("rev") >= col("first"))
        .drop("first")
    )


def _join_entity_rows(snapshots: DataFrame, entity_rows: DataFrame) -> DataFrame:
    """Inner join snapshots to one row per entity. A hash join avoids sorting the snapshots."""
    build_side = (
        entity_rows.hint("shuffle_hash") if is_large(entity_rows) else entity_rows
    )
    return join_group_aggregate(snapshots, build_side, ["identifier"], "inner")


def _estimate_num_partitions(staged: DataFrame, changes_per_row: int = 1) -> int:
    required_partitions = staged.count() * changes_per_row // CHANGES_PER_TASK + 1
    return max(required_partitions, staged.sparkSession.sparkContext.defaultParallelism)


def _changes_with_successors(
    snapshots: DataFrame, suspect_revisions: DataFrame
) -> DataFrame:
    """Return the suspect changes and each field's latest change, with the revision and user of the field's next change.

    ``user_id`` is set only for suspect changes.
    """
    trail = build_revision_trail(snapshots).with_empty_deletions()
    timeline = trail.timeline.in_tasks(
        _estimate_num_partitions(snapshots, len(trail.fields))
    )
    snapshot_pairs = timeline.with_previous(
        look_up(trail.snapshots, suspect_revisions, "rev", "left"), trail.fields
    )
    suspect_user_id = when(col(HAS_PREVIOUS) | is_deletion(), col("user_id"))
    changes = changed_fields(
        snapshot_pairs.withColumn("user_id", suspect_user_id),
        trail.fields,
        ["identifier", "rev", "user_id"],
    )
    field_timeline = timeline.within("column_name")
    changes_with_next = field_timeline.with_neighbours(
        timeline.for_next_pass(changes), following=["rev", "user_id"]
    )
    return changes_with_next.where(col("user_id").isNotNull() | ~col(HAS_NEXT)).select(
        *changes.columns,
        after("rev").alias("next_rev"),
        after("user_id").alias("next_user_id"),
    )

"""Compute the revision intervals during which each event and requirement belonged to a protocol.

An event belongs to the protocol in its latest snapshot. A requirement inherits its event's protocol, so it moves with
the event without a new snapshot of its own. A deletion ends either membership. Intervals follow commit order, so
snapshots without a timestamp are included.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from revtrail.model import EVENT, REQUIREMENT, Level, is_deletion
from revtrail.operators.stretches import (
    merge_adjacent_intervals,
    overlap_join,
    build_intervals,
)
from revtrail.session import run_concurrently
from revtrail.sources.tables import Tables
from revtrail.sources.workspace import stage


def build_membership_intervals(tables: Tables) -> dict[Level, DataFrame]:
    """Return the maximal revision intervals per ``identifier`` and ``cp_id``, for events and requirements."""

    def build_owner_intervals(level: Level, owner_alias: str) -> DataFrame:
        owner_id = when(~is_deletion(), col(level.owner_column)).alias(owner_alias)
        snapshots = tables[level.audit_table].select("identifier", "rev", owner_id)
        return stage(build_intervals(snapshots, "identifier", "rev", owner_alias))

    event_intervals, requirement_intervals = run_concurrently(
        tables.spark,
        partial(build_owner_intervals, EVENT, "cp_id"),
        partial(build_owner_intervals, REQUIREMENT, "event"),
    )
    overlaps = overlap_join(
        requirement_intervals,
        event_intervals.withColumnRenamed("identifier", "event"),
        "event",
    )
    return {
        EVENT: event_intervals,
        REQUIREMENT: merge_adjacent_intervals(overlaps, "identifier", "cp_id"),
    }

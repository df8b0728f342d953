"""Incrementally update stored results from the audit tables, for both batch loads and streaming micro-batches.

Loads may overlap and arrive out of order. Every step is a named load of a ``StoredTable``, so updates are idempotent:
replaying a load, or resuming after an interruption between steps, runs only the unfinished steps. A load reads only
the stored key ranges that it affects.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit
from pyspark.sql.types import NumericType, StructType

from revtrail.functions.columns import get_column_type
from revtrail.model import BY_REVISION, SNAPSHOT_KEY, get_audited_fields
from revtrail.operators.changes import CHANGE_COLUMNS, changed_fields
from revtrail.operators.combine import (
    join_group_aggregate,
    get_latest_rows,
    union_by_name,
)
from revtrail.operators.timeline import before
from revtrail.plans.lookups import look_up
from revtrail.plans.trails import build_revision_trail
from revtrail.sources.stored_table import StoredTable
from revtrail.sources.workspace import stage

# Key order for snapshots that are looked up by revision.
REVISION_FIRST = ["rev", "identifier"]

# A load's keys are binned into KEY_CELLS buckets, which are merged into at most MAX_KEY_RANGES ranges.
# Lower values would read more rows but not affect correctness.
KEY_CELLS = 4_096
MAX_KEY_RANGES = 64


def filter_to_arrival_ranges(
    stored_df: DataFrame, incoming_df: DataFrame, column_name: str
) -> DataFrame:
    """Filter stored rows to a few ranges that cover the incoming values of a numeric or temporal column.

    The ranges exclude the widest gaps, so a few late-arriving rows do not force a scan of everything after them. The
    filter is pushed down to the scan, which skips files and pages outside the ranges.
    """
    data_type = get_column_type(incoming_df, column_name)
    value = col(column_name)
    numeric_value = (
        value if isinstance(data_type, NumericType) else value.cast("timestamp")
    ).cast("double")
    values_df = incoming_df.select(value, numeric_value.alias("grade")).dropna()
    min_value, max_value = values_df.agg(F.min("grade"), F.max("grade")).first()
    if min_value is None:
        return stored_df.limit(0)
    bucket = floor((col("grade") - min_value) * KEY_CELLS / (max_value - min_value + 1))
    buckets = sorted(
        values_df.groupBy(bucket)
        .agg(F.min(value).cast("string"), F.max(value).cast("string"))
        .collect()
    )
    indices_by_gap = sorted(
        range(1, len(buckets)),
        key=lambda index: buckets[index - 1][0] - buckets[index][0],
    )
    predicates = [
        value.between(
            lit(buckets[start][1]).cast(data_type),
            lit(buckets[end - 1][2]).cast(data_type),
        )
        for start, end in pairwise(
            [0, *sorted(indices_by_gap[: MAX_KEY_RANGES - 1]), len(buckets)]
        )
    ]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return stored_df.where(predicates[0])


def get_stored_matches(
    table: StoredTable, load: str, incoming_df: DataFrame
) -> DataFrame:
    """Return the rows stored before ``load`` whose keys appear in ``incoming_df``."""
    stored_df = table.read(before=load)
    if table.loads()[:1] in ([], [load]):
        return stored_df
    incoming_keys = incoming_df.select(table.keys).distinct()
    return join_group_aggregate(
        filter_to_arrival_ranges(stored_df, incoming_df, table.keys[0]),
        incoming_keys,
        table.keys,
        "left_semi",
    )


def append_unseen(table: StoredTable, load: str, snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots by key, append those not already in the table, and return the appended rows."""
    if load not in table.loads():
        existing_keys = get_stored_matches(table, load, snapshots).select(table.keys)
        table.append(
            load,
            snapshots.dropDuplicates(table.keys).join(
                existing_keys, table.keys, "left_anti"
            ),
        )
    return table.read_load(load)


def upsert_latest(table: StoredTable, load: str, snapshots: DataFrame) -> None:
    """Upsert each entity's highest-revision snapshot into a table keyed by ``identifier``.

    Deletions are kept as tombstones. Otherwise, a late-arriving older snapshot would restore the deleted entity.
    """
    if load not in table.loads():
        incoming_df = get_latest_rows(snapshots, ["identifier"], BY_REVISION)
        stored_df = get_stored_matches(table, load, snapshots).select(
            "identifier", col("rev").alias("_stored_rev")
        )
        is_newer = col("_stored_rev").isNull() | (col("rev") > col("_stored_rev"))
        table.upsert(
            load, look_up(incoming_df, stored_df, "identifier", "left").where(is_newer)
        )


def upsert_totals(
    table: StoredTable,
    load: str,
    partial_totals: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``partial_totals`` into the stored totals. ``aggregate`` reduces stored and new rows to one per key."""
    if load not in table.loads():
        table.upsert(
            load,
            aggregate(
                get_stored_matches(table, load, partial_totals).unionByName(
                    partial_totals
                )
            ),
        )


class ChangeLog:
    """A stored field-level change log.

    A snapshot that arrives in order is compared with its entity's row in ``latest``. The historical ``snapshots`` table
    is read only for late-arriving snapshots, to recompute the adjacent log entries.
    """

    def __init__(self, spark: SparkSession, base_path: str, audit_schema: StructType):
        log_schema = StructType([audit_schema["identifier"], audit_schema["rev"]])
        log_schema.add("previous_rev", audit_schema["rev"].dataType)
        for name in CHANGE_COLUMNS:
            log_schema.add(name, "string")
        self.snapshots = StoredTable(
            spark, f"{base_path}/snapshots", audit_schema, SNAPSHOT_KEY
        )
        self.latest = StoredTable(
            spark, f"{base_path}/latest", audit_schema, ["identifier"]
        )
        self.entries = StoredTable(spark, f"{base_path}/log", log_schema, SNAPSHOT_KEY)

    def apply(self, load: str, snapshots: DataFrame) -> None:
        """Log the changes in new snapshots, and replace the entries of stored snapshots that have a new predecessor."""
        if load in self.entries.loads():
            return
        existing_df = self._bordering(load, snapshots)
        new_df = snapshots.dropDuplicates(SNAPSHOT_KEY).join(
            existing_df.select(SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti"
        )
        combined_df = stage(
            union_by_name(
                [
                    new_df.withColumn("_is_new", lit(True)),
                    existing_df.withColumn("_is_new", lit(False)),
                ]
            )
        )
        self.snapshots.append(load, combined_df.where("_is_new"))
        self.latest.upsert(
            load,
            get_latest_rows(combined_df, ["identifier"], BY_REVISION).where("_is_new"),
        )
        trail = build_revision_trail(combined_df, get_audited_fields(snapshots))
        affected_df = trail.successors("_is_new").where(
            col("_is_new") | before("_is_new")
        )
        changes = changed_fields(
            affected_df,
            trail.fields,
            [*SNAPSHOT_KEY, before("rev").alias("previous_rev")],
        )
        self.entries.replace(load, affected_df.where(~col("_is_new")), changes)

    def read(self) -> DataFrame:
        """Return the log as of the last completed load."""
        return self.entries.read()

    def _bordering(self, load: str, incoming_df: DataFrame) -> DataFrame:
        """Return the stored snapshots that may be duplicates of, or adjacent to, the incoming ones."""
        latest_df = get_stored_matches(self.latest, load, incoming_df)
        if not self.entries.loads():
            return latest_df
        latest_df = stage(latest_df)
        first_revisions = incoming_df.groupBy("identifier").agg(
            F.min("rev").alias("_first")
        )
        late_entities = stage(
            first_revisions.join(latest_df.select(SNAPSHOT_KEY), "identifier").where(
                col("_first") < col("rev")
            )
        )
        min_incoming_rev, max_stored_rev = late_entities.agg(
            F.min("_first"), F.max("rev")
        ).first()
        if min_incoming_rev is None:
            return latest_df
        is_recent = col("rev") >= max(2 * min_incoming_rev - max_stored_rev, -(2**63))
        return stage(
            latest_df.unionByName(
                _get_late_arrival_context(
                    self.snapshots.read(before=load),
                    late_entities.drop("rev"),
                    is_recent,
                )
            )
        )


def _get_late_arrival_context(
    stored_df: DataFrame, late_entities: DataFrame, is_recent: Column
) -> DataFrame:
    """For each entity with late data, return its last snapshot at or before revision ``_first`` and all later ones.

    For frequently updated entities, these are all among the recent revisions. Older revisions are searched only for
    the remaining entities, which avoids reading long histories in full.
    """

    def get_surrounding_snapshots(df: DataFrame, entities: DataFrame) -> DataFrame:
        matched_df = look_up(
            filter_to_arrival_ranges(df, entities, "identifier"), entities, "identifier"
        )
        # Snapshots at or before _first share one bucket, and each later revision gets its own.
        bucketed_df = matched_df.withColumn("_slot", greatest("rev", "_first"))
        return get_latest_rows(bucketed_df, ["identifier", "_slot"], BY_REVISION).drop(
            "_slot"
        )

    recent_df = stage(
        get_surrounding_snapshots(stored_df.where(is_recent), late_entities)
    )
    unmatched_entities = look_up(
        late_entities,
        recent_df.where(col("rev") <= col("_first")),
        "identifier",
        "left_anti",
    )
    return recent_df.unionByName(
        get_surrounding_snapshots(stored_df.where(~is_recent), unmatched_entities)
    ).drop("_first")

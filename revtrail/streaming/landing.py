"""Streaming jobs that ingest snapshots as raw rows, enriched rows or field-level changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from revtrail.functions.audit_names import with_output_names
from revtrail.model import SNAPSHOT_KEY
from revtrail.operators.combine import union_by_name
from revtrail.plans import lookups
from revtrail.plans.incremental import (
    REVISION_FIRST,
    ChangeLog,
    append_unseen,
    filter_to_arrival_ranges,
    get_stored_matches,
)
from revtrail.plans.lookups import look_up
from revtrail.sources.stored_table import StoredTable
from revtrail.sources.tables import Tables, open_tables
from revtrail.sources.workspace import resolve_output_folder, stage
from revtrail.streaming.feeds import read_feed, run_until_caught_up


def stream_audit_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    audit_table: str = "requirement_aud",
    files_per_batch: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate overlapping audit table extracts, storing each snapshot exactly once.

    For a table with non-standard columns, pass its full schema as a DDL string in ``schema``.
    """
    stream_df = read_feed(spark, source, audit_table, files_per_batch, schema)
    output_folder = (
        f"{resolve_output_folder(spark, output, 'stream_audit_ingest')}/{audit_table}"
    )
    snapshots_table = StoredTable(
        spark, f"{output_folder}/snapshots", stream_df.schema, REVISION_FIRST
    )
    run_until_caught_up(
        stream_df, output_folder, partial(append_unseen, snapshots_table)
    )
    return with_output_names(snapshots_table.read())


def stream_requirement_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Maintain a field-level change log of requirements. Late-arriving snapshots are merged in revision order.

    For a table with non-standard columns, pass its full schema as a DDL string in ``schema``.
    """
    stream_df = read_feed(spark, source, "requirement_aud", files_per_batch, schema)
    output_folder = resolve_output_folder(spark, output, "stream_requirement_changes")
    change_log = ChangeLog(spark, output_folder, stream_df.schema)
    run_until_caught_up(stream_df, output_folder, change_log.apply)
    return change_log.read()


def stream_event_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the event snapshot and revision streams regardless of arrival order, and enrich the result.

    Only snapshots whose revision has not arrived yet are buffered. A stream-stream join without a watermark would
    keep every snapshot in state indefinitely.
    """
    tables = open_tables(spark, source)
    revision_stream_df = read_feed(spark, source, "revisions", files_per_batch)
    snapshot_stream_df = read_feed(spark, source, "event_aud", files_per_batch).select(
        *SNAPSHOT_KEY, "revtype", "event_point", "activity_status"
    )
    output_folder = resolve_output_folder(spark, output, "stream_event_history")
    revisions_table = StoredTable(
        spark, f"{output_folder}/revisions", revision_stream_df.schema, ["rev"]
    )
    pending_table = StoredTable(
        spark, f"{output_folder}/held_snapshots", snapshot_stream_df.schema, ["rev"]
    )
    history_schema = _build_history_rows(
        tables, pending_table.read(), revisions_table.read()
    ).schema
    history_table = StoredTable(
        spark, f"{output_folder}/history", history_schema, ["rev", "cpe_id"]
    )

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        is_snapshot = col("identifier").isNotNull()
        revisions_table.append(load_id, batch_df.where(~is_snapshot))
        matched_pending_df = get_stored_matches(
            pending_table, load_id, revisions_table.read_load(load_id)
        )
        candidates_df = stage(
            matched_pending_df.union(
                batch_df.where(is_snapshot).select(pending_table.schema.names)
            )
        )
        revisions_df = filter_to_arrival_ranges(
            revisions_table.read(), candidates_df, "rev"
        )
        append_unseen(
            history_table,
            load_id,
            stage(_build_history_rows(tables, candidates_df, revisions_df)),
        )
        pending_table.replace(
            load_id,
            matched_pending_df,
            look_up(candidates_df, revisions_df, "rev", "left_anti"),
        )

    run_until_caught_up(
        union_by_name([snapshot_stream_df, revision_stream_df]),
        output_folder,
        process_batch,
    )
    return history_table.read()


def _build_history_rows(
    tables: Tables, snapshots: DataFrame, revisions: DataFrame
) -> DataFrame:
    with_owners_df = look_up(snapshots, lookups.get_event_owners(tables), "identifier")
    return look_up(
        with_owners_df,
        lookups.get_revisions_with_authors(tables.replacing(revisions=revisions)),
        "rev",
    ).select(
        col("identifier").alias("cpe_id"),
        "rev",
        "revtype",
        "event_point",
        "activity_status",
        col("cpid").alias("cp_id"),
        col("short_title").alias("cp_short_title"),
        "collection_point_label",
        "user_name",
        "revtstmp",
    )

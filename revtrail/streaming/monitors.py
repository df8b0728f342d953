"""Streaming jobs that maintain current-state tables, activity counts and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, window

from revtrail.functions.times import hour_start
from revtrail.model import CREATION, DELETION, EDIT, LEVELS, SNAPSHOT_KEY, is_deletion
from revtrail.operators.combine import union_by_name
from revtrail.plans.incremental import (
    REVISION_FIRST,
    append_unseen,
    upsert_totals,
    filter_to_arrival_ranges,
)
from revtrail.plans.lookups import look_up, get_timestamped_revisions
from revtrail.sources.stored_table import StoredTable
from revtrail.sources.tables import open_tables
from revtrail.sources.workspace import resolve_output_folder
from revtrail.streaming.feeds import read_feed, run_until_caught_up

REGISTER_FIELDS = (
    "title",
    "short_title",
    "principal_investigator_id",
    "enrollment",
    "activity_status",
)

HOURLY_KEY = ["entity_type", "hour_start"]
COUNTED_REVTYPES = {
    "creation_count": CREATION,
    "edit_count": EDIT,
    "deletion_count": DELETION,
}

BURST_WINDOW = "10 minutes"
BURST_SLIDE = "5 minutes"


def stream_current_protocols(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest state of each protocol, flagging those with a single revision as new.

    Deleted protocols are kept as tombstones and filtered from the result, so a late snapshot cannot restore them.
    """
    stream_df = read_feed(spark, source, "protocol_aud", files_per_batch).select(
        *SNAPSHOT_KEY, "revtype", *REGISTER_FIELDS
    )
    stream_df = stream_df.withColumn("revision_count", lit(1).cast("long"))
    output_folder = resolve_output_folder(spark, output, "stream_current_protocols")
    snapshots_table = StoredTable(
        spark, f"{output_folder}/snapshots", stream_df.schema, REVISION_FIRST
    )
    protocols_table = StoredTable(
        spark, f"{output_folder}/register", stream_df.schema, ["identifier"]
    )

    def aggregate_by_protocol(df: DataFrame) -> DataFrame:
        latest = max_by(struct("rev", "revtype", *REGISTER_FIELDS), "rev").alias(
            "latest"
        )
        totals_df = df.groupBy("identifier").agg(
            latest, F.sum("revision_count").alias("revision_count")
        )
        return totals_df.select("identifier", "latest.*", "revision_count")

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        upsert_totals(
            protocols_table,
            load_id,
            append_unseen(snapshots_table, load_id, batch_df),
            aggregate_by_protocol,
        )

    run_until_caught_up(stream_df, output_folder, process_batch)
    return (
        protocols_table.read()
        .where(~is_deletion())
        .drop("revtype")
        .withColumn("is_new", col("revision_count") == 1)
    )


def stream_hourly_activity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream all three audit tables and count snapshots, creations, edits and deletions per entity type and hour."""
    revisions_df = get_timestamped_revisions(open_tables(spark, source))
    stream_df = union_by_name(
        read_feed(spark, source, level.audit_table, files_per_batch).select(
            lit(level.name).alias("entity_type"), *SNAPSHOT_KEY, "revtype"
        )
        for level in LEVELS
    )
    output_folder = resolve_output_folder(spark, output, "stream_hourly_activity")
    snapshots_table = StoredTable(
        spark,
        f"{output_folder}/snapshots",
        stream_df.schema,
        [*REVISION_FIRST, "entity_type"],
    )
    counts_table = StoredTable(
        spark,
        f"{output_folder}/counts",
        _compute_hourly_counts(snapshots_table.read(), revisions_df).schema,
        HOURLY_KEY[::-1],
    )

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("snapshot_count", *COUNTED_REVTYPES)
        )
        return df.groupBy(HOURLY_KEY).agg(*sum_exprs)

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        new_df = append_unseen(snapshots_table, load_id, batch_df)
        upsert_totals(
            counts_table,
            load_id,
            _compute_hourly_counts(
                new_df, filter_to_arrival_ranges(revisions_df, new_df, "rev")
            ),
            aggregate_by_hour,
        )

    run_until_caught_up(stream_df, output_folder, process_batch)
    return counts_table.read()


def stream_edit_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_revisions: int = 15,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert an alert for each user and ten-minute sliding window with at least ``min_revisions`` revisions.

    There is no watermark, because any late revision can still complete a burst. Window state is kept in RocksDB.
    """
    revisions_df = read_feed(spark, source, "revisions", files_per_batch).dropna(
        subset=["user_id", "revtstmp"]
    )
    bursts_df = (
        revisions_df.groupBy("user_id", window("revtstmp", BURST_WINDOW, BURST_SLIDE))
        .agg(
            count("*").alias("revision_count"),
            F.min("rev").alias("min_rev"),
            F.max("rev").alias("max_rev"),
        )
        .where(col("revision_count") >= min_revisions)
        .select(
            "user_id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "revision_count",
            "min_rev",
            "max_rev",
        )
    )
    output_folder = resolve_output_folder(spark, output, "stream_edit_bursts")
    alerts_table = StoredTable(
        spark, f"{output_folder}/alerts", bursts_df.schema, ["user_id", "window_start"]
    )

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        if load_id in alerts_table.loads():
            # Aggregation state is only updated when the batch is evaluated, so a retry must still evaluate it.
            batch_df.write.format("noop").mode("append").save()
        else:
            alerts_table.upsert(load_id, batch_df)

    run_until_caught_up(bursts_df, output_folder, process_batch, output_mode="update")
    return alerts_table.read()


def _compute_hourly_counts(snapshots: DataFrame, revisions: DataFrame) -> DataFrame:
    with_hour_df = look_up(snapshots, revisions, "rev").withColumn(
        "hour_start", hour_start(col("revtstmp"))
    )
    return with_hour_df.groupBy(HOURLY_KEY).agg(
        count("*").alias("snapshot_count"),
        *(
            count_if(col("revtype") == revtype).alias(name)
            for name, revtype in COUNTED_REVTYPES.items()
        ),
    )

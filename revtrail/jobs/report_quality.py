"""Data quality checks for the reports: row counts, dropped snapshots, and hidden or misattributed changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    lit,
    struct,
    try_divide,
    when,
)

from revtrail.functions.audit_names import stored_name, with_output_names
from revtrail.functions.columns import column, columns, matched_term
from revtrail.functions.values import is_distinct_from, empty_as_null
from revtrail.model import EVENT, PROTOCOL, SNAPSHOT_KEY, Level, get_audited_fields
from revtrail.operators.changes import has_changed, explode_struct_array
from revtrail.operators.combine import deduplicate_skewed
from revtrail.operators.timeline import before, running_last_non_null
from revtrail.plans import comparisons, histories, lookups
from revtrail.plans.comparisons import CHANGES_KEPT, COMBINED_SKIP_TERMS
from revtrail.plans.lookups import look_up, with_exists_flag
from revtrail.plans.trails import (
    union_per_level,
    build_revision_trail,
    build_time_trail,
)
from revtrail.session import run_concurrently
from revtrail.sources.tables import Source, Tables, open_tables
from revtrail.sources.workspace import resolve_output_folder, write_table


def report_run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count each single-level report's rows read, changes found, changes kept and creation records.

    Changes are detected across all history columns, and kept if they pass the report's column name filter.
    """
    tables = open_tables(spark, source)
    level_comparisons = run_concurrently(
        spark,
        lambda: comparisons.compare_protocols(histories.protocol_history(tables)),
        lambda: comparisons.compare_within_protocols(histories.event_history(tables)),
        lambda: comparisons.compare_within_parents(
            histories.requirement_history(tables)
        ),
    )
    report_names = ("protocol_report", "event_report", "requirement_report")
    return comparisons.summarize_comparisons(
        dict(zip(report_names, level_comparisons)), "report"
    )


def report_missing_labels(spark: SparkSession, source: Source) -> DataFrame:
    """List the events whose requirement changes have no label in the combined report, with their live label."""
    tables = open_tables(spark, source)
    events, requirements = run_concurrently(
        spark,
        lambda: comparisons.compare_within_protocols(
            histories.event_history(tables), COMBINED_SKIP_TERMS
        ),
        lambda: comparisons.compare_within_protocols(
            histories.requirement_history(tables), COMBINED_SKIP_TERMS
        ),
    )
    labelled_events = (
        events.successors()
        .where(col("collection_point_label").isNotNull())
        .select("cpe_id")
    )
    change_counts = (
        requirements.successors()
        .where(col(CHANGES_KEPT) > 0)
        .groupBy(col("cpid").alias("cp_id"), col("cpeid").alias("cpe_id"))
        .agg(
            F.sum(CHANGES_KEPT).alias("change_rows"),
            count_distinct("identifier").alias("requirement_count"),
        )
    )
    live_labels = tables["protocol_events"].select(
        col("identifier").alias("cpe_id"),
        empty_as_null(col("collection_point_label")).alias("live_label"),
    )
    return look_up(
        look_up(change_counts, labelled_events.distinct(), "cpe_id", "left_anti"),
        live_labels,
        "cpe_id",
    )


def cross_entity_comparisons(spark: SparkSession, source: Source) -> DataFrame:
    """Compute, per protocol, the fraction of event report rows that come from comparing two different events."""
    events = comparisons.compare_within_protocols(
        histories.event_history(open_tables(spark, source))
    )
    pairs = events.successors().select(
        col("cpid").alias("cp_id"),
        has_changed("identifier").alias("is_cross"),
        col(CHANGES_KEPT).alias("kept"),
    )
    totals = pairs.groupBy("cp_id").agg(
        count("*").alias("comparisons"),
        count_if("is_cross").alias("cross_comparisons"),
        F.sum("kept").alias("report_rows"),
        F.sum(when(col("is_cross"), col("kept")).otherwise(0)).alias("cross_rows"),
    )
    return totals.withColumn("cross_share", try_divide("cross_rows", "report_rows"))


def hidden_changes(
    spark: SparkSession, source: Source, skip_terms: Sequence[str] = COMBINED_SKIP_TERMS
) -> DataFrame:
    """List edits to audited fields, such as ``lead_time``, that the reports' name filter unintentionally excludes."""

    def get_hidden_changes(_: Level, audit: DataFrame) -> DataFrame:
        fields = [
            name
            for name in get_audited_fields(audit)
            if matched_term(stored_name(name), skip_terms)
        ]
        entries = [
            lit(text)
            for name in map(stored_name, fields)
            for text in (name, matched_term(name, skip_terms))
        ]
        term_by_column = create_map(entries).cast("map<string,string>")
        return (
            build_revision_trail(audit, fields)
            .changes()
            .withColumn("matched_term", term_by_column[col("column_name")])
        )

    return union_per_level(open_tables(spark, source), get_hidden_changes)


def misattributed_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find requirement edits that the reports attribute to a later revision than the one that made them.

    A snapshot with an unknown author or code is dropped from the history, so its edits appear in the next valid
    snapshot. A field is misattributed if that snapshot did not change it but its value differs from the previous valid
    snapshot. Only dropped snapshots and their immediate successors need to be checked.
    """
    tables = open_tables(spark, source)
    audit = tables["requirement_aud"]
    codes = tables["coded_values"]
    revisions = with_exists_flag(
        lookups.revisions(tables), "user_id", tables["app_users"], "_has_author"
    )
    trail = build_time_trail(audit, revisions)
    fields = trail.fields
    snapshots = with_exists_flag(
        trail.snapshots, "pathological_status_id", codes, "_has_status"
    )
    snapshots = with_exists_flag(snapshots, "specimen_type_id", codes, "_has_type")
    snapshots = snapshots.withColumn(
        "kept", col("_has_author") & col("_has_status") & col("_has_type")
    )
    is_valid = col("kept")
    is_previous_valid = before("kept")
    candidates = trail.timeline.with_previous(snapshots, [*fields, "kept"]).where(
        ~is_valid | ~is_previous_valid
    )

    running_aggs = {
        "_last_kept": running_last_non_null(
            when(
                is_previous_valid, struct([before(name).alias(name) for name in fields])
            )
        )
    }
    change_structs = []
    for index, name in enumerate(fields):
        running_aggs[f"_made_by_{index}"] = running_last_non_null(
            when(has_changed(name), struct("rev", "user_id"))
        )
        is_misattributed = ~has_changed(name) & is_distinct_from(
            col("_last_kept")[name], column(name)
        )
        made_by = col(f"_made_by_{index}").alias("made_by")
        change_structs.append(
            when(
                is_misattributed,
                struct(lit(stored_name(name)).alias("column_name"), made_by),
            )
        )
    forward_filled = trail.timeline.with_running(
        trail.timeline.for_next_pass(candidates), running_aggs, has_copies=False
    )
    valid_successors = forward_filled.where(is_valid & col("_last_kept").isNotNull())
    return explode_struct_array(
        valid_successors, array(change_structs), ["identifier", "rev", "user_id"]
    ).select(
        "identifier",
        col("rev").alias("credited_rev"),
        "column_name",
        col("user_id").alias("credited_user_id"),
        col("made_by.rev").alias("true_rev"),
        col("made_by.user_id").alias("true_user_id"),
    )


def dropped_audit_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine the snapshots dropped from the histories by a failed lookup, each with its first failure reason.

    The full rows are written to one folder per audit table.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output, "dropped_audit_rows")

    def quarantine(level: Level, audit: DataFrame) -> DataFrame:
        flagged, reasons = _with_lookups_checked(tables, level, audit)
        reason = coalesce(
            *(when(~col(flag).eqNullSafe(True), text) for flag, text in reasons.items())
        )
        dropped = flagged.select(*columns(audit.columns), reason.alias("reason")).where(
            col("reason").isNotNull()
        )
        quarantined = write_table(
            with_output_names(deduplicate_skewed(dropped, SNAPSHOT_KEY)),
            f"{folder}/{level.audit_table}",
        )
        return quarantined.select("identifier", "rev", "reason")

    return union_per_level(tables, quarantine)


def _with_lookups_checked(
    tables: Tables, level: Level, audit: DataFrame
) -> tuple[DataFrame, dict[str, str]]:
    """Return the snapshots with a success flag per lookup, and a mapping from flag column to failure reason."""
    users = tables["app_users"]
    codes = tables["coded_values"]
    revisions = with_exists_flag(
        lookups.revisions(tables), "user_id", users, "_has_author"
    )
    rows = look_up(
        audit,
        revisions.select("rev", "_has_author", lit(True).alias("_has_revision")),
        "rev",
        "left",
    )
    reasons = {"_has_revision": "no_revision", "_has_author": "no_author"}
    if level == PROTOCOL:
        rows = with_exists_flag(
            rows, "principal_investigator_id", users, "_has_investigator"
        )
        return rows, {**reasons, "_has_investigator": "no_investigator"}

    live_entities = with_exists_flag(
        tables[level.live_table],
        level.owner_column,
        tables[level.owner_table],
        "_has_owner",
    )
    rows = look_up(
        rows,
        live_entities.select("identifier", "_has_owner", lit(True).alias("_is_live")),
        "identifier",
        "left",
    )
    reasons |= {"_is_live": "no_live_entity", "_has_owner": "no_live_owner"}
    if level == EVENT:
        return rows, reasons

    rows = with_exists_flag(rows, "pathological_status_id", codes, "_has_status")
    rows = with_exists_flag(rows, "specimen_type_id", codes, "_has_type")
    return rows, {
        **reasons,
        "_has_status": "no_pathological_status",
        "_has_type": "no_specimen_type",
    }

"""Steps that build histories from audit rows. All joins are inner joins and preserve duplicate audit rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from revtrail.functions.audit_names import with_output_names
from revtrail.model import SNAPSHOT_KEY
from revtrail.operators.timeline import Timeline, running_count
from revtrail.plans import histories, lookups
from revtrail.plans.histories import HISTORY_ORDER
from revtrail.plans.lookups import look_up
from revtrail.sources.tables import Source, open_tables


def full_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's full name as formatted in the reports, or null if the first or last name is null."""
    return lookups.get_user_names(open_tables(spark, source))


def attach_revision(
    spark: SparkSession, source: Source, audit_table: str = "requirement_aud"
) -> DataFrame:
    """Add the revision's author ID and timestamp to each audit row."""
    tables = open_tables(spark, source)
    return with_output_names(
        lookups.with_revision(tables[audit_table], tables, "inner")
    )


def attach_author(
    spark: SparkSession, source: Source, audit_table: str = "event_aud"
) -> DataFrame:
    """Add the revision's author ID, timestamp and author name to each audit row."""
    tables = open_tables(spark, source)
    return with_output_names(
        look_up(tables[audit_table], lookups.get_revisions_with_authors(tables), "rev")
    )


def attach_investigator(spark: SparkSession, source: Source) -> DataFrame:
    """Add the principal investigator's name to each protocol snapshot."""
    tables = open_tables(spark, source)
    return with_output_names(
        histories.with_investigator(tables["protocol_aud"], tables)
    )


def attach_event_context(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the current label, protocol and short title that each event snapshot is reported under."""
    tables = open_tables(spark, source)
    return look_up(
        tables["event_aud"].select(SNAPSHOT_KEY),
        lookups.get_event_owners(tables),
        "identifier",
    )


def attach_requirement_context(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the current parent, name, event and protocol that each requirement snapshot is reported under."""
    tables = open_tables(spark, source)
    return look_up(
        tables["requirement_aud"].select(SNAPSHOT_KEY),
        lookups.get_requirement_owners(tables),
        "identifier",
    )


def decode_values(spark: SparkSession, source: Source) -> DataFrame:
    """Add the decoded pathological status and specimen type to each requirement snapshot."""
    tables = open_tables(spark, source)
    return with_output_names(
        histories.with_decoded_values(tables["requirement_aud"], tables)
    )


def project_history(spark: SparkSession, source: Source) -> DataFrame:
    """Select the event history columns in order: current context, all audit columns, then author and timestamp."""
    return with_output_names(
        histories.event_history(open_tables(spark, source), in_runs=False).laid_out()
    )


def scope_by_protocol(
    spark: SparkSession, source: Source, protocol_ids: Sequence[int] | None = None
) -> DataFrame:
    """Filter the requirement history to ``protocol_ids`` (all live protocols by default)."""
    tables = open_tables(spark, source)
    scope = (
        tables["protocols"].select("identifier")
        if protocol_ids is None
        else protocol_ids
    )
    return with_output_names(
        histories.requirement_history(tables, protocols=scope, in_runs=False).laid_out()
    )


def scope_by_parent(
    spark: SparkSession, source: Source, parent_ids: Sequence[int] | None = None
) -> DataFrame:
    """Filter the requirement history to the direct children of ``parent_ids`` (all root requirements by default)."""
    tables = open_tables(spark, source)
    root_ids_df = (
        tables["requirements"]
        .where(col("parent_specimen_id").isNull())
        .select("identifier")
    )
    scope = root_ids_df if parent_ids is None else parent_ids
    history = histories.requirement_history(tables, parents=scope, in_runs=False)
    return with_output_names(history.laid_out())


def order_history(spark: SparkSession, source: Source) -> DataFrame:
    """Assign global row numbers to the deduplicated requirement history by timestamp, revision and requirement."""
    history = histories.requirement_history(open_tables(spark, source), in_runs=False)
    history_df = history.rows.select(*HISTORY_ORDER)
    timeline, history_df = Timeline.of_joined(
        history_df, [], HISTORY_ORDER, history.snapshots.sample
    )
    return timeline.with_running(history_df, {"row_no": running_count()})


def revision_times(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct revisions in the protocol history with their timestamps."""
    history = histories.protocol_history(open_tables(spark, source), in_runs=False)
    return history.rows.select("rev", "revtstmp").distinct()

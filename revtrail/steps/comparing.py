"""Steps that derive change records and creation records from snapshots and histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from revtrail.functions.audit_names import stored_name, with_output_names
from revtrail.functions.columns import column, columns, exclude_labels_with_terms
from revtrail.functions.values import Renderer, as_flag_text, as_text
from revtrail.model import SNAPSHOT_KEY, get_audited_fields
from revtrail.operators import changes
from revtrail.operators.timeline import before
from revtrail.plans import comparisons, histories, reports
from revtrail.plans.lookups import with_revision
from revtrail.plans.trails import build_revision_trail
from revtrail.sources.tables import Source, open_tables


def normalize_missing(
    spark: SparkSession, source: Source, audit_table: str = "requirement_aud"
) -> DataFrame:
    """Normalize an audit table for comparison by replacing empty strings and NaN with null."""
    audit_df = open_tables(spark, source)[audit_table]
    return with_output_names(changes.normalize_missing(audit_df, audit_df.columns))


def render_value(
    spark: SparkSession, source: Source, audit_table: str = "requirement_aud"
) -> DataFrame:
    """Format every audited field as the string that would appear in a report."""
    return _render_fields(open_tables(spark, source)[audit_table], as_text)


def recode_flags(
    spark: SparkSession, source: Source, audit_table: str = "protocol_aud"
) -> DataFrame:
    """Format every audited field as in the protocol report, recoding numeric 0 and 1 as False and True."""
    return _render_fields(open_tables(spark, source)[audit_table], as_flag_text)


def previous_in_entity(
    spark: SparkSession, source: Source, audit_table: str = "event_aud"
) -> DataFrame:
    """Return the entity's previous revision and field values for each distinct snapshot."""
    trail = build_revision_trail(open_tables(spark, source)[audit_table])
    previous_cols = [
        before(name).alias(f"previous_{stored_name(name)}")
        for name in ("rev", *trail.fields)
    ]
    return trail.compared().select(*SNAPSHOT_KEY, *previous_cols)


def previous_in_scope(spark: SparkSession, source: Source) -> DataFrame:
    """Return the key of each snapshot's predecessor in the event report, which may belong to a different event."""
    timeline, history_df = histories.event_history(open_tables(spark, source)).in_order(
        "cpid"
    )
    lagged_df = timeline.with_previous(history_df, SNAPSHOT_KEY)
    return lagged_df.select(
        "cpid",
        *SNAPSHOT_KEY,
        *(before(name).alias(f"previous_{name}") for name in SNAPSHOT_KEY),
    )


def rows_with_predecessor(spark: SparkSession, source: Source) -> DataFrame:
    """List the event history rows that the event report compares: all except each protocol's first row."""
    comparison = comparisons.compare_within_protocols(
        histories.event_history(open_tables(spark, source))
    )
    return comparison.successors().select("cpid", *SNAPSHOT_KEY, "revtstmp")


def value_changed(
    spark: SparkSession, source: Source, audit_table: str = "event_aud"
) -> DataFrame:
    """Flag whether each field changed since the entity's previous snapshot, excluding its first snapshot."""
    trail = build_revision_trail(open_tables(spark, source)[audit_table])
    change_flags = [changes.has_changed(name).alias(name) for name in trail.fields]
    return with_output_names(trail.successors().select(*SNAPSHOT_KEY, *change_flags))


def entity_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List all changes between consecutive history rows of each protocol, without applying skip terms."""
    history = histories.protocol_history(open_tables(spark, source))
    return reports.protocol_report(
        comparisons.compare_history(history, "identifier", skip_terms=())
    ).rows()


def sequence_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List all changes in each protocol's event history, without applying skip terms."""
    history = histories.event_history(open_tables(spark, source))
    return reports.event_report(
        comparisons.compare_within_protocols(history, skip_terms=())
    ).rows()


def exclude_by_substring(
    spark: SparkSession,
    source: Source,
    audit_table: str = "requirement_aud",
    skip_terms: Sequence[str] = comparisons.COMBINED_SKIP_TERMS,
) -> DataFrame:
    """List an audit table's changes, excluding columns whose names contain any of ``skip_terms``."""
    audit_df = open_tables(spark, source)[audit_table]
    included_cols = exclude_labels_with_terms(
        {name: stored_name(name) for name in audit_df.columns}, skip_terms
    )
    return build_revision_trail(audit_df, list(included_cols)).changes()


def attach_change_time(
    spark: SparkSession, source: Source, audit_table: str = "protocol_aud"
) -> DataFrame:
    """Add the revision's author ID and timestamp to each change, keeping changes with no matching revision."""
    tables = open_tables(spark, source)
    return with_revision(build_revision_trail(tables[audit_table]).changes(), tables)


def new_entities(spark: SparkSession, source: Source) -> DataFrame:
    """List the protocols that the protocol report treats as new: those with exactly one history row."""
    return _compare_protocols_unfiltered(spark, source).new_rows().select("identifier")


def single_revision_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the single history row of each new protocol."""
    comparison = _compare_protocols_unfiltered(spark, source)
    return with_output_names(
        comparison.new_rows().select(columns(comparison.history.labels))
    )


def exclude_system_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return each new protocol's history row without the system columns, which creation records exclude."""
    comparison = _compare_protocols_unfiltered(spark, source)
    included_cols = columns(
        field.name for field in comparisons.exclude_system_fields(comparison.fields)
    )
    return with_output_names(
        comparison.new_rows().select(col("identifier").alias("cp_id"), *included_cols)
    )


def populated_values(
    spark: SparkSession, source: Source, audit_table: str = "protocol_aud"
) -> DataFrame:
    """List the fields of each distinct snapshot that are neither null nor empty."""
    snapshots_df = open_tables(spark, source)[audit_table].dropDuplicates(SNAPSHOT_KEY)
    initial_values = changes.build_initial_value_array(
        snapshots_df, get_audited_fields(snapshots_df)
    )
    return changes.explode_struct_array(
        snapshots_df, initial_values, SNAPSHOT_KEY
    ).drop("old_value")


def union_creations(spark: SparkSession, source: Source) -> DataFrame:
    """Union protocol changes and creation records, without applying skip terms or recoding flags."""
    return reports.protocol_report(_compare_protocols_unfiltered(spark, source)).rows()


def _compare_protocols_unfiltered(
    spark: SparkSession, source: Source
) -> comparisons.Comparison:
    history = histories.protocol_history(open_tables(spark, source))
    return comparisons.compare_protocols(history, skip_terms=(), recode_flags=False)


def _render_fields(audit_df: DataFrame, render: Renderer) -> DataFrame:
    formatted_cols = [
        render(column(name), audit_df.schema[name].dataType).alias(name)
        for name in get_audited_fields(audit_df)
    ]
    return with_output_names(audit_df.select(*SNAPSHOT_KEY, *formatted_cols))

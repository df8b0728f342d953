"""Field-level change logs. Unlike the reports, they only compare snapshots of the same entity and include all fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from revtrail.functions.audit_names import stored_name, with_output_names
from revtrail.functions.columns import column, columns, matched_term
from revtrail.functions.times import TimestampLike, timestamp_literal
from revtrail.functions.values import as_short_text, as_text
from revtrail.model import (
    BY_TIME,
    PROTOCOL,
    SNAPSHOT_KEY,
    Level,
    get_audited_fields,
    is_deletion,
)
from revtrail.operators.changes import (
    CHANGE_COLUMNS,
    build_change_array,
    changed_fields,
    count_changed,
    has_changed,
    normalize_missing,
    compute_table_changes,
    explode_struct_array,
    build_initial_value_array,
)
from revtrail.operators.combine import get_latest_rows, union_by_name
from revtrail.operators.replay import replay_changes
from revtrail.operators.stretches import END, START, overlap_join
from revtrail.operators.timeline import HAS_PREVIOUS, Timeline
from revtrail.plans import lookups
from revtrail.plans.comparisons import PROTOCOL_SKIP_TERMS
from revtrail.plans.lookups import look_up, with_revision
from revtrail.plans.membership import build_membership_intervals
from revtrail.plans.scopes import filter_to_scope
from revtrail.plans.trails import Trail, union_per_level, build_revision_trail
from revtrail.sources.tables import Source, Tables, open_tables
from revtrail.sources.workspace import (
    is_small,
    resolve_output_folder,
    create_output_writer,
    stage,
    write_table,
)

JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Skew thresholds: entities with at most this many membership intervals and snapshots use a plain join and filter.
FEW_STAYS = 16
FEW_SNAPSHOTS = 10_000


def any_table_changes(
    spark: SparkSession,
    source: Source,
    table: str = "orders",
    keys: Sequence[str] = ("o_custkey",),
    order: Sequence[str] = ("o_orderdate", "o_orderkey"),
) -> DataFrame:
    """Diff each entity's consecutive rows in any table, such as a customer's orders.

    The last ``order`` column identifies the newer row. All other non-key columns are compared.
    """
    return compute_table_changes(
        with_output_names(open_tables(spark, source)[table]),
        keys,
        order,
        render=as_short_text,
    )


def full_change_log(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a change log covering every revision at all three levels, including creations and deletions.

    All fields are treated as null before creation and after deletion, so each old value equals the field's previous
    new value.
    """
    tables = open_tables(spark, source)
    log_df = _to_change_log(
        union_per_level(tables, lambda _, audit_df: _build_edits(audit_df)), tables
    )
    return write_table(
        log_df, f"{resolve_output_folder(spark, output, 'full_change_log')}/log"
    )


def protocol_change_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    protocol_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Write the full change log, attributing each change to the protocol its entity belonged to at the time.

    The reports attribute an entity's entire history to its current protocol and omit it once the entity is deleted.
    Here, a change is attributed to the entity's protocol both immediately before and immediately after it. A move
    therefore appears under both protocols, and a deletion under the one it was deleted from. Changes made while the
    entity belonged to no protocol are excluded.
    """
    tables = open_tables(spark, source)
    intervals_by_level = build_membership_intervals(tables)

    def build_level_edits(level: Level, audit_df: DataFrame) -> DataFrame:
        if level == PROTOCOL:
            return _build_edits(
                filter_to_scope(audit_df, "identifier", protocol_ids)
            ).withColumn("cp_id", col("identifier"))
        intervals_df = stage(
            filter_to_scope(intervals_by_level[level], "cp_id", protocol_ids)
        )
        audit_df = (
            audit_df
            if protocol_ids is None
            else stage(
                filter_to_scope(
                    audit_df, "identifier", intervals_df.select("identifier")
                )
            )
        )
        return _join_edits_to_intervals(audit_df, intervals_df)

    log_df = _to_change_log(union_per_level(tables, build_level_edits), tables, "cp_id")
    return write_table(
        log_df, f"{resolve_output_folder(spark, output, 'protocol_change_log')}/log"
    )


def creation_records(
    spark: SparkSession, source: Source, skip_terms: Sequence[str] = PROTOCOL_SKIP_TERMS
) -> DataFrame:
    """List the field values of protocols, events and requirements that have exactly one revision."""
    tables = open_tables(spark, source)

    def get_initial_values(_: Level, audit_df: DataFrame) -> DataFrame:
        rev_ranges_df = audit_df.groupBy("identifier").agg(
            F.min("rev").alias("rev"), F.max("rev").alias("last_rev")
        )
        single_rev_df = rev_ranges_df.where(col("rev") == col("last_rev"))
        snapshots_df = audit_df.join(
            single_rev_df, SNAPSHOT_KEY, "left_semi"
        ).dropDuplicates(SNAPSHOT_KEY)
        fields = [
            name
            for name in audit_df.columns
            if name not in SNAPSHOT_KEY and not matched_term(name, skip_terms)
        ]
        return snapshots_df.select(
            "identifier",
            "rev",
            build_initial_value_array(snapshots_df, fields).alias("slots"),
        )

    new_entities_df = with_revision(union_per_level(tables, get_initial_values), tables)
    return explode_struct_array(new_entities_df, col("slots"), ["*"]).select(
        "entity_type",
        "identifier",
        "rev",
        "column_name",
        "new_value",
        "user_id",
        "revtstmp",
    )


def changes_in_period(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = "2024-01-01",
    end: TimestampLike = "2024-07-01",
) -> DataFrame:
    """Report requirement changes from ``start`` (inclusive) to ``end`` (exclusive).

    The first change in the period takes its old value from an earlier snapshot. Each requirement's earlier snapshots are
    reduced map-side to a single baseline, so only the period itself is sorted and compared.
    """
    tables = open_tables(spark, source)
    audit_df = tables["requirement_aud"]
    fields = get_audited_fields(audit_df)
    is_before_start = col("revtstmp") < timestamp_literal(start)
    revisions_df = lookups.get_timestamped_revisions(tables).where(
        col("revtstmp") < timestamp_literal(end)
    )
    # A requirement's earlier snapshots share one deduplication key, while each snapshot in the period has its own.
    keyed_df = look_up(audit_df, revisions_df, "rev").withColumn(
        "slot", when(~is_before_start, col("rev"))
    )
    snapshots_df = stage(
        normalize_missing(
            get_latest_rows(keyed_df, ["identifier", "slot"], BY_TIME), fields
        )
    )
    trail = Trail(
        snapshots_df, fields, Timeline.of(snapshots_df, ["identifier"], BY_TIME)
    )
    return trail.changes("user_id", "revtstmp").select(
        "identifier", "rev", *CHANGE_COLUMNS, "user_id", "revtstmp"
    )


def change_documents(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one JSON line per event edit, with its changed fields in a nested array sorted by name."""
    tables = open_tables(spark, source)
    trail = build_revision_trail(tables["event_aud"])
    edits_df = trail.successors().where(count_changed(trail.fields) > 0)
    changes = array_compact(
        build_change_array(edits_df, sorted(trail.fields, key=stored_name))
    )
    documents_df = with_revision(
        edits_df.select("identifier", "rev", changes.alias("changes")), tables
    )
    documents_df = stage(
        documents_df.select("identifier", "rev", "user_id", "revtstmp", "changes")
    )
    path = f"{resolve_output_folder(spark, output, 'change_documents')}/documents"
    create_output_writer(documents_df, path).options(
        ignoreNullFields=False, timestampNTZFormat=JSON_TIME_FORMAT
    ).json(path)
    return documents_df


def replay_change_log(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the event change log and rebuild the snapshots from it alone, to show that the log can replace them."""
    audit_df = open_tables(spark, source)["event_aud"]
    trail = build_revision_trail(audit_df)
    changes_df = changed_fields(trail.compared(), trail.fields, SNAPSHOT_KEY).drop(
        "old_value"
    )
    log_df = write_table(
        changes_df, f"{resolve_output_folder(spark, output, 'replay_change_log')}/log"
    )
    return with_output_names(
        replay_changes(
            log_df,
            ["identifier"],
            ["rev"],
            audit_df.select(columns(trail.fields)).schema,
        )
    )


def field_last_change(spark: SparkSession, source: Source) -> DataFrame:
    """Report the current value, change count and last author of each field of every non-deleted requirement."""
    tables = open_tables(spark, source)
    trail = build_revision_trail(tables["requirement_aud"])
    agg_exprs, field_structs = [], []
    for index, name in enumerate(trail.fields):
        change_rev = when(col(HAS_PREVIOUS) & has_changed(name), col("rev"))
        agg_exprs += [
            count(change_rev).alias(f"_count_{index}"),
            F.max(change_rev).alias(f"_rev_{index}"),
        ]
        field_structs.append(
            struct(
                lit(stored_name(name)).alias("column_name"),
                as_text(
                    col("_last")[name], trail.snapshots.schema[name].dataType
                ).alias("current_value"),
                col(f"_count_{index}").alias("change_count"),
                coalesce(f"_rev_{index}", "_first_rev").alias("rev"),
            )
        )
    state = when(~is_deletion(), struct([column(name) for name in trail.fields]))
    requirements_df = (
        trail.compared()
        .groupBy("identifier")
        .agg(
            max_by(state, "rev").alias("_last"),
            F.min("rev").alias("_first_rev"),
            *agg_exprs,
        )
        .where(col("_last").isNotNull())
    )
    return with_revision(
        explode_struct_array(requirements_df, array(field_structs), ["identifier"]),
        tables,
    )


def _build_edits(audit_df: DataFrame) -> DataFrame:
    """Return one row per distinct snapshot, with its ``change_kind`` and an array of its changes in ``slots``."""
    change_kind = (
        when(is_deletion(), "delete")
        .when(col(HAS_PREVIOUS), "update")
        .otherwise("create")
    )
    trail = build_revision_trail(audit_df).with_empty_deletions()
    compared_df = trail.compared()
    changes = build_change_array(compared_df, trail.fields)
    return compared_df.select(
        "identifier", "rev", change_kind.alias("change_kind"), changes.alias("slots")
    )


def _join_edits_to_intervals(audit_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Join each edit to its entity's membership intervals that are active immediately before or after it.

    Most entities have few intervals and are joined in the task that computed their edits, avoiding another shuffle.
    Skewed entities with many intervals or snapshots use the overlap join, which avoids a per-entity Cartesian product
    and spreads each entity across tasks.
    """
    thresholds = ((intervals_df, FEW_STAYS), (audit_df, FEW_SNAPSHOTS))
    over_limit_dfs = (
        df.groupBy("identifier").count().where(col("count") > limit)
        for df, limit in thresholds
    )
    skewed_ids_df = stage(union_by_name(over_limit_dfs).select("identifier").distinct())
    rev = col("rev")
    non_skewed_df = _build_edits(
        audit_df.join(skewed_ids_df, "identifier", "left_anti")
    ).join(intervals_df, "identifier")
    matched_df = non_skewed_df.where(
        (col(START) <= rev) & (col(END).isNull() | (col(END) >= rev))
    ).drop(START, END)
    if skewed_ids_df.isEmpty():
        return matched_df
    skewed_df, intervals_df = (
        stage(filter_to_scope(df, "identifier", skewed_ids_df))
        for df in (audit_df, intervals_df)
    )
    rev_ranges_df = skewed_df.select(
        *SNAPSHOT_KEY, (rev - 1).alias(START), (rev + 1).alias(END)
    )
    return union_by_name(
        [
            matched_df,
            _build_edits(skewed_df).join(
                overlap_join(rev_ranges_df, intervals_df, "identifier").drop(
                    START, END
                ),
                SNAPSHOT_KEY,
            ),
        ]
    )


def _to_change_log(
    edits_df: DataFrame, tables: Tables, *leading_cols: str
) -> DataFrame:
    if is_small(user_names_df := lookups.get_user_names(tables)):
        enriched_df = look_up(
            with_revision(edits_df, tables), broadcast(user_names_df), "user_id", "left"
        )
    else:
        enriched_df = look_up(
            edits_df, lookups.get_revisions_with_authors(tables, "left"), "rev", "left"
        )
    return explode_struct_array(enriched_df, col("slots"), ["*"]).select(
        *leading_cols,
        "entity_type",
        "identifier",
        "rev",
        "change_kind",
        *CHANGE_COLUMNS,
        "user_id",
        "user_name",
        "revtstmp",
    )

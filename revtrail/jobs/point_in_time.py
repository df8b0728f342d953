"""Point-in-time queries over the audit trail. Snapshots without a timestamp are excluded unless noted otherwise."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    make_ym_interval,
    max_by,
    sequence,
    struct,
    when,
)

from revtrail.functions.audit_names import with_output_names
from revtrail.functions.columns import columns
from revtrail.functions.times import (
    TimestampLike,
    as_datetime,
    timestamp_literal,
    month_start,
)
from revtrail.model import (
    BY_TIME,
    EVENT,
    PROTOCOL,
    REQUIREMENT,
    Level,
    get_audited_fields,
    is_deletion,
)
from revtrail.operators.as_of import as_of_join
from revtrail.operators.changes import (
    changed_fields,
    count_changed,
    has_changed,
    normalize_missing,
)
from revtrail.operators.combine import (
    join_group_aggregate,
    get_latest_rows,
    union_by_name,
)
from revtrail.operators.stretches import END, START
from revtrail.operators.timeline import (
    HAS_PREVIOUS,
    Timeline,
    after,
    before,
    previous_column_name,
    running_count,
)
from revtrail.plans import lookups
from revtrail.plans.lookups import look_up
from revtrail.plans.membership import build_membership_intervals
from revtrail.plans.trails import (
    ENTITY_KEY,
    union_all_snapshots,
    get_states_before,
    build_time_trail,
)
from revtrail.sources.tables import Source, open_tables
from revtrail.sources.workspace import resolve_output_folder, stage, write_table


def requirement_versions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of requirement versions and their validity periods, for point-in-time lookups.

    A no-op save does not create a version. A deletion closes the current version without opening a new one.
    """
    tables = open_tables(spark, source)
    trail = build_time_trail(
        tables["requirement_aud"], lookups.get_timestamped_revisions(tables)
    )
    snapshots = trail.snapshots.withColumn("deleted", is_deletion())
    with_previous = trail.timeline.with_previous(snapshots, [*trail.fields, "deleted"])
    is_boundary = (
        col("deleted")
        | ~col(HAS_PREVIOUS)
        | before("deleted")
        | (count_changed(trail.fields) > 0)
    )
    boundaries = with_previous.where(is_boundary).select(
        "identifier", *BY_TIME, "deleted", *columns(trail.fields)
    )
    versions = _build_periods(boundaries, trail.timeline, ~col("deleted")).select(
        "identifier",
        col("period_no").alias("version_no"),
        "rev",
        col("revtstmp").alias("valid_from"),
        col("end_time").alias("valid_to"),
        col("end_time").isNull().alias("is_current"),
        *columns(trail.fields),
    )
    return write_table(
        with_output_names(versions),
        f"{resolve_output_folder(spark, output, 'requirement_versions')}/versions",
    )


def investigator_tenures(spark: SparkSession, source: Source) -> DataFrame:
    """List each protocol's principal investigators with start and end times and the user who recorded the change."""
    tables = open_tables(spark, source)
    investigator_column = "principal_investigator_id"
    trail = build_time_trail(
        tables["protocol_aud"],
        lookups.get_timestamped_revisions(tables),
        [investigator_column],
    )
    investigator_changes = (
        trail.with_empty_deletions().compared().where(has_changed(investigator_column))
    )
    tenures = _build_periods(
        investigator_changes, trail.timeline, col(investigator_column).isNotNull()
    )
    user_names = lookups.get_user_names(
        tables, investigator_column, "investigator_name"
    )
    return look_up(tenures, user_names, investigator_column, "left").select(
        col("identifier").alias("cp_id"),
        col("period_no").alias("tenure_no"),
        investigator_column,
        "investigator_name",
        col("revtstmp").alias("start_time"),
        "end_time",
        col("user_id").alias("recorded_by"),
    )


def protocol_design_as_of(
    spark: SparkSession, source: Source, at: TimestampLike = "2024-01-01"
) -> DataFrame:
    """Reconstruct every requirement with its event and protocol as of ``at`` (exclusive)."""
    tables = open_tables(spark, source)
    requirement_fields = [
        "parent_specimen_id",
        "spec_req_label",
        "specimen_type_id",
        "quantity",
        "storage_type",
    ]

    def get_states(level: Level, *fields: str, **aliases: str) -> DataFrame:
        aliased_fields = [
            name for name in aliases.values() if name not in ("identifier", "rev")
        ]
        states = get_states_before(tables, level, at, [*fields, *aliased_fields])
        return states.select(
            *(col(name).alias(alias) for alias, name in aliases.items()), *fields
        )

    requirements = get_states(
        REQUIREMENT,
        *requirement_fields,
        sr_id="identifier",
        sr_rev="rev",
        cpe_id="collection_protocol_event_id",
    )
    events = get_states(
        EVENT,
        "collection_point_label",
        "event_point",
        cpe_id="identifier",
        cp_id="collection_protocol_id",
    )
    protocols = get_states(
        PROTOCOL, "short_title", cp_id="identifier", protocol_status="activity_status"
    )
    design = look_up(
        requirements,
        join_group_aggregate(events, protocols, ["cp_id"]),
        "cpe_id",
        "left",
    )
    return design.select(
        "sr_id",
        "sr_rev",
        *requirement_fields,
        "cpe_id",
        "collection_point_label",
        "event_point",
        "cp_id",
        "short_title",
        "protocol_status",
    )


def net_changes_between_dates(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = "2023-01-01",
    end: TimestampLike = "2024-01-01",
) -> DataFrame:
    """Return each requirement's net changes from ``start`` to ``end``, excluding edits reverted in between."""
    tables = open_tables(spark, source)
    audit = tables["requirement_aud"]
    fields = get_audited_fields(audit)
    revisions = lookups.get_timestamped_revisions(tables).where(
        col("revtstmp") < greatest(timestamp_literal(start), timestamp_literal(end))
    )
    state = when(~is_deletion(), struct(columns(fields)))

    def get_state_before(at: TimestampLike) -> Column:
        return max_by(
            state, when(col("revtstmp") < timestamp_literal(at), struct(*BY_TIME))
        )

    snapshots = look_up(normalize_missing(audit, fields), revisions, "rev")
    states = snapshots.groupBy("identifier").agg(
        get_state_before(start).alias("_old"), get_state_before(end).alias("_new")
    )
    old, new = col("_old"), col("_new")
    comparison = states.select(
        "identifier",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("modified")
        .alias("change_kind"),
        *(old[name].alias(previous_column_name(name)) for name in fields),
        *(new[name].alias(name) for name in fields),
    )
    return changed_fields(comparison, fields, ["identifier", "change_kind"])


def context_at_revision(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each requirement snapshot with the event label and protocol title as of its revision.

    The as-of joins use commit order, so snapshots without a timestamp are included.
    """
    tables = open_tables(spark, source)
    snapshots = tables["requirement_aud"].select(
        "identifier", "rev", col("collection_protocol_event_id").alias("cpe_id")
    )
    events = tables["event_aud"].select(
        col("identifier").alias("cpe_id"),
        "rev",
        col("rev").alias("event_rev"),
        col("collection_point_label").alias("label_then"),
        col("collection_protocol_id").alias("cp_id"),
    )
    protocols = tables["protocol_aud"].select(
        col("identifier").alias("cp_id"), "rev", col("short_title").alias("title_then")
    )
    live = tables["protocol_events"].select(
        col("identifier").alias("cpe_id"),
        col("collection_point_label").alias("label_now"),
    )
    with_event = stage(
        look_up(
            as_of_join(snapshots, events, "cpe_id", "rev", ["identifier"]),
            live,
            "cpe_id",
            "left",
        )
    )
    return as_of_join(with_event, protocols, "cp_id", "rev", ["identifier"]).select(
        "identifier",
        "rev",
        "cpe_id",
        "event_rev",
        "label_then",
        "label_now",
        "cp_id",
        "title_then",
    )


def protocol_membership(spark: SparkSession, source: Source) -> DataFrame:
    """List every event and requirement that ever belonged to each protocol, with its revision intervals.

    The reports use the live tables, so they omit moved or deleted entities. This job uses the snapshots, and a
    requirement inherits its event's protocol changes without a new snapshot. Each row is a maximal contiguous
    interval ``[from_rev, to_rev)``, along with the entity's current protocol from the live tables.
    """
    tables = open_tables(spark, source)
    live_owners = {
        EVENT: tables["protocol_events"].select(
            "identifier", col("collection_protocol_id").alias("live_cp_id")
        ),
        REQUIREMENT: lookups.get_requirement_owners(tables).select(
            "identifier", col("cpid").alias("live_cp_id")
        ),
    }
    memberships = union_by_name(
        look_up(intervals, live_owners[level], "identifier", "left").withColumn(
            "entity_type", lit(level.name)
        )
        for level, intervals in build_membership_intervals(tables).items()
    )
    revision_bounds = col(START).alias("from_rev"), col(END).alias("to_rev")
    return memberships.select("cp_id", *ENTITY_KEY, *revision_bounds, "live_cp_id")


def month_end_counts(
    spark: SparkSession,
    source: Source,
    first_month: TimestampLike = "2022-01-01",
    last_month: TimestampLike = "2024-12-01",
) -> DataFrame:
    """Count the protocols, events and requirements in each status at the end of every month.

    Counts are pre-aggregated by status and month range before being exploded into months, which avoids
    generating a row for every entity in every month.
    """
    tables = open_tables(spark, source)
    start_month = lit(_month_start(first_month))
    end_month = lit(_month_start(last_month))
    revision_month = month_start(col("revtstmp"))
    revisions = lookups.get_timestamped_revisions(tables).withColumn(
        "since", greatest(revision_month, start_month)
    )
    snapshots = look_up(
        union_all_snapshots(tables, "revtype", "activity_status"),
        revisions.where(col("since") <= end_month).drop("user_id"),
        "rev",
    )
    # With one row per entity and month, each window partition is bounded by the number of months.
    next_month = lead("since").over(Window.partitionBy(ENTITY_KEY).orderBy("since"))
    range_counts = (
        get_latest_rows(snapshots, [*ENTITY_KEY, "since"], BY_TIME)
        .withColumn("until", coalesce(add_months(next_month, -1), end_month))
        .where(~is_deletion())
        .groupBy("entity_type", "activity_status", "since", "until")
        .count()
    )
    months = explode(sequence("since", "until", make_ym_interval(months=lit(1))))
    return (
        range_counts.withColumn("month_start", months)
        .groupBy("month_start", "entity_type", "activity_status")
        .agg(F.sum("count").alias("entity_count"))
    )


def _build_periods(
    boundaries: DataFrame, timeline: Timeline, starts_period: Column
) -> DataFrame:
    """Return the rows that start a period, adding ``period_no`` and the next boundary's timestamp as ``end_time``."""
    boundaries = timeline.with_neighbours(
        timeline.for_next_pass(boundaries), following=["revtstmp"]
    )
    periods = boundaries.where(starts_period).withColumn("end_time", after("revtstmp"))
    return timeline.with_running(
        periods, {"period_no": running_count()}, has_copies=False
    )


def _month_start(month: TimestampLike) -> date:
    return as_datetime(month).date().replace(day=1)

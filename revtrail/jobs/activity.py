"""User activity metrics: who saved what, how often and when."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    day,
    desc,
    lit,
    make_dt_interval,
    struct,
    when,
)

from revtrail.functions.times import month_start
from revtrail.model import BY_TIME, CREATION, LEVELS, Level, is_deletion, is_edit
from revtrail.operators.changes import count_changed, explode_struct_array
from revtrail.operators.combine import (
    get_top_n_per_group,
    join_group_aggregate,
    union_by_name,
)
from revtrail.operators.components import connected_components
from revtrail.operators.timeline import HAS_PREVIOUS, Timeline, before, running_count
from revtrail.plans import lookups
from revtrail.plans.lookups import look_up, with_revision
from revtrail.plans.trails import (
    ENTITY_KEY,
    union_all_snapshots,
    union_per_level,
    build_revision_trail,
)
from revtrail.sources.tables import Source, open_tables
from revtrail.sources.workspace import stage

LEVEL_COUNTS = [f"{level.name}_count" for level in LEVELS]


def revision_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each entity's revision count, author count and time range. An entity with one revision is new."""
    tables = open_tables(spark, source)
    return (
        with_revision(union_all_snapshots(tables).distinct(), tables)
        .groupBy(ENTITY_KEY)
        .agg(
            count("*").alias("revision_count"),
            (count("*") == 1).alias("is_new"),
            count_distinct("user_id").alias("author_count"),
            F.min("revtstmp").alias("first_time"),
            F.max("revtstmp").alias("last_time"),
        )
    )


def revision_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the entities affected by each revision, including revisions that appear only in an audit table."""
    tables = open_tables(spark, source)
    counts_df = (
        union_all_snapshots(tables, "revtype")
        .distinct()
        .groupBy("rev")
        .agg(
            *_counts_per_level(),
            count_if(col("revtype") == CREATION).alias("creation_count"),
            count_if(is_deletion()).alias("deletion_count"),
        )
    )
    revisions_df = lookups.revisions(tables).select(
        "rev", lit(True).alias("is_logged"), "user_id", "revtstmp"
    )
    return revisions_df.join(counts_df, "rev", "full").fillna(
        {"is_logged": False, **dict.fromkeys(counts_df.columns[1:], 0)}
    )


def user_monthly_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Report each author's revisions, active days and entities touched per month, for access reviews."""
    tables = open_tables(spark, source)
    group_keys = ["user_id", "month_start"]
    revisions_df = lookups.get_revisions_with_time_and_user(tables).withColumn(
        "month_start", month_start(col("revtstmp"))
    )
    counts_df = revisions_df.groupBy(group_keys).agg(
        count("*").alias("revision_count"),
        count_distinct(day("revtstmp")).alias("active_days"),
    )
    entities_df = (
        look_up(union_all_snapshots(tables), revisions_df, "rev")
        .select(*group_keys, *ENTITY_KEY)
        .distinct()
    )
    activity_df = counts_df.join(
        entities_df.groupBy(group_keys).agg(*_counts_per_level()), group_keys, "left"
    )
    enriched_df = look_up(
        activity_df.fillna(0, LEVEL_COUNTS),
        lookups.get_user_names(tables),
        "user_id",
        "left",
    )
    return enriched_df.select(
        *group_keys, "user_name", "revision_count", "active_days", *LEVEL_COUNTS
    )


def editing_sessions(
    spark: SparkSession, source: Source, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each author's revisions. Inactivity longer than ``gap_minutes`` starts a new session."""
    tables = open_tables(spark, source)
    session_keys = ["user_id", "session_no"]
    revisions_df = lookups.get_revisions_with_time_and_user(tables)
    timeline = Timeline.of(revisions_df, ["user_id"], BY_TIME)
    idle_time = col("revtstmp") - before("revtstmp")
    is_session_start = ~col(HAS_PREVIOUS) | (
        idle_time > make_dt_interval(mins=lit(gap_minutes))
    )
    lagged_df = timeline.for_next_pass(
        timeline.with_previous(revisions_df, ["revtstmp"])
    )
    sessionized_df = timeline.with_running(
        lagged_df, {"session_no": running_count(is_session_start)}, has_copies=False
    )
    sessionized_df = stage(sessionized_df.select(*session_keys, "rev", "revtstmp"))
    sessions_df = sessionized_df.groupBy(session_keys).agg(
        F.min("revtstmp").alias("start_time"),
        F.max("revtstmp").alias("end_time"),
        count("*").alias("revision_count"),
    )
    requirement_counts_df = (
        look_up(
            tables["requirement_aud"].select("identifier", "rev"), sessionized_df, "rev"
        )
        .groupBy(session_keys)
        .agg(count_distinct("identifier").alias("requirement_count"))
    )
    return sessions_df.join(requirement_counts_df, session_keys, "left").fillna(
        0, "requirement_count"
    )


def unchanged_saves(spark: SparkSession, source: Source) -> DataFrame:
    """Count no-op saves, which only bloat the audit tables, per entity type and author."""
    tables = open_tables(spark, source)

    def flag_unchanged_saves(_: Level, audit_df: DataFrame) -> DataFrame:
        trail = build_revision_trail(audit_df)
        return (
            trail.successors()
            .where(is_edit())
            .select("rev", (count_changed(trail.fields) == 0).alias("unchanged"))
        )

    return (
        with_revision(union_per_level(tables, flag_unchanged_saves), tables)
        .groupBy("entity_type", "user_id")
        .agg(
            count("*").alias("save_count"),
            count_if("unchanged").alias("unchanged_count"),
        )
        .withColumn("unchanged_share", col("unchanged_count") / col("save_count"))
    )


def change_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up changes to live requirements by event, by protocol and overall.

    Requirements, revisions and authors are deduplicated per event before the rollup. Otherwise, three distinct
    counts over three grains would expand every edit into twelve rows.
    """
    tables = open_tables(spark, source)
    trail = build_revision_trail(tables["requirement_aud"])
    edits_df = trail.successors().select(
        "identifier", "rev", count_changed(trail.fields).alias("changes")
    )
    owners_df = lookups.get_requirement_owners(tables).select(
        "identifier", col("cpid").alias("cp_id"), col("cpeid").alias("cpe_id")
    )
    edits_df = with_revision(
        look_up(edits_df.where(col("changes") > 0), owners_df.dropna(), "identifier"),
        tables,
    )

    distinct_cols = {
        "requirement_count": "identifier",
        "revision_count": "rev",
        "author_count": "user_id",
    }
    member_structs = [
        struct(lit(index).alias("kind"), col(name).cast("long").alias("member"))
        for index, name in enumerate(distinct_cols.values())
    ]
    member_keys = ["kind", "member"]
    members_df = (
        explode_struct_array(
            edits_df, array(member_structs), ["cp_id", "cpe_id", "changes"]
        )
        .groupBy(*member_keys, "cp_id", "cpe_id")
        .agg(F.sum("changes").alias("changes"))
        .groupingSets(
            [[*member_keys, "cp_id", "cpe_id"], [*member_keys, "cp_id"], member_keys],
            *member_keys,
            "cp_id",
            "cpe_id",
        )
        .agg(F.sum("changes").alias("changes"))
    )
    # Guarantee a grand total row even when there are no changes.
    placeholder_df = spark.range(1).select(
        lit(0).alias("kind"), lit(0).alias("changes")
    )
    kind = col("kind")
    totals_df = (
        union_by_name([members_df, placeholder_df])
        .groupBy("cp_id", "cpe_id")
        .agg(
            F.sum(when(kind == 0, col("changes"))).alias("change_count"),
            *(
                count(when(kind == index, col("member"))).alias(name)
                for index, name in enumerate(distinct_cols)
            ),
        )
    )
    grain = (
        when(col("cp_id").isNull(), "total")
        .when(col("cpe_id").isNull(), "protocol")
        .otherwise("event")
    )
    return totals_df.select(grain.alias("grain"), "*")


def most_edited_requirements(
    spark: SparkSession, source: Source, top: int = 3
) -> DataFrame:
    """Rank each protocol's most frequently edited live requirements, with their share of its edits."""
    tables = open_tables(spark, source)
    edits_df = tables["requirement_aud"].where(is_edit())
    counts_df = edits_df.groupBy("identifier").agg(
        count_distinct("rev").alias("edit_count")
    )
    counts_df = look_up(
        counts_df,
        lookups.get_requirement_owners(tables).dropna(subset="cpid"),
        "identifier",
    )
    top_n_df = get_top_n_per_group(
        counts_df, ["cpid"], [desc("edit_count"), col("identifier")], top, "rank_no"
    )
    totals_df = counts_df.groupBy("cpid").agg(
        F.sum("edit_count").alias("protocol_edits")
    )
    return top_n_df.join(totals_df, "cpid").select(
        col("cpid").alias("cp_id"),
        "rank_no",
        col("identifier").alias("sr_id"),
        "sr_name",
        "edit_count",
        (col("edit_count") / col("protocol_edits")).alias("edit_share"),
    )


def editor_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group users into connected components by the protocols they saved, to scope access reviews.

    Each protocol's editors are linked only to the one with the lowest user ID. This yields the same components as
    linking all pairs.
    """
    tables = open_tables(spark, source)
    saves_df = look_up(
        tables["protocol_aud"].select("identifier", "rev"),
        lookups.get_revisions_with_authors(tables),
        "rev",
    )
    edges_df = stage(saves_df.select("identifier", "user_id").distinct())
    first_editors_df = edges_df.groupBy("identifier").agg(
        F.min("user_id").alias("first_editor")
    )
    edges_df = stage(
        join_group_aggregate(edges_df, first_editors_df, ["identifier"], "inner")
    )
    components_df = connected_components(
        edges_df.select("user_id", "first_editor")
    ).toDF("user_id", "group_id")
    protocol_count = count_if(col("user_id") == col("first_editor"))
    users_df = (
        edges_df.groupBy("user_id")
        .agg(protocol_count.alias("protocols"))
        .join(components_df, "user_id")
    )
    sizes_df = users_df.groupBy("group_id").agg(
        count("*").alias("user_count"), F.sum("protocols").alias("protocol_count")
    )
    return join_group_aggregate(components_df, sizes_df, ["group_id"], "inner")


def _counts_per_level() -> list[Column]:
    return [
        count_if(col("entity_type") == level.name).alias(name)
        for level, name in zip(LEVELS, LEVEL_COUNTS)
    ]

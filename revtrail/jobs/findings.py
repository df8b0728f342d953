"""Jobs that flag edits for audit review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_dt_interval,
    when,
    xxhash64,
    year,
)

from revtrail.functions.times import seconds_between
from revtrail.functions.values import empty_as_null
from revtrail.functions.words import word_difference
from revtrail.model import BY_REVISION, EVENT, PROTOCOL, REQUIREMENT, Level, is_deletion
from revtrail.operators.as_of import as_of_join
from revtrail.operators.combine import (
    get_top_n_per_group,
    join_group_aggregate,
    union_by_name,
)
from revtrail.operators.timeline import Timeline, before, running_last_non_null
from revtrail.plans import lookups
from revtrail.plans.lookups import look_up, with_revision
from revtrail.plans.trails import (
    ENTITY_KEY,
    union_all_snapshots,
    union_per_level,
    build_revision_trail,
    build_time_trail,
)
from revtrail.sources.tables import Source, open_tables
from revtrail.sources.workspace import stage

CLOSED_STATUS = "Closed"

# The live table and foreign key column that directly reference each level's entities.
DEPENDENTS = {
    PROTOCOL: ("protocol_events", "collection_protocol_id"),
    EVENT: ("requirements", "collection_protocol_event_id"),
    REQUIREMENT: ("requirements", "parent_specimen_id"),
}


def changes_after_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Find events and requirements that were saved while their protocol was closed.

    Saves in the revision that closes the protocol are not flagged.
    """
    tables = open_tables(spark, source)
    statuses = tables["protocol_aud"].select(
        col("identifier").alias("cp_id"),
        "rev",
        col("rev").alias("protocol_rev"),
        col("activity_status").eqNullSafe(CLOSED_STATUS).alias("is_closed"),
    )
    ever_closed_ids = statuses.where("is_closed").select("cp_id").distinct()

    def get_candidates(
        level: Level, owners: DataFrame, protocol_column: str
    ) -> DataFrame:
        owners = owners.select("identifier", col(protocol_column).alias("cp_id"))
        snapshots = tables[level.audit_table].select(
            lit(level.name).alias("entity_type"), "identifier", "rev"
        )
        return look_up(
            snapshots,
            join_group_aggregate(owners, ever_closed_ids, ["cp_id"], "left_semi"),
            "identifier",
        )

    event_candidates = get_candidates(
        EVENT, tables["protocol_events"], "collection_protocol_id"
    )
    candidates = stage(
        event_candidates.union(
            get_candidates(REQUIREMENT, lookups.get_requirement_owners(tables), "cpid")
        )
    )
    flagged = as_of_join(
        candidates, statuses, "cp_id", "rev", ENTITY_KEY, strictly_before=True
    ).where("is_closed")
    return with_revision(
        flagged.select(*ENTITY_KEY, "rev", "cp_id", "protocol_rev"), tables
    )


def reverted_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find requirement edits reverted by the next change to the same field, with the authors of both."""
    tables = open_tables(spark, source)
    change_pairs = build_revision_trail(tables["requirement_aud"]).successive_changes(
        ["rev", "old_value"]
    )
    reverted = change_pairs.where(
        col("new_value").eqNullSafe(before("old_value"))
    ).select(
        "identifier",
        before("rev").alias("rev"),
        "column_name",
        col("new_value").alias("old_value"),
        col("old_value").alias("new_value"),
        col("rev").alias("revert_rev"),
    )
    authors = lookups.revisions(tables).select("rev", "user_id")
    reverted = look_up(reverted, authors, "rev", "left")
    return look_up(
        reverted, authors.toDF("revert_rev", "revert_user_id"), "revert_rev", "left"
    ).select(
        "identifier",
        "rev",
        "column_name",
        "old_value",
        "new_value",
        "user_id",
        "revert_rev",
        "revert_user_id",
    )


def overwritten_edits(
    spark: SparkSession, source: Source, max_gap_seconds: int = 900
) -> DataFrame:
    """Find likely lost updates: requirement field changes overwritten by another user within ``max_gap_seconds``."""
    tables = open_tables(spark, source)
    trail = build_time_trail(
        tables["requirement_aud"], lookups.get_timestamped_revisions(tables)
    )
    detail_columns = ["rev", "user_id", "new_value"]
    change_pairs = trail.successive_changes(
        [*detail_columns, "revtstmp"], "user_id", "revtstmp"
    )
    is_within_gap = col("revtstmp") - before("revtstmp") <= make_dt_interval(
        secs=lit(max_gap_seconds)
    )
    return change_pairs.where(
        is_within_gap & (col("user_id") != before("user_id"))
    ).select(
        "identifier",
        "column_name",
        *(before(name).alias(f"first_{name}") for name in detail_columns),
        *(col(name).alias(f"second_{name}") for name in detail_columns),
        seconds_between(before("revtstmp"), col("revtstmp")).alias("gap_seconds"),
    )


def bulk_edits(
    spark: SparkSession, source: Source, min_requirements: int = 10
) -> DataFrame:
    """Find revisions that set a field to the same value on at least ``min_requirements`` requirements."""
    tables = open_tables(spark, source)
    bulk_changes = (
        build_revision_trail(tables["requirement_aud"])
        .changes()
        .where(col("new_value").isNotNull())
        .groupBy("rev", "column_name", "new_value", "old_value")
        .count()
        .groupBy("rev", "column_name", "new_value")
        .agg(
            F.sum("count").alias("requirement_count"),
            count("*").alias("old_value_count"),
        )
        .where(col("requirement_count") >= min_requirements)
    )
    return with_revision(bulk_changes, tables)


def deleted_entities(spark: SparkSession, source: Source) -> DataFrame:
    """List every deletion with its author, the entity's last label and the count of live rows still referencing it."""
    tables = open_tables(spark, source)

    def select_labels(level: Level, audit: DataFrame) -> DataFrame:
        return audit.select(
            "identifier",
            "rev",
            "revtype",
            empty_as_null(col(level.label_column)).alias("label"),
        )

    snapshots = union_per_level(tables, select_labels)
    deleted_keys = snapshots.where(is_deletion()).select(ENTITY_KEY).distinct()
    snapshots = stage(
        join_group_aggregate(snapshots, deleted_keys, ENTITY_KEY, "left_semi")
    )
    timeline = Timeline.of(snapshots, ENTITY_KEY, BY_REVISION)
    deletions = timeline.with_running(
        snapshots, {"last_label": running_last_non_null(col("label"))}
    ).where(is_deletion())
    references = union_by_name(
        tables[table].select(
            lit(level.name).alias("entity_type"), col(foreign_key).alias("identifier")
        )
        for level, (table, foreign_key) in DEPENDENTS.items()
    )
    deletions = join_group_aggregate(
        with_revision(deletions, tables),
        references.groupBy(ENTITY_KEY).count(),
        ENTITY_KEY,
    )
    live_dependents = coalesce("count", lit(0)).alias("live_dependents")
    return deletions.select(
        *ENTITY_KEY, "rev", "user_id", "revtstmp", "last_label", live_dependents
    )


def protocol_text_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Classify edits to protocol titles and descriptions, and count the words added and removed."""
    changes = build_revision_trail(
        open_tables(spark, source)["protocol_aud"], ["title", "description"]
    ).changes()
    old, new = col("old_value"), col("new_value")
    edit_kind = (
        when(old.isNull(), "set")
        .when(new.isNull(), "cleared")
        .when(col("words.same_words"), "cosmetic")
        .otherwise("reworded")
    )
    return changes.withColumn("words", word_difference(old, new)).select(
        "identifier",
        "rev",
        "column_name",
        edit_kind.alias("edit_kind"),
        "words.words_added",
        "words.words_removed",
    )


def review_sample(
    spark: SparkSession, source: Source, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of audited revisions for manual review, stratified by author and year.

    The revisions with the lowest hashes are selected, so the sample depends on the seed and not on row order.
    """
    tables = open_tables(spark, source)
    stratum_keys = ["user_id", "save_year"]
    audited_revs = union_all_snapshots(tables).select("rev").distinct()
    eligible = lookups.get_revisions_with_time_and_user(tables).join(
        audited_revs, "rev", "left_semi"
    )
    eligible = eligible.withColumn("save_year", year("revtstmp"))
    sampled = get_top_n_per_group(
        eligible,
        stratum_keys,
        [xxhash64("rev", lit(seed)), col("rev")],
        per_stratum,
        "draw_no",
    )
    stratum_sizes = eligible.groupBy(stratum_keys).agg(count("*").alias("stratum_size"))
    row_number = F.row_number().over(Window.partitionBy(stratum_keys).orderBy("rev"))
    numbered_sample = sampled.withColumn("pick_no", row_number).join(
        stratum_sizes, stratum_keys
    )
    return numbered_sample.select(
        *stratum_keys, "pick_no", "stratum_size", "rev", "revtstmp"
    )

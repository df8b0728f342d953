"""Checks that the audit trail is complete, consistent and unaltered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    explode_outer,
    length,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StringType

from revtrail.functions.audit_names import (
    stored_name,
    with_internal_names,
    with_output_names,
)
from revtrail.functions.columns import column, columns
from revtrail.functions.times import seconds_between
from revtrail.functions.values import as_text, text_at_index
from revtrail.model import (
    BY_REVISION,
    CREATION,
    DELETION,
    EDIT,
    FLAG_SUFFIX,
    Level,
    get_audited_fields,
    is_deletion,
    is_edit,
    get_standard_columns,
)
from revtrail.operators.changes import (
    build_change_array,
    has_changed,
    normalize_missing,
    explode_struct_array,
)
from revtrail.operators.combine import (
    get_latest_rows,
    repartition_if_few_splits,
    union_by_name,
)
from revtrail.operators.hash_chain import build_hash_chain
from revtrail.operators.reconcile import reconcile_extracts
from revtrail.operators.timeline import (
    HAS_PREVIOUS,
    Timeline,
    before,
    previous_column_name,
    running_max,
)
from revtrail.plans import lookups
from revtrail.plans.lookups import look_up
from revtrail.plans.trails import union_per_level, build_revision_trail
from revtrail.sources.tables import Source, open_tables
from revtrail.sources.workspace import resolve_output_folder, write_table


def audit_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the raw audit tables: null, empty-string and distinct counts, and max string length."""

    def count_values(_: Level, audit: DataFrame) -> DataFrame:
        # Add a zero-weight row of nulls so that the columns of an empty table are still reported.
        weighted = union_by_name(
            [
                repartition_if_few_splits(audit).withColumn("_weight", lit(1)),
                spark.range(1).select(lit(0).alias("_weight")),
            ]
        )
        column_index = col("_place")
        string_value = text_at_index(
            column_index,
            [as_text(column(field.name), field.dataType) for field in audit.schema],
        )
        exploded = weighted.withColumn(
            "_place", explode(lit(list(range(len(audit.columns)))))
        )
        counts = exploded.groupBy(column_index, string_value.alias("value")).agg(
            F.sum("_weight").alias("uses")
        )
        text_flags = lit(
            [isinstance(field.dataType, StringType) for field in audit.schema]
        )
        column_names = lit([stored_name(name) for name in audit.columns])
        return counts.withColumns(
            {
                "column_name": column_names[column_index],
                "is_text": text_flags[column_index],
            }
        )

    value = col("value")
    frequency = col("uses")
    is_text = col("is_text")
    return (
        union_per_level(open_tables(spark, source), count_values)
        .groupBy("entity_type", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(when(is_text & (value == ""), frequency).otherwise(0)).alias(
                "empty_count"
            ),
            count(value).alias("distinct_count"),
            F.max(when(is_text, length(value))).alias("max_length"),
        )
    )


def live_audit_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each live table with its entities' latest snapshots to find changes that bypassed auditing.

    Entity-level issues are ``never_audited``, ``missing_live`` and ``deleted_but_live``. Column-level mismatches
    are reported as ``value_differs``.
    """
    tables = open_tables(spark, source)

    def detect_drift(level: Level, audit: DataFrame) -> DataFrame:
        live = with_internal_names(
            tables[level.live_table], get_standard_columns(level.audit_table)
        )
        audited_fields = {name.lower() for name in get_audited_fields(audit)}
        fields = [name for name in live.columns if name.lower() in audited_fields]
        snapshots = audit.select(
            "identifier",
            "rev",
            "revtype",
            *(column(name).alias(name) for name in fields),
        )
        latest = get_latest_rows(
            normalize_missing(snapshots, fields), ["identifier"], BY_REVISION
        )
        current = normalize_missing(live, fields).select(
            "identifier", *columns(fields), lit(True).alias("_is_live")
        )
        latest = latest.withColumnsRenamed(
            {name: previous_column_name(name) for name in fields}
        )
        joined = latest.join(current, "identifier", "full")
        issue = (
            when(col("rev").isNull(), "never_audited")
            .when(col("_is_live").isNull(), when(~is_deletion(), "missing_live"))
            .when(is_deletion(), "deleted_but_live")
            .otherwise("value_differs")
        )
        is_column_level = col("issue") == "value_differs"
        differences = when(
            is_column_level, array_compact(build_change_array(joined, fields))
        )
        issues = joined.withColumn("issue", issue).withColumn(
            "_change", explode_outer(differences)
        )
        return issues.where(~is_column_level | col("_change").isNotNull()).select(
            "identifier",
            "issue",
            "_change.column_name",
            col("_change.old_value").alias("audit_value"),
            col("_change.new_value").alias("live_value"),
            col("rev").alias("last_rev"),
        )

    return union_per_level(tables, detect_drift)


def lifecycle_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find snapshots that violate the entity lifecycle: creation, edits, then optional deletion and re-creation."""
    revtype = col("revtype")
    follows_deletion = before("revtype").eqNullSafe(DELETION)
    violation = (
        when(revtype.isNull() | ~revtype.isin(CREATION, EDIT, DELETION), "unknown_type")
        .when(~col(HAS_PREVIOUS), when(revtype != CREATION, "no_creation"))
        .when(follows_deletion, when(revtype != CREATION, "after_deletion"))
        .when(revtype == CREATION, "created_twice")
    )

    def flag_violations(_: Level, audit: DataFrame) -> DataFrame:
        with_previous = build_revision_trail(audit, fields=[]).compared("revtype")
        return with_previous.select(
            "identifier",
            "rev",
            revtype,
            before("rev").alias("previous_rev"),
            violation.alias("violation"),
        )

    return union_per_level(open_tables(spark, source), flag_violations).where(
        col("violation").isNotNull()
    )


def modified_flag_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find edits whose ``_mod`` flag is null or does not match whether the field actually changed."""

    def find_mismatches(_: Level, audit: DataFrame) -> DataFrame:
        name_map = {stored_name(name).lower(): name for name in audit.columns}
        flag_columns = {
            name: name_map[key + FLAG_SUFFIX]
            for key, name in name_map.items()
            if key + FLAG_SUFFIX in name_map
        }
        mismatch_exprs = []
        for name, flag_name in flag_columns.items():
            flag = column(flag_name).cast("int")
            changed = has_changed(name)
            mismatch = struct(lit(stored_name(name)), flag, changed)
            mismatch_exprs.append(when(~flag.eqNullSafe(changed.cast("int")), mismatch))
        mismatch_array = array(mismatch_exprs).cast(
            "array<struct<column_name:string,flag:int,changed:boolean>>"
        )
        edits = (
            build_revision_trail(audit, list(flag_columns))
            .successors()
            .where(is_edit())
        )
        return explode_struct_array(edits, mismatch_array, ["identifier", "rev"])

    return union_per_level(open_tables(spark, source), find_mismatches)


def backdated_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find revisions timestamped before an earlier commit, which appear out of commit order in reports."""
    revisions = lookups.get_timestamped_revisions(open_tables(spark, source))
    timestamp = col("revtstmp")
    max_timestamp = col("latest_before")
    timeline = Timeline.of(revisions, [], BY_REVISION)
    with_max = timeline.with_running(
        revisions, {"latest_before": running_max(timestamp)}, has_copies=False
    )
    return with_max.where(timestamp < max_timestamp).withColumn(
        "seconds_behind", seconds_between(timestamp, max_timestamp)
    )


def audit_hash_chain(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    earlier_seals: str | None = None,
) -> DataFrame:
    """Build a hash chain over each event's audit trail so that modified or removed snapshots can be detected.

    Each event's last link (its seal) is written to the ``seals`` table. If the ``earlier_seals`` path is given, any
    of those seals no longer in their chain are written to ``broken_seals``. Appending snapshots keeps seals valid.
    """
    chain = build_hash_chain(
        open_tables(spark, source)["event_aud"], "identifier", BY_REVISION
    )
    output_dir = resolve_output_folder(spark, output, "audit_hash_chain")
    if earlier_seals:
        write_table(
            spark.read.parquet(earlier_seals).join(chain, chain.columns, "left_anti"),
            f"{output_dir}/broken_seals",
        )
    write_table(
        get_latest_rows(chain, ["identifier"], ["link_no"]), f"{output_dir}/seals"
    )
    return chain


def broken_seals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seals: str | None = None,
) -> DataFrame:
    """List events whose seal does not match the hash chain recomputed from the later extract ``event_aud_later``.

    Verification uses only the stored ``seals`` and does not modify them. If no path is given, seals are first built
    from ``event_aud``. ``later_links`` and ``later_digest`` are the recomputed chain's length and digest as of the
    sealed revision.
    """
    if seals is None:
        output_dir = resolve_output_folder(spark, output, "broken_seals")
        audit_hash_chain(spark, source, output_dir)
        seals = f"{output_dir}/audit_hash_chain/seals"
    expected = spark.read.parquet(seals).select(
        "identifier", "rev", "link_no", "digest"
    )
    expected = expected.toDF(
        "identifier", "sealed_rev", "sealed_links", "sealed_digest"
    )
    chain = build_hash_chain(
        open_tables(spark, source)["event_aud_later"], "identifier", BY_REVISION
    )
    chain_prefix = look_up(chain, expected, "identifier").where(
        col("rev") <= col("sealed_rev")
    )
    # Grouping by the plain key would reuse the join's partitioning and prevent splitting skewed join partitions.
    actual = chain_prefix.groupBy(struct("identifier").alias("event")).agg(
        count("*").alias("later_links"),
        max_by("digest", "link_no").alias("later_digest"),
    )
    joined = look_up(
        expected,
        actual.select("event.identifier", "later_links", "later_digest"),
        "identifier",
        "left",
    )
    return joined.where(~col("later_digest").eqNullSafe(col("sealed_digest"))).fillna(
        0, "later_links"
    )


def extract_reconciliation(
    spark: SparkSession,
    source: Source,
    earlier: str = "event_aud",
    later: str = "event_aud_later",
) -> DataFrame:
    """Compare two extracts of an audit table and report removed, altered, inserted and appended snapshots."""
    tables = open_tables(spark, source)
    return reconcile_extracts(
        *(with_output_names(tables[name]) for name in (earlier, later))
    )

"""Field-level change statistics: change frequency, value transitions and co-occurrence."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    col,
    count_distinct,
    count_if,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    when,
)

from revtrail.functions.audit_names import stored_name
from revtrail.functions.columns import column
from revtrail.model import Level, is_edit
from revtrail.operators.changes import count_changed, has_changed, explode_struct_array
from revtrail.operators.combine import join_group_aggregate
from revtrail.operators.timeline import before
from revtrail.plans.lookups import get_code_lookup, look_up
from revtrail.plans.trails import union_per_level, build_revision_trail
from revtrail.sources.tables import Source, open_tables
from revtrail.sources.workspace import stage

_CHANGE_COUNT_COLUMNS = ("set_count", "cleared_count", "replaced_count")


def field_change_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often edits set, clear or replace each field, and how many entities are affected."""

    def count_changes_per_entity(_: Level, audit: DataFrame) -> DataFrame:
        trail = build_revision_trail(audit)
        field_stats = []
        for name in trail.fields:
            old, new = before(name), column(name)
            conditions = (
                old.isNull() & new.isNotNull(),
                old.isNotNull() & new.isNull(),
                old != new,
            )
            counts = [
                count_if(condition).alias(alias)
                for alias, condition in zip(_CHANGE_COUNT_COLUMNS, conditions)
            ]
            field_stats.append(
                struct(lit(stored_name(name)).alias("column_name"), *counts)
            )
        edits = trail.successors().where(is_edit())
        entity_stats = edits.groupBy("identifier").agg(
            F.count("*").alias("comparisons"), array(field_stats).alias("slots")
        )
        return explode_struct_array(entity_stats, col("slots"), ["comparisons"])

    change_count = sum(col(name) for name in _CHANGE_COUNT_COLUMNS)
    return (
        union_per_level(open_tables(spark, source), count_changes_per_entity)
        .groupBy("entity_type", "column_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("comparisons", *_CHANGE_COUNT_COLUMNS)
            ),
            count_if(change_count > 0).alias("entity_count"),
        )
        .withColumn("change_rate", change_count / col("comparisons"))
    )


def specimen_type_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between specimen types, skipping snapshots with a null type."""
    tables = open_tables(spark, source)
    type_column = "specimen_type_id"
    transitions = (
        build_revision_trail(
            tables["requirement_aud"].dropna(subset=type_column), [type_column]
        )
        .successors()
        .where(has_changed(type_column))
        .groupBy(
            before(type_column).alias("old_type_id"),
            col(type_column).alias("new_type_id"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            count_distinct("identifier").alias("requirement_count"),
        )
    )
    transitions = stage(transitions)
    outgoing_totals = transitions.groupBy("old_type_id").agg(
        F.sum("transition_count").alias("departures")
    )
    transitions = join_group_aggregate(
        transitions, outgoing_totals, ["old_type_id"], "inner"
    )
    for prefix in ("old_type", "new_type"):
        transitions = look_up(
            transitions,
            get_code_lookup(tables, f"{prefix}_id", prefix),
            f"{prefix}_id",
            "left",
        )
    share = (col("transition_count") / col("departures")).alias("share")
    return transitions.select(
        "old_type_id",
        "new_type_id",
        "old_type",
        "new_type",
        "transition_count",
        "requirement_count",
        share,
    )


def co_changed_fields(
    spark: SparkSession, source: Source, min_support: float = 0.01
) -> DataFrame:
    """Find the sets of requirement fields that change together in at least ``min_support`` of all edits.

    Lift above 1 means the fields change together more often than expected if they were independent.
    """
    trail = build_revision_trail(open_tables(spark, source)["requirement_aud"])
    labels = [stored_name(name) for name in trail.fields]
    changed = array_compact(
        array(
            [
                when(has_changed(name), label)
                for name, label in zip(trail.fields, labels)
            ]
        )
    )
    edits = trail.successors().where(is_edit() & (count_changed(trail.fields) > 0))
    edits = stage(edits.select(changed.alias("items")))
    count_exprs = [count_if(array_contains("items", label)) for label in labels]
    total_edits, *field_counts = edits.agg(F.count("*"), *count_exprs).first()
    total_edits = max(total_edits, 1)
    field_support = map_from_arrays(
        lit(labels), lit([count / total_edits for count in field_counts])
    )

    # FP-growth takes the ceiling of a floating-point product, so mine at slightly lower support, then filter exactly.
    frequent_itemsets = FPGrowth(minSupport=min_support * 0.999).fit(edits).freqItemsets
    support = col("freq") / total_edits
    expected_support = aggregate(
        "items", lit(1.0), lambda acc, name: acc * field_support[name]
    )
    field_sets = frequent_itemsets.where(
        (size("items") >= 2) & (support >= min_support)
    )
    return field_sets.withColumn("items", sort_array("items")).select(
        array_join("items", ",").alias("field_set"),
        size("items").alias("set_size"),
        col("freq").alias("edit_count"),
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )

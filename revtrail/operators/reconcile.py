"""Reconciliation of two extracts of the same audit table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_compact,
    bool_or,
    col,
    explode_outer,
    lit,
    when,
)

from revtrail.functions.audit_names import with_internal_names
from revtrail.functions.columns import column, require_columns
from revtrail.model import SNAPSHOT_KEY
from revtrail.operators.changes import build_change_array
from revtrail.operators.combine import join_group_aggregate, union_by_name
from revtrail.operators.timeline import previous_column_name


def reconcile_extracts(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return the snapshots that differ between two extracts of an audit table, classified by ``difference``.

    A snapshot is ``removed``, ``inserted`` (before the entity's last revision in the earlier extract), ``appended``
    (after it) or ``altered``. Altered snapshots produce one row per changed ``column_name``, with its ``earlier_value``
    and ``later_value``. Values are compared exactly, so an empty string differs from null. A column missing from one
    extract is treated as null there.
    """
    for name, extract in (
        ("the earlier extract", earlier),
        ("the later extract", later),
    ):
        require_columns(extract, SNAPSHOT_KEY, name)
    earlier, later = (
        with_internal_names(extract, SNAPSHOT_KEY) for extract in (earlier, later)
    )
    combined = union_by_name(
        [
            earlier.withColumn("is_later", lit(False)),
            later.withColumn("is_later", lit(True)),
        ]
    )
    value_cols = combined.drop(*SNAPSHOT_KEY, "is_later").columns
    is_later = col("is_later")
    # A single groupBy both deduplicates and matches the extracts, and benefits from map-side partial aggregation.
    matched = combined.groupBy(SNAPSHOT_KEY).agg(
        bool_or(~is_later).alias("in_earlier"),
        bool_or(is_later).alias("in_later"),
        *(
            any_value(when(~is_later, column(name)), True).alias(
                previous_column_name(name)
            )
            for name in value_cols
        ),
        *(
            any_value(when(is_later, column(name)), True).alias(name)
            for name in value_cols
        ),
    )
    in_both = col("in_earlier") & col("in_later")
    change = explode_outer(
        when(in_both, array_compact(build_change_array(matched, value_cols)))
    ).alias("change")
    diffs = matched.select(*SNAPSHOT_KEY, "in_earlier", "in_later", change)
    last_revs = earlier.groupBy("identifier").agg(F.max("rev").alias("last_rev"))
    diff_type = (
        when(in_both, "altered")
        .when(col("in_earlier"), "removed")
        .when(col("rev") < col("last_rev"), "inserted")
        .otherwise("appended")
    )
    return join_group_aggregate(
        diffs.where(~in_both | col("change").isNotNull()), last_revs, ["identifier"]
    ).select(
        *SNAPSHOT_KEY,
        diff_type.alias("difference"),
        "change.column_name",
        col("change.old_value").alias("earlier_value"),
        col("change.new_value").alias("later_value"),
    )

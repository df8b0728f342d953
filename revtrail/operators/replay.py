"""Reconstruction of full snapshots from a change log, the inverse of field-level change detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, map_from_entries, size, struct
from pyspark.sql.types import StructType

from revtrail.functions.audit_names import stored_name
from revtrail.functions.columns import columns
from revtrail.functions.values import from_text
from revtrail.operators.timeline import Timeline, running_last_non_null


def replay_changes(
    change_log: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    schema: StructType,
) -> DataFrame:
    """Rebuild each entity's state at every version recorded in the change log.

    Args:
        change_log: ``keys``, ``order_by``, ``column_name`` and ``new_value``. At most one entry per version and field.
        keys: The columns that identify an entity.
        order_by: The columns that order an entity's versions.
        schema: The names and types of the logged fields.

    Returns:
        ``keys``, ``order_by``, the ``changed_fields`` count, and each field's latest value in its native type.
    """
    # Wrap each value in a struct to distinguish a field set to null from a field with no entry.
    entries = map_from_entries(collect_list(struct("column_name", struct("new_value"))))
    versions = change_log.groupBy(columns([*keys, *order_by])).agg(
        entries.alias("_entries")
    )
    col_names = map(stored_name, schema.names)
    latest = {
        f"_entry_{index}": running_last_non_null(col("_entries")[name])
        for index, name in enumerate(col_names)
    }
    versions = versions.withColumn("changed_fields", size("_entries"))
    states = Timeline.of(versions, keys, order_by, change_log.sample).with_running(
        versions, latest, has_copies=False
    )
    values = [
        from_text(col(f"_entry_{index}.new_value"), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return states.select(*columns([*keys, *order_by]), "changed_fields", *values)

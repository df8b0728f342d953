"""Field-level change detection that converts snapshots into one row per changed field."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    lit,
    map_entries,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType, NumericType

from revtrail.functions.audit_names import (
    internal_name,
    stored_name,
    with_internal_names,
)
from revtrail.functions.columns import column, columns, resolve_columns, get_column_type
from revtrail.functions.packed_changes import (
    join_changes,
    pack_change,
    split_changes,
    unpack_change,
)
from revtrail.functions.values import (
    Renderer,
    as_text,
    count_true,
    is_distinct_from,
    missing_as_null,
    text_at_index,
)
from revtrail.operators.timeline import HAS_PREVIOUS, Timeline, before

CHANGE_COLUMNS = ("column_name", "old_value", "new_value")

_CHANGE_TYPE = "struct<column_name:string,old_value:string,new_value:string>"


@dataclass(frozen=True)
class Field:
    """A column to compare, the label its changes are reported under, and the renderer that formats its values."""

    name: str
    label: str
    render: Renderer = as_text


def as_fields(fields: Iterable[str | Field]) -> list[Field]:
    """Convert any plain column names to ``Field`` objects, using the stored name and the default renderer."""
    return [
        field if isinstance(field, Field) else Field(field, stored_name(field))
        for field in fields
    ]


def normalize_missing(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Replace empty strings and NaN with null in the given columns."""
    return df.withColumns(
        {
            name: missing_as_null(column(name), get_column_type(df, name))
            for name in col_names
        }
    )


def has_changed(col_name: str) -> Column:
    """Check whether a column differs from the previous row. A group's first row is compared with null."""
    return is_distinct_from(before(col_name), column(col_name))


def count_changed(col_names: Iterable[str]) -> Column:
    """Count how many of the given columns differ from the previous row."""
    return count_true(has_changed(name) for name in col_names)


def build_change_array(lagged_df: DataFrame, fields: Iterable[str | Field]) -> Column:
    """Build an array with one element per field: a struct of label, old value and new value, or null if unchanged.

    Values are compared in their native types and rendered as strings only when they differ.
    """
    changes = []
    for field in as_fields(fields):
        old = before(field.name)
        new = column(field.name)
        data_type = get_column_type(lagged_df, field.name)
        change = struct(
            lit(field.label), field.render(old, data_type), field.render(new, data_type)
        )
        changes.append(when(is_distinct_from(old, new), change.cast(_CHANGE_TYPE)))
    return _to_change_array(changes)


def build_initial_value_array(df: DataFrame, fields: Iterable[str | Field]) -> Column:
    """Build an array like ``build_change_array`` for a newly created row. Missing values produce null elements."""
    changes = []
    for field in as_fields(fields):
        value = column(field.name)
        data_type = get_column_type(df, field.name)
        change = struct(lit(field.label), lit(None), field.render(value, data_type))
        changes.append(
            when(
                missing_as_null(value, data_type).isNotNull(), change.cast(_CHANGE_TYPE)
            )
        )
    return _to_change_array(changes)


def explode_struct_array(
    df: DataFrame, struct_array: Column, keep_cols: Sequence[str | Column]
) -> DataFrame:
    """Explode an array into one row per non-null struct, with ``keep_cols`` followed by the struct's fields."""
    # With a plain explode, Spark adds a filter on the array size, which would evaluate every array twice.
    exploded = df.select(*keep_cols, explode_outer(struct_array).alias("_slot")).where(
        col("_slot").isNotNull()
    )
    return exploded.select("*", "_slot.*").drop("_slot")


def pack_changes(lagged_df: DataFrame, fields: Iterable[str | Field]) -> Column:
    """Serialize the non-null elements of ``build_change_array`` into one string, for use before a shuffle or sort.

    A group's first row reports its non-null fields with a null old value.
    """
    changes = []
    for field in as_fields(fields):
        old, new, data_type = (
            before(field.name),
            column(field.name),
            get_column_type(lagged_df, field.name),
        )
        rendered = (field.render(value, data_type) for value in (old, new))
        change = pack_change(
            field.label, *rendered, are_numbers=isinstance(data_type, NumericType)
        )
        changes.append(when(is_distinct_from(old, new), change))
    return join_changes(changes)


def explode_packed_changes(
    df: DataFrame, packed: Column, position_col: str
) -> DataFrame:
    """Explode packed changes into one row each, adding the zero-based position and ``CHANGE_COLUMNS``.

    Every input row must have at least one change.
    """
    changes = df.select(
        "*", posexplode(split_changes(packed)).alias(position_col, "_change")
    )
    return changes.withColumns(
        dict(zip(CHANGE_COLUMNS, unpack_change(col("_change"))))
    ).drop("_change")


def changed_fields(
    lagged_df: DataFrame,
    fields: Iterable[str | Field],
    keep_cols: Sequence[str | Column],
) -> DataFrame:
    """Return one row per field that differs from the previous row, with ``keep_cols`` followed by ``CHANGE_COLUMNS``.

    ``lagged_df`` is the output of ``Timeline.with_previous``. A group's first row reports its non-null fields with a
    null old value; filter on ``HAS_PREVIOUS`` beforehand to exclude those.

    Equivalent to exploding ``build_change_array``, but explodes only the field indices to avoid building structs.
    """
    indices = []
    labels = []
    old_values = []
    new_values = []
    for index, field in enumerate(as_fields(fields)):
        old = before(field.name)
        new = column(field.name)
        data_type = get_column_type(lagged_df, field.name)
        indices.append(when(is_distinct_from(old, new), index))
        labels.append(lit(field.label))
        old_values.append(field.render(old, data_type))
        new_values.append(field.render(new, data_type))
    changed = lagged_df.withColumn(
        "_place", explode_outer(array(indices).cast("array<int>"))
    ).dropna(subset="_place")
    choices = zip(CHANGE_COLUMNS, (labels, old_values, new_values))
    return changed.select(
        *keep_cols,
        *(text_at_index(col("_place"), values).alias(name) for name, values in choices),
    )


def compute_table_changes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    id_cols: Sequence[str] | None = None,
    render: Renderer = as_text,
) -> DataFrame:
    """Compute field-level changes between consecutive rows of each entity, for a table of any schema.

    Args:
        df: The input table. Rows with a null key belong to no entity and are dropped.
        keys: The columns that identify an entity.
        order_by: The columns that order an entity's rows, nulls last. A content hash breaks ties deterministically.
        id_cols: The columns that identify the newer row in the result. Defaults to the last ``order_by`` column.
            All columns other than these and ``keys`` are compared.
        render: The function that formats values as strings.
    """
    context_cols = [*keys, *(order_by[-1:] if id_cols is None else id_cols)]
    df = resolve_columns(df, {name: [name] for name in [*context_cols, *order_by]})
    df = with_internal_names(df, context_cols)
    value_cols = [name for name in df.columns if name not in context_cols]
    order_by = [
        name if name in context_cols else internal_name(name) for name in order_by
    ]
    for key in columns(keys):
        df = df.where(key.isNotNull())
    df = normalize_missing(_maps_as_entries(df), value_cols)
    df = df.withColumn("_content", xxhash64(to_json(struct(columns(df.columns)))))
    lagged_df = Timeline.of(df, keys, [*order_by, "_content"]).with_previous(
        df, value_cols
    )
    fields = [Field(name, stored_name(name), render) for name in value_cols]
    return changed_fields(lagged_df.where(HAS_PREVIOUS), fields, columns(context_cols))


def _maps_as_entries(df: DataFrame) -> DataFrame:
    """Convert map columns to sorted arrays of entries, because Spark cannot compare maps."""
    map_cols = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    return df.withColumns(
        {name: sort_array(map_entries(column(name))) for name in map_cols}
    )


def _to_change_array(changes: Sequence[Column]) -> Column:
    return array(*changes) if changes else array().cast(f"array<{_CHANGE_TYPE}>")

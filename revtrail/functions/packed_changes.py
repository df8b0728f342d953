"""Serialize an edit's changes into a single string to reduce shuffle size during a sort.

In a shuffle, an array of structs takes several times the space of its values. This format delimits changes and their
parts with control characters and encodes null as an empty string. Ambiguous values are hex-encoded.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    is_valid_utf8,
    lit,
    split,
    substring_index,
    unhex,
    when,
)

from revtrail.functions.values import empty_as_null

_CHANGE_SEPARATOR = "\x1e"
_PART_SEPARATOR = "\x1f"
_HEX_PREFIX = "\x1b"


def pack_change(
    label: str, old: Column, new: Column, are_numbers: bool = False
) -> Column:
    """Serialize a field name and its old and new values into one string. Numeric values need no escaping."""
    escaped_label = (
        label if label and label.isprintable() else _HEX_PREFIX + label.encode().hex()
    )
    string_values = (text.cast("string") for text in (old, new))
    escaped_values = (
        coalesce(text if are_numbers else _escape(text), lit(""))
        for text in string_values
    )
    return concat_ws(_PART_SEPARATOR, lit(escaped_label), *escaped_values)


def join_changes(changes: Iterable[Column]) -> Column:
    """Concatenate ``pack_change`` results into one string, skipping nulls."""
    return concat_ws(_CHANGE_SEPARATOR, *changes)


def split_changes(packed_changes: Column) -> Column:
    """Split a ``join_changes`` result into an array. The edit must have at least one change."""
    return split(packed_changes, _CHANGE_SEPARATOR)


def unpack_change(change: Column) -> list[Column]:
    """Losslessly deserialize a change into its field name, old value and new value."""
    name, name_and_old, new = (
        substring_index(change, _PART_SEPARATOR, count) for count in (1, 2, -1)
    )
    return [
        _unescape(part)
        for part in (name, substring_index(name_and_old, _PART_SEPARATOR, -1), new)
    ]


def _escape(text: Column) -> Column:
    # Empty strings and strings that start with a control character sort before a space.
    is_safe = (
        (text >= " ")
        & ~text.contains(_CHANGE_SEPARATOR)
        & ~text.contains(_PART_SEPARATOR)
        & is_valid_utf8(text)
    )
    return when(is_safe, text).otherwise(concat(lit(_HEX_PREFIX), F.hex(text)))


def _unescape(part: Column) -> Column:
    decoded = unhex(substring_index(part, _HEX_PREFIX, -1)).cast("string")
    return when(part.startswith(_HEX_PREFIX), decoded).otherwise(empty_as_null(part))

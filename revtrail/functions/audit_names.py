"""Prevent name collisions between audit columns and the columns that jobs add.

Jobs know the standard columns of each audit table and avoid those names. Every non-standard column is renamed to an
internal name that no job uses when the table is opened, and keeps that name until output.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

# Prepended to an audit column's name when it collides with a result column.
AUDIT_PREFIX = "aud_"

_INTERNAL_MARKER = "@"


def internal_name(stored: str) -> str:
    """Return the internal name for a non-standard column."""
    return _INTERNAL_MARKER + stored


def stored_name(name: str) -> str:
    """Return a column's original name in the source table."""
    return name.removeprefix(_INTERNAL_MARKER)


def with_internal_names(df: DataFrame, standard_cols: Collection[str]) -> DataFrame:
    """Rename every column not in ``standard_cols`` (case-insensitive) to its internal name."""
    standard_lower = {name.lower() for name in standard_cols}
    names = [
        name if name.lower() in standard_lower else internal_name(name)
        for name in df.columns
    ]
    return df if names == df.columns else df.toDF(*names)


def get_output_names(names: Collection[str], reserved: Iterable[str] = ()) -> list[str]:
    """Map internal names back to their source names, prepending ``AUDIT_PREFIX`` to resolve collisions."""
    non_internal_names = {
        name.lower() for name in (*names, *reserved) if name == stored_name(name)
    }
    used_names = non_internal_names | {stored_name(name).lower() for name in names}
    output_names = []
    for name in names:
        candidate = stored_name(name)
        if candidate != name and candidate.lower() in non_internal_names:
            while candidate.lower() in used_names:
                candidate = AUDIT_PREFIX + candidate
            used_names.add(candidate.lower())
        output_names.append(candidate)
    return output_names


def with_output_names(df: DataFrame) -> DataFrame:
    """Rename columns to the output names that a job returns or writes."""
    return df.toDF(*get_output_names(df.columns))

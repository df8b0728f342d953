"""Helpers for resolving, validating and selecting columns by name."""

from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


@lru_cache(maxsize=4_096)
def column(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks.

    Columns are immutable and session-independent. Caching them saves many JVM calls on wide tables.
    """
    return col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    """Return a quoted column reference for each name."""
    return [column(name) for name in names]


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "the input"
) -> None:
    """Raise ``MissingColumnError`` unless ``df`` has all the given columns (case-insensitive).

    Spark's analyzer is not enough: it resolves a missing column named ``user`` to the session's login name.
    """
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"Required column missing from {table}: {', '.join(missing)}. It has: {', '.join(df.columns)}."
        )


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return the data type of a required column (case-insensitive)."""
    require_columns(df, [name])
    return next(
        field.dataType for field in df.schema if field.name.lower() == name.lower()
    )


def resolve_columns(
    df: DataFrame, column_aliases: Mapping[str, Sequence[str]], table: str = "the input"
) -> DataFrame:
    """Rename columns to their standard names, using the first matching alias for each (case-insensitive)."""
    source_names = {name.lower(): name for name in df.columns}
    for standard_name, aliases in column_aliases.items():
        matched_name = next(
            (
                source_names[name.lower()]
                for name in aliases
                if name.lower() in source_names
            ),
            standard_name,
        )
        if matched_name.lower() != standard_name.lower():
            df = df.drop(standard_name)
        if matched_name != standard_name:
            df = df.withColumnRenamed(matched_name, standard_name)
    require_columns(df, column_aliases, table)
    return df


def matched_term(name: str, terms: Iterable[str]) -> str | None:
    """Return the first term that is a case-insensitive substring of ``name``, or None."""
    return next((term for term in terms if term.lower() in name.lower()), None)


def exclude_labels_with_terms(
    labels: Mapping[str, str], terms: Sequence[str]
) -> dict[str, str]:
    """Filter a column-to-label mapping to the entries whose label contains none of ``terms``."""
    return {
        name: label
        for name, label in labels.items()
        if matched_term(label, terms) is None
    }

"""Load input tables from Parquet extracts, a database or existing DataFrames."""

import os
from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from revtrail.functions.audit_names import with_internal_names
from revtrail.functions.columns import resolve_columns
from revtrail.model import get_standard_columns
from revtrail.sources.database import Database
from revtrail.sources.workspace import stage

# Required columns for each table. Audit tables may have arbitrary additional columns.
REQUIRED_COLUMNS = {
    "revisions": ("rev", "user_id", "revtstmp"),
    "app_users": ("identifier", "first_name", "last_name"),
    "coded_values": ("identifier", "value"),
    "protocols": ("identifier", "short_title"),
    "protocol_events": (
        "identifier",
        "collection_protocol_id",
        "collection_point_label",
    ),
    "requirements": (
        "identifier",
        "collection_protocol_event_id",
        "parent_specimen_id",
        "spec_req_label",
    ),
    "protocol_aud": ("rev", "identifier"),
    "event_aud": ("rev", "identifier"),
    "requirement_aud": ("rev", "identifier"),
    "history_lines": ("file_id", "line_no", "line_text"),
}


class Tables:
    """Input tables keyed by name, each loaded on first access.

    Jobs scan a table several times, and a live database can change between reads. For consistency, each database
    table is read once and staged.

    Attributes:
        spark: The Spark session.
        scan: Reads a table directly from its source, allowing predicate pushdown.
        is_live: Whether the source is a database.
        small: Names of tables known to fit in a single input split (a few megabytes).
        hashed: Names of tables that are hash-joined to large tables, even if they are not large themselves.
    """

    def __init__(
        self,
        spark: SparkSession,
        scan: Callable[[str], DataFrame],
        is_live: bool = False,
    ):
        self.spark = spark
        self.scan = scan
        self.is_live = is_live
        self.small: set[str] = set()
        self.hashed: set[str] = set()
        self._opened: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._opened:
                self._opened[name] = (
                    stage(self.scan(name)) if self.is_live else self.scan(name)
                )
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a new ``Tables`` with the named tables replaced by the given DataFrames."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )


Source = str | os.PathLike | Database | Mapping[str, DataFrame]


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables in a folder of Parquet extracts, a database, or a mapping of names to DataFrames.

    Each table is validated for its required columns. Additional audit table columns are given internal names.
    """

    def scan(name: str) -> DataFrame:
        column_aliases = {
            required_col: [required_col]
            for required_col in REQUIRED_COLUMNS.get(name, ())
        }
        df = resolve_columns(_read(spark, source, name), column_aliases, name)
        return with_internal_names(df, get_standard_columns(name) or df.columns)

    return Tables(spark, scan, is_live=isinstance(source, Database))


def _read(spark: SparkSession, source: Source, name: str) -> DataFrame:
    if isinstance(source, Mapping):
        if name not in source:
            raise FileNotFoundError(f"Required table missing: {name}")
        return source[name]
    if isinstance(source, Database):
        return source.read(spark, name, _get_partition_column(name))
    path = f"{os.fspath(source).rstrip('/')}/{name}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"Required table missing: {path}") from error
        raise


def _get_partition_column(table: str) -> str:
    """Return the first required column. For audit tables this is ``rev``, which avoids skew from a single entity."""
    if table not in REQUIRED_COLUMNS:
        raise ValueError(
            f"No column is known to divide the read of {table}; use Database.read and name one."
        )
    return REQUIRED_COLUMNS[table][0]

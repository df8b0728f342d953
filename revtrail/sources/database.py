"""Parallel reads from a relational database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from revtrail.functions.columns import require_columns

_MYSQL_DIALECTS = ("jdbc:mysql:", "jdbc:mariadb:")


@dataclass(frozen=True)
class Database:
    """Connection settings and read options for the source database.

    Attributes:
        url: The JDBC URL.
        options: JDBC options such as ``user`` and ``password``. Excluded from ``repr``.
        table_names: Maps standard table names to their names in the database, where they differ.
        connections: The number of key range partitions of a table to read in parallel.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def read(self, spark: SparkSession, table: str, split_on: str) -> DataFrame:
        """Read a full table with the schema reported by the database.

        The read is range-partitioned on the integer column ``split_on``. The first and last ranges are open-ended
        and the first also includes nulls, so every row is read exactly once. Filters and projections on the result
        are pushed down to the database.
        """
        source_table = self.table_names.get(table, table)
        unpartitioned_df = self._reader(spark).load(dbtable=source_table)
        require_columns(unpartitioned_df, [split_on], source_table)
        partition_col = next(
            name
            for name in unpartitioned_df.columns
            if name.lower() == split_on.lower()
        )
        quoted_col = (
            f"`{partition_col}`"
            if self.url.startswith(_MYSQL_DIALECTS)
            else f'"{partition_col}"'
        )
        bounds_query = f"(SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {source_table}) bounds"
        lower_bound, upper_bound = (
            self._reader(spark).load(dbtable=bounds_query).first()
        )
        if lower_bound is None:
            return unpartitioned_df
        return self._reader(spark).load(
            dbtable=source_table,
            partitionColumn=partition_col,
            lowerBound=int(lower_bound),
            upperBound=int(upper_bound),
            numPartitions=self.connections,
        )

    def reader_options(self) -> dict[str, str]:
        """Return the JDBC read options: defaults that bound memory usage, overridden by ``options``."""
        defaults = {"url": self.url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        if self.url.startswith(_MYSQL_DIALECTS):
            # Without this, MySQL's connector ignores the fetch size and buffers an entire partition.
            defaults["useCursorFetch"] = "true"
        return {**defaults, **self.options}

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(**self.reader_options())

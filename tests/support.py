"""Shared test helpers for locating sample data, comparing results with DuckDB and reading output files."""

import csv
import io
import os
import re
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from revtrail.operators.segments import HOT_GROUP_ROWS_SETTING
from revtrail.sources.workspace import LARGE_BYTES_SETTING
from revtrail.specifications import get_specification

csv.field_size_limit(10_000_000)


def get_sample_folder(scale: str = "sf0.001") -> str:
    """Return the sample data folder for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's Parquet tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_reference_sql(folder: str, name: str) -> list[tuple]:
    """Run the named reference query against the folder's tables and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(get_specification(name)).fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query over the folder's tables."""
    with connect_duckdb(folder) as connection:
        connection.register("actual", df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual, expected = (connection.table(name) for name in ("actual", "expected"))
        assert actual.columns == expected.columns
        assert actual.types == expected.types
        projection = ", ".join(
            f"""printf('%.9e', "{name}")""" if str(dtype) == "DOUBLE" else f'"{name}"'
            for name, dtype in zip(actual.columns, actual.types)
        )
        extra, missing = (
            connection.sql(
                f"SELECT {projection} FROM {left} EXCEPT ALL SELECT {projection} FROM {right}"
            ).fetchall()
            for left, right in (("actual", "expected"), ("expected", "actual"))
        )
        assert (extra[:3], missing[:3]) == (
            [],
            [],
        ), f"{len(extra)} rows too many, {len(missing)} rows missing"


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def create_session_with_sizes(
    spark: SparkSession, split_bytes: int, batch_size: int = 10_000
) -> SparkSession:
    """Create a session with the given file split size in bytes and Arrow batch size in records."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    return session


def create_large_input_session(
    spark: SparkSession, folder: str, hot_group_rows: int = 20
) -> SparkSession:
    """Create a session that disables auto-broadcast and treats inputs bigger than the user and code tables as large."""
    tables = (Path(folder, f"{name}.parquet") for name in ("app_users", "coded_values"))
    sizes = [
        sum(file.stat().st_size for file in (table, *table.glob("*")) if file.is_file())
        for table in tables
    ]
    session = spark.newSession()
    session.conf.set(LARGE_BYTES_SETTING, max(sizes))
    session.conf.set(HOT_GROUP_ROWS_SETTING, hot_group_rows)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the exchanges in the physical plan whose input includes ``column``."""
    input_lines = re.findall(
        r"^\(\d+\) Exchange\n(Input .*)",
        get_physical_plan(df, "formatted"),
        re.MULTILINE,
    )
    return sum(bool(re.search(rf"\b{column}#", line)) for line in input_lines)


def read_csv_files(folder: Path) -> list[list[list[str]]]:
    """Read the records of each CSV file in a folder with Python's ``csv`` reader, in filename order."""
    files = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file)))
    return files


def read_csv_records(folder: Path) -> list[dict[str, str]]:
    """Read all CSV records in a folder, in order, as dicts keyed by each file's header."""
    return [
        dict(zip(file[0], record, strict=True))
        for file in read_csv_files(folder)
        for record in file[1:]
    ]

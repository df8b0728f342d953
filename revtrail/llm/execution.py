"""Spark execution helpers for corpus operators: size-limited batches and result staging in shared storage."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revtrail.llm.arrays import lengths_to_offsets, run_starts
from revtrail.operators.combine import repartition_if_few_splits
from revtrail.session import session_settings, add_package_to_workers
from revtrail.sources.tables import Source, open_tables
from revtrail.sources.workspace import stage, write_table

# NumPy needs tens of bytes of working memory per byte of text, so Spark's batches are split to this size.
BATCH_BYTES = 2**21

STAGING_SETTINGS = {
    # Upstream shuffle files are as large as the corpus and are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Both the JVM and the Python worker retain the memory allocated for the largest batch they have exchanged.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}

# Maps output column names to Arrow-convertible values.
Columns = Mapping[str, object]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table, repartitioning it if it has too few splits to use all cores."""
    return repartition_if_few_splits(open_tables(spark, source)[name])


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage or ``path`` so it survives executor loss, and clean up its shuffle files."""
    with session_settings(df.sparkSession, STAGING_SETTINGS):
        return stage(df) if path is None else write_table(df, path)


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_round_robin(df: DataFrame, group_id_col: str) -> DataFrame:
    """Distribute equal-sized groups round-robin by sequential ID, avoiding the skew of hash partitioning."""
    return df.repartitionById(shuffle_tasks(df.sparkSession), group_id_col)


def map_batches(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each batch to any number of output rows. ``func`` receives one Arrow array per column of ``df``."""
    arrow_schema = prepare_workers(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            yield to_batch(func(*batch.columns), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply ``func`` as in ``map_batches``, with one batch per ``key`` value. The caller must limit group sizes."""
    arrow_schema = prepare_workers(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = func(*(column.combine_chunks() for column in group.columns))
        return pa.Table.from_batches([to_batch(result, arrow_schema)])

    return df.groupBy(key).applyInArrow(process_group, schema)


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *inputs: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to ``inputs``, one output row per input row.

    All other columns stay in the JVM, so their names and types do not matter.
    """
    arrow_schema = prepare_workers(df.sparkSession, schema)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, batches), batch_bytes
        ):
            yield to_batch(func(*batch.columns), arrow_schema).to_struct_array()

    input_cols = [
        col(column) if isinstance(column, str) else column for column in inputs
    ]
    input_struct = struct(
        [column.alias(f"input_{index}") for index, column in enumerate(input_cols)]
    )
    temp_col = "_" * max(map(len, [*df.columns, *arrow_schema.names])) + "result"
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a later filter.
    result_df = df.withColumn(
        temp_col, compute_columns.asNondeterministic()(input_struct)
    )
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``batch_bytes`` plus one row."""
    for batch in batches:
        row_sizes = sum(
            (_row_bytes(column) for column in batch.columns),
            np.zeros(len(batch), np.int64),
        )
        starts = np.flatnonzero(
            run_starts(lengths_to_offsets(row_sizes)[:-1] // batch_bytes)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the column order and types of ``arrow_schema``."""
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )


def prepare_workers(spark: SparkSession, schema: str) -> pa.Schema:
    """Make this package importable on the Python workers and convert the DDL output schema to Arrow."""
    add_package_to_workers(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _row_bytes(column: pa.Array) -> np.ndarray | int:
    if pa.types.is_list(column.type):
        return 8 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy()
    return 8

"""Helpers for reading extract files as streams and running streaming queries over the available data."""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revtrail.functions.audit_names import with_internal_names
from revtrail.model import AUDIT_SCHEMAS, get_standard_columns
from revtrail.session import session_settings

STREAM_SCHEMAS = {
    "revisions": "rev bigint, user_id bigint, revtstmp timestamp_ntz",
    **AUDIT_SCHEMAS,
}

# Store operator state on executor disks with RocksDB, and checkpoint only each micro-batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession,
    source: str | os.PathLike,
    table_name: str,
    files_per_batch: int | None,
    schema: str | None = None,
) -> DataFrame:
    """Read a table's Parquet files from an extract folder as a streaming DataFrame.

    ``schema`` is an optional DDL string and defaults to the table's standard schema.
    """
    reader = spark.readStream.schema(schema or STREAM_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    stream_df = reader.parquet(
        f"{os.fspath(source).rstrip('/')}/{{{table_name}.parquet}}"
    )
    return with_internal_names(
        stream_df, get_standard_columns(table_name) or stream_df.columns
    )


def run_until_caught_up(
    stream_df: DataFrame,
    output_folder: str,
    process_batch: Callable[[str, DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each pending micro-batch, with a load ID that is stable across retries."""
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(f"batch-{batch_id}", batch_df)
        )
        .option("checkpointLocation", f"{output_folder}/checkpoint")
        .trigger(availableNow=True)
    )
    with session_settings(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Working folders under ``spark.checkpoint.dir``, the storage that all executors share."""

import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A DataFrame is considered large if its input files total more than this many bytes.
LARGE_BYTES_SETTING = "spark.revtrail.largeTableBytes"
DEFAULT_LARGE_BYTES = 2**24

PARQUET_CODEC = "zstd"

_RUN_FOLDER = f"revtrail-{uuid.uuid4().hex}"
_COPY_BUFFER_BYTES = 2**20
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")

log = logging.getLogger(__name__)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="revtrail-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return the job's subfolder of ``output``, or a new path under the checkpoint folder if ``output`` is unset."""
    parent = (
        output
        or f"{get_checkpoint_folder(spark)}/{_RUN_FOLDER}/output/{uuid.uuid4().hex}"
    )
    folder = f"{str(parent).rstrip('/')}/{job_name}"
    log.info("%s writes to %s", job_name, folder)
    return folder


def create_output_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create an overwrite-mode writer for ``path``, refusing to overwrite anything this library did not write.

    A marker file next to the folder identifies it as this library's output. The marker is created first, so an
    interrupted run can be retried.
    """
    fs, folder = _resolve_hadoop_path(df.sparkSession, path)
    marker_path = f"{folder.getParent().toString()}/_{folder.getName()}.revtrail"
    if not fs.exists(_resolve_hadoop_path(df.sparkSession, marker_path)[1]):
        if fs.exists(folder):
            raise FileExistsError(
                f"{path} exists and is not output of an earlier run, so it is not replaced."
            )
        create_marker(df.sparkSession, marker_path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to ``path`` as Parquet and return the written table."""
    create_output_writer(df, path).parquet(
        path, partitionBy=partition_by, compression=PARQUET_CODEC
    )
    return _read_with_same_schema(df, path)


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame in the shared staging folder and return the written table.

    This truncates the lineage in a way that survives executor loss. Downstream steps read only the columns they
    need, and Spark plans their joins with accurate size statistics.
    """
    return _read_with_same_schema(df, _write_staged(df, partition_by))


class StagedParts:
    """A staged table built incrementally by appending parts. Its plan is a single scan regardless of part count."""

    def __init__(self) -> None:
        self._paths: list[str] = []
        self._latest: DataFrame | None = None

    def add(self, df: DataFrame) -> DataFrame:
        """Stage a DataFrame as a new part and return that part."""
        self._paths.append(_write_staged(df))
        self._latest = _read_with_same_schema(df, self._paths[-1])
        return self._latest

    def read(self) -> DataFrame:
        """Read all parts staged so far. Requires at least one part."""
        return _read_with_same_schema(self._latest, *self._paths)


def delete_staged_tables(spark: SparkSession) -> None:
    """Delete the tables staged by this process. DataFrames built on them are unusable afterwards."""
    fs, folder = _resolve_hadoop_path(spark, _get_staging_folder(spark))
    fs.delete(folder, True)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Track the tables this thread stages within the ``with`` block and delete them on exit."""
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for fs, table_path in (_resolve_hadoop_path(spark, path) for path in paths):
            fs.delete(table_path, True)


def is_large(df: DataFrame) -> bool:
    """Return whether the total input file size exceeds ``LARGE_BYTES_SETTING``. Does not trigger a Spark job."""
    spark = df.sparkSession
    threshold_bytes = int(spark.conf.get(LARGE_BYTES_SETTING, str(DEFAULT_LARGE_BYTES)))
    input_files = (_resolve_hadoop_path(spark, unquote(uri)) for uri in df.inputFiles())
    return any(
        total > threshold_bytes
        for total in accumulate(
            fs.getFileStatus(path).getLen() for fs, path in input_files
        )
    )


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame is file-backed and not large. One without input files is neither small nor large."""
    return bool(df.inputFiles()) and not is_large(df)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the folder does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def paths_overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two folders are the same or one contains the other."""
    resolved_paths = (
        _resolve_hadoop_path(spark, str(folder)) for folder in (path_a, path_b)
    )
    parent, child = sorted(
        fs.makeQualified(path).toString().rstrip("/") + "/"
        for fs, path in resolved_paths
    )
    return child.startswith(parent)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Having no content, it appears atomically on every file system."""
    fs, marker_path = _resolve_hadoop_path(spark, path)
    fs.create(marker_path, False).close()


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path in this process's staging folder."""
    path = f"{_get_staging_folder(spark)}/{uuid.uuid4().hex}"
    _temporary_paths.get([]).append(path)
    return path


def concat_files(
    spark: SparkSession, header: bytes, part_paths: Iterable[str], path: str
) -> None:
    """Stream ``header`` and the part files to a temporary file via a fixed-size buffer, then rename it to ``path``."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    temp_path = _resolve_hadoop_path(
        spark, f"{target_path.getParent().toString()}/_{target_path.getName()}"
    )[1]
    with closing(fs.create(temp_path, False)) as output_stream:
        output_stream.write(header)
        for part_path in part_paths:
            source_fs, source_path = _resolve_hadoop_path(spark, part_path)
            with closing(source_fs.open(source_path)) as input_stream:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES
                )
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Cannot create {path}.")


def _get_staging_folder(spark: SparkSession) -> str:
    return f"{get_checkpoint_folder(spark)}/{_RUN_FOLDER}/staged"


def _write_staged(df: DataFrame, partition_by: str | None = None) -> str:
    path = new_staging_path(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by, compression=PARQUET_CODEC)
    return path


def _read_with_same_schema(df: DataFrame, *paths: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(*paths)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return a location's Hadoop ``FileSystem`` and ``Path`` via the JVM, as PySpark has no public API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

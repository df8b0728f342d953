"""Lossless CSV reading and writing.

The dialect is RFC 4180 with LF line endings: fields containing a comma, quote or line break are enclosed in double
quotes, embedded quotes are doubled, whitespace is preserved, and an empty field represents null.
"""

import csv
import io
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    instr,
    left,
    lit,
    octet_length,
    posexplode,
    sort_array,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from revtrail.functions.columns import column, columns
from revtrail.functions.csv_text import is_decimal, to_long, to_time
from revtrail.functions.values import as_text, from_text
from revtrail.sources.csv_records import CsvColumn, scan_csv
from revtrail.sources.workspace import (
    is_large,
    concat_files,
    list_names,
    new_staging_path,
    create_output_writer,
)

# Limit file size because most readers cannot split a file with quoted line breaks.
RECORDS_PER_FILE = 2_000_000
SINGLE_FILE_NAME = "part-00000.csv"

# One of Spark's codecs, "none", or "auto" for gzip on large outputs only.
COMPRESSION_SETTING = "spark.revtrail.csvCompression"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PLAIN_TYPES = (StringType, IntegralType)
_TYPES_BY_KIND = {
    "long": LongType(),
    "time": TimestampNTZType(),
    "date": DateType(),
    "flag": BooleanType(),
}
_PREVIEW_ROWS = 1_000
_MAX_SAFE_LONG_DIGITS = 18
_MAX_DECIMAL_DIGITS = 38
_MAX_NUMBER_LENGTH = _MAX_DECIMAL_DIGITS + len("-.")


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write rows to a folder of CSV files at ``path``, each with a header.

    Sort order is preserved when the files are read in name order. With ``single_file``, rows are still sorted and
    encoded in parallel; only the concatenation of the part files is sequential.

    A CSV report is many times larger than its input, so large outputs are compressed (see ``COMPRESSION_SETTING``).
    Single-file output is never compressed.
    """
    formatted_cols = {
        field.name: as_text(column(field.name), field.dataType)
        for field in rows.schema
        if not isinstance(field.dataType, _PLAIN_TYPES)
    }
    formatted_df = rows.withColumns(formatted_cols)
    if single_file:
        _write_merged_csv(formatted_df, path)
    else:
        writer = create_output_writer(formatted_df, path).options(
            **_CSV_OPTIONS,
            **_get_compression_options(rows),
            maxRecordsPerFile=RECORDS_PER_FILE,
        )
        writer.csv(path, emptyValue="")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    quarantine: str | None = None,
    loose_quotes: bool = False,
) -> DataFrame:
    """Read a CSV file or folder using ``schema``, or using header names and inferred types if none is given.

    Each file is read once regardless of size, with one task per split (see ``csv_records``). All files must have the
    same columns, in any order. Without a schema, the first file determines column order. If ``quarantine`` is set,
    records with the wrong field count or an invalid type or encoding are written to that path instead of failing the
    read. With ``loose_quotes``, a quote that does not start its field is treated as a literal character.

    Raises:
        UnreadableCsvError: No file exists, or one is empty or has mismatched columns, an unexpected quote or a
            malformed record.
    """
    csv_scan = scan_csv(spark, path, loose_quotes=loose_quotes)
    column_names = (
        (csv_scan.files.orderBy("file_path").first().header or [""])
        if schema is None
        else schema.names
    )
    has_header_mismatch = sort_array("header") != sort_array(lit(column_names))
    csv_scan.require_headers(
        when(has_header_mismatch, f"its columns are not {', '.join(column_names)}")
    )
    parsers = {
        field.name: partial(from_text, data_type=field.dataType, or_null=True)
        for field in schema or ()
    }
    column_specs = [
        CsvColumn(f"_c{index}", [name], parsers.get(name))
        for index, name in enumerate(column_names)
    ]
    df = csv_scan.load(column_specs, quarantine=quarantine).drop("folder_no")
    typed_df = _cast_to_schema(df, _infer_schema(df)) if schema is None else df
    return typed_df.toDF(
        *(
            name or placeholder
            for name, placeholder in zip(column_names, typed_df.columns)
        )
    )


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Lazily read the files that ``write_csv`` just wrote from a DataFrame with this schema.

    The output consists of many files of bounded size, so one task per file gives enough parallelism without staging.
    A header that does not match the schema or a malformed record fails the read instead of producing nulls.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return _cast_to_schema(reader.schema(string_schema).csv(path), schema)


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    return raw_df.select(
        [
            from_text(column(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _get_compression_options(rows: DataFrame) -> dict[str, str]:
    codec = rows.sparkSession.conf.get(COMPRESSION_SETTING, "auto")
    if codec == "auto":
        codec = "gzip" if is_large(rows) else "none"
    return {"compression": codec, "zlib.compress.level": "THREE"}


def _write_merged_csv(formatted_df: DataFrame, path: str) -> None:
    spark = formatted_df.sparkSession
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(formatted_df.columns)
    staging_path = new_staging_path(spark)
    formatted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(
        staging_path, header=False, emptyValue=""
    )
    part_paths = {
        int(name.split("-")[1]): f"{staging_path}/{name}"
        for name in list_names(spark, staging_path)
        if name[:5] == "part-"
    }
    writer = create_output_writer(spark.range(0).withColumn("part", lit(0)), path)
    if list_names(spark, path):
        # An empty partitioned write produces no data files, so this overwrites previous output with an empty folder.
        writer.partitionBy("part").csv(path)
    concat_files(
        spark,
        header.getvalue().encode(),
        map(part_paths.get, sorted(part_paths)),
        f"{path}/{SINGLE_FILE_NAME}",
    )


def _infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest lossless type for each string column.

    Spark's built-in inference would read ``007`` as 7 and high-precision decimals as doubles. Columns whose first rows
    already contain plain text remain strings, so only the other columns need a full scan.
    """
    truncated_df = raw_df.select(
        [
            left(column(name), lit(_MAX_NUMBER_LENGTH + 1)).alias(name)
            for name in raw_df.columns
        ]
    )
    profiles = _profile_value_kinds(
        raw_df.sparkSession.createDataFrame(
            truncated_df.take(_PREVIEW_ROWS), truncated_df.schema
        )
    )
    if unresolved_cols := [
        name for name in raw_df.columns if "text" not in profiles[name]
    ]:
        profiles |= _profile_value_kinds(raw_df.select(columns(unresolved_cols)))
    return StructType(
        [
            StructField(name, _infer_narrowest_type(profile))
            for name, profile in profiles.items()
        ]
    )


def _profile_value_kinds(raw_df: DataFrame) -> dict[str, dict[str, list[int]]]:
    """Return the value kinds found in each column, with the maximum integer digits and scale for each kind."""
    value = col("value")
    byte_length = octet_length(value)
    decimal_pos = instr(value, ".")
    is_long = (decimal_pos == 0) & (
        (byte_length <= _MAX_SAFE_LONG_DIGITS) | to_long(value).isNotNull()
    )
    # Check lengths first to limit pattern matching per value and skip it entirely for long strings.
    kind = (
        when(byte_length > _MAX_NUMBER_LENGTH, "text")
        .when(is_decimal(value), when(is_long, "long").otherwise("decimal"))
        .when(
            (byte_length == len("yyyy-MM-dd HH:mm:ss")) & to_time(value).isNotNull(),
            "time",
        )
        .when(
            (byte_length == len("yyyy-MM-dd"))
            & to_time(concat(value, lit(" 00:00:00"))).isNotNull(),
            "date",
        )
        .when(value.isin("True", "False"), "flag")
        .otherwise("text")
    )
    integer_digits = when(decimal_pos > 0, decimal_pos - 1).otherwise(
        byte_length
    ) - value.startswith("-").cast("int")
    scale = when(decimal_pos > 0, byte_length - decimal_pos).otherwise(0)
    values_df = raw_df.select(
        posexplode(array(columns(raw_df.columns))).alias("place", "value")
    ).where(value.isNotNull())
    stats_df = values_df.groupBy("place", kind.alias("kind")).agg(
        F.max(integer_digits), F.max(scale)
    )
    profiles = [{} for _ in raw_df.columns]
    for index, kind_name, *digit_counts in stats_df.collect():
        profiles[index][kind_name] = digit_counts
    return dict(zip(raw_df.columns, profiles))


def _infer_narrowest_type(profile: Mapping[str, Sequence[int]]) -> DataType:
    if len(profile) == 1 and (data_type := _TYPES_BY_KIND.get(*profile)):
        return data_type
    if profile and profile.keys() <= {"long", "decimal"}:
        integer_digits, scale = map(max, zip(*profile.values()))
        if integer_digits + scale <= _MAX_DECIMAL_DIGITS:
            return DecimalType(_MAX_DECIMAL_DIGITS, scale)
    return StringType()

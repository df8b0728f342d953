"""Jobs that validate, parse and report on requirement histories saved as CSV, each file with its own header.

The source provides the ``history_lines`` table, which has one row per CSV record with the header as line 0. With
``from_csv``, the source is a folder of CSV files instead. The caller chooses explicitly, so a missing table raises an
error and never falls back to reading unrelated files in the folder. All files are processed in one query plan: records
are split into arrays, and their fields are resolved against their own file's header.
"""

import re
from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from revtrail.functions.csv_text import (
    is_decimal,
    is_integer,
    split_record,
    to_long,
    to_time,
)
from revtrail.functions.values import is_distinct_from
from revtrail.operators.changes import CHANGE_COLUMNS, explode_struct_array
from revtrail.operators.combine import join_group_aggregate, repartition_if_few_splits
from revtrail.operators.timeline import HAS_PREVIOUS, Timeline, before
from revtrail.plans.comparisons import REQUIREMENT_SKIP_TERMS
from revtrail.plans.lookups import look_up
from revtrail.plans.reports import CSV_HEADERS, REQUIREMENT_LAYOUT
from revtrail.session import run_concurrently
from revtrail.sources.csv_files import write_csv
from revtrail.sources.csv_records import read_records
from revtrail.sources.tables import Source, open_tables
from revtrail.sources.workspace import resolve_output_folder, stage

# Accepted header names for each report column, in order of preference.
HEADER_ALIASES = {
    "cp_id": ("cpid",),
    "cpe_id": ("cpeid",),
    "sr_id": ("IDENTIFIER",),
    "user_name": ("User",),
    "rev": ("REV", "rev"),
    "revtstmp": ("time", "revtstmp"),
}
READABLE_STATUSES = ("ok", "single_row", "empty")

_KEYS = ("sr_id", "rev")
_PARSERS = {**dict.fromkeys(("cp_id", "cpe_id", *_KEYS), to_long), "revtstmp": to_time}
_NEVER_MATCH_PATTERN = "(?!)"


def saved_history_check(
    spark: SparkSession, source: Source, from_csv: bool = False
) -> DataFrame:
    """Validate each saved history file independently and find its revision and time columns.

    The status is the first that applies of ``no_header``, ``missing_column``, ``unreadable`` (a malformed record
    or one with the wrong field count), ``empty``, ``single_row`` and ``ok``.
    """
    files = _validate_files(_split_lines(spark, source, from_csv))
    return files.select(
        "file_id",
        "status",
        "record_count",
        _resolve_header_name("rev").alias("rev_column"),
        _resolve_header_name("revtstmp").alias("time_column"),
    )


def saved_history_faults(
    spark: SparkSession, source: Source, from_csv: bool = False
) -> DataFrame:
    """List every invalid record in the saved histories, with its error type and the offending text.

    Structural errors are ``malformed``, ``too_few_fields`` and ``too_many_fields``. Otherwise each unparseable id,
    revision or time is an ``invalid_value``, and an empty identifier or revision is a ``missing_key``. Files without a
    usable header are skipped; ``saved_history_check`` reports them.
    """
    lines = _split_lines(spark, source, from_csv)
    headers = (
        _validate_files(lines.where(col("line_no") == 0))
        .select("file_id", "header")
        .dropna()
    )
    field_count_diff = array_size("fields") - array_size("header")
    structural_error = (
        when(field_count_diff.isNull(), "malformed")
        .when(field_count_diff < 0, "too_few_fields")
        .otherwise("too_many_fields")
    )

    def build_error(error_type: Column, name: Column, text: Column) -> Column:
        return struct(
            error_type.alias("fault"), name.alias("column_name"), text.alias("text")
        )

    error_structs = [
        when(
            ~field_count_diff.eqNullSafe(0),
            build_error(structural_error, lit(None).cast("string"), col("line_text")),
        )
    ]
    for name, parse in _PARSERS.items():
        text = _get_field(name)
        parse_failed = (
            (field_count_diff == 0)
            & _resolve_header_name(name).isNotNull()
            & parse(text).isNull()
        )
        error_type = when(text.isNull(), "missing_key").otherwise("invalid_value")
        error_structs.append(
            when(
                parse_failed & (text.isNotNull() | (name in _KEYS)),
                build_error(error_type, _resolve_header_name(name), text),
            )
        )
    records = join_group_aggregate(
        lines.where(col("line_no") != 0), headers, ["file_id"], "inner"
    )
    return explode_struct_array(records, array(error_structs), ["file_id", "line_no"])


def saved_history_types(
    spark: SparkSession, source: Source, from_csv: bool = False
) -> DataFrame:
    """Infer the type of every column of every readable history: empty, integer, decimal, timestamp or text.

    A type must fit all of a column's values exactly as written, so ``007`` makes a column text.
    """
    lines = _split_lines(spark, source, from_csv)
    value = col("value")
    is_record = col("line_no") != 0
    value_type = (
        when(value.isNull(), "missing")
        .when(is_integer(value), "integer")
        .when(is_decimal(value), "decimal")
        .when(to_time(value).isNotNull(), "timestamp")
        .otherwise("text")
    )
    # A non-outer explode would make Spark filter on the array first, splitting every line a second time.
    cells = lines.select(
        "file_id", "line_no", posexplode_outer("fields").alias("place", "value")
    )
    type_names = ("missing", "integer", "decimal", "timestamp", "text")
    type_counts = (
        cells.withColumn("kind", when(is_record, value_type))
        .groupBy("file_id", "place")
        .agg(*(count_if(col("kind") == name).alias(name) for name in type_names))
    )
    non_null_count = col("record_count") - col("missing")
    inferred_type = (
        when(non_null_count == 0, "empty")
        .when(col("integer") == non_null_count, "integer")
        .when(col("integer") + col("decimal") == non_null_count, "decimal")
        .when(col("timestamp") == non_null_count, "timestamp")
        .otherwise("text")
    )
    readable_files = _validate_files(lines).where(
        col("status").isin(*READABLE_STATUSES)
    )
    return look_up(type_counts, readable_files, "file_id").select(
        "file_id",
        (col("place") + 1).alias("column_no"),
        get("header", "place").alias("column_name"),
        inferred_type.alias("inferred_type"),
        col("missing").alias("missing_count"),
    )


def saved_history_records(
    spark: SparkSession, source: Source, from_csv: bool = False
) -> DataFrame:
    """Parse the ids, author, revision and time of every record in the readable histories, resolving header aliases."""
    lines = _split_lines(spark, source, from_csv)
    readable_files = _validate_files(lines).where(
        col("status").isin(*READABLE_STATUSES)
    )
    records = join_group_aggregate(
        lines.where(col("line_no") != 0), readable_files, ["file_id"], "inner"
    )
    return records.select("file_id", "line_no", *_report_context_columns())


def saved_history_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    skip_terms: Sequence[str] = REQUIREMENT_SKIP_TERMS,
    from_csv: bool = False,
) -> DataFrame:
    """Build the requirement report from saved histories, comparing each record's text with the previous record's.

    Each file must contain the children of one parent, in order. For files with many parents, such as those that
    ``requirement_report`` saves, use ``saved_requirement_report``. Files whose status is not ``ok`` are listed with
    their status in ``rejected_files``, next to the report.
    """
    lines = _split_lines(spark, source, from_csv)
    files = stage(_validate_files(lines))
    is_ok = col("status") == "ok"
    headers = files.where(is_ok).select(
        "file_id", "header", _reported_column_positions(skip_terms).alias("places")
    )
    records = lines.where(col("line_no") != 0).drop("line_text")
    record_pairs = (
        Timeline.of(records, ["file_id"], ["line_no"])
        .with_previous(records, ["fields"])
        .where(HAS_PREVIOUS)
    )
    pairs_with_header = look_up(record_pairs, headers, "file_id")

    def diff_field(position: Column) -> Column:
        name, old, new = (
            get(fields, position)
            for fields in (col("header"), before("fields"), col("fields"))
        )
        change_columns = [
            value.alias(alias) for value, alias in zip((name, old, new), CHANGE_COLUMNS)
        ]
        return when(
            is_distinct_from(old, new), struct(position.alias("place"), *change_columns)
        )

    record_diffs = pairs_with_header.select(
        "file_id",
        "line_no",
        *_report_context_columns(),
        transform("places", diff_field).alias("slots"),
    )
    changes = stage(
        explode_struct_array(record_diffs, col("slots"), ["*"]).drop("slots")
    )
    output_columns = ["file_id", "line_no", *REQUIREMENT_LAYOUT]
    report = changes.orderBy(
        asc_nulls_last("revtstmp"), "file_id", "line_no", "place"
    ).select(output_columns)
    rejected_files = files.where(~is_ok).select(
        "file_id", col("status").alias("reason")
    )
    folder = resolve_output_folder(spark, output, "saved_history_report")
    run_concurrently(
        spark,
        partial(write_csv, report.withColumnsRenamed(CSV_HEADERS), f"{folder}/report"),
        partial(write_csv, rejected_files, f"{folder}/rejected_files"),
    )
    return changes.select(output_columns)


def _split_lines(spark: SparkSession, source: Source, from_csv: bool) -> DataFrame:
    lines = (
        read_records(spark, source)
        if from_csv
        else repartition_if_few_splits(open_tables(spark, source)["history_lines"])
    )
    return lines.select(
        "file_id",
        "line_no",
        "line_text",
        split_record(col("line_text")).alias("fields"),
    )


def _validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's ``file_id``, ``header`` (null if unusable), ``record_count`` and ``status``."""
    is_record = col("line_no") != 0
    # A malformed record has null fields, so it gets a field count of 0, which matches no header.
    field_count = when(is_record, coalesce(array_size("fields"), lit(0)))
    header_names = transform("fields", lambda name: coalesce(name, lit("")))
    files = lines.groupBy("file_id").agg(
        F.max(when(~is_record, header_names)).alias("names"),
        count_if(is_record).alias("record_count"),
        F.min(field_count).alias("narrowest"),
        F.max(field_count).alias("widest"),
    )
    column_count = array_size("names")
    files = files.withColumn(
        "header",
        when(array_size(array_distinct("names")) == column_count, col("names")),
    )
    status = (
        when(col("header").isNull(), "no_header")
        .when(
            ~reduce(
                and_,
                (_resolve_header_name(name).isNotNull() for name in HEADER_ALIASES),
            ),
            "missing_column",
        )
        .when(
            (col("narrowest") != column_count) | (col("widest") != column_count),
            "unreadable",
        )
        .when(col("record_count") == 0, "empty")
        .when(col("record_count") == 1, "single_row")
        .otherwise("ok")
    )
    return files.select("file_id", "header", "record_count", status.alias("status"))


def _resolve_header_name(report_column: str) -> Column:
    """Return the first alias of a report column that is present in the file's header, or null."""
    return coalesce(
        *(
            when(array_contains("header", name), name)
            for name in HEADER_ALIASES[report_column]
        )
    )


def _get_field(report_column: str) -> Column:
    return get(
        "fields",
        (array_position("header", _resolve_header_name(report_column)) - 1).cast("int"),
    )


def _report_context_columns() -> list[Column]:
    *ids, revision_time = (
        parse(_get_field(name)).alias(name) for name, parse in _PARSERS.items()
    )
    return [*ids, _get_field("user_name").alias("user_name"), revision_time]


def _reported_column_positions(skip_terms: Sequence[str]) -> Column:
    """Return the zero-based positions of the header names that contain none of the skip terms."""
    pattern = (
        f"(?iu){'|'.join(map(re.escape, skip_terms))}"
        if skip_terms
        else _NEVER_MATCH_PATTERN
    )
    return array_compact(
        transform("header", lambda name, position: when(~name.rlike(pattern), position))
    )

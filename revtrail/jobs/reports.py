"""Change reports for auditors: the user, field, old value, new value and time of each change.

Each job writes its report, the compared histories and its counts as CSV to a subfolder of ``output`` named
after the job. A rerun overwrites them. The jobs share these options:

``compare``
    ``"sequence"`` compares an event or requirement snapshot with the previous snapshot under the same owner, even
    a sibling's. ``"entity"`` compares it only with its own previous snapshot, giving a per-entity edit history.
``skip_terms``
    Columns whose name contains one of these are not reported.
``lookup_join``
    ``"inner"`` drops snapshots with an unknown author, investigator or code; ``"left"`` keeps them.
``single_file``
    Writes the report as one file and the histories in comparison order, for manual review.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revtrail.model import LEVELS
from revtrail.plans import comparisons, histories, reports
from revtrail.plans.comparisons import BY_ENTITY, BY_SEQUENCE, Comparison
from revtrail.plans.reports import CSV_HEADERS, Report
from revtrail.session import run_concurrently, eager_shuffle_cleanup
from revtrail.sources.csv_files import read_back, write_csv
from revtrail.sources.tables import Source, open_tables
from revtrail.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def protocol_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    protocol_ids: Sequence[int] | None = None,
    skip_terms: Sequence[str] = comparisons.PROTOCOL_SKIP_TERMS,
    flag_columns: Collection[str] | None = None,
    lookup_join: str = "inner",
    single_file: bool = False,
) -> DataFrame:
    """Report every field change of every protocol, and all values of protocols that were saved only once.

    The values 0 and 1 are rendered as False and True in every numeric column, or only in ``flag_columns`` if given.
    """
    history = histories.protocol_history(
        open_tables(spark, source), protocol_ids, lookup_join
    )
    recode_flags = True if flag_columns is None else flag_columns
    comparison = comparisons.compare_protocols(
        history, skip_terms, recode_flags
    ).staged()
    folder = resolve_output_folder(spark, output, "protocol_report")
    return _publish_report(
        spark,
        partial(reports.protocol_report, comparison),
        {"protocol": comparison},
        folder,
        single_file,
    )


def event_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    protocol_ids: Sequence[int] | None = None,
    compare: str = BY_SEQUENCE,
    skip_terms: Sequence[str] = comparisons.EVENT_SKIP_TERMS,
    lookup_join: str = "inner",
    single_file: bool = False,
) -> DataFrame:
    """Report the field differences between consecutive event snapshots of each protocol."""
    history = histories.event_history(
        open_tables(spark, source), protocol_ids, lookup_join
    )
    comparison = comparisons.compare_within_protocols(
        history, skip_terms, compare
    ).staged()
    folder = resolve_output_folder(spark, output, "event_report")
    return _publish_report(
        spark,
        partial(reports.event_report, comparison),
        {"event": comparison},
        folder,
        single_file,
    )


def requirement_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    parent_ids: Sequence[int] | None = None,
    compare: str = BY_SEQUENCE,
    skip_terms: Sequence[str] = comparisons.REQUIREMENT_SKIP_TERMS,
    lookup_join: str = "inner",
    single_file: bool = False,
) -> DataFrame:
    """Report the field differences between consecutive snapshots of each requirement's direct children."""
    history = histories.requirement_history(
        open_tables(spark, source), None, parent_ids, lookup_join
    )
    comparison = comparisons.compare_within_parents(
        history, skip_terms, compare
    ).staged()
    folder = resolve_output_folder(spark, output, "requirement_report")
    build_report = partial(reports.requirement_report, comparison)
    return _publish_report(
        spark, build_report, {"requirement": comparison}, folder, single_file
    )


def combined_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    protocol_ids: Sequence[int] | None = None,
    compare: str = BY_SEQUENCE,
    skip_terms: Sequence[str] = comparisons.COMBINED_SKIP_TERMS,
    include_created: bool = False,
    lookup_join: str = "inner",
    single_file: bool = False,
) -> DataFrame:
    """Report the protocol, event and requirement changes of each protocol, with titles and labels filled in.

    The files list each protocol's own changes, then its events', then its requirements', each in time order.
    ``include_created`` adds the values of protocols that were saved only once.
    """
    tables = open_tables(spark, source)
    with eager_shuffle_cleanup(spark):
        level_comparisons = reports.compare_levels(
            tables,
            protocol_ids,
            compare,
            skip_terms,
            include_created,
            lookup_join,
            lend=reports.title_and_label,
        )
    folder = resolve_output_folder(spark, output, "combined_report")
    return _publish_report(
        spark,
        partial(reports.combined_report, level_comparisons),
        level_comparisons._asdict(),
        folder,
        single_file,
    )


def combined_report_by_entity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    compare: str = BY_ENTITY,
) -> DataFrame:
    """Report changes at all three levels, comparing only snapshots of the same entity."""
    return combined_report(
        spark,
        source,
        resolve_output_folder(spark, output, f"by_{compare}"),
        compare=compare,
    )


def requirement_report_by_entity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    parent_ids: Sequence[int] | None = None,
    compare: str = BY_ENTITY,
) -> DataFrame:
    """Report changes to derived requirements, comparing only snapshots of the same requirement."""
    return requirement_report(
        spark,
        source,
        resolve_output_folder(spark, output, f"by_{compare}"),
        parent_ids,
        compare,
    )


def combined_report_complete(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    protocol_ids: Sequence[int] | None = None,
    lookup_join: str = "left",
) -> DataFrame:
    """Report all three levels, including snapshots whose author, investigator or code is unknown."""
    folder = resolve_output_folder(spark, output, f"{lookup_join}_lookups")
    return combined_report(spark, source, folder, protocol_ids, lookup_join=lookup_join)


def combined_report_one_protocol(
    spark: SparkSession, source: Source, output: str | None = None, protocol_id: int = 1
) -> DataFrame:
    """Write the combined report of one protocol as a single file."""
    folder = resolve_output_folder(spark, output, f"protocol_{protocol_id}")
    return combined_report(spark, source, folder, [protocol_id], single_file=True)


def event_report_one_protocol(
    spark: SparkSession, source: Source, output: str | None = None, protocol_id: int = 1
) -> DataFrame:
    """Write the event report of one protocol as a single file."""
    folder = resolve_output_folder(spark, output, f"protocol_{protocol_id}")
    return event_report(spark, source, folder, [protocol_id], single_file=True)


def requirement_report_one_parent(
    spark: SparkSession, source: Source, output: str | None = None, parent_id: int = 3
) -> DataFrame:
    """Write the report for the direct children of one requirement as a single file."""
    folder = resolve_output_folder(spark, output, f"parent_{parent_id}")
    return requirement_report(spark, source, folder, [parent_id], single_file=True)


def combined_report_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    protocol_ids: Sequence[int] | None = None,
    compare: str = BY_SEQUENCE,
) -> DataFrame:
    """Export the combined report with rows numbered per protocol, so that any row can be cited.

    The result is read back from the exported files.
    """
    with eager_shuffle_cleanup(spark):
        level_comparisons = reports.compare_levels(
            open_tables(spark, source),
            protocol_ids,
            compare,
            lend=reports.title_and_label,
        )
    numbered_rows = reports.combined_report(level_comparisons).numbered_rows(
        per=["cp_id"]
    )
    export_rows = numbered_rows.withColumnsRenamed(CSV_HEADERS)
    path = f"{resolve_output_folder(spark, output, 'combined_report_export')}/report"
    with eager_shuffle_cleanup(spark):
        write_csv(export_rows, path)
    return read_back(spark, path, export_rows.schema).toDF(*numbered_rows.columns)


def save_report(report: Report, path: str, single_file: bool = False) -> None:
    """Write a report as CSV in report order, with the auditor-facing column headers."""
    write_csv(report.sorted_rows().withColumnsRenamed(CSV_HEADERS), path, single_file)


def save_history(compared: Comparison, path: str, in_order: bool = False) -> None:
    """Write a report's source history as CSV, using the report's column names."""
    write_csv(compared.history.with_csv_headers(compared.history_rows(in_order)), path)


def save_counts(compared: Mapping[str, Comparison], path: str) -> None:
    """Write and log each level's counts of rows read, changes found, changes kept and creation records."""
    counts = comparisons.summarize_comparisons(compared, "entity_type")
    write_csv(counts.orderBy("entity_type").limit(len(LEVELS)), path)
    if log.isEnabledFor(logging.INFO):
        for level_counts in read_back(counts.sparkSession, path, counts.schema).take(
            len(LEVELS)
        ):
            log.info(
                "%s history: %d rows read, %d changes found, %d changes kept, %d creation records",
                *level_counts,
            )


def _publish_report(
    spark: SparkSession,
    build_report: Callable[[], Report],
    compared: Mapping[str, Comparison],
    folder: str,
    single_file: bool,
) -> DataFrame:
    """Build and save the report concurrently with its histories and counts, and return its rows."""

    def build_and_save_report() -> DataFrame:
        report = build_report()
        save_report(report, f"{folder}/report", single_file)
        return report.rows()

    save_history_tasks = (
        partial(
            save_history, comparison, f"{folder}/{level}_history", in_order=single_file
        )
        for level, comparison in compared.items()
    )
    with eager_shuffle_cleanup(spark):
        return run_concurrently(
            spark,
            build_and_save_report,
            partial(save_counts, compared, f"{folder}/counts"),
            *save_history_tasks,
        )[0]

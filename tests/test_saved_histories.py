"""Test saved CSV history jobs against hand-computed results. All files and malformed records are synthetic."""

from collections import Counter
from datetime import datetime

import pytest

from revtrail.jobs import saved_histories
from revtrail.operators.changes import CHANGE_COLUMNS
from tests.made_up_tables import tuples_to_rows, write_tables
from tests.support import to_multiset

HEADER = 'IDENTIFIER,rev,cpid,cpeid,User,revtstmp,time,"Kit no., `old`",QUANTITY,Lead_Time,NOTES'
FIRST_ROW = "7,1,3,5,Ada Lee,2024-01-01 09:00:00,2024-02-01 09:00:00,007,2,NA,"
SECOND_ROW = (
    '7,2,3,x,Bo Kim,2024-01-02 09:00:00,2024-02-02 09:00:00,"a ""b"", c",2.50,,'
)
FILES = {
    "ok": [HEADER, FIRST_ROW, SECOND_ROW],
    "single_row": [HEADER, FIRST_ROW],
    "empty": [HEADER],
    "unreadable": [HEADER, FIRST_ROW, f"{SECOND_ROW},surplus"],
    "missing_column": [HEADER.replace("User", "user"), FIRST_ROW, '"cut off'],
    "no_header": [HEADER.replace("NOTES", "QUANTITY"), FIRST_ROW],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [
        (file_id, *numbered_line)
        for file_id, lines in enumerate(FILES.values())
        for numbered_line in enumerate(lines)
    ]
    return write_tables(
        tmp_path_factory.mktemp("saved"),
        {"history_lines": tuples_to_rows("file_id line_no line_text", *rows)},
    )


def test_assigns_first_matching_status_to_each_file(spark, folder):
    assert to_multiset(saved_histories.saved_history_check(spark, folder)) == Counter(
        (
            file_id,
            status,
            len(lines) - 1,
            *((None, None) if status == "no_header" else ("rev", "time")),
        )
        for file_id, (status, lines) in enumerate(FILES.items())
    )


def test_reports_each_invalid_record_with_offending_text(spark, folder):
    assert to_multiset(saved_histories.saved_history_faults(spark, folder)) == Counter(
        [
            (0, 2, "invalid_value", "cpeid", "x"),
            (3, 2, "too_many_fields", None, f"{SECOND_ROW},surplus"),
            (4, 2, "malformed", None, '"cut off'),
        ]
    )


def test_inferred_types_fit_all_raw_values(spark, folder):
    column_profiles = (
        saved_histories.saved_history_types(spark, folder)
        .where("file_id = 0")
        .orderBy("column_no")
        .collect()
    )
    assert [(row.inferred_type, row.missing_count) for row in column_profiles] == [
        *[("integer", 0)] * 3,
        *[("text", 0)] * 2,
        *[("timestamp", 0)] * 2,
        *[("text", 0), ("decimal", 0), ("text", 1), ("empty", 2)],
    ]


def test_report_parses_records_using_file_header(spark, folder):
    report_df = saved_histories.saved_history_report(spark, folder)
    assert to_multiset(report_df, *CHANGE_COLUMNS) == Counter(
        [
            ("cpeid", "5", "x"),
            ("Kit no., `old`", "007", 'a "b", c'),
            ("QUANTITY", "2", "2.50"),
        ]
    )
    assert to_multiset(report_df.drop(*CHANGE_COLUMNS)) == {
        (0, 2, 3, None, 7, 2, "Bo Kim", datetime(2024, 2, 2, 9)): 3
    }


@pytest.mark.parametrize(("skip_terms", "changes"), [([], 8), (["NO.,", "."], 7)])
def test_skip_terms_are_case_insensitive_literals(spark, folder, skip_terms, changes):
    assert (
        saved_histories.saved_history_report(
            spark, folder, skip_terms=skip_terms
        ).count()
        == changes
    )


@pytest.mark.parametrize("job", ["check", "faults", "types", "records", "report"])
def test_missing_table_raises_with_table_name_instead_of_falling_back(
    spark, traced_folder, job
):
    for source in (traced_folder, {}):
        with pytest.raises(
            FileNotFoundError, match="Required table missing: .*history_lines"
        ):
            getattr(saved_histories, f"saved_history_{job}")(spark, source)

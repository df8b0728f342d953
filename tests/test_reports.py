"""Test the reports and their output files against hand-computed expected rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from revtrail.functions.columns import MissingColumnError
from revtrail.jobs import reports
from revtrail.operators.changes import CHANGE_COLUMNS
from revtrail.sources.tables import open_tables
from tests.made_up_tables import build_example_tables
from tests.support import to_multiset, read_csv_files, read_csv_records

PROTOCOL_REPORT = """
CP_ID,CPE_ID,SR_ID,REV,column_name,old_value,new_value,user,timestamp
1,,,3,TITLE,Lung,Lung v2,Bo Kim,2024-01-03 09:00:00
1,,,3,ENROLLMENT,,50,Bo Kim,2024-01-03 09:00:00
1,,,3,user_id,True,2,Bo Kim,2024-01-03 09:00:00
1,,,3,User,Ada Lee,Bo Kim,Bo Kim,2024-01-03 09:00:00
2,,,8,TITLE,,Skin,,2024-01-08 09:00:00
2,,,8,PRINCIPAL_INVESTIGATOR_ID,,2,,2024-01-08 09:00:00
2,,,8,ENROLLMENT,,True,,2024-01-08 09:00:00
2,,,8,Principal Investigator,,Bo Kim,,2024-01-08 09:00:00
"""
EVENT_REPORT = """
CP_ID,CP Short Title,CPE_ID,Collection Point Label,SR_ID,column_name,old_value,new_value,REV,user,timestamp
1,LUNG,11,Week 2,,collection_point_label,Baseline,Week 2,5,Ada Lee,2024-01-05 09:00:00
1,LUNG,11,Week 2,,cpe_id,10,11,5,Ada Lee,2024-01-05 09:00:00
1,LUNG,11,Week 2,,IDENTIFIER,10,11,5,Ada Lee,2024-01-05 09:00:00
1,LUNG,11,Week 2,,EVENT_POINT,0,7,5,Ada Lee,2024-01-05 09:00:00
1,LUNG,11,Week 2,,User,Bo Kim,Ada Lee,5,Ada Lee,2024-01-05 09:00:00
1,LUNG,11,Week 2,,EVENT_POINT,7,14,6,Ada Lee,2024-01-06 09:00:00
"""
REQUIREMENT_REPORT = """
CP_ID,CPE_ID,SR_ID,column_name,old_value,new_value,REV,user,timestamp
1,11,102,QUANTITY,6.00,,9,Ada Lee,2024-01-09 09:00:00
"""
COMBINED_REPORT = """
CP_ID,CP Short Title,CPE_ID,Collection Point Label,SR_ID,SR Name,REV,column_name,old_value,new_value,user,timestamp
1,LUNG,,,,,3,TITLE,Lung,Lung v2,Bo Kim,2024-01-03 09:00:00
1,LUNG,,,,,3,ENROLLMENT,,50,Bo Kim,2024-01-03 09:00:00
1,LUNG,,,,,3,user_id,1,2,Bo Kim,2024-01-03 09:00:00
1,LUNG,,,,,3,User,Ada Lee,Bo Kim,Bo Kim,2024-01-03 09:00:00
1,LUNG,11,Week 2,,,5,collection_point_label,Baseline,Week 2,Ada Lee,2024-01-05 09:00:00
1,LUNG,11,Week 2,,,5,EVENT_POINT,0,7,Ada Lee,2024-01-05 09:00:00
1,LUNG,11,Week 2,,,5,User,Bo Kim,Ada Lee,Ada Lee,2024-01-05 09:00:00
1,LUNG,11,Week 2,,,6,EVENT_POINT,7,14,Ada Lee,2024-01-06 09:00:00
1,LUNG,10,,100,Draw,5,QUANTITY,5.00,6.00,Ada Lee,2024-01-05 09:00:00
1,LUNG,10,,100,Draw,5,user_id,2,1,Ada Lee,2024-01-05 09:00:00
1,LUNG,10,,100,Draw,5,User,Bo Kim,Ada Lee,Ada Lee,2024-01-05 09:00:00
1,LUNG,11,Week 2,102,Slide,7,SPECIMEN_TYPE_ID,2,3,Ada Lee,2024-01-07 09:00:00
1,LUNG,11,Week 2,102,Slide,7,sr_name,Draw,Slide,Ada Lee,2024-01-07 09:00:00
1,LUNG,11,Week 2,102,Slide,7,cpeid,10,11,Ada Lee,2024-01-07 09:00:00
1,LUNG,11,Week 2,102,Slide,7,specimen_type,Blood,Tissue,Ada Lee,2024-01-07 09:00:00
1,LUNG,11,Week 2,102,Slide,9,QUANTITY,6.00,,Ada Lee,2024-01-09 09:00:00
"""


@pytest.fixture
def traced(spark, traced_folder):
    tables = open_tables(spark, traced_folder)
    return {name: tables[name] for name in build_example_tables()}


def records(csv_text):
    return [line.split(",") for line in csv_text.strip().splitlines()]


def test_protocol_report_file(spark, traced_folder, tmp_path):
    reports.protocol_report(spark, traced_folder, tmp_path, single_file=True)
    assert read_csv_files(tmp_path / "protocol_report/report") == [
        records(PROTOCOL_REPORT)
    ]
    assert [
        row["REV"]
        for row in read_csv_records(tmp_path / "protocol_report/protocol_history")
    ] == ["1", "3", "8"]


def test_event_report_file(spark, traced_folder, tmp_path):
    reports.event_report_one_protocol(spark, traced_folder, tmp_path, protocol_id=1)
    assert read_csv_files(tmp_path / "protocol_1/event_report/report") == [
        records(EVENT_REPORT)
    ]


def test_requirement_report_file_and_counts(spark, traced_folder, tmp_path, caplog):
    caplog.set_level("INFO", "revtrail")
    reports.requirement_report_one_parent(spark, traced_folder, tmp_path, parent_id=101)
    folder = tmp_path / "parent_101/requirement_report"
    assert read_csv_files(folder / "report") == [records(REQUIREMENT_REPORT)]
    assert read_csv_files(folder / "counts")[0][1:] == [
        ["requirement", "2", "4", "1", "0"]
    ]
    assert "2 rows read, 4 changes found, 1 changes kept" in caplog.text


def test_combined_report_file_and_histories(spark, traced_folder, tmp_path):
    reports.combined_report_one_protocol(spark, traced_folder, tmp_path, protocol_id=1)
    folder = tmp_path / "protocol_1/combined_report"
    assert read_csv_files(folder / "report") == [records(COMBINED_REPORT)]
    row_counts = [
        len(read_csv_records(folder / f"{level}_history"))
        for level in ("protocol", "event", "requirement")
    ]
    assert row_counts == [2, 3, 4]


@pytest.mark.parametrize("single_file", [False, True])
def test_empty_rerun_overwrites_report_with_header_only(
    spark, traced_folder, tmp_path, single_file
):
    full_df = reports.event_report(spark, traced_folder, tmp_path)
    empty_df = reports.event_report(
        spark, traced_folder, tmp_path, protocol_ids=[404], single_file=single_file
    )
    assert (empty_df.count(), empty_df.dtypes) == (0, full_df.dtypes)
    assert read_csv_files(tmp_path / "event_report/report") == [
        records(EVENT_REPORT)[:1]
    ]


def test_entity_comparison_reports_only_actual_edits(spark, traced_folder):
    edits_df = reports.event_report(spark, traced_folder, compare="entity")
    assert to_multiset(edits_df, "cpe_id", "rev", *CHANGE_COLUMNS) == {
        (11, 6, "EVENT_POINT", "7", "14"): 1
    }


def test_sequence_and_entity_comparisons_match_for_single_child(spark, traced_folder):
    by_sequence, by_entity = (
        to_multiset(reports.requirement_report(spark, traced_folder, compare=mode))
        for mode in ("sequence", "entity")
    )
    assert by_sequence and by_sequence == by_entity


def test_left_lookup_join_attributes_edit_to_original_revision(spark, traced_folder):
    report_df = reports.protocol_report(
        spark, traced_folder, protocol_ids=[1], lookup_join="left"
    )
    assert to_multiset(
        report_df.where("column_name = 'TITLE'"), "rev", "user_name"
    ) == {(2, "Ada Lee"): 1}


def test_flag_columns_and_skip_terms_are_configurable(spark, traced_folder):
    report_df = reports.protocol_report(
        spark,
        traced_folder,
        skip_terms=["REV", "investigator", "title"],
        flag_columns=["enrollment"],
    )
    assert to_multiset(report_df, *CHANGE_COLUMNS) == Counter(
        [
            ("ENROLLMENT", None, "50"),
            ("user_id", "1", "2"),
            ("User", "Ada Lee", "Bo Kim"),
            ("ENROLLMENT", None, "True"),
        ]
    )


def test_combined_report_can_include_new_protocols(spark, traced_folder):
    report_df = reports.combined_report(
        spark, traced_folder, protocol_ids=[2], include_created=True
    )
    assert to_multiset(report_df, "cp_short_title", "new_value") == {
        (None, value): 1 for value in ("Skin", "2", "1", "Bo Kim")
    }


def test_unknown_audit_columns_are_compared_regardless_of_name_case(spark, traced):
    audit_df = traced["event_aud"].withColumns(
        {"Kit no.": col("rev") * 2, "Short_Title": col("rev").cast("string")}
    )
    uppercase_tables = {
        name: df.toDF(*map(str.upper, df.columns)) for name, df in traced.items()
    }
    report_df = reports.event_report(
        spark, {**uppercase_tables, "event_aud": audit_df}, compare="entity"
    )
    assert to_multiset(report_df, *CHANGE_COLUMNS) == Counter(
        [("EVENT_POINT", "7", "14"), ("KIT NO.", "10", "12"), ("SHORT_TITLE", "5", "6")]
    )


@pytest.mark.parametrize(
    ("job", "table", "name"),
    [
        (reports.protocol_report, "protocol_aud", "principal_investigator_id"),
        (reports.event_report, "revisions", "user_id"),
        (reports.requirement_report, "requirement_aud", "specimen_type_id"),
        (reports.combined_report, "event_aud", "identifier"),
    ],
)
def test_missing_column_error_names_table_and_column(spark, traced, job, table, name):
    with pytest.raises(MissingColumnError, match=f"{table}: {name}"):
        job(spark, {**traced, table: traced[table].drop(name)})


@pytest.mark.parametrize("option", ["compare", "lookup_join"])
def test_rejects_invalid_option_value(spark, traced_folder, option):
    with pytest.raises(ValueError, match=option):
        reports.event_report(spark, traced_folder, **{option: "sideways"})


def test_single_file_output_matches_part_files_in_timestamp_order(
    many_tasks_spark, odd_folder, tmp_path
):
    report_df = reports.requirement_report(many_tasks_spark, odd_folder, tmp_path)
    folder = tmp_path / "requirement_report/report"
    part_files = read_csv_files(folder)
    timestamps = [row["timestamp"] for row in read_csv_records(folder)]
    assert (len(part_files), len(timestamps), timestamps[-1]) == (
        8,
        report_df.count(),
        "",
    )
    assert timestamps == sorted(
        timestamps, key=lambda timestamp: (timestamp == "", timestamp)
    )
    for _ in range(2):
        reports.requirement_report(
            many_tasks_spark, odd_folder, tmp_path, single_file=True
        )
        assert read_csv_files(folder) == [
            [part_files[0][0], *(record for file in part_files for record in file[1:])]
        ]


def test_exported_files_are_sorted_by_protocol_and_line_number(
    many_tasks_spark, odd_folder, tmp_path
):
    export_df = reports.combined_report_export(many_tasks_spark, odd_folder, tmp_path)
    folder = tmp_path / "combined_report_export/report"
    assert len(read_csv_files(folder)) > 1
    written_rows = [
        (int(row["CP_ID"]), int(row["line_no"]), row["new_value"] or None)
        for row in read_csv_records(folder)
    ]
    assert written_rows == sorted(
        to_multiset(export_df, "cp_id", "line_no", "new_value")
    )


def test_full_report_equals_union_of_scoped_reports(spark, odd_folder):
    scoped_reports = [
        to_multiset(reports.combined_report(spark, odd_folder, protocol_ids=ids))
        for ids in (range(-1, 2), range(2, 14))
    ]
    assert all(scoped_reports)
    assert (
        to_multiset(reports.combined_report(spark, odd_folder))
        == scoped_reports[0] + scoped_reports[1]
    )

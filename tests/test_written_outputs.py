"""Tests for the output files written by non-report jobs."""

import json
from collections import Counter

import pytest

from revtrail.jobs import (
    change_logs,
    integrity,
    point_in_time,
    report_quality,
    saved_histories,
)
from revtrail.model import LEVELS
from revtrail.sources.tables import open_tables
from tests.support import to_multiset, read_csv_records


def test_rerun_overwrites_output_tables(spark, odd_folder, traced_folder, tmp_path):
    for job, table in (
        (change_logs.full_change_log, "log"),
        (point_in_time.requirement_versions, "versions"),
    ):
        job(spark, odd_folder, tmp_path)
        expected = to_multiset(job(spark, traced_folder))
        job(spark, traced_folder, tmp_path)
        assert (
            to_multiset(spark.read.parquet(str(tmp_path / job.__name__ / table)))
            == expected
        )


def test_unrelated_files_in_output_dir_are_preserved(spark, traced_folder, tmp_path):
    unrelated_file = tmp_path / "full_change_log" / "note.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("kept")
    change_logs.full_change_log(spark, traced_folder, tmp_path)
    assert unrelated_file.read_text() == "kept"


def test_refuses_to_overwrite_dir_not_written_by_job(spark, traced_folder, tmp_path):
    unrelated_file = tmp_path / "full_change_log" / "log" / "note.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("kept")
    with pytest.raises(FileExistsError, match="full_change_log/log"):
        change_logs.full_change_log(spark, traced_folder, tmp_path)
    assert unrelated_file.read_text() == "kept"


def test_change_documents_are_json_lines(spark, traced_folder, tmp_path):
    change_logs.change_documents(spark, traced_folder, tmp_path)
    files = (tmp_path / "change_documents/documents").glob("*.json")
    assert [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ] == [
        {
            "identifier": 11,
            "rev": 6,
            "user_id": 1,
            "revtstmp": "2024-01-06T09:00:00.000000",
            "changes": [
                {"column_name": "event_point", "old_value": "7", "new_value": "14"}
            ],
        }
    ]


def test_dropped_rows_are_quarantined_with_all_columns(spark, odd_folder, tmp_path):
    dropped_counts = to_multiset(
        report_quality.dropped_audit_rows(spark, odd_folder, tmp_path), "entity_type"
    )
    for level in LEVELS:
        audit_df = open_tables(spark, odd_folder)[level.audit_table]
        quarantined_df = spark.read.parquet(
            str(tmp_path / "dropped_audit_rows" / level.audit_table)
        )
        assert quarantined_df.columns == [*audit_df.columns, "reason"]
        assert quarantined_df.count() == dropped_counts[level.name,] > 0
        assert to_multiset(quarantined_df.drop("reason")) <= to_multiset(audit_df)


def test_seals_match_last_link_of_each_hash_chain(spark, odd_folder, tmp_path):
    chain = sorted(to_multiset(integrity.audit_hash_chain(spark, odd_folder, tmp_path)))
    last_links = {link[0]: link for link in chain}
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "audit_hash_chain/seals"))
    ) == Counter(last_links.values())


def test_saved_history_report_is_sorted_by_timestamp_and_lists_rejected_files(
    spark, odd_folder, tmp_path
):
    report_df = saved_histories.saved_history_report(spark, odd_folder, tmp_path)
    timestamps = [
        row["timestamp"]
        for row in read_csv_records(tmp_path / "saved_history_report/report")
    ]
    assert len(timestamps) == report_df.count()
    assert timestamps == sorted(timestamps, key=lambda ts: (ts == "", ts))
    rejected_files = read_csv_records(tmp_path / "saved_history_report/rejected_files")
    expected = to_multiset(
        saved_histories.saved_history_check(spark, odd_folder).where("status != 'ok'"),
        "file_id",
        "status",
    )
    assert (
        Counter((int(row["file_id"]), row["reason"]) for row in rejected_files)
        == expected
    )

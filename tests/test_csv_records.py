"""Parsing CSV files into records and rebuilding reports from saved histories."""

import csv
import io
import random
from collections import Counter

import pyarrow as pa
import pytest

from revtrail.jobs import reports, saved_histories
from revtrail.plans.reports import REQUIREMENT_LAYOUT
from revtrail.sources.csv_files import read_csv
from revtrail.sources.tables import REQUIRED_COLUMNS
from tests.support import to_multiset, create_session_with_sizes


def encode_csv(records, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def test_long_record_stays_intact_and_unclosed_quote_does_not_merge_lines(
    spark, tmp_path
):
    header = "IDENTIFIER,REV,cpid,cpeid,User,time,NOTES\n"
    record_prefix = '1,1,1,1,Ada,,"'
    (tmp_path / "long.csv").write_text(
        header + record_prefix + "line\n" * 100_001 + '"\n1,2,1,1,Ada,,short\n'
    )
    # The malformed data is synthetic.
    (tmp_path / "damaged.csv").write_text(header + record_prefix + "line\n" * 1_000)
    (tmp_path / "truncated.csv").touch()
    status_df = saved_histories.saved_history_check(
        create_session_with_sizes(spark, 100_000), tmp_path, from_csv=True
    )
    assert to_multiset(status_df, "status", "record_count") == {
        ("ok", 2): 1,
        ("unreadable", 1_000): 1,
        ("no_header", 0): 1,
    }


@pytest.mark.parametrize("split_bytes", [17, 100_000])
def test_quarantines_non_utf8_records_regardless_of_split_boundaries(
    spark, tmp_path, split_bytes
):
    names = ["Zoé", "Lée,\nAnn", "Ann\nLée", "René \N{REPLACEMENT CHARACTER}"] * 6
    # The mixed-encoding data is synthetic.
    records = (
        encode_csv([[n, name]]).encode("utf-8" if n % 3 else "latin-1", "ignore")
        for n, name in enumerate(names)
    )
    (tmp_path / "one.csv").write_bytes(b"id,name\r\n" + b"".join(records))
    session = create_session_with_sizes(spark, split_bytes)
    quarantine_path = str(tmp_path / "rejected")
    session.conf.set("spark.sql.files.maxPartitionNum", 4)
    valid_df = read_csv(session, str(tmp_path / "one.csv"), quarantine=quarantine_path)
    assert to_multiset(valid_df) == Counter(
        (n, name) for n, name in enumerate(names) if n % 3
    )
    quarantined = {
        row.fault: row.fields for row in spark.read.parquet(quarantine_path).collect()
    }
    assert quarantined.keys() == {
        f"record {n + 1} is not UTF-8" for n in range(0, len(names), 3)
    }
    assert quarantined["record 1 is not UTF-8"] == ["0", "Zo\N{REPLACEMENT CHARACTER}"]


def test_saved_history_report_matches_table_report(spark, odd_folder, tmp_path):
    tables = {
        name: spark.read.parquet(f"{odd_folder}/{name}.parquet")
        for name in REQUIRED_COLUMNS
    }
    # Saved histories only store timestamps to whole-second precision.
    tables["revisions"] = tables["revisions"].where(
        "extract(SECOND FROM revtstmp) % 1 = 0"
    )
    expected = to_multiset(
        reports.requirement_report(
            spark, tables, tmp_path, parent_ids=[3], single_file=True
        )
    )
    history_path = tmp_path / "requirement_report/requirement_history"
    report_df = saved_histories.saved_history_report(spark, history_path, from_csv=True)
    assert expected and to_multiset(report_df, *REQUIREMENT_LAYOUT) == expected

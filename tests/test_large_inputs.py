"""Test disk and memory optimizations for large inputs, using small inputs with lowered thresholds."""

import csv
import gzip
from pathlib import Path

import pytest
from revtrail.plans import histories
from revtrail.sources.csv_files import COMPRESSION_SETTING, write_csv
from revtrail.sources.tables import open_tables
from revtrail.sources.workspace import is_large, is_small
from tests.support import (
    read_csv_records,
    create_large_input_session,
    get_physical_plan,
)


@pytest.fixture
def large_spark(spark, odd_folder):
    return create_large_input_session(spark, odd_folder)


def read_compressed_records(folder: Path) -> list[dict[str, str]]:
    records = []
    for path in sorted(folder.glob("*.csv.gz")):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_compression_can_be_disabled(large_spark, odd_folder, tmp_path):
    large_spark.conf.set(COMPRESSION_SETTING, "none")
    audit_df = open_tables(large_spark, odd_folder)["requirement_aud"]
    write_csv(audit_df, str(tmp_path / "plain"))
    assert (
        is_large(audit_df)
        and len(read_csv_records(tmp_path / "plain")) == audit_df.count()
    )


def test_input_size_handles_special_characters_in_paths_and_is_unknown_without_files(
    spark, tmp_path
):
    spark.range(9).write.parquet(path := str(tmp_path / "a b+é 50%"))
    assert is_small(spark.read.parquet(path))
    assert not is_small(spark.range(9)) and not is_large(spark.range(9))


def test_numbering_large_history_scales_partitions_with_row_count(
    large_spark, odd_folder, monkeypatch
):
    monkeypatch.setattr("revtrail.plans.runs.SNAPSHOTS_PER_TASK", 50)
    history = histories.requirement_history(open_tables(large_spark, odd_folder))
    assert f"{history.runs.tasks}), REPARTITION_BY_NUM" in get_physical_plan(
        history.numbered()
    )

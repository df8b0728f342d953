"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from revtrail.catalog import all_jobs
from revtrail.cli import build_parser, main
from tests.made_up_tables import build_example_tables, write_tables
from tests.support import to_multiset, read_csv_records


def test_every_job_is_a_documented_command():
    parser = build_parser()
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for name, job in all_jobs().items():
        assert f"| `{name}` |" in job_docs
        assert parser.parse_args([name, "tables"]).job == name
        assert job.__doc__.splitlines()[0].endswith(".")
    assert "combined_report" in parser.format_help()


def test_options_are_parsed_as_job_parameter_types():
    options = build_parser().parse_args(
        "combined_report tables --protocol-ids 1 2 --skip-terms mod --single-file --compare entity".split()
    )
    assert (options.protocol_ids, options.skip_terms) == ([1, 2], ["mod"])
    assert (options.single_file, options.include_created, options.compare) == (
        True,
        False,
        "entity",
    )


def test_job_writes_output_files_and_result(spark, traced_folder, tmp_path, capsys):
    output = str(tmp_path)
    assert (
        main(
            [
                "event_report",
                traced_folder,
                "--compare",
                "entity",
                "--output",
                output,
                "--result",
                output,
            ]
        )
        == 0
    )
    assert [
        row["new_value"] for row in read_csv_records(tmp_path / "event_report/report")
    ] == ["14"]
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "event_report.parquet")), "new_value"
    ) == {("14",): 1}
    assert "EVENT_POINT" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_missing_column_exits_with_error_message(tmp_path, capsys):
    tables = {**build_example_tables(), "revisions": [{"rev": 1, "user_id": 1}]}
    assert (
        main(["backdated_revisions", write_tables(tmp_path, tables, complete=False)])
        == 1
    )
    assert "missing from revisions: revtstmp" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_missing_table_exits_with_error_message(tmp_path, capsys):
    assert main(["backdated_revisions", str(tmp_path)]) == 1
    assert (
        f"Required table missing: {tmp_path}/revisions.parquet"
        in capsys.readouterr().err
    )

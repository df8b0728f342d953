"""Tests for CSV I/O, the JDBC reader and the checkpoint directory."""

import gzip
import uuid
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from revtrail.jobs import reports
from revtrail.sources.csv_files import read_back, read_csv, write_csv
from revtrail.sources.database import Database
from revtrail.sources.tables import open_tables
from revtrail.sources.workspace import CHECKPOINT_SETTING, get_checkpoint_folder, stage
from revtrail.specifications import get_specification
from tests.made_up_tables import EDGE_CASE_TEXTS
from tests.support import assert_matches_sql, to_multiset, read_csv_records

# Synthetic strings designed to break CSV writers and readers.
CSV_EDGE_CASE_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        '"',
        '""',
        '\\"',
        '",',
        "\r",
        "a\r",
        "\n\n",
        "#note",
        "\x00",
        "\N{BYTE ORDER MARK}mark",
        "x" * 200_000,
    ),
]


@pytest.mark.parametrize("read", [read_csv, read_back])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, read):
    rows = [(text, index, text) for index, text in enumerate(CSV_EDGE_CASE_TEXTS)]
    df = spark.createDataFrame(rows, "a string, n int, b string")
    write_csv(df, str(tmp_path / "texts"))
    assert to_multiset(read(spark, str(tmp_path / "texts"), df.schema)) == to_multiset(
        df.replace("", None)
    )
    python_rows = sorted(
        (int(row["n"]), row["a"], row["b"])
        for row in read_csv_records(tmp_path / "texts")
    )
    assert python_rows == [
        (index, text or "", text or "")
        for index, text in enumerate(CSV_EDGE_CASE_TEXTS)
    ]


@pytest.mark.parametrize("read", [read_csv, read_back])
def test_csv_round_trip_preserves_data_types(strained_spark, tmp_path, read):
    dst_gap_timestamp = datetime(2023, 3, 12, 2, 30, 0, 5)
    values = (
        2**63 - 1,
        Decimal("0.10"),
        1e-7,
        True,
        date(1999, 1, 2),
        dst_gap_timestamp,
        b"\x00",
        [1],
    )
    schema = "a long, b decimal(12,2), c double, d boolean, e date, f timestamp_ntz, g binary, h array<int>"
    df = strained_spark.createDataFrame([values, (None,) * len(values)], schema)
    write_csv(df, str(tmp_path / "types"))
    loaded_df = read(strained_spark, str(tmp_path / "types"), df.schema)
    assert loaded_df.dtypes == df.dtypes
    assert loaded_df.orderBy("a").collect() == df.orderBy("a").collect()


def test_schema_inference_preserves_values(spark, tmp_path):
    (tmp_path / "saved.csv").write_text(
        "id,amount,code,at,day,none\n1,2.50,007,2024-01-01 09:00:00,2024-02-29,\n-2,3,8,,2024-03-01,\n"
    )
    loaded_df = read_csv(spark, str(tmp_path))
    dtypes = [dtype for _, dtype in loaded_df.dtypes]
    assert dtypes == [
        "bigint",
        "decimal(38,2)",
        "string",
        "timestamp_ntz",
        "date",
        "string",
    ]
    assert tuple(loaded_df.first()) == (
        1,
        Decimal("2.5"),
        "007",
        datetime(2024, 1, 1, 9),
        date(2024, 2, 29),
        None,
    )


def test_inferred_type_fits_boundary_values(spark, tmp_path):
    expected = {
        (str(2**63 - 1), str(-(2**63))): "bigint",
        (str(2**63), "1"): "decimal(38,0)",
        ("-" + "9" * 36, "0.25"): "decimal(38,2)",
        ("9" * 37, "0.25"): "string",
        ("2024-01-01", "2024-01-01 09:00:00"): "string",
        ("2024-01-01", "2023-02-29"): "string",
        ("1", "1 "): "string",
    }
    (tmp_path / "saved.csv").write_text(
        "\n".join(map(",".join, ["abcdefg", *zip(*expected)]))
    )
    assert [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes] == list(
        expected.values()
    )


def test_booleans_are_inferred_only_in_report_format(spark, tmp_path):
    (tmp_path / "saved.csv").write_text("a,b,c\nTrue,True,True\nFalse,false,0\n,,\n")
    assert to_multiset(read_csv(spark, str(tmp_path))) == Counter(
        [(True, "True", "True"), (False, "false", "0"), (None,) * 3]
    )


def test_schema_inference_scans_all_records(spark, tmp_path):
    (tmp_path / "saved.csv").write_text("a,b,c\n" + "1,1,\n" * 5_000 + "007,0.5,3\n")
    assert [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes] == [
        "string",
        "decimal(38,1)",
        "bigint",
    ]


@pytest.mark.parametrize(
    "damaged", ["id\n1,2\n", "other\n1\n"], ids=["surplus field", "wrong header"]
)
def test_reading_malformed_csv_raises(spark, tmp_path, damaged):
    (tmp_path / "saved.csv").write_text(damaged)
    with pytest.raises(Py4JJavaError, match="saved.csv"):
        read_back(spark, str(tmp_path), spark.range(1).schema).collect()


def test_external_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(",id,ID\r\n0,1,x\r\n\r\n".encode("utf-8-sig"))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'"ID",,id\n"y\nz",1,2'))
    loaded_df = read_csv(spark, str(tmp_path))
    assert (loaded_df.columns, to_multiset(loaded_df)) == (
        ["_c0", "id", "ID"],
        {(0, 1, "x"): 1, (1, 2, "y\nz"): 1},
    )


@pytest.fixture(scope="module")
def database(spark, odd_folder):
    """Load the edge-case tables into an embedded in-memory Derby database, which needs no server."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    tables = open_tables(spark, odd_folder)
    for name in ("revisions", "app_users", "protocols", "protocol_events"):
        tables[name].toDF(*map(str.upper, tables[name].columns)).write.jdbc(url, name)
    tables["event_aud"].write.jdbc(url, "visit_snapshots")
    tables["revisions"].limit(0).write.jdbc(url, "no_revisions")
    return Database(url, table_names={"event_aud": "visit_snapshots"}, connections=5)


@pytest.mark.parametrize(
    ("protocol_ids", "condition"), [(None, "true"), ([1], "cp_id = 1")]
)
def test_report_scans_each_database_table_once(
    strained_spark, database, odd_folder, monkeypatch, protocol_ids, condition
):
    original_read, scan_counters = Database.read, {}

    def read_with_scan_counter(self, spark, table, split_on):
        df = original_read(self, spark, table, split_on)
        counter = scan_counters.setdefault(table, spark.sparkContext.accumulator(0))

        def count_scan(batches):
            counter.add(1)
            yield from batches

        return df.coalesce(1).mapInArrow(count_scan, df.schema)

    monkeypatch.setattr(Database, "read", read_with_scan_counter)
    report_df = reports.event_report(
        strained_spark, database, protocol_ids=protocol_ids
    )
    assert_matches_sql(
        report_df,
        odd_folder,
        f"SELECT * FROM ({get_specification('event_report')}) WHERE {condition}",
    )
    assert [counter.value for counter in scan_counters.values()] == [1] * 5


def test_cursor_fetch_is_enabled_for_mysql():
    assert (
        Database("jdbc:mysql://made-up/audit").reader_options()["useCursorFetch"]
        == "true"
    )
    assert "useCursorFetch" not in Database("jdbc:derby:made-up").reader_options()


def test_partitioned_read_preserves_rows_with_null_keys(spark, database, odd_folder):
    df = database.read(spark, "revisions", split_on="user_id")
    assert df.rdd.getNumPartitions() == database.connections
    assert to_multiset(df) == to_multiset(open_tables(spark, odd_folder)["revisions"])


def test_reading_empty_table_preserves_columns(spark, database):
    df = database.read(spark, "no_revisions", split_on="rev")
    assert (df.columns, df.count()) == (["rev", "user_id", "revtstmp"], 0)


def test_database_repr_omits_credentials():
    # This is a dummy password.
    assert "not-a-real-password" not in repr(
        Database("jdbc:any:", {"password": "not-a-real-password"})
    )


def test_stage_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in stage(spark.range(3)).inputFiles()
    )


def mock_session_without_shared_folder(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(mock_session_without_shared_folder("yarn"))


def test_local_session_creates_and_reuses_checkpoint_dir():
    session = mock_session_without_shared_folder("local[2]")
    assert Path(get_checkpoint_folder(session)).is_dir()
    assert get_checkpoint_folder(session) == get_checkpoint_folder(session)

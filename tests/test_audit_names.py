"""Audit columns may have any name, including one that conflicts with a job's own columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from revtrail.functions.audit_names import internal_name, get_output_names
from revtrail.jobs import change_logs
from revtrail.model import AUDIT_SCHEMAS
from revtrail.plans.trails import build_revision_trail
from revtrail.sources.tables import open_tables
from revtrail.streaming import landing
from tests.made_up_tables import generate_edge_case_tables, write_tables
from tests.support import to_multiset

CLASHING_NAMES = (
    *(
        "user_id",
        "revtstmp",
        "deleted",
        "kept",
        "row_no",
        "reason",
        "year",
        "disposition",
        "period_no",
        "end_time",
    ),
    *(
        "user",
        "value",
        "cpid",
        "column_name",
        "slot",
        "layer_no",
        "in_hot_group",
        "_is_new",
        "aud_cpid",
        "a.b `c`",
    ),
    "live_parent_id",
)
# This prefix avoids name conflicts without changing which skip terms match a column.
NEUTRAL_NAME = "x0"


def write_tables_with_extra_columns(folder, column_names):
    write_tables(folder, generate_edge_case_tables())
    for path in folder.glob("*_aud*.parquet"):
        table = pq.read_table(path)
        for index, name in enumerate(column_names):
            values = [(rev >> index) % 3 or None for rev in table["rev"].to_pylist()]
            table = table.append_column(name, pa.array(values, pa.int32()))
        pq.write_table(table, path)
    return str(folder)


@pytest.fixture(scope="module")
def clashing(tmp_path_factory):
    return write_tables_with_extra_columns(
        tmp_path_factory.mktemp("clashing"), CLASHING_NAMES
    )


@pytest.fixture(scope="module")
def neutral(tmp_path_factory):
    return write_tables_with_extra_columns(
        tmp_path_factory.mktemp("neutral"),
        [NEUTRAL_NAME + name for name in CLASHING_NAMES],
    )


def test_streams_preserve_custom_schema_columns(spark, clashing):
    audit_df = spark.read.parquet(f"{clashing}/requirement_aud.parquet")
    extra_columns_ddl = "".join(
        ", `" + name.replace("`", "``") + "` int" for name in CLASHING_NAMES
    )
    schema = AUDIT_SCHEMAS["requirement_aud"] + extra_columns_ddl
    ingested_df = landing.stream_audit_ingest(spark, clashing, schema=schema)
    assert (ingested_df.columns, to_multiset(ingested_df)) == (
        audit_df.columns,
        to_multiset(audit_df.distinct()),
    )
    changes_df = landing.stream_requirement_changes(
        spark, clashing, schema=schema
    ).drop("previous_rev")
    assert to_multiset(changes_df) == to_multiset(
        build_revision_trail(open_tables(spark, clashing)["requirement_aud"]).changes()
    )
    assert {name for (name,) in to_multiset(changes_df, "column_name")} >= set(
        CLASHING_NAMES
    )


def test_any_table_changes_preserves_extra_column_names(spark, clashing):
    changes_df = change_logs.any_table_changes(
        spark, clashing, "event_aud", ["identifier"], ["year", "rev"]
    )
    assert {name for (name,) in to_multiset(changes_df, "column_name")} >= set(
        CLASHING_NAMES
    )


def test_conflicting_name_is_prefixed_until_unique():
    names = ["year", *map(internal_name, ("Year", "aud_year", "other"))]
    assert get_output_names(names) == ["year", "aud_aud_Year", "aud_year", "other"]

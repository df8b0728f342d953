"""Field-level change detection and replay on tables with arbitrary schemas."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from revtrail.functions.columns import MissingColumnError, resolve_columns
from revtrail.operators.changes import (
    CHANGE_COLUMNS,
    changed_fields,
    compute_table_changes,
)
from revtrail.operators.replay import replay_changes
from revtrail.plans.trails import build_revision_trail
from tests.support import to_multiset


def collect_value_changes(spark, dtype, values):
    df = spark.createDataFrame(
        [(1, index, value) for index, value in enumerate(values)],
        f"key int, at int, v {dtype}",
    )
    return sorted(
        to_multiset(
            compute_table_changes(df, ["key"], ["at"]), "at", "old_value", "new_value"
        )
    )


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("string", [None, None, "a", "a", None], [(2, None, "a"), (4, "a", None)]),
        (
            "string",
            [None, "", "NA", "007", "7"],
            [(2, None, "NA"), (3, "NA", "007"), (4, "007", "7")],
        ),
        ("string", ["a", "A", "A "], [(1, "a", "A"), (2, "A", "A ")]),
        ("double", [float("nan"), None, float("nan")], []),
        ("double", [0.0, -0.0, 1.5], [(2, "-0.0", "1.5")]),
        ("boolean", [True, False, None], [(1, "True", "False"), (2, "False", None)]),
        (
            "decimal(12,2)",
            [Decimal("5"), Decimal("5.0"), Decimal("0.1")],
            [(2, "5.00", "0.10")],
        ),
        ("date", [None, date(2024, 2, 29)], [(1, None, "2024-02-29")]),
        (
            "timestamp_ntz",
            [None, datetime(2024, 3, 10, 2, 30)],
            [(1, None, "2024-03-10 02:30:00")],
        ),
        ("binary", [b"\x00\xff", b"\x01"], [(1, "00FF", "01")]),
        ("array<int>", [[1], [1], [1, None]], [(2, "[1]", "[1,null]")]),
        ("map<int,int>", [{1: 1, 2: 2}, {2: 2, 1: 1}], []),
        ("map<int,int>", [None, {1: 2}], [(1, None, '[{"key":1,"value":2}]')]),
        ("int", [1], []),
        ("int", [], []),
    ],
)
def test_compares_values_in_their_native_type(spark, kind, values, expected):
    assert collect_value_changes(spark, kind, values) == expected


def test_preserves_special_characters_in_column_names(spark):
    names = ["with space", "with.dot", "with`tick", "Kit no., `old`"]
    df = spark.createDataFrame(
        [(1, 1, *"abcd"), (1, 2, *"wxyz")], ["the.key", "at", *names]
    )
    assert to_multiset(
        compute_table_changes(df, ["the.key"], ["at"]), *CHANGE_COLUMNS
    ) == Counter(zip(names, "abcd", "wxyz"))


def test_compares_tied_rows_in_deterministic_order(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 5, "c"), (1, 5, "b")]
    forward_changes, reverse_changes = (
        to_multiset(
            compute_table_changes(
                spark.createDataFrame(data, "key int, at int, v string"),
                ["key"],
                ["at"],
            )
        )
        for data in (rows, rows[::-1])
    )
    assert forward_changes == reverse_changes
    assert forward_changes.total() == 2


def test_detects_changes_in_wide_table(spark):
    wide_df = spark.range(2).select(
        lit(1).alias("key"), "id", *((col("id") * n).alias(f"c{n}") for n in range(300))
    )
    expected = Counter((f"c{n}", "0", str(n)) for n in range(1, 300))
    assert (
        to_multiset(compute_table_changes(wide_df, ["key"], ["id"]), *CHANGE_COLUMNS)
        == expected
    )


def test_missing_key_error_includes_column_name(spark):
    with pytest.raises(MissingColumnError, match="customer"):
        compute_table_changes(spark.range(1), ["customer"], ["id"])


def test_missing_user_column_does_not_resolve_to_current_user(spark):
    with pytest.raises(MissingColumnError, match="user"):
        compute_table_changes(spark.range(1), ["user"], ["id"])


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ({"REV": 1, "time": 2}, (1, 2)),
        ({"rev": 1, "revtstmp": 3}, (1, 3)),
        ({"rev": 1, "revtstmp": 3, "time": 2}, (1, 2)),
    ],
)
def test_columns_resolve_to_first_matching_alias(spark, stored, expected):
    resolved_df = resolve_columns(
        spark.createDataFrame([stored]),
        {"rev": ["rev"], "revtstmp": ["time", "revtstmp"]},
    )
    assert resolved_df.first().asDict() == dict(zip(["rev", "revtstmp"], expected))


STATES = st.tuples(
    st.none() | st.text(min_size=1, max_size=4),
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.booleans(),
    st.none() | st.binary(max_size=3),
    st.none() | st.floats(allow_nan=False),
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(STATES, min_size=2, max_size=8), min_size=3, max_size=6))
def test_replaying_changes_reconstructs_every_state(spark, histories):
    rows = [
        (entity, rev, *state)
        for entity, states in enumerate(histories)
        for rev, state in enumerate(states)
    ]
    audit_df = spark.createDataFrame(
        rows, "identifier int, rev int, a string, b long, c boolean, d binary, e double"
    )
    trail = build_revision_trail(audit_df)
    changes_df = changed_fields(trail.compared(), trail.fields, ["identifier", "rev"])
    replayed_df = replay_changes(
        changes_df, ["identifier"], ["rev"], audit_df.select(trail.fields).schema
    )
    assert to_multiset(replayed_df, *audit_df.columns) == Counter(
        (entity, rev, *state)
        for entity, states in enumerate(histories)
        for rev, (previous, state) in enumerate(zip([(None,) * 5, *states], states))
        if state != previous
    )

"""Test job edge cases against hand-computed expected rows. All data is synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest

from revtrail.jobs import (
    activity,
    change_logs,
    findings,
    integrity,
    point_in_time,
    recovery,
    report_quality,
    reports,
)
from tests.made_up_tables import (
    SCHEMAS,
    build_example_tables,
    tuples_to_rows,
    write_tables,
)
from tests.support import to_multiset


def day(rev):
    """Return the timestamp of revision ``rev`` in the example tables. Authors by revision: 1, 1, 2, 2, 1, 1, 1, 3, 1."""
    return datetime(2024, 1, rev, 9)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, tables, **options):
        shared_tables = {
            name: build_example_tables()[name]
            for name in ("revisions", "app_users", "coded_values")
        }
        return to_multiset(
            job(
                spark,
                write_tables(
                    tmp_path, {**dict.fromkeys(SCHEMAS, []), **shared_tables, **tables}
                ),
                **options,
            )
        )

    return run_job


def test_only_edits_persisting_after_dropped_snapshot_are_misattributed(run):
    snapshots = tuples_to_rows(
        "identifier rev pathological_status_id specimen_type_id lead_time notes storage_type",
        (1, 1, 1, 2, 10, "a", "x"),
        (1, 2, 99, 2, 20, "b", "y"),
        (1, 3, 99, 2, 30, "a", "y"),
        (1, 5, 1, 2, 30, "a", "z"),
        (2, 1, 99, 2, 10, "a", "x"),
        (2, 2, 1, 2, 10, "a", "x"),
    )
    actual = run(report_quality.misattributed_changes, {"requirement_aud": snapshots})
    assert actual == {(1, 5, "lead_time", 1, 3, 2): 1}


def test_run_summary_counts_skipped_columns_as_found(spark, traced_folder):
    # Protocol 1 changes rev, revtype, title, the title flag, enrollment, user_id, User and the timestamp.
    # The events change 7 columns and then 4. Requirement 102 changes rev, revtype, quantity and the timestamp.
    assert to_multiset(
        report_quality.report_run_summary(spark, traced_folder)
    ) == Counter(
        [
            ("protocol_report", 3, 8, 4, 4),
            ("event_report", 3, 11, 6, 0),
            ("requirement_report", 2, 4, 1, 0),
        ]
    )


def test_returning_investigator_starts_new_tenure(run):
    snapshots = tuples_to_rows(
        "identifier rev revtype principal_investigator_id",
        *(
            (1, rev, 1, investigator_id)
            for rev, investigator_id in enumerate([2, 2, 3, 2], 1)
        ),
        (1, 5, 2, 2),
        (1, 8, 0, 99),
        (1, 404, 1, 1),
    )
    assert run(
        point_in_time.investigator_tenures, {"protocol_aud": snapshots}
    ) == Counter(
        [
            (1, 1, 2, "Bo Kim", day(1), day(3), 1),
            (1, 2, 3, None, day(3), day(4), 2),
            (1, 3, 2, "Bo Kim", day(4), day(5), 2),
            (1, 4, 99, None, day(8), None, 3),
        ]
    )


def test_context_uses_latest_snapshot_as_of_revision(run):
    tables = {
        "protocol_aud": tuples_to_rows(
            "identifier rev short_title", (1, 3, "Old"), (1, 6, "New")
        ),
        "event_aud": tuples_to_rows(
            "identifier rev collection_protocol_id collection_point_label",
            (10, 2, 1, "First"),
            (10, 4, 1, ""),
        ),
        "protocol_events": tuples_to_rows(
            "identifier collection_point_label", (10, "Now")
        ),
        "requirement_aud": tuples_to_rows(
            "identifier rev collection_protocol_event_id",
            *((7, rev, 10) for rev in (1, 2, 5, 6, 6)),
            (8, 6, None),
        ),
    }
    assert run(point_in_time.context_at_revision, tables) == Counter(
        [
            (7, 1, 10, None, None, "Now", None, None),
            (7, 2, 10, 2, "First", "Now", 1, None),
            (7, 5, 10, 4, "", "Now", 1, "Old"),
            (7, 6, 10, 4, "", "Now", 1, "New"),
            (8, 6, None, None, None, None, None, None),
        ]
    )


def test_changes_after_closure_excludes_closing_and_includes_reopening_revision(run):
    tables = {
        "protocol_aud": tuples_to_rows(
            "identifier rev activity_status",
            (1, 2, "Closed"),
            (1, 4, "closed"),
            (1, 9, "Closed"),
        ),
        "protocol_events": tuples_to_rows("identifier collection_protocol_id", (10, 1)),
        "requirements": tuples_to_rows(
            "identifier collection_protocol_event_id", (100, 10)
        ),
        "event_aud": tuples_to_rows(
            "identifier rev", *((10, rev) for rev in (1, 2, 3, 3, 4, 5)), (11, 3)
        ),
        "requirement_aud": tuples_to_rows("identifier rev", (100, 9), (100, 404)),
    }
    assert run(findings.changes_after_closure, tables) == Counter(
        [
            ("event", 10, 3, 1, 2, 2, day(3)),
            ("event", 10, 4, 1, 2, 2, day(4)),
            ("requirement", 100, 404, 1, 9, None, None),
        ]
    )


def test_month_end_counts_exclude_start_of_next_month(run):
    timestamps = [
        datetime(2020, 5, 5),
        datetime(2024, 1, 31, 23, 59, 59),
        datetime(2024, 2, 1),
        datetime(2024, 3, 9),
        None,
    ]
    tables = {
        "revisions": tuples_to_rows("rev revtstmp", *enumerate(timestamps, 1)),
        "event_aud": tuples_to_rows(
            "identifier rev revtype activity_status",
            *((1, 1, 0, "Active"), (1, 3, 1, "Closed"), (1, 5, 2, None)),
            *((2, 2, 0, "Active"), (2, 2, 0, "Active"), (2, 4, 2, "Active")),
            (3, 4, None, None),
        ),
    }
    expected_counts = [
        (1, "Active", 2),
        (2, "Active", 1),
        (2, "Closed", 1),
        (3, "Closed", 1),
        (3, None, 1),
    ]
    assert run(
        point_in_time.month_end_counts,
        tables,
        first_month="2024-01-01",
        last_month="2024-03-01",
    ) == Counter(
        (date(2024, month, 1), "event", status, count)
        for month, status, count in expected_counts
    )


def test_gap_of_exactly_thirty_minutes_continues_session(run):
    timestamps = [
        datetime(2024, 1, 1, *time_parts)
        for time_parts in ((9, 0), (9, 30), (10, 0), (10, 30, 1))
    ]
    tables = {
        "revisions": tuples_to_rows(
            "rev user_id revtstmp",
            *((rev, 1, timestamp) for rev, timestamp in zip((2, 1, 3, 4), timestamps)),
            *((5, 2, timestamps[2]), (6, None, timestamps[2]), (7, 1, None)),
        ),
        "requirement_aud": tuples_to_rows(
            "identifier rev", (7, 1), (7, 3), (8, 3), (8, 3), (9, 5)
        ),
    }
    assert run(activity.editing_sessions, tables) == Counter(
        [
            (1, 1, timestamps[0], timestamps[2], 3, 2),
            (1, 2, timestamps[3], timestamps[3], 1, 0),
            (2, 1, timestamps[2], timestamps[2], 1, 1),
        ]
    )


def test_revert_can_itself_be_reverted(run):
    snapshots = tuples_to_rows(
        "identifier rev notes",
        *((1, rev, note) for rev, note in enumerate("ABBAB", 1)),
        *((2, rev, note) for rev, note in enumerate("ABCA", 1)),
        *((3, 1, None), (3, 8, "x"), (3, 404, "")),
    )
    assert run(findings.reverted_changes, {"requirement_aud": snapshots}) == Counter(
        [
            (1, 2, "notes", "A", "B", 1, 4, 2),
            (1, 4, "notes", "B", "A", 2, 5, 1),
            (3, 8, "notes", None, "x", 3, 404, None),
        ]
    )


def test_detects_each_drift_type(run):
    tables = {
        "protocols": tuples_to_rows(
            "identifier short_title",
            (1, "same"),
            (2, "Case"),
            (3, ""),
            (4, "new"),
            (5, "x"),
        ),
        "protocol_aud": tuples_to_rows(
            "identifier rev revtype short_title",
            *(
                (1, 1, 0, "before"),
                (1, 2, 1, "same"),
                (2, 1, 0, "case"),
                (3, 1, 0, None),
            ),
            *((5, 3, 2, None), (6, 4, None, "gone"), (7, 5, 2, None)),
        ),
    }
    assert run(integrity.live_audit_drift, tables) == Counter(
        [
            ("protocol", 2, "value_differs", "short_title", "case", "Case", 1),
            ("protocol", 4, "never_audited", None, None, None, None),
            ("protocol", 5, "deleted_but_live", None, None, None, 3),
            ("protocol", 6, "missing_live", None, None, None, 4),
        ]
    )


def test_report_by_entity_excludes_live_context_from_changes(spark, traced_folder):
    protocol = (None,) * 4
    event = (11, "Week 2", None, None)
    draw = (10, None, 100, "Draw")
    slide = (11, "Week 2", 102, "Slide")
    edits = [
        (
            protocol,
            3,
            "Bo Kim",
            [("TITLE", "Lung", "Lung v2"), ("ENROLLMENT", None, "50")],
        ),
        (protocol, 3, "Bo Kim", [("user_id", "1", "2"), ("User", "Ada Lee", "Bo Kim")]),
        (event, 6, "Ada Lee", [("EVENT_POINT", "7", "14")]),
        (
            draw,
            5,
            "Ada Lee",
            [
                ("QUANTITY", "5.00", "6.00"),
                ("user_id", "2", "1"),
                ("User", "Bo Kim", "Ada Lee"),
            ],
        ),
        (slide, 9, "Ada Lee", [("QUANTITY", "6.00", None)]),
    ]
    assert to_multiset(
        reports.combined_report_by_entity(spark, traced_folder)
    ) == Counter(
        (1, "LUNG", *entity, rev, *change, user, day(rev))
        for entity, rev, user, changes in edits
        for change in changes
    )


def test_changes_in_period_uses_one_baseline_per_requirement(spark, tmp_path):
    snapshots = tuples_to_rows(
        "identifier rev lead_time",
        *((1, rev, rev) for rev in range(1, 10)),
        (2, 6, 0),
        (3, 1, 0),
    )
    folder = write_tables(
        tmp_path,
        {
            "revisions": build_example_tables()["revisions"],
            "requirement_aud": snapshots,
        },
    )
    changes_df = change_logs.changes_in_period(spark, folder, start=day(6), end=day(8))
    assert to_multiset(changes_df) == Counter(
        [
            (1, 6, "lead_time", "5", "6", 1, day(6)),
            (1, 7, "lead_time", "6", "7", 1, day(7)),
        ]
    )
    staged_df = spark.read.parquet(*changes_df.inputFiles())
    assert sorted(to_multiset(staged_df, "identifier", "rev")) == [
        (1, 5),
        (1, 6),
        (1, 7),
        (2, 6),
        (3, 1),
    ]


def test_detects_each_difference_type_between_extracts(run):
    earlier_rows = [
        (1, 1, "a"),
        (1, 1, "a"),
        (2, 1, ""),
        (3, 1, "a"),
        (3, 2, "a"),
        (4, 2, "a"),
        (5, 1, "a"),
    ]
    later_rows = [
        (1, 1, "a"),
        (1, 2, "b"),
        (2, 1, None),
        (3, 2, "a"),
        (4, 1, "a"),
        (4, 2, "a"),
        (6, 1, "a"),
    ]
    columns = "identifier rev time_unit"
    tables = {
        "event_aud": tuples_to_rows(columns, *earlier_rows),
        "event_aud_later": tuples_to_rows(columns, *later_rows),
    }
    row_level_diffs = [
        (1, 2, "appended"),
        (3, 1, "removed"),
        (4, 1, "inserted"),
        (5, 1, "removed"),
        (6, 1, "appended"),
    ]
    assert run(integrity.extract_reconciliation, tables) == Counter(
        [
            (2, 1, "altered", "time_unit", "", None),
            *((*row, None, None, None) for row in row_level_diffs),
        ]
    )
    broken_seals = sorted(
        (*row[:3], row[4], row[5] is None)
        for row in run(integrity.broken_seals, tables)
    )
    assert broken_seals == [
        (2, 1, 1, 1, False),
        (3, 2, 2, 1, False),
        (4, 2, 1, 2, False),
        (5, 1, 1, 0, True),
    ]


def test_requirement_inherits_protocol_membership_from_event(run):
    tables = {
        "event_aud": tuples_to_rows(
            "identifier rev revtype collection_protocol_id",
            *(
                (10, 2, 0, 1),
                (10, 3, None, 1),
                (10, 6, 1, 2),
                (10, 8, 2, 2),
                (10, 9, 0, 1),
            ),
            *((11, 1, 0, 1), (11, 1, 0, 1), (11, 4, 1, None)),
        ),
        # Requirement 100 leaves event 11 in the same revision that the event leaves the protocol.
        # Requirement 101 predates its event.
        "requirement_aud": tuples_to_rows(
            "identifier rev revtype collection_protocol_event_id",
            *(
                (100, 1, 0, 11),
                (100, 4, 1, 10),
                (101, 1, 0, 10),
                (101, 6, 2, 10),
                (102, 1, 0, 404),
                (103, 4, 0, 11),
            ),
        ),
        "protocol_events": tuples_to_rows("identifier collection_protocol_id", (10, 7)),
        "requirements": tuples_to_rows(
            "identifier collection_protocol_event_id", (100, 10), (101, 11)
        ),
    }
    assert run(point_in_time.protocol_membership, tables) == Counter(
        [
            *(
                (1, "event", 10, 2, 6, 7),
                (2, "event", 10, 6, 8, 7),
                (1, "event", 10, 9, None, 7),
            ),
            (1, "event", 11, 1, 4, None),
            *(
                (1, "requirement", 100, 1, 6, 7),
                (2, "requirement", 100, 6, 8, 7),
                (1, "requirement", 100, 9, None, 7),
            ),
            (1, "requirement", 101, 2, 6, None),
        ]
    )


def test_logs_move_in_both_protocols_and_deletion_in_owning_protocol(run):
    tables = {
        "protocol_aud": tuples_to_rows(
            "identifier rev revtype title", (1, 1, 0, "Lung")
        ),
        "event_aud": tuples_to_rows(
            "identifier rev revtype collection_protocol_id",
            (10, 2, 0, 1),
            (10, 4, 1, 2),
            (10, 7, 2, 2),
        ),
        "requirement_aud": tuples_to_rows(
            "identifier rev revtype collection_protocol_event_id notes",
            *(
                (100, 1, 0, 10, None),
                (100, 3, 1, 10, "a"),
                (100, 5, 1, 10, "b"),
                (100, 8, 1, 10, "c"),
            ),
        ),
    }
    protocol_1_changes = [
        (1, 1, 1, None, "Lung"),
        (1, 10, 2, None, "1"),
        (1, 100, 3, None, "a"),
        (1, 10, 4, "1", "2"),
    ]
    protocol_2_changes = [
        (2, 10, 4, "1", "2"),
        (2, 100, 5, "a", "b"),
        (2, 10, 7, "2", None),
    ]
    for protocol_ids, expected in (
        (None, protocol_1_changes + protocol_2_changes),
        ([2], protocol_2_changes),
    ):
        change_log = run(
            change_logs.protocol_change_log, tables, protocol_ids=protocol_ids
        )
        assert Counter(
            (row[0], *row[2:4], *row[6:8]) for row in change_log.elements()
        ) == Counter(expected)


def test_rollback_restores_unless_already_reverted_or_later_edited_by_another_user(run):
    snapshots = tuples_to_rows(
        "identifier rev revtype title",
        *((1, 1, 0, "a"), (1, 2, 1, "b"), (1, 5, 1, "c"), (1, 6, 1, "d")),
        *((2, 1, 0, None), (2, 5, 1, "b"), (2, 8, 1, "c"), (2, 9, 1, "d")),
        *((3, 1, 0, "a"), (3, 6, 1, "b"), (3, 99, 1, "a")),
        *((4, 5, 0, "a"), (4, 7, 2, "a"), (5, 6, 1, "first")),
    )
    user_1_actions = [
        (1, "protocol", 1, "title", 2, 5, "b", "d", None, "restore"),
        (1, "protocol", 2, "title", 2, 5, None, "d", 8, "review"),
        (1, "protocol", 3, "title", 1, 6, "a", "a", 99, "keep"),
        (1, "protocol", 4, "title", 1, 7, "a", None, None, "restore"),
    ]
    tables = {"protocol_aud": snapshots}
    user_3_action = (3, "protocol", 2, "title", 1, 8, "b", "d", 9, "review")
    assert run(recovery.rollback_plan, tables, since=day(5)) == Counter(
        [*user_1_actions, user_3_action]
    )
    assert run(recovery.rollback_plan, tables, since=day(5), user_ids=[1]) == Counter(
        user_1_actions
    )


def test_complete_report_compares_unmatched_lookups_as_null(run):
    example_tables = build_example_tables()
    unknown_type_row = {**example_tables["requirement_aud"][1], "specimen_type_id": 99}
    tables = {
        **example_tables,
        "event_aud": [],
        "requirement_aud": [example_tables["requirement_aud"][0], unknown_type_row],
    }
    tables["app_users"] = example_tables["app_users"][1:]
    changes = Counter(
        row[4:5] + row[6:11]
        for row in run(reports.combined_report_complete, tables).elements()
    )
    assert changes == Counter(
        [
            (None, 2, "TITLE", "Lung", "Lung v2", None),
            (None, 2, "PRINCIPAL_INVESTIGATOR_ID", "2", None, None),
            (None, 2, "Principal Investigator", "Bo Kim", None, None),
            (None, 3, "PRINCIPAL_INVESTIGATOR_ID", None, "2", "Bo Kim"),
            (None, 3, "Principal Investigator", None, "Bo Kim", "Bo Kim"),
            (None, 3, "ENROLLMENT", None, "50", "Bo Kim"),
            (None, 3, "user_id", "1", "2", "Bo Kim"),
            (None, 3, "User", None, "Bo Kim", "Bo Kim"),
            (100, 5, "SPECIMEN_TYPE_ID", "2", "99", None),
            (100, 5, "specimen_type", "Blood", None, None),
            (100, 5, "QUANTITY", "5.00", "6.00", None),
            (100, 5, "user_id", "2", "1", None),
            (100, 5, "User", "Bo Kim", None, None),
        ]
    )


def test_report_by_entity_ignores_siblings_primaries_and_dropped_snapshots(run):
    tables = {
        "protocol_events": build_example_tables()["protocol_events"],
        "requirements": tuples_to_rows(
            "identifier collection_protocol_event_id parent_specimen_id",
            (1, 10, None),
            (2, 10, 1),
            (3, 11, 1),
        ),
        "requirement_aud": tuples_to_rows(
            "identifier rev pathological_status_id specimen_type_id notes",
            *(
                (1, 1, 1, 2, "a"),
                (1, 2, 1, 2, "b"),
                (3, 2, 1, 3, ""),
                (3, 6, 1, 3, None),
            ),
            *(
                (2, 1, 1, 2, "a"),
                (2, 3, 99, 2, "lost"),
                (2, 4, 1, 2, "c"),
                (2, 4, 1, 2, "c"),
            ),
        ),
    }
    assert run(reports.requirement_report_by_entity, tables) == {
        (1, 10, 2, "NOTES", "a", "c", 4, "Bo Kim", day(4)): 1
    }

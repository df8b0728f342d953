"""Test scope filtering on large tables."""

import pytest

from revtrail.plans import scopes
from revtrail.specifications import get_specification
from revtrail.steps.joining import scope_by_parent
from tests.support import (
    assert_matches_sql,
    create_large_input_session,
    get_physical_plan,
)


@pytest.mark.parametrize("broadcast_ids", [0, 100_000])
def test_large_scope_does_not_sort_snapshots(
    spark, odd_folder, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(scopes, "MAX_BROADCAST_IDS", broadcast_ids)
    session = create_large_input_session(spark, odd_folder)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    history_df = scope_by_parent(session, odd_folder)
    plan = get_physical_plan(history_df)
    assert "Sort [identifier" not in plan and "Sort [rev" not in plan
    assert_matches_sql(history_df, odd_folder, get_specification("scope_by_parent"))

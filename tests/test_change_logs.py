"""Point-in-time attribution of changes to the protocol that owned each entity."""

import pytest

from revtrail.jobs import change_logs
from revtrail.operators.stretches import overlap_join
from revtrail.specifications import get_specification
from tests.support import assert_matches_sql


def test_entities_with_few_intervals_skip_overlap_join(spark, odd_folder, monkeypatch):
    def checked_overlap_join(df, intervals_df, key):
        hot_keys_df = (
            intervals_df.groupBy(key).count().where(f"count > {change_logs.FEW_STAYS}")
        )
        assert df.join(hot_keys_df, key, "left_anti").isEmpty()
        return overlap_join(df, intervals_df, key)

    monkeypatch.setattr(change_logs, "overlap_join", checked_overlap_join)
    changes_df = change_logs.protocol_change_log(spark, odd_folder)
    assert_matches_sql(changes_df, odd_folder, get_specification("protocol_change_log"))


def test_entities_with_many_intervals_or_snapshots_match_sql(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(change_logs, "FEW_STAYS", 1)
    monkeypatch.setattr(change_logs, "FEW_SNAPSHOTS", 10)
    changes_df = change_logs.protocol_change_log(spark, odd_folder)
    assert_matches_sql(changes_df, odd_folder, get_specification("protocol_change_log"))

"""Test partitioning of the rollback plan job."""

import re

import pytest

from revtrail.jobs import recovery
from revtrail.specifications import get_specification
from tests.support import (
    assert_matches_sql,
    create_large_input_session,
    get_physical_plan,
)


@pytest.mark.parametrize("hot_group_rows", [20, 50_000])
def test_partition_count_scales_with_change_count(
    spark, odd_folder, monkeypatch, hot_group_rows
):
    monkeypatch.setattr(recovery, "CHANGES_PER_TASK", 500)
    rollback_df = recovery.rollback_plan(
        create_large_input_session(spark, odd_folder, hot_group_rows), odd_folder
    )
    (num_partitions,) = set(
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(rollback_df))
    )
    assert int(num_partitions) * 500 >= rollback_df.count()
    assert_matches_sql(rollback_df, odd_folder, get_specification("rollback_plan"))

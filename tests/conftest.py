"""Shared Spark session and input table fixtures."""

import pytest

from revtrail.operators.segments import HOT_GROUP_ROWS_SETTING
from revtrail.session import build_session
from tests.made_up_tables import (
    build_example_tables,
    generate_edge_case_tables,
    write_tables,
)

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session with temporary checkpoint and warehouse directories."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Create a session that forces large-data code paths on small inputs and uses a time zone with DST gaps."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def many_tasks_spark(spark):
    """Create a session without AQE partition coalescing, so small results span multiple tasks and files."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Write tables of edge-case rows and return their folder."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def traced_folder(tmp_path_factory):
    """Write example tables small enough to verify by hand and return their folder."""
    return write_tables(
        tmp_path_factory.mktemp("traced"), build_example_tables(), complete=False
    )

"""Properties of the physical plans that decide how the jobs behave on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from revtrail.jobs import activity, findings, integrity
from revtrail.jobs.reports import combined_report, combined_report_one_protocol
from revtrail.operators.combine import join_group_aggregate
from revtrail.plans import comparisons, histories, reports
from revtrail.plans.scopes import filter_to_scope
from revtrail.plans.trails import build_revision_trail
from revtrail.sources.tables import open_tables
from tests.support import to_multiset, get_sample_folder


@pytest.fixture
def cluster_spark(spark):
    """A session that broadcasts nothing and finds even small partitions skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.fixture
def plan_of(capsys):
    def explained(rows, mode="simple"):
        rows.explain(mode)
        return capsys.readouterr().out

    return explained


def test_comparing_takes_one_scan_one_shuffle_and_one_window(spark, plan_of):
    plan = plan_of(
        build_revision_trail(
            open_tables(spark, get_sample_folder())["requirement_aud"]
        ).changes()
    )
    assert [plan.count(step) for step in ("FileScan", "Exchange", "Window ")] == [
        1,
        1,
        1,
    ]


def test_a_second_window_over_the_changes_reuses_the_shuffle(spark, plan_of):
    assert (
        plan_of(findings.overwritten_edits(spark, get_sample_folder())).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_a_report_stays_in_the_jvm_and_needs_no_broadcast(cluster_spark, plan_of):
    history = histories.requirement_history(
        open_tables(cluster_spark, get_sample_folder())
    )
    plan = plan_of(
        reports.requirement_report(
            comparisons.compare_within_parents(history)
        ).sorted_rows()
    )
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)


def test_a_history_with_hot_groups_is_joined_once(
    spark, strained_spark, odd_folder, plan_of
):
    plain, cut = (
        comparisons.compare_within_protocols(
            histories.requirement_history(open_tables(session, odd_folder))
        ).rows
        for session in (spark, strained_spark)
    )
    plan = plan_of(cut, "formatted")
    assert (
        "Join" not in plan
        and len({file.split("/staged/")[1].split("/")[0] for file in cut.inputFiles()})
        == 1
    )
    assert (
        plan.count("ReadSchema"),
        len(re.findall("PartitionFilters.*in_hot_group", plan)),
    ) == (2, 1)
    assert to_multiset(cut) == to_multiset(plain)


def test_numbering_a_history_sorts_it_in_the_same_shuffle(spark, plan_of):
    plan = plan_of(
        histories.requirement_history(
            open_tables(spark, get_sample_folder())
        ).numbered()
    )
    assert [
        plan.count(step) for step in ("Exchange", "Exchange rangepartitioning", "Sort ")
    ] == [1, 1, 1]


def test_one_protocol_takes_fewer_jobs_than_all(spark):
    def jobs_of(job):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job.__name__)
        job(spark, get_sample_folder())
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job.__name__))

    assert jobs_of(combined_report_one_protocol) < jobs_of(combined_report)


def test_listed_ids_reach_the_scan_and_a_table_of_ids_is_joined(spark, plan_of):
    audit = open_tables(spark, get_sample_folder())["requirement_aud"]
    listed, joined = (
        filter_to_scope(audit, "identifier", scope)
        for scope in ([1, 2], spark.range(-500, 3))
    )
    assert "PushedFilters: [In(identifier" in plan_of(listed, "formatted")
    assert "LeftSemi" in plan_of(joined)
    assert (
        to_multiset(listed)
        == to_multiset(joined)
        == to_multiset(audit.where("identifier IN (1, 2)"))
    )


def test_only_the_needed_columns_are_read(spark, plan_of):
    plan = plan_of(
        integrity.lifecycle_violations(spark, get_sample_folder()), "formatted"
    )
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<identifier:bigint,rev:bigint,revtype:int>"
    }


@pytest.mark.parametrize(
    "job", [activity.most_edited_requirements, findings.review_sample]
)
def test_top_rows_are_chosen_before_the_shuffle(cluster_spark, plan_of, job):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(job(cluster_spark, get_sample_folder()))
    )


def test_joining_a_summary_back_splits_a_hot_group(cluster_spark, plan_of):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000)
    rows = cluster_spark.range(0, 60_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )
    joined = join_group_aggregate(rows, rows.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 60_000
    assert "skew=true" in plan_of(joined)

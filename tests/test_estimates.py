"""Check sketch estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, desc, lit, rand

from revtrail.jobs import estimates, findings
from revtrail.sources.tables import open_tables
from tests.support import to_multiset, get_sample_folder, run_reference_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return get_sample_folder("sf0.01") if request.param == "sample" else odd_folder


def test_distinct_counts_are_within_tolerance(spark, folder):
    ids_by_month = defaultdict(set)
    for level, timestamp, identifier in run_reference_sql(folder, "entity_save_times"):
        ids_by_month[level, 12 * timestamp.year + timestamp.month].add(identifier)
    rows = estimates.approx_distinct_edited(spark, folder).collect()
    assert len(rows) == len(ids_by_month)
    for level, start, month_entities, year_entities in rows:
        month = 12 * start.year + start.month
        trailing_year_ids = set().union(
            *(ids_by_month.get((level, month - offset), ()) for offset in range(12))
        )
        assert month_entities == pytest.approx(
            len(ids_by_month[level, month]), rel=0.05, abs=2
        )
        assert year_entities == pytest.approx(len(trailing_year_ids), rel=0.05, abs=2)


def test_distinct_counts_above_sketch_size_ignore_duplicates_and_order(spark):
    audit_df = spark.range(300_000).select(
        col("id").alias("identifier"), lit(1).alias("rev")
    )
    revisions_df = spark.sql(
        "SELECT 1 AS rev, 1 AS user_id, TIMESTAMP_NTZ '2024-01-05 10:00:00' AS revtstmp"
    )
    tables = {
        "revisions": revisions_df,
        "protocol_aud": audit_df,
        "event_aud": audit_df.union(audit_df.sample(0.5, 1)).repartition(3),
        "requirement_aud": audit_df.orderBy(desc("identifier")).coalesce(1),
    }
    counts_df = estimates.approx_distinct_edited(spark, tables)
    [(month_entities, year_entities)] = to_multiset(
        counts_df, "month_entities", "year_entities"
    )
    assert month_entities == year_entities == pytest.approx(300_000, rel=0.02)


def test_interval_quantiles_are_within_rank_tolerance(spark, folder):
    intervals = defaultdict(list)
    for level, year, seconds in run_reference_sql(folder, "exact_edit_intervals"):
        intervals[level, year].append(seconds)
    rows = estimates.approx_edit_intervals(spark, folder).collect()
    assert {(row[0], row[1]): row[2] for row in rows} == {
        group: len(values) for group, values in intervals.items()
    }
    for level, year, count, *quantiles in rows:
        values, tolerance = intervals[level, year], 0.002 * count + 1
        for q, quantile in zip(estimates.QUANTILES.values(), quantiles):
            assert quantile in values
            assert (
                bisect_left(values, quantile) + 1 - tolerance
                <= q * count
                <= bisect_right(values, quantile) + tolerance
            )


def test_finds_all_frequent_changes_with_counts_within_tolerance(
    many_tasks_spark, folder
):
    exact_counts = {
        row[:3]: row[3] for row in run_reference_sql(folder, "exact_change_counts")
    }
    total = sum(exact_counts.values())
    approx_counts = {
        row[:3]: row[3]
        for row in to_multiset(
            estimates.approx_frequent_changes(many_tasks_spark, folder)
        )
    }
    assert {
        change for change, count in exact_counts.items() if count >= 0.002 * total
    } <= set(approx_counts)
    assert approx_counts
    for change, estimate in approx_counts.items():
        assert exact_counts[change] >= 0.001 * total
        assert abs(estimate - exact_counts[change]) <= 0.001 * total


def test_frequent_changes_do_not_truncate_long_strings(spark):
    notes = ["x" * 50_000 + suffix for suffix in "ab"]
    rows = [(1, rev, notes[rev % 2]) for rev in range(6)]
    audit_df = spark.createDataFrame(rows, "identifier long, rev long, notes string")
    changes_df = estimates.approx_frequent_changes(spark, {"requirement_aud": audit_df})
    assert to_multiset(changes_df) == {
        ("notes", *notes, 3): 1,
        ("notes", *notes[::-1], 2): 1,
    }


def test_review_sample_covers_all_strata_and_is_unbiased(spark, folder):
    strata = defaultdict(list)
    for user, year, rev in run_reference_sql(folder, "revisions_eligible_for_review"):
        strata[user, year].append(rev)
    samples, relative_ranks = defaultdict(list), []
    for user, year, pick_no, stratum_size, rev, _ in sorted(
        findings.review_sample(spark, folder).collect()
    ):
        samples[user, year].append(rev)
        assert (pick_no, stratum_size) == (
            len(samples[user, year]),
            len(strata[user, year]),
        )
        relative_ranks.append((strata[user, year].index(rev) + 0.5) / stratum_size)
    assert {key: len(revs) for key, revs in samples.items()} == {
        key: min(5, len(revs)) for key, revs in strata.items()
    }
    assert all(revs == sorted(set(revs)) for revs in samples.values())
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )


def test_review_sample_depends_on_seed_not_row_order(spark, odd_folder):
    tables = open_tables(spark, odd_folder)
    names = ("revisions", "protocol_aud", "event_aud", "requirement_aud")
    shuffled = {name: tables[name].orderBy(rand(1)).repartition(5) for name in names}
    sample = to_multiset(findings.review_sample(spark, odd_folder))
    assert sample == to_multiset(findings.review_sample(spark, shuffled))
    assert sample != to_multiset(findings.review_sample(spark, odd_folder, seed=1))

"""Test the ML jobs for holdout accuracy, data leakage and handling of edge-case or empty input."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from revtrail.jobs import habits, predictions
from revtrail.operators.scoring import area_under_roc
from revtrail.sources.tables import open_tables
from revtrail.specifications import get_specification
from tests.made_up_tables import tuples_to_rows, write_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_csv_records,
    get_sample_folder,
    run_reference_sql,
)

OBSERVED_COLUMNS = {
    predictions.specimen_type_suggestions: "untrained_specimen_types",
    predictions.re_edit_risk: "re_edit_outcomes",
    predictions.revision_volume_forecast: "daily_revision_counts",
    habits.editor_profiles: "editor_habit_shares",
}
MODEL_OUTPUT_RANGES = {
    "suggested_type_id": (0, 5),
    "confidence": (0, 1),
    "risk": (0, 1),
    "forecast_count": (0, 1_000),
    "cluster_no": (0, 3),
}


def load_tables_before_cutoff(spark, folder, cutoff):
    tables = open_tables(spark, folder)
    pre_cutoff_df = tables["revisions"].where(f"revtstmp < '{cutoff}'")
    return {"requirement_aud": tables["requirement_aud"], "revisions": pre_cutoff_df}


@pytest.mark.parametrize("job", OBSERVED_COLUMNS)
def test_edge_case_rows_yield_exact_observations_and_in_range_predictions(
    strained_spark, odd_folder, job
):
    result_df = job(strained_spark, odd_folder)
    assert_matches_sql(
        result_df.drop(*MODEL_OUTPUT_RANGES),
        odd_folder,
        get_specification(OBSERVED_COLUMNS[job]),
    )
    for column in MODEL_OUTPUT_RANGES.keys() & set(result_df.columns):
        lower_bound, upper_bound = MODEL_OUTPUT_RANGES[column]
        assert all(
            lower_bound <= value <= upper_bound
            for (value,) in to_multiset(result_df, column)
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_type_suggestions_beat_majority_class_baseline(spark, tmp_path, scale):
    folder = get_sample_folder(scale)
    [(majority_class,)] = run_reference_sql(folder, "commonest_training_type")
    holdout_pdf = (
        predictions.specimen_type_suggestions(spark, folder, tmp_path)
        .where("row_kind = 'holdout'")
        .toPandas()
    )
    error_rate = (holdout_pdf.suggested_type_id != holdout_pdf.recorded_type_id).mean()
    assert error_rate <= 0.8 * (holdout_pdf.recorded_type_id != majority_class).mean()
    [metrics] = read_csv_records(tmp_path / "specimen_type_suggestions/quality")
    assert float(metrics["holdout_accuracy"]) == pytest.approx(1 - error_rate)


def test_holdout_labels_are_excluded_from_training(spark, tmp_path):
    snapshots = [
        (identifier, 1, 1, "Blood") if identifier % 5 else (identifier, 1, 2, "Tissue")
        for identifier in range(40)
    ]
    tables = {
        "requirement_aud": tuples_to_rows(
            "identifier rev specimen_type_id spec_req_label", *snapshots
        ),
        "coded_values": tuples_to_rows("identifier", (1,), (2,)),
    }
    suggestions_df = predictions.specimen_type_suggestions(
        spark, write_tables(tmp_path, tables)
    )
    assert to_multiset(suggestions_df, "row_kind", "suggested_type_id") == {
        ("holdout", 1): 8
    }


def test_re_edit_risk_meets_auc_threshold_without_leakage(spark, tmp_path):
    folder = get_sample_folder("sf0.1")
    risks_df = predictions.re_edit_risk(spark, folder, tmp_path)
    risks_pdf = risks_df.toPandas()
    n_pos = risks_pdf.saved_again.sum()
    n_neg = (~risks_pdf.saved_again).sum()
    auc = (
        risks_pdf.risk.rank()[risks_pdf.saved_again].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.55
    assert float(
        read_csv_records(tmp_path / "re_edit_risk/quality")[0]["area_under_roc"]
    ) == pytest.approx(auc)
    pre_cutoff_risks_df = predictions.re_edit_risk(
        spark, load_tables_before_cutoff(spark, folder, "2024-07-01")
    )
    assert to_multiset(pre_cutoff_risks_df, "identifier", "risk") == to_multiset(
        risks_df, "identifier", "risk"
    )


def test_area_under_roc_counts_ties_as_half(spark):
    df = spark.createDataFrame(
        [(0.1, False), (0.4, False), (0.4, True), (0.9, True)],
        "score double, hit boolean",
    )
    assert area_under_roc(df, "score", "hit") == 3.5 / 4
    assert area_under_roc(df.where("hit"), "score", "hit") is None


def test_forecast_beats_recent_mean_baseline_without_leakage(spark):
    folder = get_sample_folder("sf0.1")
    forecast_df = predictions.revision_volume_forecast(spark, folder)
    recent_df = predictions.revision_volume_forecast(
        spark, folder, cutoff=date(2024, 11, 1) - timedelta(56)
    )
    daily_pdf = forecast_df.toPandas()
    baseline = recent_df.toPandas().actual_count.mean()
    assert (daily_pdf.forecast_count - daily_pdf.actual_count).abs().mean() <= 0.8 * (
        baseline - daily_pdf.actual_count
    ).abs().mean()
    pre_cutoff_forecast_df = predictions.revision_volume_forecast(
        spark, load_tables_before_cutoff(spark, folder, "2024-11-01")
    )
    assert to_multiset(
        pre_cutoff_forecast_df, "save_date", "forecast_count"
    ) == to_multiset(forecast_df, "save_date", "forecast_count")


def test_forecast_trains_on_all_days_since_first_revision(spark, tmp_path):
    def forecast_first_day(*revision_counts):
        timestamps = [
            datetime(2024, 11, 1) - timedelta(weeks=weeks_ago)
            for weeks_ago, count in revision_counts
            for _ in range(count)
        ]
        folder = write_tables(
            tmp_path,
            {"revisions": tuples_to_rows("rev revtstmp", *enumerate(timestamps))},
        )
        return min(
            predictions.revision_volume_forecast(spark, folder).collect()
        ).forecast_count

    assert forecast_first_day((1, 70)) == 70
    assert (
        forecast_first_day((1, 70), (104, 1))
        < forecast_first_day((1, 70), (104, 2))
        < 7
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_editor_profiles_have_low_within_cluster_variance(spark, scale):
    profiles_pdf = habits.editor_profiles(spark, get_sample_folder(scale)).toPandas()
    features_pdf = profiles_pdf[list(habits.HABIT_SHARES)]
    clusters = features_pdf.groupby(profiles_pdf.cluster_no)
    points = features_pdf.to_numpy()
    sq_dist_to_assigned = ((points - clusters.transform("mean").to_numpy()) ** 2).sum(
        axis=1
    )
    sq_dist_to_nearest = (
        ((points[:, None] - clusters.mean().to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert np.mean(sq_dist_to_assigned <= sq_dist_to_nearest + 1e-12) >= 0.95
    assert (
        sq_dist_to_assigned.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_anomalous_revision_for_author_ranks_first(spark, tmp_path):
    """Author 0 edits lead times on Monday mornings, with one outlier. Author 1 edits labels on Sunday nights."""
    monday = datetime(2024, 1, 1, 10)
    sunday = datetime(2024, 1, 7, 2)
    # Both requirements were created before the revision log begins.
    revisions = []
    snapshots = [(0, -1, 0, None, None), (1, -1, 0, None, None)]
    for week in range(40):
        revisions += [
            (2 * week, 0, monday + timedelta(weeks=week)),
            (2 * week + 1, 1, sunday + timedelta(weeks=week)),
        ]
        snapshots += [
            (0, 2 * week, 1, week, None),
            (1, 2 * week + 1, 1, None, f"week {week}"),
        ]
    tables = {
        "revisions": tuples_to_rows(
            "rev user_id revtstmp", *revisions, (100, 0, sunday + timedelta(weeks=50))
        ),
        "requirement_aud": tuples_to_rows(
            "identifier rev revtype lead_time spec_req_label",
            *snapshots,
            (1, 100, 1, None, "x"),
        ),
        "protocol_aud": [],
        "event_aud": [],
    }
    ranking = (
        habits.unusual_revisions(spark, write_tables(tmp_path, tables))
        .orderBy("rank_no")
        .collect()
    )
    assert (ranking[0].rev, ranking[0].rarest_change) == (
        100,
        "requirement.spec_req_label",
    )
    assert [row.rank_no for row in ranking] == list(range(1, 82))


def test_ranks_every_revision_with_author_and_timestamp(strained_spark, odd_folder):
    scores = [
        row.score
        for row in habits.unusual_revisions(strained_spark, odd_folder)
        .orderBy("rank_no")
        .collect()
    ]
    assert scores == sorted(scores, reverse=True)
    assert (
        len(scores)
        == open_tables(strained_spark, odd_folder)["revisions"].dropna().count()
    )
    assert scores and all(0 <= score < math.inf for score in scores)

"""Test the ML jobs for holdout accuracy and temporal data leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from slotflow.learning.churn import predict_member_churn
from slotflow.learning.demand import forecast_court_demand
from slotflow.learning.no_shows import predict_lesson_no_shows
from slotflow.learning.segments import segment_members
from slotflow.specs import load_specification
from tests.awkward import generate_edge_case_tables
from tests.builders import make_booking
from tests.comparison import assert_rows_equal, assert_matches_table, run_sql


def _roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("tables", "floor"), [("awkward_dir", 0), ("sample_dir", 0.60), ("large_dir", 0.68)]
)
def test_no_show_model_meets_auc_threshold(spark, request, tables, floor):
    source_dir = request.getfixturevalue(tables)
    predictions = predict_lesson_no_shows(spark, source_dir).toArrow()
    reference_sql = """SELECT lesson_id, status = 'No-show' AS is_no_show FROM lessons
        WHERE lesson_date >= '2023-07-01' AND status IN ('Completed', 'No-show')"""
    assert_matches_table(
        predictions.drop_columns("no_show_probability"),
        run_sql(source_dir, reference_sql),
    )
    predictions_pdf = predictions.to_pandas()
    assert predictions_pdf.no_show_probability.between(0, 1).all()
    assert (
        _roc_auc(predictions_pdf.is_no_show, predictions_pdf.no_show_probability)
        >= floor
    )


@pytest.mark.parametrize(
    ("tables", "floor"), [("awkward_dir", 0), ("sample_dir", 0.56), ("large_dir", 0.63)]
)
def test_churn_model_meets_auc_threshold(spark, request, tables, floor):
    source_dir = request.getfixturevalue(tables)
    predictions = predict_member_churn(spark, source_dir).toArrow()
    reference_sql = f"""WITH history AS ({load_specification("snapshot_members")})
        SELECT member_id, member_id IN (
            SELECT member_id FROM history
            WHERE reasons_for_cancellation IS NOT NULL AND valid_from > '2023-07-02' AND valid_from <= '2024-01-02'
        ) AS cancelled
        FROM history
        WHERE reasons_for_cancellation IS NULL AND valid_from <= '2023-07-02'
            AND coalesce(valid_to, 'infinity') > '2023-07-02'"""
    assert_matches_table(
        predictions.drop_columns("churn_probability"),
        run_sql(source_dir, reference_sql),
    )
    predictions_pdf = predictions.to_pandas()
    assert predictions_pdf.churn_probability.between(0, 1).all()
    assert (
        _roc_auc(predictions_pdf.cancelled, predictions_pdf.churn_probability) >= floor
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_demand_forecast_beats_per_court_mean_baseline(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    keys = ["venue_id", "court_number", "reservation_date"]
    forecast_pdf = (
        forecast_court_demand(spark, source_dir)
        .toArrow()
        .to_pandas()
        .sort_values(keys, ignore_index=True)
    )
    reference_sql = f"""SELECT venue_id, court_number, reservation_date, booked_minutes,
            avg(booked_minutes) FILTER (reservation_date < '2023-09-01')
                OVER (PARTITION BY venue_id, court_number) AS baseline_minutes
        FROM ({load_specification("fct_daily_court_stats")})
        WHERE court_number BETWEEN 1 AND 5 AND year(reservation_date) IN (2022, 2023)
        QUALIFY reservation_date >= '2023-09-01' ORDER BY ALL"""
    pd.testing.assert_frame_equal(
        forecast_pdf.drop(columns="predicted_minutes"),
        run_sql(source_dir, reference_sql).to_pandas(),
    )
    assert forecast_pdf.predicted_minutes.between(0, 900).all()
    model_error = np.linalg.norm(
        forecast_pdf.predicted_minutes - forecast_pdf.booked_minutes
    )
    baseline_error = np.linalg.norm(
        forecast_pdf.baseline_minutes - forecast_pdf.booked_minutes
    )
    assert model_error <= 0.95 * baseline_error


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_segments_form_compact_non_empty_clusters(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    segments = segment_members(spark, source_dir).toArrow()
    reference_sql = f"""SELECT member_id, count(*) AS bookings,
            count(*) FILTER (day_of_week IN (0, 6)) / count(*) AS weekend_share,
            count(*) FILTER (start_hour >= 18) / count(*) AS evening_share
        FROM ({load_specification("fct_reservation_events")}) WHERE member_id IS NOT NULL GROUP BY member_id"""
    assert_matches_table(
        segments.drop_columns("segment"), run_sql(source_dir, reference_sql)
    )
    segments_pdf = segments.to_pandas()
    features = np.column_stack(
        [
            np.log(segments_pdf.bookings),
            segments_pdf.weekend_share,
            segments_pdf.evening_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()


@pytest.fixture(scope="module")
def other_future_dir(sources) -> str:
    """Write the edge-case dataset with altered post-cutoff data, which must not affect predictions."""
    tables = generate_edge_case_tables()
    cutoff = datetime(2023, 7, 2)
    for lesson in tables["lessons"]:
        if lesson["status"] == "Completed" and (
            lesson["lesson_date"] or date.min
        ) >= date(2023, 7, 1):
            lesson["status"] = "No-show"
    tables["club_members"] = [
        row for row in tables["club_members"] if row["loaded_at"] <= cutoff
    ]
    booking_overrides = {"clublidnummer": 3.0, "loaded_at": datetime(2023, 9, 2)}
    tables["court_usage"] += [
        make_booking(
            "08:00", "23:00", "2023-09-01", venue_id=venue_id, **booking_overrides
        )
        for venue_id in (1, 2, 8)
    ]
    return sources(**tables)


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (predict_lesson_no_shows, 1),
        (predict_member_churn, 1),
        (forecast_court_demand, 3),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_dir, other_future_dir, job, keys
):
    original_predictions = {
        row[:keys]: row[-1] for row in job(spark, awkward_dir).collect()
    }
    perturbed_predictions = {
        row[:keys]: row[-1] for row in job(spark, other_future_dir).collect()
    }
    assert original_predictions and None not in original_predictions.values()
    assert {
        key: perturbed_predictions[key] for key in original_predictions
    } == pytest.approx(original_predictions, abs=1e-6)


def test_single_class_training_data_falls_back_to_smoothed_base_rate(spark, sources):
    days = [date(2023, 1, 1), date(2023, 2, 1), date(2023, 8, 1)]
    lessons = [
        {"lesson_id": f"L{n}", "lesson_date": day, "status": "Completed"}
        for n, day in enumerate(days)
    ]
    assert_rows_equal(
        predict_lesson_no_shows(spark, sources(lessons=lessons)), [("L2", False, 0.25)]
    )


@pytest.fixture
def observing_spark(spark):
    """Return the session after collecting Observation metrics, as happens when a table is published."""
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    return spark


def test_no_show_scoring_works_after_observing_metrics(observing_spark, awkward_dir):
    scores = {
        row.no_show_probability
        for row in predict_lesson_no_shows(observing_spark, awkward_dir).collect()
    }
    assert len(scores) > 1 and all(0 < score < 1 for score in scores)


def test_churn_scoring_works_after_observing_metrics(observing_spark, sample_dir):
    scores = {
        row.churn_probability
        for row in predict_member_churn(observing_spark, sample_dir).collect()
    }
    assert len(scores) > 1 and all(0 < score < 1 for score in scores)

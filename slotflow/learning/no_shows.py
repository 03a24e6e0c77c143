"""Predict the probability that a member misses a lesson."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.functions.clock import hour_of_day, parse_clock
from slotflow.learning.scoring import with_predicted_probability
from slotflow.operators.joins import join_dimension
from slotflow.plans.club import Club
from slotflow.sources.folders import materialize

# Smooth each member's history with this many lessons at the base rate, so a single no-show does not dominate.
_PRIOR_LESSONS = 10


def predict_lesson_no_shows(
    spark: SparkSession, source_dir: str, score_from: date = date(2023, 7, 1)
) -> DataFrame:
    """Train on lessons before ``score_from`` and return predictions and actual outcomes for the rest.

    The features are lesson type, time of day, booking lead time and the member's no-show history.
    """
    lessons = (
        Club(spark, source_dir)["lessons"]
        .filter("lesson_date IS NOT NULL AND status IN ('Completed', 'No-show')")
        .select(
            "lesson_id",
            "member_id",
            "lesson_type",
            hour_of_day(parse_clock("start_time")).alias("start_hour"),
            F.expr("datediff(lesson_date, date(created_at)) AS days_ahead"),
            (F.col("lesson_date") < score_from).alias("is_training"),
            (F.col("status") == "No-show").alias("is_no_show"),
        )
    )
    examples_df = materialize(_with_pupil_no_show_history(lessons))
    numeric_features = [
        F.expr("ln(1 + greatest(days_ahead, 0))"),
        F.expr("days_ahead IS NULL"),
        F.expr("start_hour < 10"),
        F.expr("start_hour >= 18"),
        F.col("excess_no_shows"),
    ]
    scored_df = with_predicted_probability(
        examples_df.filter("NOT is_training"),
        examples_df.filter("is_training"),
        "is_no_show",
        numeric_features,
        ["lesson_type"],
        "no_show_probability",
    )
    return scored_df.select("lesson_id", "is_no_show", "no_show_probability")


def _with_pupil_no_show_history(lessons: DataFrame) -> DataFrame:
    """Add the member's smoothed no-show rate minus the base rate, computed leave-one-out over training lessons."""
    train_df = lessons.filter("is_training")
    (base_rate,) = train_df.agg(F.expr("coalesce(avg(int(is_no_show)), 0)")).first()
    history = train_df.groupBy("member_id").agg(
        F.count("*").alias("taken"), F.count_if("is_no_show").alias("missed")
    )
    num_lessons = F.expr("taken - int(is_training)")
    num_missed = F.expr("missed - int(is_training AND is_no_show)")
    return join_dimension(
        lessons, history, ["member_id"], ["taken", "missed"]
    ).withColumn(
        "excess_no_shows",
        (num_missed - num_lessons * base_rate) / (num_lessons + _PRIOR_LESSONS),
    )

"""Daily coach utilization report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import MINUTES_PER_DAY
from slotflow.functions.clock import minute_of_day, parse_clock
from slotflow.functions.numbers import sum_if
from slotflow.operators.intervals import compute_coverage
from slotflow.plans.club import Club


def coach_day_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute busy, double-booked and idle minutes per coach and day, from the first lesson through the last."""
    coach_day_key = ["coach_id", "lesson_date"]
    lessons = (
        Club(spark, source_dir)["lessons"]
        .dropna(subset=coach_day_key)
        .filter("duration_minutes > 0 AND NOT status <=> 'Cancelled'")
        .withColumn("starts", minute_of_day(parse_clock("start_time")))
        .withColumn(
            "ends",
            F.expr(f"starts + least(duration_minutes, {MINUTES_PER_DAY} - starts)"),
        )
    )
    minutes = F.col("ends") - F.col("starts")
    concurrent_lessons = F.col("depth")
    return (
        compute_coverage(lessons, coach_day_key)
        .groupBy(*coach_day_key)
        .agg(
            F.sum("opened").alias("lesson_count"),
            F.sum(minutes).alias("span_minutes"),
            sum_if(concurrent_lessons >= 1, minutes).alias("busy_minutes"),
            sum_if(concurrent_lessons >= 2, minutes).alias("double_booked_minutes"),
            sum_if(concurrent_lessons == 0, minutes).alias("idle_minutes"),
        )
    )

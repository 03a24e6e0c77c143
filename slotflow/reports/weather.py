"""Reports on how weather affects court usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.clock import seconds_to_minutes_columns
from slotflow.functions.numbers import exceeds, percentage
from slotflow.functions.weather import classify_weather
from slotflow.operators.intervals import split_by_bucket
from slotflow.plans.club import Club
from slotflow.plans.courts import VENUE_HOUR_KEY, build_slot_states


def rain_alert_hours(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return observations where precipitation exceeds the rain alert threshold for outdoor play."""
    observations_df = Club(spark, source_dir, config)["fct_weather"]
    alerts_df = observations_df.filter(exceeds("precipitation", config.rain_alert_mm))
    return alerts_df.select("venue_id", "datetime", "precipitation")


def weather_effect_on_usage(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Aggregate court usage by venue and weather class (ideal, wet or other)."""
    hourly_df = Club(spark, source_dir, config)["fct_hourly_weather_usage"]
    weather_class = classify_weather(
        "ideal_weather", "precipitation", config.rain_alert_mm
    )
    totals_df = hourly_df.groupBy("venue_id", weather_class.alias("weather_class")).agg(
        F.count("*").alias("court_hours"),
        *(F.sum(name).alias(name) for name in ("booked_slots", "available_slots"))
    )
    return totals_df.withColumn(
        "utilization_pct",
        percentage("booked_slots", F.expr("booked_slots + available_slots")),
    )


def rained_on_bookings(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return bookings that overlap heavy rain, with the minutes affected and the maximum hourly precipitation."""
    club = Club(spark, source_dir, config)
    played_df = (
        club["bookings"]
        .filter(build_slot_states(config.booked_types).booked)
        .withColumns(seconds_to_minutes_columns("starts", "ends"))
    )
    wet_hours_df = club["hourly_weather"].filter(
        exceeds("precipitation", config.rain_alert_mm)
    )
    return (
        split_by_bucket(played_df, 60, "start_hour", "minutes")
        .join(wet_hours_df, list(VENUE_HOUR_KEY))
        .groupBy("reservation_id", "venue_id", "reservation_date", "duration_in_mins")
        .agg(
            F.sum("minutes").alias("wet_minutes"),
            F.max("precipitation").alias("max_precipitation"),
        )
    )

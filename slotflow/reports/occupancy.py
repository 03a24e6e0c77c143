"""Court occupancy and utilization reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.clock import format_clock, seconds_to_minutes_columns
from slotflow.functions.dates import day_of_week, truncate_to_month
from slotflow.functions.numbers import percentage
from slotflow.operators.intervals import compute_coverage, split_by_bucket
from slotflow.operators.utilization import compute_minute_utilization
from slotflow.plans.club import Club
from slotflow.plans.courts import COURT_KEY, build_slot_states


def hourly_court_utilization(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return booked and free slot counts and minutes by court and start hour."""
    return Club(spark, source_dir, config)["hourly_usage"]


def minute_utilization_rollup(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Compute the percentage of playable minutes booked by court and month, with court, venue and grand totals."""
    slots_df = Club(spark, source_dir, config)["slots"].filter("NOT is_winter_break")
    group_keys = [*COURT_KEY, truncate_to_month("reservation_date").alias("month")]
    # Pre-aggregate slots by month, because a rollup duplicates each input row once per grain.
    monthly_df = compute_minute_utilization(
        slots_df, group_keys, build_slot_states(config.booked_types), "duration_in_mins"
    )
    grain = F.expr(
        "elt(bit_count(grouping_id()) + 1, 'court_month', 'court', 'venue', 'all')"
    )
    totals_df = monthly_df.rollup(*COURT_KEY, "month").agg(
        grain.alias("grain"),
        *(F.sum(name).alias(name) for name in ("booked_minutes", "available_minutes"))
    )
    utilization_pct = percentage("booked_minutes", "available_minutes").alias(
        "utilization_pct"
    )
    return totals_df.select(
        "grain",
        *COURT_KEY,
        "month",
        "booked_minutes",
        "available_minutes",
        utilization_pct
    )


def hourly_occupancy_profile(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Compute utilization by venue, weekday and hour, splitting each slot across the hours it overlaps."""
    states = build_slot_states(config.booked_types)
    playable_df = Club(spark, source_dir, config)["slots"].filter(
        ~F.col("is_winter_break") & (states.booked | states.free)
    )
    slot_hours_df = split_by_bucket(
        playable_df.withColumns(seconds_to_minutes_columns("starts", "ends")),
        60,
        "hour_of_day",
        "minutes",
    )
    group_keys = [
        "venue_id",
        day_of_week("reservation_date").alias("day_of_week"),
        "hour_of_day",
    ]
    return compute_minute_utilization(slot_hours_df, group_keys, states, "minutes")


def peak_courts_in_use(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return peak concurrent court usage per venue and day, when it was first reached and the total minutes at peak."""
    group_keys = ["venue_id", "reservation_date"]
    bookings_df = Club(spark, source_dir, config)["timeline_bookings"].withColumns(
        seconds_to_minutes_columns("starts", "ends")
    )
    concurrency_df = (
        compute_coverage(bookings_df, group_keys)
        .groupBy(*group_keys, "depth")
        .agg(
            F.min("starts").alias("first_minute"),
            F.expr("sum(ends - starts) AS minutes"),
        )
    )
    return concurrency_df.groupBy(*group_keys).agg(
        F.max("depth").cast("int").alias("peak_courts"),
        format_clock(F.max_by("first_minute", "depth") * 60).alias("first_peak_time"),
        F.max_by("minutes", "depth").alias("minutes_at_peak"),
    )

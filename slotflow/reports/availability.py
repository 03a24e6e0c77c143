"""Reports on available, booked and unbooked court time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.clock import minutes_between
from slotflow.functions.dates import flag_closed_season
from slotflow.operators import timeline
from slotflow.operators.intervals import merge_intervals
from slotflow.plans.club import Club
from slotflow.plans.courts import BOOKING_KEY, COURT_KEY, COURT_DAY_KEY, reservation_id
from slotflow.plans.staging import with_clock_text


def _format_intervals(intervals: DataFrame, *extra_columns: str) -> DataFrame:
    minutes = minutes_between("starts", "ends").alias("duration_in_mins")
    return with_clock_text(
        intervals.select(*BOOKING_KEY, "ends", minutes, *extra_columns)
    )


def court_calendar(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return one row per venue, court and day, with a winter break flag."""
    is_winter_break = flag_closed_season("reservation_date", config.winter_breaks)
    return Club(spark, source_dir, config)["court_days"].withColumn(
        "is_winter_break", is_winter_break
    )


def bookings_within_hours(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return all bookings within opening hours, including overlapping ones."""
    bookings = timeline.filter_within_hours(
        Club(spark, source_dir, config)["booking_times"], config.hours
    )
    return _format_intervals(
        bookings.withColumn("reservation_id", reservation_id()), "reservation_id"
    )


def court_schedule(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return the bookings that remain after resolving overlaps."""
    return _format_intervals(
        Club(spark, source_dir, config)["timeline_bookings"], "reservation_id"
    )


def open_hour_slots(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Split each court-day's opening hours into slots labelled by ``kind``: booking, gap, edge gap or empty day."""
    slots = Club(spark, source_dir, config)["slots"]
    return _format_intervals(slots.filter(F.col("kind") != timeline.CLOSED), "kind")


def gaps_between_bookings(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return the gaps between consecutive bookings. Many short gaps indicate that start times fragment the day."""
    bookings = Club(spark, source_dir, config)["booking_times"]
    return _format_intervals(timeline.find_gaps(bookings, COURT_DAY_KEY, config.hours))


def gaps_at_opening_and_closing(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return the gaps before each court-day's first booking and after its last, which shorter hours would reduce."""
    bookings = Club(spark, source_dir, config)["booking_times"]
    return _format_intervals(
        timeline.find_edge_gaps(bookings, COURT_DAY_KEY, config.hours)
    )


def unbooked_court_days(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return the court-days with no bookings on the timeline."""
    club = Club(spark, source_dir, config)
    # Overlap resolution always keeps the first booking within opening hours, so it can be skipped here.
    valid_bookings = timeline.filter_within_hours(club["booking_times"], config.hours)
    return timeline.find_empty_days(club["court_days"], valid_bookings, COURT_DAY_KEY)


def idle_court_spells(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return the ranges of consecutive days on which a court was open but had no bookings."""
    idle_days = (
        unbooked_court_days(spark, source_dir, config)
        .filter(~flag_closed_season("reservation_date", config.winter_breaks))
        .selectExpr(
            *COURT_KEY,
            "unix_date(reservation_date) AS starts",
            "unix_date(reservation_date) + 1 AS ends",
        )
    )
    return merge_intervals(idle_days, COURT_KEY).selectExpr(
        *COURT_KEY,
        "date_from_unix_date(starts) AS first_date",
        "date_from_unix_date(ends - 1) AS last_date",
        "bigint(ends - starts) AS idle_days",
    )

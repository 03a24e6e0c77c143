"""Reports that profile the booking exports and show the effect of the timeline rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions import clock
from slotflow.functions.dates import (
    truncate_to_month,
    parse_local_minute,
    seconds_between,
)
from slotflow.functions.text import normalize_text
from slotflow.operators import timeline
from slotflow.operators.audits import Rule, first_violated_rule
from slotflow.operators.dedup import dedup_earliest
from slotflow.operators.frames import with_columns_no_pushdown
from slotflow.operators.intervals import find_overlapping_pairs
from slotflow.plans.club import Club
from slotflow.plans.courts import BOOKING_KEY, COURT_DAY_KEY, reservation_id
from slotflow.plans.staging import parse_bookings, with_clock_text

# The relative rank error of the lead-time quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def normalize_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each normalized booking description with its row count and number of distinct spellings."""
    spelling_counts = (
        Club(spark, source_dir)["court_usage"].groupBy("beschrijving").count()
    )
    return spelling_counts.groupBy(
        normalize_text("beschrijving").alias("description")
    ).agg(F.sum("count").alias("row_count"), F.count("beschrijving").alias("spellings"))


def convert_12h_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every raw booking with its AM/PM times, which staging cannot parse, converted to 24-hour format."""
    return Club(spark, source_dir)["court_usage"].select(
        "venue_id",
        "startdatum",
        "banen",
        "begintijd",
        "eindtijd",
        clock.convert_12h_times("begintijd").alias("start_24h"),
        clock.convert_12h_times("eindtijd").alias("end_24h"),
    )


def dedup_prefer_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate bookings by court-day and start time, preferring rows with a non-null ``member_id``."""
    deduplicated = dedup_earliest(
        Club(spark, source_dir)["readable_bookings"], BOOKING_KEY, ["member_id"]
    )
    return with_clock_text(
        deduplicated.select(*BOOKING_KEY, "ends", "member_id", "reservation_type")
    )


def timeline_exclusions(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return the published bookings excluded from the court timeline, with the reason for each."""
    exclusion_rules = [
        Rule("missing time", "starts IS NULL OR ends IS NULL"),
        Rule("end not after start", "ends <= starts"),
        Rule("outside hours", ~timeline.is_within_hours(config.hours)),
        Rule("overlap", "starts < blocked_until"),
    ]
    excluded = (
        Club(spark, source_dir, config)["booking_times"]
        .withColumn(
            "blocked_until",
            timeline.blocked_until(
                COURT_DAY_KEY, timeline.is_within_hours(config.hours)
            ),
        )
        .withColumn("reason", first_violated_rule(exclusion_rules))
        .filter("reason IS NOT NULL")
    )
    blocked_until = F.when(
        F.col("reason") == "overlap", clock.format_clock("blocked_until")
    )
    enriched = excluded.withColumns(
        {"reservation_id": reservation_id(), "blocked_until": blocked_until}
    )
    return with_clock_text(
        enriched.select(
            "reservation_id", *BOOKING_KEY, "ends", "reason", "blocked_until"
        )
    )


def booking_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each pair of overlapping bookings on the same court, with the overlap in minutes."""
    return find_overlapping_pairs(
        Club(spark, source_dir)["booking_times"], COURT_DAY_KEY
    ).select(
        reservation_id().alias("first_id"),
        reservation_id("later_starts").alias("second_id"),
        *COURT_DAY_KEY,
        clock.minutes_between("later_starts", F.least("ends", "later_ends")).alias(
            "overlap_minutes"
        ),
    )


def greedy_booking_schedule(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Build a schedule where only accepted bookings block later ones. ``recovered`` flags those the timeline drops."""
    candidates = timeline.filter_within_hours(
        Club(spark, source_dir, config)["booking_times"], config.hours
    )
    is_recovered = F.coalesce(
        F.col("starts") < timeline.blocked_until(COURT_DAY_KEY), F.lit(False)
    )
    schedule = timeline.drop_overlaps_greedy(
        candidates.select(*BOOKING_KEY, "ends", is_recovered.alias("recovered")),
        COURT_DAY_KEY,
    )
    return with_clock_text(
        schedule.select(reservation_id().alias("reservation_id"), "*")
    )


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate quantiles of booking lead time in minutes, by reservation type and month.

    The quantiles come from mergeable per-task sketches, which avoids sorting a whole group in one partition.
    """
    start_timestamp = clock.timestamp_at_seconds(
        "reservation_date", F.expr("starts - starts % 60")
    )
    lead_minutes = (
        seconds_between(parse_local_minute("reserveringsdatum"), start_timestamp) / 60
    ).cast("bigint")
    valid_bookings = parse_bookings(Club(spark, source_dir)["court_usage"]).filter(
        "reason IS NULL"
    )
    lead_times = with_columns_no_pushdown(
        valid_bookings, {"lead": lead_minutes}
    ).filter("lead IS NOT NULL")
    return (
        lead_times.groupBy(
            F.col("type").alias("reservation_type"),
            truncate_to_month("reservation_date").alias("month"),
        )
        .agg(
            F.count("*").alias("booking_rows"),
            F.percentile_approx("lead", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "* EXCEPT (at)",
            "at[0] AS p50_minutes",
            "at[1] AS p90_minutes",
            "at[2] AS p99_minutes",
        )
    )

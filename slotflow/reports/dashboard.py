"""Daily dashboard feed, built only from stored warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.numbers import sum_if
from slotflow.operators.joins import join_dimension, semi_join
from slotflow.plans.courts import build_slot_states
from slotflow.sources.tables import StoredTable, by_month, read_table

FEED_INPUTS = (
    "dim_calendar",
    "dim_members",
    "bridge_member_reservations",
    "fct_reservations",
    "fct_court_usage",
    "fct_weather",
)

_VENUE_DAY_KEY = ["venue_id", "date_key"]
_COUNT_COLUMNS = (
    "bookings",
    "known_bookers",
    "club_bookers",
    "booked_minutes",
    "available_minutes",
)
_WEATHER_COUNT_COLUMNS = ("weather_readings", "ideal_readings")


def publish_dashboard_feed(
    spark: SparkSession, warehouse_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Store and return ``dashboard_feed``: bookings, bookers, court time and weather per venue and calendar day.

    Each fact table is aggregated to venue-day grain before they are joined. The timeline covers every venue-day,
    so it is the base of the left joins.
    """
    calendar, members, bridge, reservations, usage, weather = (
        read_table(spark, f"{warehouse_dir}/{name}").withColumnRenamed(
            "reservation_date", "date_key"
        )
        for name in FEED_INPUTS
    )
    states = build_slot_states(config.booked_types)
    daily_usage = usage.groupBy(_VENUE_DAY_KEY).agg(
        F.max("is_winter_break").alias("is_winter_break"),
        sum_if(states.booked, "duration_in_mins").alias("booked_minutes"),
        sum_if(states.booked | states.free, "duration_in_mins").alias(
            "available_minutes"
        ),
    )
    bookings = reservations.filter(states.booked).join(bridge, "reservation_id", "left")
    bookings_per_member = bookings.groupBy(*_VENUE_DAY_KEY, "member_id").count()
    bookers = join_dimension(
        bookings_per_member, members, ["member_id"], ["is_club_member"]
    )
    daily_bookings = bookers.groupBy(_VENUE_DAY_KEY).agg(
        F.sum("count").alias("bookings"),
        F.count("member_id").alias("known_bookers"),
        F.count_if("is_club_member").alias("club_bookers"),
    )
    daily_weather = weather.groupBy(
        "venue_id", F.to_date("datetime").alias("date_key")
    ).agg(
        F.count("*").alias("weather_readings"),
        F.count_if("ideal_weather").alias("ideal_readings"),
    )
    venue_days = semi_join(daily_usage, calendar, ["date_key"])
    joined = venue_days.join(daily_bookings, _VENUE_DAY_KEY, "left").join(
        daily_weather, _VENUE_DAY_KEY, "left"
    )
    feed = joined.select(
        *_VENUE_DAY_KEY, "is_winter_break", *_COUNT_COLUMNS, *_WEATHER_COUNT_COLUMNS
    ).fillna(0)
    return StoredTable(
        spark, f"{warehouse_dir}/dashboard_feed", partition_by=by_month("date_key")
    ).replace(feed)
